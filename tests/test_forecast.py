"""Forecasts: nothing later than the forecast may count, and held-out matches must be forecast well."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crease import schemas
from crease.operators import forecast

RESULTS = "match_id string, date date, venue string, team_a string, team_b string, winner string"


def _ball(match, over, runs, day=1, wicket=0):
    date = day and dt.date(2020, 1, day)
    return (match, 1, over, 1, "A", "Z", runs, wicket, "Oval", date, False, False, False)


def test_scores_after_overs_ignore_later_balls_and_repeated_rows(spark):
    rows = [_ball("1", 0, 4), _ball("1", 0, 4), _ball("1", 1, 6, wicket=1), _ball("2", 0, 1, day=None)]
    before = {tuple(r) for r in _scores(spark, rows)}
    assert before == {("1", 0, 4, 0, 10), ("1", 1, 10, 1, 10), ("2", 0, 1, 0, 1)}
    after = {tuple(r)[:4] for r in _scores(spark, [*rows, _ball("1", 2, 30)])}
    assert {r[:4] for r in before} < after


def _scores(spark, rows):
    return forecast.scores_after_overs(spark.createDataFrame(rows, schemas.DELIVERIES_DDL)).drop("date").collect()


def test_total_of_held_out_innings_is_closer_than_by_run_rate(spark):
    store = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "delivery_store.parquet"))
    out = forecast.first_innings_forecast(store).filter("held_out and over between 2 and 15")
    errors = [F.avg(F.abs(F.col(c) - F.col("final_total"))) for c in ("forecast", "run_rate_forecast")]
    learned, plain = out.agg(*errors).first()
    assert learned < 0.95 * plain


def test_winner_of_held_out_matches_beats_even_chances(spark):
    results = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "match_results.parquet"))
    out = forecast.winner_forecast(results).filter("held_out and winner in (team_a, team_b)")
    chance = F.when(F.col("winner") == F.col("team_a"), F.col("team_a_chance")).otherwise(1 - F.col("team_a_chance"))
    assert out.agg(F.avg(-F.log(chance))).first()[0] < 0.685  # even chances have 0.693


def test_chances_ignore_results_of_the_day_and_later_and_the_naming_order(spark):
    day = dt.date(2020, 1, 1)
    rows = [(f"{k}", day + dt.timedelta(k), "Oval", "X", "Y", "Y" if k % 3 == 0 else "X") for k in range(10)]
    seen = _chances(spark, rows)
    rows[9] = (*rows[9][:5], "X")  # held out, so it teaches nothing
    assert _chances(spark, rows) == pytest.approx(seen)
    rows[9] = ("9", rows[9][1], "Oval", "Y", "X", "X")
    assert _chances(spark, rows)["9"] == pytest.approx(1 - seen["9"])


def _chances(spark, rows):
    return {r.match_id: r.team_a_chance for r in forecast.winner_forecast(spark.createDataFrame(rows, RESULTS)).collect()}


def test_nothing_to_learn_from(spark):
    assert forecast.winner_forecast(spark.createDataFrame([], RESULTS)).count() == 0
    assert forecast.first_innings_forecast(spark.createDataFrame([], schemas.DELIVERIES_DDL)).count() == 0
    undated = forecast.first_innings_forecast(spark.createDataFrame([_ball("1", 9, 70, day=None)], schemas.DELIVERIES_DDL))
    assert [(r.forecast, r.held_out) for r in undated.collect()] == [(70 + 10 * 7.0, True)]
    one = spark.createDataFrame([("1", dt.date(2020, 1, 1), None, "X", "Y", None)], RESULTS)
    assert [r.team_a_chance for r in forecast.winner_forecast(one).collect()] == [0.5]
