"""Par scores, chances of chases and adjusted player ratings."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import brute_reports
import duckdb
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from crease import schemas, storage
from crease.operators import adjusted, chase, ratings
from crease.plans import analytics


def _data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_par_scores_equal_plain_python(spark, name):
    overs, total = defaultdict(lambda: defaultdict(lambda: [0, 0])), defaultdict(int)
    for b in brute_reports.balls(f"{_data(name)}/match_files.parquet"):
        runs = b["runs_off_bat"] + b["extras"]
        total[b["match_id"], b["innings"]] += runs
        if b["innings"] == 2:
            overs[b["match_id"]][b["over"]][0] += runs
            overs[b["match_id"]][b["over"]][1] += b["kind_corrected"] not in ("", "retired hurt")
    resource = {(r.over, r.wickets): r.resource for r in analytics.resource_table(spark, _data(name)).collect()}
    want = {}
    for match, chased in overs.items():
        score = down = 0
        for over in range(20):
            if over in chased and (match, 1) in total:
                score, down = score + chased[over][0], down + chased[over][1]
                left = 0 if over == 19 or down >= 10 else resource.get((over + 1, down))
                want[match, over] = score, down, None if left is None else total[match, 1] * (1 - left)
    found = {(r.match_id, r.over): r for r in analytics.par_scores(spark, _data(name)).collect()}
    assert found.keys() == want.keys() and len(found) > 50
    for k, (runs, wickets, par) in want.items():
        assert (found[k].runs, found[k].wickets) == (runs, wickets)
        assert found[k].par is None if par is None else math.isclose(found[k].par, par, rel_tol=1e-9, abs_tol=1e-9)
        assert found[k].ahead is (None if par is None else runs > found[k].par)


BALLS = "match_id string, innings bigint, over bigint, runs_off_bat bigint, extras bigint, kind_corrected string"


def test_par_of_unknown_states(spark):
    rows = [("1", 1, 0, 6, 0, ""), ("1", 2, 0, 4, 0, "bowled"), ("2", 2, 0, 4, 0, "")]
    assert [tuple(r) for r in ratings.par_scores(spark, spark.createDataFrame(rows, BALLS)).collect()] == [("1", 0, 4, 1, None, None)]
    assert ratings.par_scores(spark, spark.createDataFrame([], BALLS)).count() == 0


def _ball(match, innings, over, runs, day=1, names=("A", "Z"), ball=1):
    return (match, innings, over, ball, *names, runs, 0, "Oval", day and dt.date(2020, 1, 1) + dt.timedelta(day), False, False, False)


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, schemas.DELIVERIES_DDL)


def test_chances_of_held_out_chases(spark, scratch):
    store, path = spark.read.parquet(f"{_data('sf0.1')}/delivery_store.parquet"), f"{scratch}/chase"
    rows = chase.chase_forecast(spark, store, path).persist()
    share = rows.filter("not held_out").groupBy("match_id").agg(F.first("reached").cast("int").alias("x")).agg(F.avg("x")).first()[0]
    error = lambda chance: F.avg(F.pow(chance - F.col("reached").cast("int"), 2))
    learned, even = rows.filter("held_out").agg(error(F.col("chance")), error(F.lit(share))).first()
    assert learned < 0.6 * even
    want = duckdb.sql(f"""
        WITH chases AS (SELECT match_id, min(date) AS date FROM '{_data('sf0.1')}/delivery_store.parquet' GROUP BY 1
                        HAVING bool_or(innings = 1) AND bool_or(innings = 2) AND min(date) IS NOT NULL)
        SELECT match_id FROM chases ORDER BY date DESC, match_id DESC LIMIT (SELECT count(*) // 5 FROM chases)""").fetchall()
    assert {r[0] for r in rows.filter("held_out").select("match_id").distinct().collect()} == {m for (m,) in want}
    version = storage.newest_model(spark, path)
    with open(f"{version}/about.json") as f:
        about = json.load(f)
    assert about["held_out_squared_error"] == pytest.approx(learned)
    assert len(about["features"]) == LogisticRegressionModel.load(f"{version}/model").numFeatures


def _chases(count):
    """Made-up matches, one a day: 10 runs an over to beat, and sides that make 8 to 12."""
    rate = lambda m: 8 + m * 7 % 5
    return [_ball(f"{m:02}", i, o, 10 if i == 1 else rate(m), m + 1) for m in range(count) for i in (1, 2) for o in range(20)]


def test_later_overs_change_no_chance(spark, scratch):
    rows = _chases(20)
    chances = lambda rows: {(r.match_id, r.over): r for r in chase.chase_forecast(spark, _deliveries(spark, rows), f"{scratch}/chase").collect()}
    before = chances([*rows, *rows[:5]])
    assert {m for (m, _), r in before.items() if r.held_out} == {"16", "17", "18", "19"}
    first = storage.newest_model(spark, f"{scratch}/chase")
    after = chances([r if r[:2] != ("19", 2) or r[2] < 10 else (*r[:6], 36, *r[7:]) for r in rows])
    assert all(after["19", o].chance == pytest.approx(before["19", o].chance) for o in range(10))
    assert after["19", 19].chance == 1 and after["19", 19].reached
    assert os.path.exists(f"{first}/about.json") and storage.newest_model(spark, f"{scratch}/chase") != first


def test_no_chase_to_learn_from(spark, scratch):
    path = f"{scratch}/chase"
    assert chase.chase_forecast(spark, _deliveries(spark, []), path).count() == 0
    rows = [_ball("1", 1, 0, 6, None), _ball("2", 2, 0, 6, None)]
    assert chase.chase_forecast(spark, _deliveries(spark, rows), path).count() == 0
    assert storage.newest_model(spark, path) is None
    one = chase.chase_forecast(spark, _deliveries(spark, [*rows, _ball("1", 2, 0, 4, None)]), path).collect()
    assert [(r.match_id, r.reached, r.held_out) for r in one] == [("1", False, False)]


@pytest.mark.parametrize("name", ["odd"])
def test_effects_balance_the_errors(spark, name):
    """At the minimum, what a player's effects leave unexplained is the prior times the effect."""
    found = {(r.role, r.player): r for r in analytics.adjusted_player_ratings(spark, _data(name)).collect()}
    pairs = duckdb.sql(f"""
        SELECT batsman, bowler, count(*), sum(runs)::DOUBLE FROM (SELECT DISTINCT * FROM '{_data(name)}/delivery_store.parquet')
        WHERE innings > 0 AND trim(batsman) <> '' AND trim(bowler) <> '' GROUP BY ALL""").fetchall()
    mean = sum(r for *_, r in pairs) / sum(n for _, _, n, _ in pairs)
    errors, count, runs = (defaultdict(float) for _ in range(3))
    for batter, bowler, n, r in pairs:
        error = r - n * (found["bat", batter].rating + found["bowl", bowler].rating - mean)
        for side in (("bat", batter), ("bowl", bowler)):
            errors[side] += error
            count[side] += n
            runs[side] += r
    assert found.keys() == errors.keys()
    for k, r in found.items():
        assert r.deliveries == count[k] and math.isclose(r.runs_per_delivery, runs[k] / count[k])
        assert math.isclose(errors[k], adjusted.PRIOR * (r.rating - mean), abs_tol=1e-5)


def test_strong_opponents_raise_a_rating(spark):
    """Made-up players: both batters make two runs a ball, one of them against a bowler whom others can't hit."""
    games = [("X", "hard", 2, 300), ("Y", "easy", 2, 300), ("W", "hard", 0, 900), ("W", "easy", 4, 900), ("", "easy", 6, 50)]
    rows = [_ball("1", 1, k, runs, names=(a, b)) for a, b, runs, n in games for k in range(n)]
    found = {r.player: r.rating for r in adjusted.adjusted_ratings(_deliveries(spark, rows + rows[:9])).collect()}
    assert found["X"] > found["W"] > found["Y"] and found["hard"] < found["easy"] and set(found) == {"X", "Y", "W", "hard", "easy"}
    assert adjusted.adjusted_ratings(_deliveries(spark, [])).count() == 0
    one = adjusted.adjusted_ratings(_deliveries(spark, [_ball("1", 1, 0, 3)])).collect()
    assert [(r.deliveries, r.rating) for r in one] == [(1, 3.0), (1, 3.0)]
