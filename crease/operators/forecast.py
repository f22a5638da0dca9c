"""Forecasts learned from past matches: an innings' total after each over, and a match's winner.

Both models are linear in a few counts that were known at the time of the forecast. They learn
from the earlier matches only; the later ones are held out, so their forecasts show how well
the model does on matches that it hasn't seen.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.form import team_records

#: Share of the rows, in order of date, that the models learn from.
LEARNED_SHARE = 0.8
INNINGS_OVERS = 20
#: Wins and losses that every record starts with, so a short one says little.
PRIOR = 2.0


def _hold_out_later(rows: DataFrame) -> DataFrame:
    """``rows`` with ``held_out``: true for later dates, and for rows without one."""
    last = rows.agg(F.percentile_approx("date", LEARNED_SHARE)).first()[0]
    return rows.withColumn("held_out", F.coalesce(F.col("date") > F.lit(last).cast("date"), F.lit(True)))


def _weighted_sum(weights: list[float], inputs: list[Column]) -> Column:
    return reduce(add, (F.lit(float(w)) * x for w, x in zip(weights, inputs, strict=True)))


def scores_after_overs(deliveries: DataFrame) -> DataFrame:
    """First-innings score at the end of every over, with the ``final_total``. Rows stored twice count once."""
    balls = deliveries.filter("innings = 1").select("match_id", "over", "ball", "batsman", "bowler", "runs", "wicket", "date")
    overs = (
        balls.distinct()
        .groupBy("match_id", "over")
        .agg(F.try_sum("runs").alias("runs"), F.try_sum("wicket").alias("wickets"), F.min("date").alias("date"))
    )
    match = Window.partitionBy("match_id")
    so_far = match.orderBy("over").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return overs.select(
        "match_id",
        F.min("date").over(match).alias("date"),
        "over",
        F.try_sum("runs").over(so_far).alias("runs_to_date"),
        F.try_sum("wickets").over(so_far).alias("wickets_to_date"),
        F.try_sum("runs").over(match).alias("final_total"),
    )


def first_innings_forecast(deliveries: DataFrame) -> DataFrame:
    """A ``forecast`` of the first innings' total after each of its overs.

    The runs still to come are learned from the overs left, the run rate and the wickets so far.
    ``run_rate_forecast`` carries the run rate on to the last over, for comparison. Without
    a dated match to learn from, both are the same.
    """
    rows = _hold_out_later(scores_after_overs(deliveries).checkpoint())
    left = F.greatest(F.lit(INNINGS_OVERS - 1.0) - F.col("over"), F.lit(0.0))
    rate = F.col("runs_to_date") / (F.col("over") + 1)
    inputs = [left, left * left, left * rate, left * left * rate, left * F.col("wickets_to_date")]
    learned = rows.filter(~F.col("held_out") & (left > 0)).select(
        array_to_vector(F.array(*inputs)).alias("features"), (F.col("final_total") - F.col("runs_to_date")).alias("label")
    )
    to_come = left * rate
    if not learned.isEmpty():
        model = LinearRegression(fitIntercept=False, regParam=1e-6).fit(learned)
        to_come = _weighted_sum(model.coefficients, inputs)
    return rows.select(
        "match_id",
        "over",
        "runs_to_date",
        "wickets_to_date",
        "final_total",
        "held_out",
        (F.col("runs_to_date") + to_come).alias("forecast"),
        (F.col("runs_to_date") + left * rate).alias("run_rate_forecast"),
    )


def _odds(won: Column, lost: Column) -> Column:
    return F.log((won + PRIOR) / (lost + PRIOR))


def winner_forecast(results: DataFrame) -> DataFrame:
    """``team_a_chance``: how likely the first-named team is to win, given all results before the match day.

    It is learned from both teams' records overall, against each other and at the ground. Swapping the
    two teams turns a chance ``p`` into ``1 - p``. Matches that neither team won teach nothing; without
    any to learn from, every chance is one half. Rows without a date or two different teams are left out.
    """
    rows = _hold_out_later(team_records(results).checkpoint())
    c = F.col
    inputs = [
        _odds(c(f"a_{at}won"), c(f"a_{at}played") - c(f"a_{at}won")) - _odds(c(f"b_{at}won"), c(f"b_{at}played") - c(f"b_{at}won"))
        for at in ("", "venue_")
    ]
    inputs.append(_odds(c("a_won_meetings"), c("meetings") - c("a_won_meetings")))
    decided = rows.filter(~c("held_out") & c("winner").isin(c("team_a"), c("team_b")))
    # Each match is seen from both sides, so that the naming order teaches nothing.
    sides = F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("side")
    learned = decided.select(*[x.alias(f"x{k}") for k, x in enumerate(inputs)], (c("winner") == c("team_a")).alias("a_won"), sides)
    learned = learned.select(
        array_to_vector(F.array(*[c(f"x{k}") * c("side") for k in range(len(inputs))])).alias("features"),
        (c("a_won") == (c("side") > 0)).cast("double").alias("label"),
    )
    score = F.lit(0.0)
    if not learned.isEmpty():
        model = LogisticRegression(fitIntercept=False, regParam=1e-4).fit(learned)
        score = _weighted_sum(model.coefficients, inputs)
    return rows.select(
        "match_id", "date", "team_a", "team_b", "winner", "held_out", (1 / (1 + F.exp(-score))).alias("team_a_chance")
    )
