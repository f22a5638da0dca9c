"""Player ratings that allow for how good the opponents were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.text import non_blank

#: Deliveries that every player starts with at the average, so a few balls say little.
PRIOR = 100.0
#: The solution is reached when no effect would move by more than this many runs per delivery.
PRECISION = 1e-9


def _total(x: Column) -> Column:
    return F.coalesce(F.sum(x), F.lit(0.0))


def adjusted_ratings(deliveries: DataFrame) -> DataFrame:
    """One ``rating`` in runs per delivery for each player as batter (``bat``) and as bowler (``bowl``).

    A delivery's runs are explained by the mean, the batter's effect and the bowler's effect. The effects
    minimise the squared errors plus ``PRIOR`` times the squared effects; the rating is the mean plus
    the effect. Rows stored twice count once; rows out of play or with a blank name don't count.

    Deliveries are first summed up by pair of players. The effects then come from conjugate gradients, whose
    vectors are tables with a row per player and role. Every step joins them with the pairs, and its result is
    checkpointed. Only sums over all players reach the driver.
    """
    balls = deliveries.filter((F.col("innings") > 0) & non_blank("batsman") & non_blank("bowler")).distinct()
    pairs = balls.groupBy("batsman", "bowler").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("runs").cast("double")).alias("runs"))
    sides = F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(own).alias("player"), F.lit(against).alias("other_role"), F.col(other).alias("other"))
        for role, own, against, other in (("bat", "batsman", "bowl", "bowler"), ("bowl", "bowler", "bat", "batsman"))
    ])
    meetings = pairs.select("n", "runs", F.explode(sides).alias("side")).select("side.*", "n", "runs").checkpoint()
    count, runs = meetings.filter("role = 'bat'").agg(F.sum("n"), F.sum("runs")).first()
    mean = runs / count if count else 0.0

    c = F.col
    players = meetings.groupBy("role", "player").agg(F.sum("n").alias("n"), F.sum("runs").alias("runs"))
    left = c("runs") - mean * c("n")  # what the effects don't explain yet
    weight = c("n") + PRIOR
    state = players.select("role", "player", "n", "runs", F.lit(0.0).alias("effect"), left.alias("left"), (left / weight).alias("step"))
    while True:
        known = state.select(c("role").alias("other_role"), c("player").alias("other"), "step")
        met = meetings.join(known, ["other_role", "other"]).groupBy("role", "player").agg(F.sum(c("n") * c("step")).alias("met"))
        state = state.join(met, ["role", "player"]).withColumn("moved", weight * c("step") + c("met")).drop("met").checkpoint()
        before, slope = state.agg(_total(c("left") * c("left") / weight), _total(c("step") * c("moved"))).first()
        size = before / slope if slope else 0.0
        rest = c("left") - size * c("moved")
        after, widest = state.agg(_total(rest * rest / weight), F.max(F.abs(rest / weight))).first()
        turn = after / before if before else 0.0
        state = state.select(
            "role", "player", "n", "runs",
            (c("effect") + size * c("step")).alias("effect"), rest.alias("left"), (rest / weight + turn * c("step")).alias("step"),
        )
        if (widest or 0.0) < PRECISION:
            return state.select(
                "player", "role", c("n").alias("deliveries"), (c("runs") / c("n")).alias("runs_per_delivery"), (mean + c("effect")).alias("rating")
            )
