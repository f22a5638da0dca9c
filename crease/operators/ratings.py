"""Team strengths from all results of a season, the runs that an innings can still expect, and par scores from these."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.text import non_blank
from crease.functions.values import add

OVERS, ALL_OUT = 20, 10


def _strengths(pairs: pd.DataFrame) -> pd.DataFrame:
    """Most likely strengths of one season's teams, given how often each two met and who won.

    Each step sets every strength to the wins divided by what a unit of strength would win,
    which only ever makes the results likelier, until nothing moves any more.
    """
    teams, at = np.unique(np.concatenate([pairs["a"], pairs["b"]]).astype(str), return_inverse=True)
    a, b, met = at[: len(pairs)], at[len(pairs) :], pairs["met"].to_numpy(float)
    count = lambda side, n: np.bincount(side, n, len(teams))
    won = count(a, pairs["a_won"]) + count(b, met - pairs["a_won"])
    strength = np.ones(len(teams))
    while True:
        share = met / (strength[a] + strength[b])
        new = (won + 1) / (count(a, share) + count(b, share) + 2 / (strength + 1))
        done = np.abs(new / strength - 1).max() < 1e-13
        strength = new
        if done:
            break
    played = count(a, met) + count(b, met)
    chance = strength / (strength + 1)
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team": teams, "played": played.astype(int), "won": won.astype(int), "chance": chance})


def team_strength(results: DataFrame) -> DataFrame:
    """One strength for every team and season, from who beat whom; order and place of the matches don't count.

    A team beats another with a chance of its strength over the sum of both. Every team also gets a win and
    a defeat against a side of strength 1, which ties all teams to one scale. ``chance`` is that of beating this side.

    Matches are first counted by pair of teams, so a task gets one row for each pair that met in a season.
    """
    known = results.filter(F.col("date").isNotNull() & non_blank("team_a") & non_blank("team_b") & (F.col("team_a") != F.col("team_b")))
    decided = known.filter(F.col("winner").isin(F.col("team_a"), F.col("team_b")))
    first, second = F.least("team_a", "team_b"), F.greatest("team_a", "team_b")
    pairs = decided.groupBy(F.year("date").alias("season"), first.alias("a"), second.alias("b")).agg(
        F.count(F.lit(1)).alias("met"), F.count_if(F.col("winner") == first).alias("a_won")
    )
    return pairs.groupBy("season").applyInPandas(_strengths, "season int, team string, played bigint, won bigint, chance double")


def _over_totals(balls: DataFrame) -> DataFrame:
    """Runs and wickets of every over of both innings."""
    out = ~F.col("kind_corrected").isin("", "retired hurt")
    return balls.filter("innings in (1, 2)").groupBy("match_id", "innings", "over").agg(
        F.try_sum(add(F.col("runs_off_bat"), F.col("extras"))).alias("runs"), F.count_if(out).alias("out")
    )


def _over_steps(totals: DataFrame) -> DataFrame:
    """How often first innings went from one state to the next in an over, and the runs made in these."""
    overs = totals.filter((F.col("innings") == 1) & F.col("over").between(0, OVERS - 1))
    innings = Window.partitionBy("match_id").orderBy("over")
    steps = overs.select(
        "over",
        "runs",
        (F.sum("out").over(innings) - F.col("out")).alias("before"),
        F.sum("out").over(innings).alias("after"),
        F.lead("over").over(innings).isNull().alias("is_last"),
    )
    whole = ~F.col("is_last") | (F.col("over") == OVERS - 1) | (F.col("after") >= ALL_OUT)
    return steps.filter((F.col("before") < ALL_OUT) & whole).groupBy("over", "before", F.least("after", F.lit(ALL_OUT)).alias("after")).agg(
        F.count(F.lit(1)).alias("n"), F.try_sum("runs").alias("runs")
    )


def resource_table(spark: SparkSession, balls: DataFrame) -> DataFrame:
    """Runs that a first innings can still expect, by overs gone and wickets lost, and as a share of a whole innings.

    ``balls`` are typed ball records. Worked out from the last over back: what an over brings on average
    plus what the state it leads to expects. Overs are counted by state in Spark; there are
    at most 20 x 10 x 11 steps between states, which the driver sums up.
    """
    return _resources(spark, _over_totals(balls))


def _resources(spark: SparkSession, totals: DataFrame) -> DataFrame:
    steps: dict[tuple[int, int], list] = {}
    for over, before, after, n, runs in _over_steps(totals).collect():
        steps.setdefault((over, before), []).append((after, n, runs or 0))
    expected: dict[tuple[int, int], float] = {}
    rows = []
    for over, wickets in sorted(steps, reverse=True):
        ends = lambda after: over == OVERS - 1 or after >= ALL_OUT
        known = [(0.0 if ends(a) else expected[over + 1, a], n, r) for a, n, r in steps[over, wickets] if ends(a) or (over + 1, a) in expected]
        if known:
            overs = sum(n for _, n, _ in known)
            expected[over, wickets] = sum(later * n + r for later, n, r in known) / overs
            rows.append((over, wickets, overs, expected[over, wickets]))
    whole = expected.get((0, 0))
    rows = [(*row, row[3] / whole if whole else None) for row in rows]
    return spark.createDataFrame(rows, "over bigint, wickets bigint, overs bigint, expected_runs double, resource double")


def par_scores(spark: SparkSession, balls: DataFrame) -> DataFrame:
    """The score at which a chase would be level with the first innings if play ended after that over.

    ``par`` is the part of the first innings' runs that the resources used by then are worth, by
    :func:`resource_table` over the same ``balls``. It is null where no first innings was ever in that
    state. Overs without a ball have no row.
    """
    totals = _over_totals(balls).checkpoint()
    match = Window.partitionBy("match_id")
    first = F.when(F.col("innings") == 1, F.col("runs"))
    chases = (
        totals.withColumns({"total": F.try_sum(first).over(match), "chased": F.min("innings").over(match) == 1})
        .filter((F.col("innings") == 2) & F.col("chased") & F.col("over").between(0, OVERS - 1))
        .select("match_id", "over", "total", *[F.try_sum(c).over(match.orderBy("over")).alias(n) for c, n in (("runs", "runs"), ("out", "wickets"))])
    )
    state = _resources(spark, totals).select((F.col("over") - 1).alias("over"), "wickets", "resource")
    ended = (F.col("over") == OVERS - 1) | (F.col("wickets") >= ALL_OUT)
    par = F.col("total") * (1 - F.when(ended, 0.0).otherwise(F.col("resource")))
    return (
        chases.join(F.broadcast(state), ["over", "wickets"], "left")  # at most 20 x 10 states
        .select("match_id", "over", "runs", "wickets", par.alias("par"))
        .withColumn("ahead", F.col("runs") > F.col("par"))
    )
