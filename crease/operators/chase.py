"""How likely a chasing side is to reach its target, judged after each over."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease import storage
from crease.operators.features import matches_table

OVERS = 20
#: One dated match in this many, the latest ones, is held out from learning.
HELD_OUT = 5


def _hold_out_latest(matches: DataFrame) -> DataFrame:
    """``(match_id, held_out)`` of dated matches: true for the latest fifth, in order of date and id.

    Matches are dealt out by range, so each task orders its own part; only the sizes of the
    parts and the last match to learn from reach the driver.
    """
    order = ["date", "match_id"]
    parts = matches.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = sorted(parts.groupBy("part").count().collect())
    count = sum(n for _, n in sizes)
    at, last = count - count // HELD_OUT, None
    for part, n in sizes:
        if 0 < at <= n:
            place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
            last = parts.filter(F.col("part") == part).withColumn("place", place).filter(F.col("place") == at).first()
        at -= n
    if last is None:
        return parts.select("match_id", F.lit(False).alias("held_out"))
    day = F.lit(last["date"]).cast("date")
    return parts.select("match_id", ((F.col("date") > day) | ((F.col("date") == day) & (F.col("match_id") > last["match_id"]))).alias("held_out"))


def chases_by_over(deliveries: DataFrame) -> DataFrame:
    """The state of every chase at the end of each of its overs, and whether it ``reached`` the target in the end.

    ``needed`` are the runs to come for a win and ``wickets`` those counted so far. Rows stored twice count once.
    Matches without a date are never held out.
    """
    balls = deliveries.filter("innings in (1, 2)").distinct()
    overs = balls.groupBy("match_id", "innings", "over").agg(F.sum(F.col("runs").cast("double")).alias("runs"), F.try_sum("wicket").alias("wickets"))
    overs = overs.checkpoint()
    match = Window.partitionBy("match_id")
    so_far = match.orderBy("innings", "over")
    total = lambda innings: F.sum(F.when(F.col("innings") == innings, F.col("runs"))).over(match)
    chase = F.when(F.col("innings") == 2, F.col("runs")), F.when(F.col("innings") == 2, F.col("wickets"))
    states = overs.select(
        "match_id",
        "innings",
        "over",
        total(1).alias("target"),
        (total(2) > total(1)).alias("reached"),
        (total(1) + 1 - F.sum(chase[0]).over(so_far)).alias("needed"),
        F.try_sum(chase[1]).over(so_far).alias("wickets"),
    ).filter("innings = 2 and target is not null")
    dated = matches_table(deliveries).filter("date is not null").select("match_id", "date")
    held_out = _hold_out_latest(dated.join(states.select("match_id"), "match_id", "left_semi").checkpoint())
    return states.drop("innings", "target").join(held_out, "match_id", "left").fillna(False, ["held_out"])


def _inputs() -> dict[str, Column]:
    """What the model knows at the end of an over: the runs needed, set against the overs and wickets left."""
    left = F.lit(OVERS - 1.0) - F.col("over")
    spread = F.sqrt(left)
    return {
        "needed / sqrt(left)": F.col("needed") / spread,
        "sqrt(left)": spread,
        "needed / left": F.col("needed") / left,
        "wickets": F.col("wickets").cast("double"),
        "wickets * sqrt(left)": F.col("wickets") * spread,
        "needed * wickets / left": F.col("needed") * F.col("wickets") / left,
    }


def chase_forecast(spark: SparkSession, deliveries: DataFrame, model_path: str) -> DataFrame:
    """The ``chance`` of every stored chase to succeed, at the end of each of its overs.

    A logistic model learns from all matches that aren't held out. It is stored as the newest version of the
    model at ``model_path``, together with its features, its error on held-out matches and a
    hash of the rows it learned from (see :func:`crease.storage.newest_model`). A target that is reached already has chance 1,
    and one that is missed after the last over has 0. With nothing to learn from, no model is stored and open chases have one half.
    """
    rows = chases_by_over(deliveries).checkpoint()
    open_, inputs = (F.col("needed") > 0) & (F.col("over") < OVERS - 1), _inputs()
    learned = rows.filter(open_ & ~F.col("held_out"))
    known = learned.select(array_to_vector(F.array(*inputs.values())).alias("features"), F.col("reached").cast("double").alias("label"))
    chance, model = F.lit(0.5), None
    if not known.isEmpty():
        model = LogisticRegression(regParam=1e-5).fit(known)
        score = sum((F.lit(float(w)) * x for w, x in zip(model.coefficients, inputs.values(), strict=True)), F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-score))
    chance = F.when(F.col("needed") <= 0, 1.0).when(open_, chance).otherwise(0.0)
    out = rows.select("match_id", "over", chance.alias("chance"), "reached", "held_out")
    if model is not None:
        error = F.avg(F.pow(F.col("chance") - F.col("reached").cast("int"), 2))
        seen = learned.agg(F.hex(F.bit_xor(F.xxhash64("match_id", "over", "needed", "wickets", "reached"))), F.count(F.lit(1))).first()
        about = {
            "features": list(inputs),
            "held_out_squared_error": out.filter("held_out").agg(error).first()[0],
            "learned_from": {"hash": seen[0], "rows": seen[1]},
        }
        storage.save_model(spark, model, model_path, about)
    return out
