"""Incremental maintenance of the player totals after a store merge.

When a merge replaces the rows of some matches, player totals change by the
difference between the removed and the added rows. Sums and row counts are additive, so

    new player totals = old totals - totals of removed rows + totals of added rows

is exact. A player whose deliveries faced and bowled both drop to zero no
longer appears in any row in play and leaves the table, exactly as a full
rebuild would drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.text import non_blank
from crease.operators import features
from crease.schemas import PLAYER_FEATURE_COLUMNS

_PLAYER_MEASURES = PLAYER_FEATURE_COLUMNS[1:]


def _player_contribution(deliveries: DataFrame, sign: int) -> DataFrame:
    """Signed per-player totals of some deliveries, blank names included."""
    bat = features.batting_totals(deliveries).withColumnRenamed("batsman", "player")
    bowl = features.bowling_totals(deliveries).withColumnRenamed("bowler", "player")
    both = bat.join(bowl, "player", "full")
    return both.select(
        "player",
        *[(F.coalesce(F.col(c), F.lit(0)) * sign).cast("long").alias(c) for c in _PLAYER_MEASURES],
    )


def refresh_player_features(old: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Adjust old player totals by the removed and added deliveries."""
    parts = (
        old.select("player", *_PLAYER_MEASURES)
        .unionByName(_player_contribution(removed, -1))
        .unionByName(_player_contribution(added, +1))
    )
    summed = parts.groupBy("player").agg(*[F.try_sum(c).cast("long").alias(c) for c in _PLAYER_MEASURES])
    present = (F.col("balls_faced") > 0) | (F.col("balls_bowled") > 0)
    return summed.filter(present & non_blank("player")).orderBy("player")
