"""Player and venue identity reports: name forms, contest graph, venue spellings.

Names are raw text everywhere in the jobs, so the same person can appear under
several spellings or Unicode forms. These reports surface that without
changing any table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.text import non_blank, sql_strip, strip
from crease.operators.components import connected_components
from crease.operators.features import filter_in_play, matches_table


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode normalization form C of each name (Arrow-batched)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def name_uses(*tables: tuple[DataFrame, list[str]]) -> DataFrame:
    """``(name, uses)``: non-blank names of the given role columns, each role counted."""
    parts = [
        df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("name")) for df, cols in tables
    ]
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    return names.filter(non_blank("name")).groupBy("name").agg(F.count(F.lit(1)).alias("uses"))


def name_form_variants(uses: DataFrame) -> DataFrame:
    """Canonical (NFC) names written in two or more distinct raw forms.

    Normalization runs once per distinct name, after the partial aggregation,
    so the Python step sees a small table.
    """
    canon = uses.withColumn("canonical", nfc("name"))
    grouped = canon.groupBy("canonical").agg(
        F.array_sort(F.collect_list("name")).alias("forms"),
        F.try_sum("uses").cast("long").alias("uses"),
    )
    return grouped.filter(F.size("forms") >= 2).select("canonical", "forms", "uses")


def contest_graph(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (non-blank names in play) and batter-bowler edges, repeats included."""
    play = filter_in_play(deliveries).select("batsman", "bowler")
    nodes = (
        play.select(F.explode(F.array("batsman", "bowler")).alias("player"))
        .filter(non_blank("player"))
        .distinct()
    )
    pairs = play.filter(non_blank("batsman") & non_blank("bowler")).select(
        F.col("batsman").alias("src"), F.col("bowler").alias("dst")
    )
    return nodes, pairs


def player_connectivity(deliveries: DataFrame) -> DataFrame:
    """Connected sets of players linked by batter-bowler contests.

    Every player gets the smallest name reachable over contests, and the size of
    the set. The rounds needed grow with the logarithm of the longest chain.
    """
    nodes, edges = contest_graph(deliveries)
    linked = connected_components(edges, "src", "dst").withColumnRenamed("node", "player")
    labels = nodes.join(linked, "player", "left").select("player", F.coalesce("component", "player").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("player", "component", "size")


def venue_key(venue: str = "venue"):
    """Grouping key for spellings of one ground: drop a bracketed or comma-separated
    city, fold case and collapse inner white space."""
    v = F.regexp_replace(F.col(venue), r"\s*\([^)]*\)\s*$", "")
    v = F.regexp_replace(v, r",.*$", "")
    return F.lower(F.regexp_replace(strip(v), r"(?U)\s+", " "))


def venue_spellings(spellings: DataFrame) -> DataFrame:
    """Group raw venue spellings ``(match_id, venue)`` into one canonical venue each.

    The canonical venue of a group is its spelling used by the most matches,
    ties to the smallest text. Returns every spelling with its canonical
    venue, the group key and the number of matches using the spelling.
    """
    per_spelling = (
        spellings.filter(non_blank("venue"))
        .select("match_id", "venue")
        .distinct()
        .groupBy("venue")
        .agg(F.count(F.lit(1)).alias("matches"))
        .withColumn("venue_key", venue_key())
    )
    best = Window.partitionBy("venue_key").orderBy(F.col("matches").desc(), F.col("venue").asc())
    return per_spelling.select("venue", F.first("venue").over(best).alias("canonical"), "venue_key", "matches")


def season_venue_report(deliveries: DataFrame, matches: DataFrame, spellings: DataFrame) -> DataFrame:
    """Matches, runs and wickets per canonical venue and season over all stored matches.

    A match's venue and date come from its deliveries, else from the stored matches. Matches
    without one of them are counted under null. ``spellings`` is :func:`venue_spellings`.
    """
    in_play = F.col("innings") > 0
    played = matches_table(
        deliveries,
        *[F.try_sum(F.when(in_play, F.col(c))).alias(total) for c, total in (("runs", "runs"), ("wicket", "wickets"))],
    ).select("match_id", "venue", "date", "runs", "wickets")
    stored = matches.select(
        "match_id", F.when(non_blank("venue"), F.col("venue")).alias("_venue"), F.col("date").alias("_date")
    )
    totals = [F.coalesce(F.try_sum(c), F.lit(0)).cast("long").alias(c) for c in ("matches", "runs", "wickets")]
    # Totals per spelling first, so that a busy ground isn't joined match by match.
    per_spelling = (
        played.join(stored, "match_id", "full")
        .select(
            F.coalesce("venue", "_venue").alias("venue"),
            F.year(F.coalesce("date", "_date")).alias("season"),
            F.lit(1).alias("matches"),
            "runs",
            "wickets",
        )
        .groupBy("venue", "season")
        .agg(*totals)
    )
    return (
        per_spelling.join(spellings.select("venue", "canonical"), "venue", "left")
        .groupBy("canonical", "season")
        .agg(*totals)
    )


# ---------------------------------------------------------------- reference SQL


def venue_key_sql(venue: str) -> str:
    """DuckDB expression equal to :func:`venue_key`."""
    bare = rf"regexp_replace(regexp_replace({venue}, '\s*\([^)]*\)\s*$', ''), ',.*$', '')"
    return rf"lower(regexp_replace({sql_strip(bare)}, '[\s\x{{0b}}\x{{85}}\p{{Z}}]+', ' ', 'g'))"
