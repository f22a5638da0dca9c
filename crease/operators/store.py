"""Maintenance of the stored deliveries and matches tables.

Merges are keyed on the exact ``match_id`` text. A re-delivered match replaces
all of its stored rows, so a match's rows always come from one version. Each
merge shuffles only the (small) set of new match ids against the store; the
anti-join becomes a broadcast join when Spark measures that set as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.text import is_blank, non_blank, sql_strip
from crease.operators.features import MATCHES_TABLE_SQL, matches_table
from crease.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS


def upsert_deliveries(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Every new row, plus every stored row of a match that has no new rows."""
    new_ids = new_rows.select("match_id").distinct()
    kept = stored.select(*DELIVERY_COLUMNS).join(new_ids, "match_id", "left_anti")
    return new_rows.select(*DELIVERY_COLUMNS).unionByName(kept)


def upsert_matches(new_matches: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per match id of either side; a match with a new row takes it."""
    kept = stored.select(*MATCH_COLUMNS).join(
        new_matches.select("match_id"), "match_id", "left_anti"
    )
    return new_matches.select(*MATCH_COLUMNS).unionByName(kept)


def repair_matches(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The stored matches with lost matches added, and missing venues and dates filled in.

    Both come from the stored deliveries. Values that a match has stay as they are.
    """
    stored = matches.select("match_id", F.struct(*MATCH_COLUMNS).alias("m"))
    found = matches_table(deliveries).select("match_id", F.struct(*MATCH_COLUMNS).alias("d"))
    venue = F.when(non_blank("m.venue"), F.col("m.venue")).otherwise(F.coalesce("d.venue", "m.venue"))
    kept = F.col("m").isNotNull()
    return stored.join(found, "match_id", "full").select(
        "match_id",
        venue.alias("venue"),
        F.coalesce("m.date", "d.date").alias("date"),
        *[F.when(kept, F.col(f"m.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in MATCH_COLUMNS[3:]],
    )


def dedupe_deliveries(stored: DataFrame) -> DataFrame:
    """One row per distinct stored row (all columns equal, nulls equal)."""
    return stored.select(*DELIVERY_COLUMNS).distinct()


def duplicate_delivery_rows(stored: DataFrame) -> DataFrame:
    """Rows that occur more than once, identical in every column, with their count."""
    return (
        stored.groupBy(*DELIVERY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def orphan_deliveries(stored: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match id absent from the matches table: its rows and rows in play."""
    per_match = stored.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("innings") > 0).alias("in_play_rows"),
    )
    return per_match.join(matches.select("match_id"), "match_id", "left_anti")


def matches_without_deliveries(stored: DataFrame, matches: DataFrame) -> DataFrame:
    """Stored matches whose id occurs in no stored delivery."""
    ids = stored.select("match_id").distinct()
    return matches.select(*MATCH_COLUMNS).join(ids, "match_id", "left_anti")


def store_quality_summary(stored: DataFrame, matches: DataFrame) -> DataFrame:
    """One-row health summary of the stored deliveries.

    Per-row defects are counted per match first (duplicates via one grouping
    on all columns), then the per-match counts are joined with the match ids
    of the matches table and summed, so no step needs all rows in one task.
    """
    rows_by_value = stored.groupBy(*DELIVERY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    w = F.col("_n")
    per_match = rows_by_value.groupBy("match_id").agg(
        F.sum(w).alias("rows"),
        F.sum(F.when(F.col("is_abandoned"), w).otherwise(0)).alias("placeholder_rows"),
        F.sum(F.when((F.col("innings") == 0) & ~F.col("is_abandoned"), w).otherwise(0)).alias(
            "unreadable_innings_rows"
        ),
        F.sum(F.when(is_blank("batsman"), w).otherwise(0)).alias("blank_batsman_rows"),
        F.sum(F.when(F.col("venue").isNull(), w).otherwise(0)).alias("null_venue_rows"),
        F.sum(F.when(F.col("date").isNull(), w).otherwise(0)).alias("null_date_rows"),
        F.sum(w - 1).alias("duplicate_rows"),
    )
    in_store = matches.select("match_id").distinct().withColumn("_in_store", F.lit(True))
    both = per_match.join(in_store, "match_id", "full")
    counted = [
        "rows",
        "placeholder_rows",
        "unreadable_innings_rows",
        "blank_batsman_rows",
        "null_venue_rows",
        "null_date_rows",
        "duplicate_rows",
    ]
    return both.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counted],
        F.count_if(F.col("_in_store").isNull()).alias("orphan_matches"),
        F.count_if(F.col("rows").isNull()).alias("empty_matches"),
    )


def in_play_totals(deliveries: DataFrame, prefix: str) -> DataFrame:
    """Per match id, also without play: runs, wickets and number of its rows in play."""
    in_play = F.col("innings") > 0
    return deliveries.groupBy("match_id").agg(
        F.try_sum(F.when(in_play, F.col("runs"))).cast("long").alias(f"{prefix}_runs"),
        F.try_sum(F.when(in_play, F.col("wicket"))).cast("long").alias(f"{prefix}_wickets"),
        F.count_if(in_play).alias(f"{prefix}_balls"),
    )


def correction_changes(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """For matches both stored and newly ingested: stored versus new totals."""
    out = in_play_totals(stored, "stored").join(in_play_totals(new_rows, "new"), "match_id")
    measures = ["runs", "wickets", "balls"]
    filled = {
        f"{side}_{m}": F.coalesce(F.col(f"{side}_{m}"), F.lit(0).cast("long"))
        for m in measures
        for side in ("stored", "new")
    }
    out = out.select("match_id", *[v.alias(k) for k, v in filled.items()])
    changed = F.lit(False)
    for m in measures:
        changed = changed | (F.col(f"stored_{m}") != F.col(f"new_{m}"))
    return out.select(
        "match_id",
        "stored_runs",
        "new_runs",
        "stored_wickets",
        "new_wickets",
        "stored_balls",
        "new_balls",
        changed.alias("changed"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the views ``delivery_store`` and ``match_store``.

_ALL = 'match_id, innings, "over", ball, batsman, bowler, runs, wicket, venue, date, is_dls, is_super_over, is_abandoned'

DEDUPE_DELIVERIES_SQL = f"SELECT DISTINCT {_ALL} FROM delivery_store"

REPAIR_MATCH_STORE_SQL = f"""
SELECT m.match_id, CASE WHEN {sql_strip('m.venue')} <> '' THEN m.venue ELSE coalesce(d.venue, m.venue) END AS venue,
       coalesce(m.date, d.date) AS date, m.is_dls, m.is_super_over, m.is_abandoned
FROM match_store m LEFT JOIN ({MATCHES_TABLE_SQL}) d ON d.match_id = m.match_id
UNION ALL
SELECT * FROM ({MATCHES_TABLE_SQL}) l WHERE match_id NOT IN (SELECT match_id FROM match_store)
"""

DUPLICATE_DELIVERY_ROWS_SQL = f"""
SELECT {_ALL}, CAST(count(*) AS BIGINT) AS copies
FROM delivery_store GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_DELIVERIES_SQL = """
SELECT match_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE innings > 0) AS BIGINT) AS in_play_rows
FROM delivery_store
WHERE match_id NOT IN (SELECT match_id FROM match_store)
GROUP BY match_id
"""

MATCHES_WITHOUT_DELIVERIES_SQL = """
SELECT * FROM match_store m
WHERE NOT EXISTS (SELECT 1 FROM delivery_store d WHERE d.match_id = m.match_id)
"""

STORE_QUALITY_SUMMARY_SQL = r"""
SELECT
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE is_abandoned) AS BIGINT) AS placeholder_rows,
  CAST(count(*) FILTER (WHERE innings = 0 AND NOT is_abandoned) AS BIGINT) AS unreadable_innings_rows,
  CAST(count(*) FILTER (WHERE batsman IS NULL OR regexp_matches(batsman,
    '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))
    AS BIGINT) AS blank_batsman_rows,
  CAST(count(*) FILTER (WHERE venue IS NULL) AS BIGINT) AS null_venue_rows,
  CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_date_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_store)) AS BIGINT) AS duplicate_rows,
  CAST((SELECT count(DISTINCT match_id) FROM delivery_store
        WHERE match_id NOT IN (SELECT match_id FROM match_store)) AS BIGINT) AS orphan_matches,
  CAST((SELECT count(*) FROM match_store m WHERE NOT EXISTS (
        SELECT 1 FROM delivery_store d WHERE d.match_id = m.match_id)) AS BIGINT) AS empty_matches
FROM delivery_store
"""
