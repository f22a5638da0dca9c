"""Reports over the landing listing itself: versions, encoding health, defects.

These look at every distinct landed path, not only current versions. Per-file
flags that need the content (UTF-8 validity, whether the file has a valid ball,
its match date) are computed on the file's own row before any exchange, so
the shuffles that collapse re-listed copies move only small columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.values import sql_lenient_date
from crease.operators.parse import file_metadata, info_ctes, info_entries
from crease.operators.records import is_short_ball, records_of, valid_balls
from crease.sources.files import decoded_text, is_utf8, match_id_of, version_order


def _path_flags(files: DataFrame, parse_content: bool = False) -> DataFrame:
    """Distinct paths with small per-file flags computed from the content."""
    cols = [
        F.col("path"),
        match_id_of("path").alias("match_id"),
        F.col("modified_at"),
        F.col("length"),
        (F.col("length") == 0).alias("is_empty"),
        is_utf8("content").alias("is_utf8"),
    ]
    if parse_content:
        recs = records_of(decoded_text("content"))
        cols += [
            (F.size(valid_balls(recs)) > 0).alias("has_ball"),
            F.size(F.filter(recs, is_short_ball)).cast("long").alias("short_records"),
            file_metadata(info_entries(recs))["date"].alias("match_date"),
        ]
    return files.select(*cols).dropDuplicates(["path"])


def scan_match_files(files: DataFrame) -> DataFrame:
    """One row per distinct path: id, size, encoding health and whether it is current."""
    w = Window.partitionBy("match_id").orderBy(*version_order())
    return _path_flags(files).select(
        "path",
        "match_id",
        "modified_at",
        "length",
        "is_empty",
        "is_utf8",
        (F.row_number().over(w) == 1).alias("is_current"),
    )


def latest_file_versions(files: DataFrame) -> DataFrame:
    """Per match id: the current path and landing time, first landing and version count."""
    listing = files.select("path", match_id_of("path").alias("match_id"), "modified_at")
    return listing.groupBy("match_id").agg(
        F.max(F.struct("modified_at", "path")).alias("_cur"),
        F.min("modified_at").alias("first_landed"),
        F.count_distinct("path").alias("versions"),
    ).select(
        "match_id",
        F.col("_cur.path").alias("path"),
        F.col("_cur.modified_at").alias("modified_at"),
        "first_landed",
        "versions",
    )


def quarantine_bad_files(files: DataFrame) -> DataFrame:
    """Paths that cannot be ingested cleanly, one row per path and reason."""
    flags = _path_flags(files, parse_content=True)
    reasons = F.array(
        F.when(F.col("is_empty"), F.lit("empty")),
        F.when(~F.col("is_utf8"), F.lit("invalid_utf8")),
        F.when(~F.col("has_ball"), F.lit("no_ball_records")),
    )
    return flags.select("path", "match_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def file_quality_summary(files: DataFrame) -> DataFrame:
    """Per landing day: files and how many had each kind of defect."""
    flags = _path_flags(files, parse_content=True)
    first = Window.partitionBy("match_id")
    flags = flags.withColumn(
        "is_revision", F.col("modified_at") > F.min("modified_at").over(first)
    )
    return flags.groupBy(F.to_date("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("is_empty").alias("empty_files"),
        F.count_if(~F.col("is_utf8")).alias("invalid_utf8_files"),
        F.count_if(~F.col("has_ball")).alias("no_ball_files"),
        F.sum("short_records").cast("long").alias("short_records"),
        F.count_if("is_revision").alias("revisions"),
    )


def late_file_report(files: DataFrame, days: int = 7) -> DataFrame:
    """Paths that landed more than ``days`` days after their own match date."""
    flags = _path_flags(files, parse_content=True)
    late = F.datediff(F.to_date("modified_at"), F.col("match_date"))
    return (
        flags.filter(F.col("match_date").isNotNull())
        .select(
            "path",
            "match_id",
            "match_date",
            "modified_at",
            late.cast("int").alias("days_late"),
        )
        .filter(F.col("days_late") > days)
    )


def arrivals_per_hour(files: DataFrame) -> DataFrame:
    """Distinct landed paths and their bytes per hour of landing time."""
    listing = files.select("path", "modified_at", "length").dropDuplicates(["path"])
    return listing.groupBy(F.window("modified_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")
    ).select(F.col("w.start").alias("window_start"), "files", "bytes")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the view ``match_files``.

_LISTING_SQL = r"""
listing AS (
  SELECT DISTINCT path, modified_at, length,
         regexp_replace(regexp_extract(path, '[^/]*$', 0), '\.csv$', '') AS match_id,
         length = 0 AS is_empty, try(decode(content)) IS NOT NULL AS is_utf8
  FROM match_files
)"""

SCAN_MATCH_FILES_SQL = f"""
WITH {_LISTING_SQL}
SELECT path, match_id, modified_at, length, is_empty, is_utf8,
       row_number() OVER (PARTITION BY match_id ORDER BY modified_at DESC, path DESC) = 1 AS is_current
FROM listing
"""

LATEST_FILE_VERSIONS_SQL = f"""
WITH {_LISTING_SQL}
SELECT match_id, arg_max(path, (modified_at, path)) AS path, max(modified_at) AS modified_at,
       min(modified_at) AS first_landed, CAST(count(DISTINCT path) AS BIGINT) AS versions
FROM listing GROUP BY match_id
"""


def _path_flags_sql() -> str:
    return f"""{info_ctes("paths")}, {_LISTING_SQL},
flags AS (
  SELECT l.*, coalesce(c.has_ball, false) AS has_ball, coalesce(c.short_records, 0) AS short_records,
         d.match_date
  FROM listing l
  LEFT JOIN (SELECT path, bool_or(kind = 'ball' AND n >= 9) AS has_ball,
                    CAST(count(*) FILTER (WHERE kind = 'ball' AND n < 9) AS BIGINT) AS short_records
             FROM typed GROUP BY path) c ON c.path = l.path
  LEFT JOIN (SELECT path, {sql_lenient_date("arg_max(value, seq) FILTER (WHERE key = 'date' AND value <> '')")}
                    AS match_date
             FROM info GROUP BY path) d ON d.path = l.path
)"""


QUARANTINE_BAD_FILES_SQL = f"""
WITH {_path_flags_sql()}
SELECT path, match_id, 'empty' AS reason FROM flags WHERE is_empty
UNION ALL SELECT path, match_id, 'invalid_utf8' FROM flags WHERE NOT is_utf8
UNION ALL SELECT path, match_id, 'no_ball_records' FROM flags WHERE NOT has_ball
"""

FILE_QUALITY_SUMMARY_SQL = f"""
WITH {_path_flags_sql()},
rev AS (SELECT *, modified_at > min(modified_at) OVER (PARTITION BY match_id) AS is_revision FROM flags)
SELECT CAST(modified_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE is_empty) AS BIGINT) AS empty_files,
       CAST(count(*) FILTER (WHERE NOT is_utf8) AS BIGINT) AS invalid_utf8_files,
       CAST(count(*) FILTER (WHERE NOT has_ball) AS BIGINT) AS no_ball_files,
       CAST(sum(short_records) AS BIGINT) AS short_records,
       CAST(count(*) FILTER (WHERE is_revision) AS BIGINT) AS revisions
FROM rev GROUP BY 1
"""

LATE_FILE_REPORT_SQL = f"""
WITH {_path_flags_sql()}
SELECT path, match_id, match_date, modified_at,
       CAST(date_diff('day', match_date, CAST(modified_at AS DATE)) AS INTEGER) AS days_late
FROM flags
WHERE match_date IS NOT NULL AND date_diff('day', match_date, CAST(modified_at AS DATE)) > 7
"""

ARRIVALS_PER_HOUR_SQL = """
SELECT date_trunc('hour', modified_at) AS window_start, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(length) AS BIGINT) AS bytes
FROM (SELECT DISTINCT path, modified_at, length FROM match_files) GROUP BY 1
"""

STREAM_DEDUP_FILES_SQL = "SELECT DISTINCT path, modified_at, length, content FROM match_files"

SETTLED_VERSIONS_SQL = f"""
WITH {_LISTING_SQL},
versions AS (SELECT match_id, modified_at, max(path) AS path FROM listing GROUP BY match_id, modified_at),
judged AS (
  SELECT *, modified_at + INTERVAL 48 HOURS AS settled_at, max(modified_at) OVER () AS now,
         lead(modified_at) OVER (PARTITION BY match_id ORDER BY modified_at) AS next
  FROM versions
)
SELECT match_id, path, modified_at, settled_at FROM judged
WHERE settled_at <= now AND (next IS NULL OR next >= settled_at)
"""
