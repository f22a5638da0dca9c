"""What was known of a match at any time, and matches stored under more than one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators import features
from crease.operators.parse import normalize_deliveries, parse_files
from crease.operators.records import with_records
from crease.schemas import MATCH_FILE_COLUMNS
from crease.sources.files import match_id_of

#: Sketch of a set: so many bands of so many minima. Of pairs that share 80 %, it misses 2 in 10,000.
BANDS, BAND_MINIMA = 12, 3


def _file_features(files: DataFrame) -> DataFrame:
    """``match_features`` of every landed path on its own; copies of a path count once.

    The path stands in for the match id, so the rows of a file stay where its content was read.
    """
    copies = Window.partitionBy("path").orderBy("modified_at")
    own = files.select(*MATCH_FILE_COLUMNS).withColumn("copy", F.row_number().over(copies)).filter("copy = 1")
    balls = normalize_deliveries(parse_files(with_records(own.withColumn("match_id", F.col("path"))), keep=("modified_at",)), ("modified_at",))
    in_play = F.col("innings") > 0
    totals = {
        "total_runs": F.try_sum(F.when(in_play, F.col("runs"))),
        "total_wickets": F.try_sum(F.when(in_play, F.col("wicket"))),
        "balls": F.count_if(in_play),
    }
    measures = [F.coalesce(v, F.lit(0)).cast("long").alias(k) for k, v in totals.items()]
    landed = features.matches_table(balls, F.first("modified_at").alias("modified_at"), *measures)
    return landed.withColumn("path", F.col("match_id")).withColumn("match_id", match_id_of("path"))


def match_version_history(files: DataFrame, matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of every match, with the time span in which it was the current one.

    The stored match, if there is one, is version 0 and has no start; landed paths follow in order
    of landing. The last version has no end. Each has the venue, date and totals that it alone gives.
    """
    columns = ["match_id", "path", "modified_at", "venue", "date", "total_runs", "total_wickets", "balls"]
    stored = features.match_features(matches, deliveries).withColumns(
        {"path": F.lit(None).cast("string"), "modified_at": F.lit(None).cast("timestamp_ntz")}
    )
    versions = stored.select(*columns).unionByName(_file_features(files).select(*columns))
    match = Window.partitionBy("match_id")
    order = match.orderBy(F.asc_nulls_first("modified_at"), F.asc_nulls_first("path"))
    number = F.row_number().over(order) - F.max(F.col("path").isNull().cast("int")).over(match)
    return versions.select(
        "match_id",
        number.cast("long").alias("version"),
        "path",
        F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(order).alias("valid_to"),
        *columns[3:],
    )


def duplicate_matches(deliveries: DataFrame, least: tuple[int, int] = (4, 5)) -> DataFrame:
    """Pairs of match ids whose balls in play are the same for at least ``least`` (a fraction) of both together.

    A ball is its innings, over, number, batter, bowler and runs; repeated rows count once.
    Comparing all matches would take time with the square of their number. So each match
    gets a sketch of smallest hashes, in bands; two matches are compared only if a band of theirs is
    equal, which it always is for equal sets. The comparison itself is exact.
    """
    ball = F.xxhash64("innings", "over", "ball", "batsman", "bowler", "runs").alias("ball")
    balls = features.filter_in_play(deliveries).select("match_id", ball)
    minima = [F.min(F.xxhash64("ball", F.lit(k))).alias(f"m{k}") for k in range(BANDS * BAND_MINIMA)]
    bands = [
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[f"m{b * BAND_MINIMA + k}" for k in range(BAND_MINIMA)]).alias("value"))
        for b in range(BANDS)
    ]
    sketches = balls.groupBy("match_id").agg(*minima).select("match_id", F.explode(F.array(*bands)).alias("b"))
    sketches = sketches.select("match_id", "b.band", "b.value")
    others = sketches.withColumnRenamed("match_id", "other_id")
    pairs = sketches.join(others, ["band", "value"]).filter("match_id < other_id").select("match_id", "other_id").distinct()
    sets = balls.groupBy("match_id").agg(F.collect_set("ball").alias("balls"))
    both = pairs.join(sets, "match_id").join(sets.toDF("other_id", "others"), "other_id")
    shared = F.size(F.array_intersect("balls", "others")).cast("long")
    found = both.select("match_id", "other_id", shared.alias("shared"), (F.size("balls") + F.size("others")).alias("sizes"))
    all_of = F.col("sizes") - F.col("shared")
    return found.filter(least[1] * F.col("shared") >= least[0] * all_of).select(
        "match_id", "other_id", "shared", (F.col("shared") / all_of).alias("similarity")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the view ``delivery_store`` that compares all matches.

DUPLICATE_MATCHES_SQL = """
WITH balls AS (SELECT DISTINCT match_id, innings, "over", ball, batsman, bowler, runs FROM delivery_store WHERE innings > 0),
sizes AS (SELECT match_id, count(*) AS n FROM balls GROUP BY match_id),
pairs AS (
  SELECT a.match_id, b.match_id AS other_id, count(*) AS shared
  FROM balls a JOIN balls b USING (innings, "over", ball, batsman, bowler, runs)
  WHERE a.match_id < b.match_id GROUP BY ALL
)
SELECT p.match_id, other_id, shared, shared / (a.n + b.n - shared) AS similarity
FROM pairs p JOIN sizes a ON a.match_id = p.match_id JOIN sizes b ON b.match_id = other_id
WHERE 5 * shared >= 4 * (a.n + b.n - shared)
"""
