"""Landed match files: listing, identity, versions and decoding.

A landed file is one row ``(path, modified_at, length, content)``, which is what
Spark's ``binaryFile`` source yields for a folder. Keeping a whole file in one
row means every per-file step (tokenizing, metadata, placeholders) runs inside
that row with no shuffle; only choosing the current version of a match needs
rows of different files to meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.schemas import MATCH_FILE_COLUMNS


def read_landing_folder(
    spark: SparkSession, folder: str, recursive: bool = True, include_empty: bool = True
) -> DataFrame:
    """Read every ``*.csv`` under ``folder`` as landed match files.

    Names starting with ``_`` or ``.`` are skipped by Spark's file listing. The
    ``path`` column is the file URI. Spark's ``binaryFile`` source yields no row
    for a zero-byte file (it has no input split); with ``include_empty`` such
    files are added as rows of length 0, so their matches still get a
    placeholder. They are found by comparing Spark's own listing of the folder
    with the paths read, and only their landing times are looked up.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
    )
    files = raw.select(
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )
    if not include_empty:
        return files
    return files.unionByName(_unread_files(spark, raw.inputFiles(), files))


def _unread_files(spark: SparkSession, listed: list[str], files: DataFrame) -> DataFrame:
    """Listed files that produced no row (zero bytes), as empty landed-file rows."""
    uris = spark.createDataFrame([(u,) for u in listed], "uri STRING")
    # Listed names are URI-encoded; url_decode would turn '+' into a space.
    decoded = F.url_decode(F.regexp_replace("uri", r"\+", "%2B"))
    as_path = F.regexp_replace(decoded, r"^file:///", "file:/")
    missing = (
        uris.select("uri", as_path.alias("path"))
        .join(files.select("path"), "path", "left_anti")
        .collect()
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    rows = []
    for row in missing:
        hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row["uri"]))
        status = hpath.getFileSystem(conf).getFileStatus(hpath)
        if status.getLen() == 0:
            rows.append((row["path"], status.getModificationTime()))
    empty = spark.createDataFrame(rows, "path STRING, millis BIGINT")
    return empty.select(
        "path",
        F.timestamp_millis("millis").cast("timestamp_ntz").alias("modified_at"),
        F.lit(0).cast("long").alias("length"),
        F.lit(b"").cast("binary").alias("content"),
    )


def match_id_of(path: Column | str) -> Column:
    """Match id of a landed file: its name after the last '/', minus one final '.csv'.

    Leading zeros, '+', spaces and hyphens are kept: ids are text.
    """
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(F.substring_index(p, "/", -1), r"\.csv$", "")


def with_match_id(files: DataFrame) -> DataFrame:
    return files.withColumn("match_id", match_id_of("path"))


def decoded_text(content: Column | str = "content") -> Column:
    """File bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    c = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(c.cast("string"))


def is_utf8(content: Column | str = "content") -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.is_valid_utf8(c.cast("string"))


def version_order() -> list[Column]:
    """Newest first: greatest ``modified_at``, ties by greatest path."""
    return [F.col("modified_at").desc(), F.col("path").desc()]


def current_files(files: DataFrame) -> DataFrame:
    """The current version of each match: one row per match id.

    Identical re-listed rows collapse too, because only one row per id
    survives. This is the one exchange of the ingest (hash on ``match_id``),
    and later per-match aggregates reuse its partitioning. Spark applies the
    ``rank = 1`` limit inside each map task before the exchange, so older
    versions and re-listed copies are dropped before any content moves: a
    file listed a million times ships at most one copy per task.

    The parsing after the exchange is CPU-bound on decompressed text, while
    adaptive execution sizes partitions by compressed shuffle bytes; on small
    inputs lower ``spark.sql.adaptive.coalescePartitions.minPartitionSize`` to
    keep every core busy.
    """
    w = Window.partitionBy("match_id").orderBy(*version_order())
    return (
        with_match_id(files.select(*MATCH_FILE_COLUMNS))
        .withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_paths(files: DataFrame, *columns: Column | str) -> DataFrame:
    """One row per distinct path, keeping only the given (small) columns.

    The columns are computed before the exchange, so file content never moves
    between tasks.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return with_match_id(files).select("path", "match_id", *cols).dropDuplicates(["path"])
