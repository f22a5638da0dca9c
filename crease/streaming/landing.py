"""Structured Streaming over landed match files.

``incremental_ingest`` parses each micro-batch of landed files and appends the
result to a version log under ``<state_dir>/log``, one folder per batch id.
A folder is overwritten if its batch is replayed after a stop, so replays are
idempotent, and the stream's checkpoint records progress after each batch.
The current deliveries, matches and innings scoreboard are read from the log
by keeping, per match id, only the rows of its newest version (greatest
``modified_at``, then path, then batch). A newer landing therefore retracts
every row of the older version, and a re-listed identical file changes
nothing, whatever the batch split.

Appending per-version rows keeps each batch's work proportional to the batch,
never to the whole history. Within a batch only the newest version of each
match id is parsed, and :func:`compact` rewrites the log to current versions
only, so it stays the size of the current tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease import storage
from crease.operators import features
from crease.operators.parse import normalize_deliveries, parse_files, parsed_rejects
from crease.operators.records import with_records
from crease.schemas import (
    DELIVERY_COLUMNS,
    INNINGS_FEATURE_COLUMNS,
    MATCH_COLUMNS,
    MATCH_FILE_COLUMNS,
    MATCH_FILES_SCHEMA,
)
from crease.sources.files import current_files, is_utf8, with_match_id

# Version order of a match: newest landing, then greatest path, then latest batch.
VERSION_COLUMNS = ["modified_at", "path", "batch_id"]

# Tables published by earlier batches of a run that stay for readers who have just opened them.
KEPT_VERSIONS = 10

# A match file that no newer one replaced for this long is passed on as settled.
QUIET_HOURS = 48


def _log(state_dir: str, part: str) -> str:
    return f"{state_dir.rstrip('/')}/log/{part}"


def ingest_batch(batch: DataFrame, batch_id: int, state_dir: str, corrected: bool = False) -> None:
    """Parse one micro-batch of landed files into the version log (idempotent per batch id).

    The parsed rows are kept while deliveries and rejects are written, so content is split once.
    """
    spark = batch.sparkSession
    files = current_files(batch.select(*MATCH_FILE_COLUMNS))
    files = with_records(files).withColumns({"batch_id": F.lit(batch_id).cast("long"), "_utf8": is_utf8("content")})
    keep = tuple(VERSION_COLUMNS)
    parsed = parse_files(files, corrected, keep=(*keep, "_utf8"), with_short=True).persist(StorageLevel.MEMORY_AND_DISK)
    where = f"batch_id={batch_id}"
    deliveries_path = f"{_log(state_dir, 'deliveries')}/{where}"
    try:
        play = normalize_deliveries(parsed.filter(~F.col("_short")), keep=keep)
        storage.write_table(play.drop("batch_id"), deliveries_path)
        storage.write_table(parsed_rejects(parsed), f"{_log(state_dir, 'rejects')}/{where}")
    finally:
        parsed.unpersist()
    written = storage.read_back(spark, deliveries_path).withColumn("batch_id", F.lit(batch_id).cast("long"))
    versions = ["match_id", *VERSION_COLUMNS]
    storage.write_table(
        features.innings_features(written).join(
            written.select(*versions).distinct(), "match_id"
        ).drop("batch_id"),
        f"{_log(state_dir, 'innings')}/{where}",
    )
    storage.write_table(
        features.matches_table(written).join(written.select(*versions).distinct(), "match_id").drop(
            "batch_id"
        ),
        f"{_log(state_dir, 'matches')}/{where}",
    )


def _current(spark: SparkSession, state_dir: str, part: str) -> DataFrame:
    """Rows of the newest version of each match id in one part of the log."""
    log = spark.read.parquet(_log(state_dir, part))
    newest = log.groupBy("match_id").agg(F.max(F.struct(*VERSION_COLUMNS)).alias("_v"))
    keys = newest.select(
        "match_id", *[F.col(f"_v.{c}").alias(c) for c in VERSION_COLUMNS]
    )
    return log.join(keys, ["match_id", *VERSION_COLUMNS], "left_semi")


def current_deliveries(spark: SparkSession, state_dir: str) -> DataFrame:
    return _current(spark, state_dir, "deliveries").select(*DELIVERY_COLUMNS)


def current_matches(spark: SparkSession, state_dir: str) -> DataFrame:
    return _current(spark, state_dir, "matches").select(*MATCH_COLUMNS)


def scoreboard(spark: SparkSession, state_dir: str) -> DataFrame:
    """Runs, wickets, balls, overs and run rate per match innings, current versions only."""
    return _current(spark, state_dir, "innings").select(*INNINGS_FEATURE_COLUMNS)


def compact(spark: SparkSession, state_dir: str) -> None:
    """Rewrite each part of the version log to the rows of current versions only.

    Run it while the stream is stopped. The per-batch folder layout is kept,
    so later batches and reads work as before; superseded versions are gone,
    which bounds the log by the size of the current tables.
    """
    for part in ("deliveries", "innings", "matches", "rejects"):
        if part == "rejects":
            current = _current_rejects(spark, state_dir, spark.read.parquet(_log(state_dir, part)))
        else:
            current = _current(spark, state_dir, part)
        storage.swap_folder(spark, current, _log(state_dir, part), partition_by=("batch_id",))


def _current_rejects(spark: SparkSession, state_dir: str, log: DataFrame) -> DataFrame:
    """Reject rows of the batches that hold each match's current version."""
    newest = spark.read.parquet(_log(state_dir, "deliveries")).groupBy("match_id").agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("_v")
    )
    keys = newest.select("match_id", F.col("_v.batch_id").alias("batch_id"))
    return log.join(keys, ["match_id", "batch_id"], "left_semi")


def incremental_ingest(
    files_stream: DataFrame,
    state_dir: str,
    corrected: bool = False,
    available_now: bool = True,
):
    """Start the streaming ingest of landed files; returns the StreamingQuery."""
    return (
        files_stream.writeStream.foreachBatch(
            lambda df, batch_id: ingest_batch(df, batch_id, state_dir, corrected)
        )
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"}))
        .start()
    )


def arrivals_per_hour(files_stream: DataFrame, out_dir: str, available_now: bool = True):
    """Stream distinct landed paths into hourly counts of files and bytes.

    Re-listed copies of a path count once (the seen paths live in the state
    store, kept across restarts by the checkpoint). No row is dropped as late:
    the whole hourly table is rewritten after each batch.
    """
    counts = (
        files_stream.select("path", "modified_at", "length")
        .dropDuplicates(["path"])
        .groupBy(F.window("modified_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))
        .select(F.col("w.start").alias("window_start"), "files", "bytes")
    )
    out = out_dir.rstrip("/")

    made: list[str] = []

    def publish(df: DataFrame, batch_id: int) -> None:
        made.append(storage.replace_table(df.sparkSession, df, f"{out}/arrivals"))
        if len(made) > KEPT_VERSIONS:
            storage.remove_version(df.sparkSession, made.pop(0))

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"}))
        .start()
    )


def dedup_files(files_stream: DataFrame, out_dir: str, available_now: bool = True):
    """Pass each landed path downstream exactly once, into ``<out_dir>/files`` with a folder per batch.

    Copies within a batch are dropped before content moves between tasks, so a path listed very
    many times burdens none. Paths of earlier batches are known from their folders, and a
    batch replayed after a stop overwrites its own.
    """
    out = out_dir.rstrip("/")
    files = f"{out}/files"

    def publish(df: DataFrame, batch_id: int) -> None:
        new = df.dropDuplicates(["path"])
        if storage.is_folder(df.sparkSession, files):
            passed = df.sparkSession.read.schema("path string, batch_id bigint").parquet(files)
            new = new.join(passed.filter(F.col("batch_id") < batch_id).select("path"), "path", "left_anti")
        storage.write_table(new.select(*MATCH_FILE_COLUMNS), f"{files}/batch_id={batch_id}")

    return (
        files_stream.select(*MATCH_FILE_COLUMNS)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"}))
        .start()
    )


def settled_versions(files_stream: DataFrame, out_dir: str, quiet_hours: int = QUIET_HOURS, available_now: bool = True):
    """Report each match version once no newer one has landed for ``quiet_hours``, into ``<out_dir>/settled``.

    Time is the latest ``modified_at`` read so far, so the reports don't depend on when or in what batches the
    stream runs. Versions that still wait are kept in ``<out_dir>/waiting`` with a folder per batch: each batch
    reads that of the one before it and writes its own. A batch replayed after a stop does the same again.

    Files should arrive in order of ``modified_at``. Copies of a path count once. A file that comes later than its own
    quiet time is passed over: it is a copy, or too late to be judged.
    """
    out = out_dir.rstrip("/")
    quiet = F.expr(f"INTERVAL {int(quiet_hours)} HOURS")
    made: list[str] = []

    def publish(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        versions = df.groupBy("match_id", "modified_at").agg(F.max("path").alias("path"))
        if batch_id > 0:
            waiting = spark.read.parquet(f"{out}/waiting/{batch_id - 1}")
            before = _latest(waiting)
            versions = versions.filter(F.coalesce(F.col("modified_at") + quiet > before, F.lit(True))).unionByName(waiting)
            versions = versions.groupBy("match_id", "modified_at").agg(F.max("path").alias("path"))
        versions = versions.checkpoint()
        following = F.lead("modified_at").over(Window.partitionBy("match_id").orderBy("modified_at"))
        judged = versions.withColumns({"settled_at": F.col("modified_at") + quiet, "next": following})
        is_due = F.col("settled_at") <= _latest(versions)
        unreplaced = F.col("next").isNull() | (F.col("next") >= F.col("settled_at"))
        settled = judged.filter(is_due & unreplaced).select("match_id", "path", "modified_at", "settled_at")
        storage.write_table(settled, f"{out}/settled/batch_id={batch_id}")
        left = judged.filter(F.col("next").isNull() & ~is_due).select(*versions.columns)
        made.append(storage.write_table(left, f"{out}/waiting/{batch_id}"))
        if len(made) > KEPT_VERSIONS:
            storage.remove_version(spark, made.pop(0))

    return (
        with_match_id(files_stream.select("path", "modified_at"))
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"}))
        .start()
    )


def _latest(versions: DataFrame) -> Column:
    """The latest landing time among ``versions``; null if there are none."""
    return F.lit(versions.agg(F.max("modified_at").cast("string")).first()[0]).cast("timestamp_ntz")


def landed_files_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed-file rows from the Parquet listing files in ``folder`` matching ``glob``."""
    reader = spark.readStream.schema(MATCH_FILES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed match files from a folder of ``*.csv`` files."""
    reader = (
        spark.readStream.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "length",
        "content",
    )
