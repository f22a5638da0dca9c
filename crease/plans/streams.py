"""Streaming queries over a data folder's landed-file listing.

Each runs its stream to the end of the available input (``availableNow``) with
its checkpoint and state in a fresh folder under the shared folder (or
``state_dir``), then returns the stream's result table. Running the same call
again with the same ``state_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease import storage
from crease.operators import landing as landing_ops
from crease.operators import parse
from crease.schemas import MATCH_FILE_COLUMNS
from crease.sources.tables import MATCH_FILES
from crease.streaming import landing


#: Listing files that one micro-batch takes, so that a long backlog is worked off in bounded steps.
FILES_PER_BATCH = 64


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing as a stream, be it one Parquet file or a folder of part files."""
    name = f"{MATCH_FILES}.parquet"
    if storage.is_folder(spark, f"{data_dir}/{name}"):
        return landing.landed_files_stream(spark, f"{data_dir}/{name}", max_files_per_trigger=FILES_PER_BATCH)
    return landing.landed_files_stream(spark, data_dir, glob=name)


def incremental_ingest_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Deliveries of the current version of every landed match, maintained by a stream."""
    state = state_dir or storage.new_run_dir(spark, "ingest-stream")
    landing.incremental_ingest(_stream(spark, data_dir), state).awaitTermination()
    return landing.current_deliveries(spark, state)


def live_innings_scoreboard(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running innings scoreboard of the current version of every landed match."""
    state = state_dir or storage.new_run_dir(spark, "scoreboard-stream")
    landing.incremental_ingest(_stream(spark, data_dir), state).awaitTermination()
    return landing.scoreboard(spark, state)


def arrivals_per_hour(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Landed files and bytes per hour of landing time, maintained by a stream."""
    state = state_dir or storage.new_run_dir(spark, "arrivals-stream")
    landing.arrivals_per_hour(_stream(spark, data_dir), state).awaitTermination()
    return storage.read_back(spark, f"{state.rstrip('/')}/arrivals")


def stream_dedup_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each landed path passed downstream exactly once by a stream."""
    state = state_dir or storage.new_run_dir(spark, "dedup-stream")
    landing.dedup_files(_stream(spark, data_dir), state).awaitTermination()
    return storage.read_back(spark, f"{state.rstrip('/')}/files").select(*MATCH_FILE_COLUMNS)


def silent_match_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Match versions that no newer file replaced within two days of landing, reported by a stream."""
    state = state_dir or storage.new_run_dir(spark, "settled-stream")
    landing.settled_versions(_stream(spark, data_dir), state).awaitTermination()
    return spark.read.parquet(f"{state.rstrip('/')}/settled").drop("batch_id")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the view ``match_files``: the batch results each
# stream must reach.


def _stream_sqls() -> dict[str, str]:
    return {
        "incremental_ingest_stream": parse.INGEST_DELIVERIES_SQL,
        "live_innings_scoreboard": parse.INNINGS_RUN_RATE_SQL,
        "arrivals_per_hour": landing_ops.ARRIVALS_PER_HOUR_SQL,
        "stream_dedup_files": landing_ops.STREAM_DEDUP_FILES_SQL,
        "silent_match_alerts": landing_ops.SETTLED_VERSIONS_SQL,
    }


_STREAMS = _stream_sqls()
INCREMENTAL_INGEST_STREAM_SQL = _STREAMS["incremental_ingest_stream"]
LIVE_INNINGS_SCOREBOARD_SQL = _STREAMS["live_innings_scoreboard"]
ARRIVALS_PER_HOUR_SQL = _STREAMS["arrivals_per_hour"]
STREAM_DEDUP_FILES_SQL = _STREAMS["stream_dedup_files"]
SILENT_MATCH_ALERTS_SQL = _STREAMS["silent_match_alerts"]
