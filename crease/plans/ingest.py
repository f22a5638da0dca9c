"""The ingest job: landed match files to stored deliveries and matches.

``ingest`` takes the landed-file listing as a DataFrame (see
``crease.sources.files.read_landing_folder`` for a folder of files) and writes
three tables under an output folder: ``deliveries``, ``matches`` and
``rejects``. Outputs are overwritten, so a rerun after a stop gives the same
tables. The ``(spark, data_dir)`` functions below run the steps over the
``match_files`` table of a data folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import storage
from crease.operators import features, landing, parse, records
from crease.operators.records import with_records
from crease.sources import tables
from crease.plans.features import build_feature_tables_at
from crease.sources.files import current_files, is_utf8


@dataclass(frozen=True)
class IngestOutput:
    deliveries: str
    matches: str
    rejects: str
    deliveries_rows: int
    matches_rows: int


def ingest(
    spark: SparkSession, files: DataFrame, out_dir: str, corrected: bool = False, ordered: bool = False
) -> IngestOutput:
    """Ingest landed files into ``<out_dir>/{deliveries,matches,rejects}``.

    Only the current version of each match id is parsed. ``corrected`` reads
    wickets from the dismissal-kind field alone and the rain rule from method
    records alone. ``ordered`` stores deliveries by match id and file order and
    matches by match id.

    Content is tokenized once: the parser emits delivery rows and short-record
    reject rows together, that parsed table (about a tenth of the content's
    size) is kept with ``persist`` while both are written, and the matches are
    rolled up from the written deliveries.
    """
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("deliveries", "matches", "rejects")}
    current = with_records(current_files(files)).withColumn("_utf8", is_utf8("content"))
    parsed = parse.parse_files(current, corrected, keep=("_utf8",), with_short=True).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        play = parsed.filter(~F.col("_short"))
        if ordered:
            play = play.orderBy("match_id", "_seq")
        storage.write_table(parse.normalize_deliveries(play), paths["deliveries"])
        storage.write_table(parse.parsed_rejects(parsed), paths["rejects"])
    finally:
        parsed.unpersist()
    deliveries = storage.read_back(spark, paths["deliveries"])
    matches = features.matches_table(deliveries)
    if ordered:
        matches = features.order_outputs(matches, "matches")
    storage.write_table(matches, paths["matches"])
    return IngestOutput(
        deliveries=paths["deliveries"],
        matches=paths["matches"],
        rejects=paths["rejects"],
        deliveries_rows=storage.read_back(spark, paths["deliveries"]).count(),
        matches_rows=storage.read_back(spark, paths["matches"]).count(),
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.match_files(spark, data_dir)


# ------------------------------------------------ queries over a data folder


def scan_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_match_files(_files(spark, data_dir))


def latest_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.latest_file_versions(_files(spark, data_dir))


def quarantine_bad_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every landed path that cannot be ingested cleanly, with its reasons, to a
    ``quarantine`` table of its own and return it as stored.

    The files stay in the ingest: a file without a valid ball still gets its
    abandoned-match placeholder there.
    """
    path = f"{(out_dir or storage.new_run_dir(spark, 'quarantine')).rstrip('/')}/quarantine"
    storage.write_table(landing.quarantine_bad_files(_files(spark, data_dir)), path)
    return storage.read_back(spark, path)


def tokenize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.tokenize_records(_files(spark, data_dir))


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.route_records(_files(spark, data_dir))


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.reject_bad_records(_files(spark, data_dir))


def extract_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.extract_info(_files(spark, data_dir))


def extract_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.extract_deliveries(_files(spark, data_dir))


def info_multimap(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.info_multimap(_files(spark, data_dir))


def match_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.match_metadata(_files(spark, data_dir))


def metadata_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.metadata_as_of(_files(spark, data_dir))


def dls_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.dls_flag(_files(spark, data_dir))


def super_over_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.super_over_flag(_files(spark, data_dir))


def abandoned_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.abandoned_placeholders(_files(spark, data_dir))


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.lenient_int_fields(_files(spark, data_dir))


def split_over_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.over_ball_fields(_files(spark, data_dir))


def dismissal_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.dismissal_kinds(_files(spark, data_dir))


def lenient_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.info_dates(_files(spark, data_dir))


def runs_and_wicket(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.runs_and_wicket(_files(spark, data_dir))


def parse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_matches(_files(spark, data_dir))


def normalize_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.normalize_deliveries(parse.parse_matches(_files(spark, data_dir)))


def innings_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rate of each innings straight from the landed files (no storage)."""
    return features.innings_features(parse.ingest_deliveries(_files(spark, data_dir)))


def ingest_match_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest job on the data folder's landed files; return the stored deliveries."""
    out = out_dir or storage.new_run_dir(spark, "ingest")
    result = ingest(spark, _files(spark, data_dir), out)
    return storage.read_back(spark, result.deliveries)


def ingest_corrected(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingest job with both rule corrections; return the stored deliveries."""
    out = out_dir or storage.new_run_dir(spark, "ingest-corrected")
    result = ingest(spark, _files(spark, data_dir), out, corrected=True)
    return storage.read_back(spark, result.deliveries)


def table_row_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row counts of the two ingest tables and the three feature tables built from them."""
    out = out_dir or storage.new_run_dir(spark, "row-counts")
    result = ingest(spark, _files(spark, data_dir), f"{out}/ingest")
    deliveries = storage.read_back(spark, result.deliveries)
    matches = storage.read_back(spark, result.matches)
    feature_counts = build_feature_tables_at(spark, deliveries, matches, f"{out}/features")
    ingest_counts = storage.count_rows(spark, {"deliveries": result.deliveries, "matches": result.matches})
    return ingest_counts.unionByName(feature_counts)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the view ``match_files``.


def _table_row_counts_sql() -> str:
    d = f"({parse.INGEST_DELIVERIES_SQL})"
    m = f"({features.matches_table_sql(d)})"
    return f"""
SELECT 'deliveries' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {d} a
UNION ALL SELECT 'matches', CAST(count(*) AS BIGINT) FROM {m} b
UNION ALL SELECT 'match_features', CAST(count(*) AS BIGINT) FROM ({features.match_features_sql(d, m)}) c
UNION ALL SELECT 'innings_features', CAST(count(*) AS BIGINT) FROM ({features.innings_features_sql(d)}) e
UNION ALL SELECT 'player_features', CAST(count(*) AS BIGINT) FROM ({features.player_features_sql(d)}) f
"""


TABLE_ROW_COUNTS_SQL = _table_row_counts_sql()
