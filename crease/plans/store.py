"""Store jobs: merging new ingests into the stores, compaction, health reports,
and the end-to-end and incremental refreshes.

A merged store becomes current in one step, also where the old one lives, and merging
the same files again changes nothing. So a rerun after a failure at any step
produces the same stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease import storage
from crease.operators import features, parse, store
from crease.operators import refresh as refresh_ops
from crease.plans.features import build_feature_tables_at, feature_paths, validate_stored_features
from crease.plans.ingest import ingest
from crease.sources import tables


def merge_into_stores(
    spark: SparkSession, files: DataFrame, stored: dict[str, DataFrame | None], out_dir: str
) -> dict[str, str]:
    """Ingest ``files`` and merge the result with the ``stored`` tables.

    Writes ``ingest/{deliveries,matches,rejects}`` and each merged table under ``out_dir``.
    A table given as None is merged where it is, in ``out_dir``, and only its parts with
    newly ingested matches are rewritten. Returns the paths by name.
    """
    result = ingest(spark, files, f"{out_dir.rstrip('/')}/ingest")
    paths = {"new_deliveries": result.deliveries, "new_matches": result.matches, "rejects": result.rejects}
    new = {tables.DELIVERY_STORE: result.deliveries, tables.MATCH_STORE: result.matches}
    ids = storage.read_back(spark, result.matches).select("match_id")
    for name, table in stored.items():
        paths[name] = tables.table_path(out_dir, name)
        storage.replace_rows(spark, storage.read_back(spark, new[name]), paths[name], "match_id", ids, table)
    return paths


def refresh(spark: SparkSession, files: DataFrame, stored: dict[str, DataFrame | None], out_dir: str) -> DataFrame:
    """Merge ``files`` with both stores, rebuild the features and check them.

    Writes the merged stores, ``features/`` and ``validation_report`` under ``out_dir``, and
    returns the report. After a stop at any step, the same call gives the same tables.
    """
    out = out_dir.rstrip("/")
    paths = merge_into_stores(spark, files, stored, out)
    merged = [storage.read_back(spark, paths[name]) for name in (tables.DELIVERY_STORE, tables.MATCH_STORE)]
    version = storage.current_version(spark, paths[tables.DELIVERY_STORE]).name
    build_feature_tables_at(spark, *merged, f"{out}/features", version)
    report = validate_stored_features(spark, f"{out}/features")
    return storage.read_back(spark, storage.write_table(report, f"{out}/validation_report"))


def refresh_stores(spark: SparkSession, files: DataFrame, stores_dir: str) -> DataFrame:
    """:func:`refresh` in place: ``stores_dir`` holds ``delivery_store.parquet`` and ``match_store.parquet``."""
    return refresh(spark, files, dict.fromkeys((tables.DELIVERY_STORE, tables.MATCH_STORE)), stores_dir)


def _stores(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, data_dir, name) for name in (tables.DELIVERY_STORE, tables.MATCH_STORE)}


# ------------------------------------------------ queries over a data folder


def _upsert(spark: SparkSession, data_dir: str, out_dir: str | None, name: str) -> DataFrame:
    stored = {name: tables.read_table(spark, data_dir, name)}
    out = out_dir or storage.new_run_dir(spark, "upsert")
    paths = merge_into_stores(spark, tables.match_files(spark, data_dir), stored, out)
    return storage.read_back(spark, paths[name])


def upsert_delivery_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the ingested landed files into the stored deliveries."""
    return _upsert(spark, data_dir, out_dir, tables.DELIVERY_STORE)


def upsert_match_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the matches of the ingested landed files into the stored matches."""
    return _upsert(spark, data_dir, out_dir, tables.MATCH_STORE)


def dedupe_delivery_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the stored deliveries to distinct rows and store the result."""
    out = tables.table_path(out_dir or storage.new_run_dir(spark, "dedupe"), tables.DELIVERY_STORE)
    storage.replace_table(spark, store.dedupe_deliveries(tables.delivery_store(spark, data_dir)), out)
    return storage.read_back(spark, out)


def repair_match_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the stored matches from the stored deliveries and store the result."""
    repaired = store.repair_matches(tables.match_store(spark, data_dir), tables.delivery_store(spark, data_dir))
    out = tables.table_path(out_dir or storage.new_run_dir(spark, "repair"), tables.MATCH_STORE)
    storage.replace_table(spark, repaired, out)
    return storage.read_back(spark, out)


def duplicate_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.duplicate_delivery_rows(tables.delivery_store(spark, data_dir))


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.orphan_deliveries(tables.delivery_store(spark, data_dir), tables.match_store(spark, data_dir))


def matches_without_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.matches_without_deliveries(
        tables.delivery_store(spark, data_dir), tables.match_store(spark, data_dir)
    )


def store_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.store_quality_summary(
        tables.delivery_store(spark, data_dir), tables.match_store(spark, data_dir)
    )


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versus newly landed totals of re-delivered archive matches."""
    files = tables.match_files(spark, data_dir)
    return store.correction_changes(parse.ingest_deliveries(files), tables.delivery_store(spark, data_dir))


def end_to_end_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest, merge into the stores, rebuild and validate the features.

    Returns the match features built from the merged stores, read back from
    storage.
    """
    out = (out_dir or storage.new_run_dir(spark, "refresh")).rstrip("/")
    refresh(spark, tables.match_files(spark, data_dir), _stores(spark, data_dir), out)
    return storage.read_back(spark, feature_paths(f"{out}/features")["match_features"])


def incremental_refresh(spark: SparkSession, files: DataFrame, stores_dir: str) -> dict[str, str]:
    """Merge ``files`` into the stores in ``stores_dir`` and bring its ``features`` up to date, all in place.

    Only matches with new rows are aggregated again, and only the parts of the match and innings
    tables that hold them are rewritten. Player totals know the version of the stored deliveries
    that they belong to, and are adjusted by what has changed since. So after a stop at any step,
    the same call gives the same tables. The features must be from :func:`refresh_stores` or this function.
    """
    out = stores_dir.rstrip("/")
    paths = merge_into_stores(spark, files, dict.fromkeys((tables.DELIVERY_STORE, tables.MATCH_STORE)), out)
    paths |= feature_paths(f"{out}/features")
    changed = storage.read_back(spark, paths["new_matches"]).select("match_id")
    rows, matches = (storage.read_back(spark, paths[n]).join(changed, "match_id", "left_semi") for n in (tables.DELIVERY_STORE, tables.MATCH_STORE))
    for name, table in (("match_features", features.match_features(matches, rows)), ("innings_features", features.innings_features(rows))):
        storage.replace_rows(spark, table, paths[name], "match_id", changed)
    since = storage.current_version(spark, paths["player_features"]).source
    removed, added = storage.changes(spark, paths[tables.DELIVERY_STORE], since)
    players = refresh_ops.refresh_player_features(storage.read_back(spark, paths["player_features"]), removed, added)
    now = storage.current_version(spark, paths[tables.DELIVERY_STORE]).name
    storage.replace_table(spark, players, paths["player_features"], source=now)
    storage.write_table(validate_stored_features(spark, f"{out}/features"), f"{out}/validation_report")
    return paths


def incremental_feature_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build features from the stores, then refresh them incrementally after a merge.

    Returns the refreshed innings features as stored.
    """
    out = (out_dir or storage.new_run_dir(spark, "incremental")).rstrip("/")
    stored = _stores(spark, data_dir)
    for name, table in stored.items():
        storage.replace_table(spark, table, tables.table_path(out, name), "match_id")
    version = storage.current_version(spark, tables.table_path(out, tables.DELIVERY_STORE)).name
    build_feature_tables_at(spark, *stored.values(), f"{out}/features", version)
    paths = incremental_refresh(spark, tables.match_files(spark, data_dir), out)
    return storage.read_back(spark, paths["innings_features"])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the views ``match_files``, ``delivery_store`` and
# ``match_store``.


def _merged_sql() -> tuple[str, str, str]:
    new = f"({parse.INGEST_DELIVERIES_SQL})"
    deliveries = f"""(SELECT * FROM {new} n
  UNION ALL SELECT * FROM delivery_store WHERE match_id NOT IN (SELECT match_id FROM {new} n2))"""
    new_matches = f"({features.matches_table_sql(new)})"
    matches = f"""(SELECT * FROM {new_matches} nm
  UNION ALL SELECT * FROM match_store WHERE match_id NOT IN (SELECT match_id FROM {new_matches} nm2))"""
    return new, deliveries, matches


def _correction_changes_sql() -> str:
    new, _, _ = _merged_sql()

    def totals(src: str, side: str) -> str:
        return f"""(SELECT match_id, CAST(sum(runs) AS BIGINT) AS {side}_runs,
                CAST(sum(wicket) AS BIGINT) AS {side}_wickets, CAST(count(*) AS BIGINT) AS {side}_balls
         FROM {src} x WHERE innings > 0 GROUP BY match_id)"""

    return f"""
SELECT b.match_id,
       coalesce(s.stored_runs, 0) AS stored_runs, coalesce(n.new_runs, 0) AS new_runs,
       coalesce(s.stored_wickets, 0) AS stored_wickets, coalesce(n.new_wickets, 0) AS new_wickets,
       coalesce(s.stored_balls, 0) AS stored_balls, coalesce(n.new_balls, 0) AS new_balls,
       coalesce(s.stored_runs, 0) <> coalesce(n.new_runs, 0)
         OR coalesce(s.stored_wickets, 0) <> coalesce(n.new_wickets, 0)
         OR coalesce(s.stored_balls, 0) <> coalesce(n.new_balls, 0) AS changed
FROM (SELECT DISTINCT match_id FROM delivery_store
      INTERSECT SELECT DISTINCT match_id FROM {new} nn) b
LEFT JOIN {totals('delivery_store', 'stored')} s ON s.match_id = b.match_id
LEFT JOIN {totals(new, 'new')} n ON n.match_id = b.match_id
"""


def _refresh_sqls() -> dict[str, str]:
    _, deliveries, matches = _merged_sql()
    return {
        "upsert_delivery_store": f"SELECT * FROM {deliveries} u",
        "upsert_match_store": f"SELECT * FROM {matches} u",
        "end_to_end_refresh": features.match_features_sql(deliveries, matches),
        "incremental_feature_refresh": features.innings_features_sql(deliveries),
    }


_REFRESH = _refresh_sqls()
UPSERT_DELIVERY_STORE_SQL = _REFRESH["upsert_delivery_store"]
UPSERT_MATCH_STORE_SQL = _REFRESH["upsert_match_store"]
END_TO_END_REFRESH_SQL = _REFRESH["end_to_end_refresh"]
INCREMENTAL_FEATURE_REFRESH_SQL = _REFRESH["incremental_feature_refresh"]
CORRECTION_CHANGES_SQL = _correction_changes_sql()
