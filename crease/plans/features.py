"""The feature job and the quality job, plus queries over the stored tables.

``build_feature_tables_at`` writes ``match_features``, ``innings_features`` and
``player_features`` (sorted by player) under an output folder and reports row
counts read back from storage. ``validate_stored_features`` checks the three
stored tables and prints one PASS or FAIL line per table; a failure never
changes the exit status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease import storage
from crease.operators import features, quality
from crease.schemas import FEATURE_TABLES
from crease.sources import tables


def feature_paths(out_dir: str) -> dict[str, str]:
    return {name: f"{out_dir.rstrip('/')}/{name}" for name in FEATURE_TABLES}


def build_feature_tables_at(
    spark: SparkSession, deliveries: DataFrame, matches: DataFrame, out_dir: str, source: str = ""
) -> DataFrame:
    """Build and store the three feature tables; return ``(table_name, rows)``.

    With ``source``, the version of the delivery store that they are built from, they are kept ready
    for incremental refreshes: in versions, match and innings features in parts by match.
    """
    paths = feature_paths(out_dir)
    built = {
        "match_features": (features.match_features(matches, deliveries), "match_id"),
        "innings_features": (features.innings_features(deliveries), "match_id"),
        "player_features": (features.player_features(deliveries), None),
    }
    for name, (table, key) in built.items():
        if source or storage.current_version(spark, paths[name]):
            storage.replace_table(spark, table, paths[name], key, source)
        else:
            storage.write_table(table, paths[name])
    return storage.count_rows(spark, paths)


def build_features_job(spark: SparkSession, processed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature job over a folder holding ``deliveries`` and ``matches``.

    The output folder defaults to the input folder.
    """
    deliveries = storage.read_back(spark, f"{processed_dir.rstrip('/')}/deliveries")
    matches = storage.read_back(spark, f"{processed_dir.rstrip('/')}/matches")
    return build_feature_tables_at(spark, deliveries, matches, out_dir or processed_dir)


def validate_stored_features(spark: SparkSession, features_dir: str, echo: bool = True) -> DataFrame:
    """Check the three stored feature tables; print one line per table."""
    paths = feature_paths(features_dir)
    report = quality.validate_all(
        storage.read_back(spark, paths["match_features"]),
        storage.read_back(spark, paths["innings_features"]),
        storage.read_back(spark, paths["player_features"]),
    )
    if echo:
        for row in report.select("message").collect():
            print(row["message"])
    return report


# ------------------------------------------------ queries over a data folder


def _stores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.delivery_store(spark, data_dir), tables.match_store(spark, data_dir)


def filter_in_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_in_play(tables.delivery_store(spark, data_dir))


def matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.matches_table(tables.delivery_store(spark, data_dir))


def match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.match_totals(tables.delivery_store(spark, data_dir))


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries, matches = _stores(spark, data_dir)
    return features.match_features(matches, deliveries)


def innings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.innings_features(tables.delivery_store(spark, data_dir))


def batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.batting_totals(tables.delivery_store(spark, data_dir))


def bowling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.bowling_totals(tables.delivery_store(spark, data_dir))


def player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.player_features(tables.delivery_store(spark, data_dir))


def validate_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_match_features(match_features(spark, data_dir))


def validate_innings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_innings_features(innings_features(spark, data_dir))


def validate_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_player_features(player_features(spark, data_dir))


def build_feature_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the feature tables from the stored deliveries and matches."""
    deliveries, matches = _stores(spark, data_dir)
    out = out_dir or storage.new_run_dir(spark, "features")
    return build_feature_tables_at(spark, deliveries, matches, out)


def validate_feature_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature tables from the stores, then check them as stored."""
    out = out_dir or storage.new_run_dir(spark, "validate")
    build_feature_tables(spark, data_dir, out)
    return validate_stored_features(spark, out)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the views ``delivery_store`` and ``match_store``.

_MF = f"({features.match_features_sql()})"
_IF = f"({features.innings_features_sql()})"
_PF = f"({features.player_features_sql()})"

VALIDATE_MATCH_FEATURES_SQL = quality.validate_match_features_sql(_MF)
VALIDATE_INNINGS_FEATURES_SQL = quality.validate_innings_features_sql(_IF)
VALIDATE_PLAYER_FEATURES_SQL = quality.validate_player_features_sql(_PF)
VALIDATE_FEATURE_TABLES_SQL = quality.validate_all_sql(_MF, _IF, _PF)

BUILD_FEATURE_TABLES_SQL = f"""
SELECT 'match_features' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {_MF} a
UNION ALL SELECT 'innings_features', CAST(count(*) AS BIGINT) FROM {_IF} b
UNION ALL SELECT 'player_features', CAST(count(*) AS BIGINT) FROM {_PF} c
"""
