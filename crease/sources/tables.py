"""Stored tables: one Parquet dataset per table name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease import storage

MATCH_FILES = "match_files"
DELIVERY_STORE = "delivery_store"
MATCH_STORE = "match_store"
MATCH_RESULTS = "match_results"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return storage.read_back(spark, table_path(data_dir, name))


def match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MATCH_FILES)


def delivery_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELIVERY_STORE)


def match_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MATCH_STORE)


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MATCH_RESULTS)
