"""Data-quality checks on the feature tables.

A check reports problems and never filters or alters data. Errors accumulate
in a fixed order: missing columns, extra columns, emptiness, then the table's
row rule. Column checks use the table's schema; emptiness and the row rule are
one global aggregate, so a check reads the table once and returns one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.text import is_blank
from crease.schemas import INNINGS_FEATURE_COLUMNS, MATCH_FEATURE_COLUMNS, PLAYER_FEATURE_COLUMNS

REPORT_DDL = "table_name STRING, ok BOOLEAN, errors ARRAY<STRING>"


def _name_list(names: list[str]) -> str:
    return "[" + ", ".join(repr(n) for n in names) + "]"


def column_errors(columns: list[str], expected: list[str]) -> list[str]:
    """``missing_columns=[...]`` in expected order, then ``extra_columns=[...]`` in table order."""
    missing = [c for c in expected if c not in columns]
    extra = [c for c in columns if c not in expected]
    errors = []
    if missing:
        errors.append(f"missing_columns={_name_list(missing)}")
    if extra:
        errors.append(f"extra_columns={_name_list(extra)}")
    return errors


def check_table(
    df: DataFrame,
    table_name: str,
    expected: list[str],
    rule: tuple[str, str, Callable[[], Column]] | None = None,
) -> DataFrame:
    """One report row ``(table_name, ok, errors)`` for ``df``.

    ``rule`` is ``(column, error, violation)``: when ``column`` exists, rows
    where ``violation()`` holds add ``error``.
    """
    errors = [F.lit(e) for e in column_errors(df.columns, expected)]
    measures = [F.count(F.lit(1)).alias("_rows")]
    if rule is not None and rule[0] in df.columns:
        measures.append(F.count_if(rule[2]()).alias("_violations"))
    stats = df.agg(*measures)
    empty = F.lit(True) if not df.columns else F.col("_rows") == 0
    errors.append(F.when(empty, F.lit("table_is_empty")))
    if rule is not None and rule[0] in df.columns:
        errors.append(F.when(F.col("_violations") > 0, F.lit(rule[1])))
    error_list = F.filter(F.array(*errors), lambda e: e.isNotNull())
    return stats.select(
        F.lit(table_name).alias("table_name"),
        (F.size(error_list) == 0).alias("ok"),
        error_list.alias("errors"),
    )


def validate_match_features(df: DataFrame) -> DataFrame:
    return check_table(df, "match_features", MATCH_FEATURE_COLUMNS)


def validate_innings_features(df: DataFrame) -> DataFrame:
    rule = (
        "innings",
        "innings_contains_non_positive",
        lambda: F.coalesce(F.col("innings") <= 0, F.lit(True)),
    )
    return check_table(df, "innings_features", INNINGS_FEATURE_COLUMNS, rule)


def validate_player_features(df: DataFrame) -> DataFrame:
    rule = ("player", "player_contains_blank", lambda: is_blank(F.col("player")))
    return check_table(df, "player_features", PLAYER_FEATURE_COLUMNS, rule)


def report_message(report: DataFrame) -> DataFrame:
    """Add ``message``: ``<name>: PASS`` or ``<name>: FAIL - e1; e2``."""
    return report.withColumn(
        "message",
        F.when(F.col("ok"), F.concat(F.col("table_name"), F.lit(": PASS"))).otherwise(
            F.concat(F.col("table_name"), F.lit(": FAIL - "), F.array_join("errors", "; "))
        ),
    )


def validate_all(match_features: DataFrame, innings_features: DataFrame, player_features: DataFrame) -> DataFrame:
    """The three checks as one report with a PASS/FAIL message per table."""
    report = (
        validate_match_features(match_features)
        .unionByName(validate_innings_features(innings_features))
        .unionByName(validate_player_features(player_features))
    )
    return report_message(report)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements checking a feature table given as a parenthesized statement
# whose columns are all present (the column errors come from the schema).

_BLANK_RE = r"^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$"


def check_sql(table_name: str, table: str, rule: tuple[str, str] | None = None) -> str:
    parts = ["CASE WHEN count(*) = 0 THEN 'table_is_empty' END"]
    if rule is not None:
        parts.append(f"CASE WHEN count(*) FILTER (WHERE {rule[0]}) > 0 THEN '{rule[1]}' END")
    errors = f"list_filter([{', '.join(parts)}], lambda e: e IS NOT NULL)"
    return f"""
SELECT '{table_name}' AS table_name, len({errors}) = 0 AS ok, {errors} AS errors FROM {table} t
"""


def validate_match_features_sql(table: str) -> str:
    return check_sql("match_features", table)


def validate_innings_features_sql(table: str) -> str:
    return check_sql("innings_features", table, ("coalesce(innings <= 0, true)", "innings_contains_non_positive"))


def validate_player_features_sql(table: str) -> str:
    return check_sql(
        "player_features", table, (f"player IS NULL OR regexp_matches(player, '{_BLANK_RE}')", "player_contains_blank")
    )


def validate_all_sql(match_table: str, innings_table: str, player_table: str) -> str:
    return f"""
SELECT table_name, ok, errors,
       CASE WHEN ok THEN table_name || ': PASS' ELSE table_name || ': FAIL - ' || array_to_string(errors, '; ') END
         AS message
FROM ({validate_match_features_sql(match_table)}
      UNION ALL {validate_innings_features_sql(innings_table)}
      UNION ALL {validate_player_features_sql(player_table)})
"""
