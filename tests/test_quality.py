"""Each error of the feature-table checks, triggered on purpose."""

from __future__ import annotations

from crease.operators import quality

INNINGS_DDL = "match_id STRING, innings BIGINT, runs BIGINT, wickets BIGINT, balls BIGINT, overs DOUBLE, run_rate DOUBLE"
PLAYER_DDL = "player STRING, runs_scored BIGINT, balls_faced BIGINT, wickets_taken BIGINT, balls_bowled BIGINT"


def _errors(df):
    row = df.first()
    return row.ok, list(row.errors)


def test_reordered_columns_pass(spark):
    df = spark.createDataFrame([("1", 1, 10, 1, 6, 1.0, 10.0)], INNINGS_DDL).select(
        "run_rate", "innings", "match_id", "runs", "wickets", "balls", "overs"
    )
    assert _errors(quality.validate_innings_features(df)) == (True, [])


def test_renamed_column(spark):
    df = spark.createDataFrame([("1", 1, 10, 1, 6, 1.0, 10.0)], INNINGS_DDL).withColumnRenamed("overs", "x")
    assert _errors(quality.validate_innings_features(df)) == (
        False,
        ["missing_columns=['overs']", "extra_columns=['x']"],
    )


def test_empty_table(spark):
    df = spark.createDataFrame([], INNINGS_DDL)
    assert _errors(quality.validate_innings_features(df)) == (False, ["table_is_empty"])


def test_non_positive_innings(spark):
    df = spark.createDataFrame([("1", 0, 10, 1, 6, 1.0, 10.0), ("1", None, 1, 1, 1, 1.0, 1.0)], INNINGS_DDL)
    assert _errors(quality.validate_innings_features(df)) == (False, ["innings_contains_non_positive"])


def test_missing_innings_column_skips_rule(spark):
    df = spark.createDataFrame([("1", 0, 10, 1, 6, 1.0, 10.0)], INNINGS_DDL).drop("innings")
    assert _errors(quality.validate_innings_features(df)) == (False, ["missing_columns=['innings']"])


def test_blank_player(spark):
    df = spark.createDataFrame([(" ", 1, 1, 0, 0), ("Ann", 1, 1, 0, 0)], PLAYER_DDL)
    assert _errors(quality.validate_player_features(df)) == (False, ["player_contains_blank"])


def test_match_features_missing_two(spark):
    df = spark.createDataFrame([("1",)], "match_id STRING")
    ok, errors = _errors(quality.validate_match_features(df))
    assert not ok
    assert errors == [
        "missing_columns=['venue', 'date', 'is_dls', 'is_super_over', 'is_abandoned', "
        "'total_runs', 'total_wickets', 'balls', 'overs', 'run_rate']"
    ]


def test_report_messages(spark):
    good = spark.createDataFrame([(" x", 1, 1, 0, 0)], PLAYER_DDL)
    report = quality.report_message(quality.validate_player_features(good.filter("player = ' x' AND false")))
    assert report.first().message == "player_features: FAIL - table_is_empty"
    report = quality.report_message(quality.validate_player_features(good.replace(" x", "x")))
    assert report.first().message == "player_features: PASS"
