"""Column lists and Spark DDL of every table the jobs read or write.

Column order is part of each table's contract, so the lists here are used both
to project outputs and by the quality checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

MATCH_FILE_COLUMNS = ["path", "modified_at", "length", "content"]

MATCH_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FLAG_COLUMNS = ["is_dls", "is_super_over", "is_abandoned"]

PARSED_COLUMNS = [
    "match_id",
    "innings",
    "over",
    "ball",
    "batsman",
    "bowler",
    "runs_off_bat",
    "extras",
    "dismissal_kind",
    "venue",
    "date",
    "method",
    *FLAG_COLUMNS,
]

DELIVERY_COLUMNS = [
    "match_id",
    "innings",
    "over",
    "ball",
    "batsman",
    "bowler",
    "runs",
    "wicket",
    "venue",
    "date",
    *FLAG_COLUMNS,
]

DELIVERIES_DDL = (
    "match_id STRING, innings BIGINT, over BIGINT, ball BIGINT, batsman STRING, "
    "bowler STRING, runs BIGINT, wicket BIGINT, venue STRING, date DATE, "
    "is_dls BOOLEAN, is_super_over BOOLEAN, is_abandoned BOOLEAN"
)

MATCH_COLUMNS = ["match_id", "venue", "date", *FLAG_COLUMNS]

MATCHES_DDL = (
    "match_id STRING, venue STRING, date DATE, is_dls BOOLEAN, "
    "is_super_over BOOLEAN, is_abandoned BOOLEAN"
)

MATCH_FEATURE_COLUMNS = [
    *MATCH_COLUMNS,
    "total_runs",
    "total_wickets",
    "balls",
    "overs",
    "run_rate",
]

INNINGS_FEATURE_COLUMNS = [
    "match_id",
    "innings",
    "runs",
    "wickets",
    "balls",
    "overs",
    "run_rate",
]

PLAYER_FEATURE_COLUMNS = [
    "player",
    "runs_scored",
    "balls_faced",
    "wickets_taken",
    "balls_bowled",
]

FEATURE_TABLES = ("match_features", "innings_features", "player_features")
