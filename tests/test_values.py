"""Column builders on hand-picked values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from crease.functions import balls as B
from crease.functions.text import mentions_rain_rule, strip
from crease.functions.values import cricket_overs, lenient_date, lenient_int, overs, run_rate, split_over_ball


def _one(spark, col, values, ddl="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(col).collect()]


def test_lenient_int(spark):
    values = [" 4 ", "1.9", "-1.9", "1e2", None, "", "x", "nan", "inf", "-Infinity", "1e30", "+7", ".5", "1_000"]
    want = [4, 1, -1, 100, 0, 0, 0, 0, 0, 0, 0, 7, 0, 0]
    assert _one(spark, lenient_int("v"), values) == want


def test_lenient_int_keeps_every_digit_up_to_64_bits(spark):
    values = ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809"]
    values += ["9007199254740993.5", "\x014", "4\x01", "-.5", "1.9e1", "9223372036854775807.9"]
    want = [2**63 - 1, 0, -(2**63), 0, 9007199254740993, 0, 0, 0, 19, 2**63 - 1]
    assert _one(spark, lenient_int("v"), values) == want


def test_split_over_ball(spark):
    values = ["7.6", "7.10", "7", ".5", "x.3", "1.2.3", None, " 3.4 "]
    got = [(r["over"], r["ball"]) for r in _one(spark, split_over_ball("v"), values)]
    assert got == [(7, 6), (7, 10), (0, 0), (0, 5), (0, 3), (1, 2), (0, 0), (3, 4)]


def test_lenient_date(spark):
    values = ["2020/03/09", "2020-03-09", "2020/3/9", "junk", "", None, "2020/02/30", "TBC"]
    want = [date(2020, 3, 9)] * 3 + [None] * 5
    assert _one(spark, lenient_date("v"), values) == want


def test_rain_rule_words(spark):
    values = ["D/L", "dls", "A Lewis", "Duckworth-Vale", "ZQ Stern-Olvady", "Western", "Lewisham", "_Lewis", "DLS2"]
    assert _one(spark, mentions_rain_rule("v"), values) == [True, True, True, True, True, False, False, False, False]


def test_unicode_trim(spark):
    values = ["　 Ann\t", " Bo b ", "  "]
    assert _one(spark, strip("v"), values) == ["Ann", "Bo b", ""]


def test_overs_and_run_rate(spark):
    df = spark.createDataFrame([(10, 3), (0, 0), (7, 1)], "runs BIGINT, balls BIGINT")
    got = df.select(overs("balls").alias("o"), run_rate("runs", overs("balls")).alias("r")).collect()
    assert [(r.o, r.r) for r in got] == [(0.5, 20.0), (0.0, 0.0), (1 / 6.0, 7 / (1 / 6.0))]


def test_cricket_overs(spark):
    assert _one(spark, cricket_overs("v"), [23, 0, 6, 5], "v BIGINT") == ["3.5", "0.0", "1.0", "0.5"]


# Fields 9 onward of a ball record, and the dismissal kinds by both rules.
KINDS = [
    (',,,,,"",""', "", ""),
    ("", "", ""),
    (",,,,,caught,Ann", "caught", "caught"),
    ('1,,,,,"",""', "1", ""),
    ("1,,,,,stumped,Ann", "stumped", "stumped"),
    (",,,,,bowled,", "bowled", "bowled"),
    (",,,,,,Ann", "Ann", ""),
    ("0,,,,,,", "0", ""),
]


@pytest.mark.parametrize("tail,default,corrected", KINDS)
def test_dismissal_kind(spark, tail, default, corrected):
    from crease.operators.records import split_fields

    head = "ball,1,0.1,Team,Ann,Bea,Cy,0,0"
    record = head + ("," + tail if tail else "")
    df = spark.createDataFrame([(record,)], "r STRING").select(split_fields(F.col("r")).alias("f"))
    row = df.select(B.dismissal_kind(F.col("f")).alias("k"), B.dismissal_kind_corrected(F.col("f")).alias("c")).first()
    assert (row.k, row.c) == (default, corrected)
