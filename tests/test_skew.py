"""Hot keys and hot copy groups give exact results.

The files and rows below are made up for the test.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from crease.operators import parse, scoring
from crease.schemas import DELIVERIES_DDL, MATCH_FILES_SCHEMA

BODY = 'version,1\ninfo,venue,Oak Park\n' + "".join(
    f'ball,1,0.{i},Reds,Ann,Bea,Cy,1,0,,,,,,"",""\n' for i in range(1, 7)
)


def test_file_listed_thousands_of_times(spark):
    hot = ("landing/2024/01/01/b1/777.csv", datetime(2024, 1, 1), len(BODY), bytearray(BODY.encode()))
    rows = [hot] * 3000 + [
        (f"landing/2024/01/02/b2/{k}.csv", datetime(2024, 1, 2), len(BODY), bytearray(BODY.encode()))
        for k in range(50)
    ]
    files = spark.createDataFrame(rows, MATCH_FILES_SCHEMA).repartition(16)
    out = parse.ingest_deliveries(files).groupBy("match_id").count().collect()
    assert len(out) == 51 and all(r["count"] == 6 for r in out)


def test_hot_pair_counts_are_exact(spark):
    hot = [("m1", 1, 0, b, "Ann", "Cy", 1, 0, None, None, False, False, False) for b in range(40000)]
    rest = [
        (f"m{k}", 1, 0, 1, f"B{k % 97}", f"W{k % 89}", k % 7, k % 2, None, None, False, False, False)
        for k in range(60000)
    ]
    d = spark.createDataFrame(hot + rest, DELIVERIES_DDL).repartition(8)
    got = {(r.batsman, r.bowler): (r.deliveries, r.runs, r.wickets) for r in scoring.batter_bowler_matchups(d).collect()}
    want = Counter()
    for row in hot + rest:
        want[(row[4], row[5])] += 1
    assert got[("Ann", "Cy")] == (40000, 40000, 0)
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert d.agg(F.sum("runs")).first()[0] == sum(v[1] for v in got.values())
