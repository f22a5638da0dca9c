"""Results that must not depend on the session's settings or on how a listing is stored."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from crease.plans import streams
from crease.plans.ingest import ingest
from crease.schemas import MATCH_FILES_SCHEMA

FILES = {  # made up for the test: a normal file, one without balls, one with a short ball only, and an empty one
    "1": "info,venue,Oval\nball,1,0.1,A,Ann,Bea,Cy,1,0\n",
    "2": "info,venue,Oval\ninfo,date,2020/01/02\n",
    "3": "ball,1,0.1\n",
    "4": "",
}


def _listing(spark):
    rows = [(f"landing/{k}.csv", datetime(2024, 1, 6), len(v), bytearray(v.encode())) for k, v in FILES.items()]
    return spark.createDataFrame(rows, MATCH_FILES_SCHEMA)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_file_yields_a_match(spark, scratch, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        ingest(spark, _listing(spark), scratch)
        tables = {t: spark.read.parquet(f"{scratch}/{t}") for t in ("deliveries", "matches", "rejects")}
        rows = {(r.match_id, r.is_abandoned) for r in tables["deliveries"].collect()}
        assert rows == {("1", False), ("2", True), ("3", True), ("4", True)}
        assert tables["matches"].count() == 4
        assert [(r.match_id, r.seq, r.n_fields) for r in tables["rejects"].collect()] == [("3", 0, 3)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_streams_read_a_listing_of_part_files(spark, scratch):
    _listing(spark).repartition(3).write.parquet(f"{scratch}/match_files.parquet")
    found = Counter(r.match_id for r in streams.incremental_ingest_stream(spark, scratch).collect())
    assert found == Counter(list(FILES))
    assert streams.stream_dedup_files(spark, scratch).count() == len(FILES)
