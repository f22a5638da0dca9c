"""A corrupt number in one file or row leaves everything else as it is."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from crease import storage
from crease.operators import features, parse, records
from crease.plans import analytics, ingest, store
from crease.plans.features import build_features_job
from crease.schemas import MATCH_FILES_SCHEMA

HUGE = 2**63 - 1


def _ball(runs, extras):
    return f"ball,1,0.1,Reds,A Bat,B Bat,C Bowl,{runs},{extras},,,,,,\"\",\"\""


@pytest.fixture(params=["true", "false"])
def files(spark, request):
    """Two made-up files; runs and extras of one ball don't fit in 64 bits together, and neither do two balls."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    bad = "\n".join(["info,team,Reds", "info,team,Blues", _ball(HUGE, 1), _ball(HUGE, 0), _ball(HUGE, 0), _ball(2, 0)])
    good = "\n".join(["info,team,Reds", _ball(4, 1)])
    rows = [(f"landing/{n}.csv", datetime(2025, 1, 1), len(t), t.encode()) for n, t in (("bad", bad), ("good", good))]
    yield spark.createDataFrame(rows, MATCH_FILES_SCHEMA)
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_ingest_and_features_outlive_a_huge_number(spark, files, scratch):
    out = ingest.ingest(spark, files, scratch)
    rows = storage.read_back(spark, out.deliveries).orderBy("match_id", "runs").collect()
    assert [(r.match_id, r.runs) for r in rows] == [("bad", 0), ("bad", 2), ("bad", HUGE), ("bad", HUGE), ("good", 5)]
    rejects = storage.read_back(spark, out.rejects).collect()
    assert [(r.match_id, r.seq, r.reason) for r in rejects] == [("bad", 2, "runs_out_of_range")]
    build_features_job(spark, scratch)
    found = {r.match_id: (r.total_runs, r.balls) for r in storage.read_back(spark, f"{scratch}/match_features").collect()}
    assert found == {"bad": (0, 4), "good": (5, 1)}


def test_content_is_split_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    one = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count(records.RECORD_PATTERN)
    spark.conf.set("spark.sql.maxPlanStringLength", 10**8)
    once = one(ingest.tokenize_records(spark, folder))
    assert once > 0
    for query in (
        analytics.team_results, analytics.toss_outcomes, analytics.venue_spellings, analytics.season_venue_report,
        ingest.abandoned_placeholders, store.correction_changes,
    ):
        assert one(query(spark, folder)) == once, query.__name__
