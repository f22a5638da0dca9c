"""Plan properties: no Python in the hot path, pruning, and ordered outputs."""

from __future__ import annotations

import os

import pytest

from crease.operators import features, parse
from crease.plans import analytics, features as feature_plans, ingest, store
from crease.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_no_python_in_main_plans(spark):
    d = _data("sf0.001")
    plans = [
        ingest.parse_matches(spark, d),
        ingest.innings_run_rate(spark, d),
        ingest.tokenize_records(spark, d),
        feature_plans.player_features(spark, d),
        feature_plans.match_features(spark, d),
        analytics.partnerships(spark, d),
        analytics.team_results(spark, d),
        analytics.batter_bowler_matchups(spark, d),
    ]
    for df in plans:
        text = _plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_name_forms_use_arrow_batches_only(spark):
    text = _plan(analytics.name_form_variants(spark, _data("sf0.001")))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_store_scans_are_pruned(spark):
    df = feature_plans.batting_totals(spark, _data("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<innings:bigint,batsman:string,runs:bigint>" in text
    assert "PushedFilters: [IsNotNull(innings), GreaterThan(innings,0)]" in text


def test_one_exchange_for_ingest(spark):
    text = _plan(parse.ingest_deliveries(tables.match_files(spark, _data("sf0.001"))))
    assert text.count("Exchange") == 1
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "query",
    [analytics.late_file_report, analytics.team_results, analytics.toss_outcomes, analytics.season_venue_report, ingest.match_metadata,
     ingest.abandoned_placeholders, store.correction_changes],
)
def test_content_is_split_once(spark, query):
    assert _plan(query(spark, _data("sf0.001"))).count("ELSE split(") == 1


def test_ordered_outputs(spark):
    files = tables.match_files(spark, _data("sf0.01"))
    rows = parse.parse_matches(files, ordered=True).select("match_id").collect()
    ids = [r.match_id for r in rows]
    assert ids == sorted(ids)
    d = tables.delivery_store(spark, _data("sf0.01"))
    inn = features.order_outputs(features.innings_features(d), "innings_features").collect()
    keys = [(r.match_id, r.innings) for r in inn]
    assert keys == sorted(keys)
