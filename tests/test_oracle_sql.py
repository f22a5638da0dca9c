"""Store-based queries compared with their reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from crease.operators import features, form, scoring, store
from crease.sources import tables

CASES = {
    "filter_in_play": (features.FILTER_IN_PLAY_SQL, lambda d, m: features.filter_in_play(d)),
    "matches_table": (features.MATCHES_TABLE_SQL, lambda d, m: features.matches_table(d)),
    "match_totals": (features.MATCH_TOTALS_SQL, lambda d, m: features.match_totals(d)),
    "match_features": (features.MATCH_FEATURES_SQL, lambda d, m: features.match_features(m, d)),
    "innings_features": (features.INNINGS_FEATURES_SQL, lambda d, m: features.innings_features(d)),
    "batting_totals": (features.BATTING_TOTALS_SQL, lambda d, m: features.batting_totals(d)),
    "bowling_totals": (features.BOWLING_TOTALS_SQL, lambda d, m: features.bowling_totals(d)),
    "player_features": (features.PLAYER_FEATURES_SQL, lambda d, m: features.player_features(d)),
    "dedupe": (store.DEDUPE_DELIVERIES_SQL, lambda d, m: store.dedupe_deliveries(d)),
    "duplicates": (store.DUPLICATE_DELIVERY_ROWS_SQL, lambda d, m: store.duplicate_delivery_rows(d)),
    "orphans": (store.ORPHAN_DELIVERIES_SQL, lambda d, m: store.orphan_deliveries(d, m)),
    "empty_matches": (
        store.MATCHES_WITHOUT_DELIVERIES_SQL,
        lambda d, m: store.matches_without_deliveries(d, m),
    ),
    "store_quality": (store.STORE_QUALITY_SUMMARY_SQL, lambda d, m: store.store_quality_summary(d, m)),
    "over_summaries": (scoring.OVER_SUMMARIES_SQL, lambda d, m: scoring.over_summaries(d)),
    "cumulative": (scoring.CUMULATIVE_SCORE_BY_OVER_SQL, lambda d, m: scoring.cumulative_score_by_over(d)),
    "phase_scoring": (scoring.PHASE_SCORING_SQL, lambda d, m: scoring.phase_scoring(d)),
    "matchups": (scoring.BATTER_BOWLER_MATCHUPS_SQL, lambda d, m: scoring.batter_bowler_matchups(d)),
    "leaders": (scoring.SEASON_BATTING_LEADERS_SQL, lambda d, m: scoring.season_batting_leaders(d)),
    "venue_profile": (scoring.VENUE_SCORING_PROFILE_SQL, lambda d, m: scoring.venue_scoring_profile(d)),
    "season_summary": (scoring.SEASON_SUMMARY_SQL, lambda d, m: scoring.season_summary(d)),
    "repair": (store.REPAIR_MATCH_STORE_SQL, lambda d, m: store.repair_matches(m, d)),
    "player_form": (form.PLAYER_FORM_SQL, lambda d, m: form.player_form(d)),
    "top_batters": (scoring.TOP_BATTERS_SQL, lambda d, m: scoring.top_batters(d)),
}


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(None if math.isnan(v) else round(v, 9))
        elif isinstance(v, list):
            out.append(tuple(v))
        else:
            out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql, build = CASES[name]
    con = duckdb.connect()
    for t in ("delivery_store", "match_store"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables.table_path(d, t)}')")
    want = Counter(_norm(r) for r in con.execute(sql).fetchall())
    df = build(tables.delivery_store(spark, d), tables.match_store(spark, d))
    got = Counter(_norm(tuple(r)) for r in df.collect())
    assert got == want
