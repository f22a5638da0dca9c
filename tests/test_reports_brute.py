"""File-based reports, graph and name reports checked against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import brute
import brute_reports as R
import pytest
from pyspark.sql import functions as F

from crease.operators import cards, landing, parse, players, scoring
from crease.sources import tables

FOLDERS = ["sf0.01", "odd"]


def _norm(row):
    return tuple(
        round(v, 9) if isinstance(v, float) and not math.isnan(v) else (tuple(v) if isinstance(v, list) else v)
        for v in row
    )


def _bag(df):
    return Counter(_norm(tuple(r)) for r in df.collect())


def _listing(folder):
    return tables.table_path(os.path.join(os.environ["TEST_DATA_DIR"], folder), "match_files")


def _files(spark, folder):
    return tables.match_files(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))


BALL_REPORTS = {
    "extras_breakdown": (cards.extras_breakdown, R.extras_breakdown),
    "dismissal_breakdown": (cards.dismissal_breakdown, R.dismissal_breakdown),
    "bowler_economy": (cards.bowler_economy, R.bowler_economy),
    "bowling_figures": (cards.bowling_figures, R.bowling_figures),
    "batting_strike_rate": (cards.batting_strike_rate, R.batting_strike_rate),
    "innings_scorecard": (cards.innings_scorecard, R.innings_scorecard),
    "partnerships": (cards.partnerships, R.partnerships),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BALL_REPORTS))
def test_ball_reports(spark, folder, name):
    build, want = BALL_REPORTS[name]
    got = _bag(build(parse.current_typed_balls(_files(spark, folder))))
    assert got == want(_listing(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_chase_outcomes(spark, folder):
    got = _bag(scoring.chase_outcomes(parse.ingest_deliveries(_files(spark, folder))))
    acc = {}
    for r in brute.deliveries(_listing(folder)):
        if r[1] in (1, 2):
            a = acc.setdefault(r[0], [0, 0, 0, 0])
            a[r[1] - 1] += r[6]
            a[r[1] + 1] += 1
    want = Counter(
        (m, a[0], a[1], a[0] + 1, a[1] >= a[0] + 1) for m, a in acc.items() if a[2] and a[3]
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_player_connectivity(spark, folder):
    d = tables.delivery_store(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    rows = d.filter("innings > 0").select("batsman", "bowler").collect()
    def blank(s):
        return s is None or brute.strip(s) == ""

    nodes = {n for r in rows for n in (r.batsman, r.bowler) if not blank(n)}
    pairs = [(r.batsman, r.bowler) for r in rows if not blank(r.batsman) and not blank(r.bowler)]
    assert _bag(players.player_connectivity(d)) == R.components(pairs, nodes)


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_form_variants(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    store_rows = tables.delivery_store(spark, base).select("batsman", "bowler").collect()
    file_rows = [(b["batsman"], b["bowler"]) for b in R.balls(_listing(folder))]
    uses = Counter()
    for a, b in [tuple(r) for r in store_rows] + file_rows:
        for n in (a, b):
            if n is not None and brute.strip(n) != "":
                uses[n] += 1
    groups = {}
    for n, c in uses.items():
        g = groups.setdefault(brute.nfc(n), [[], 0])
        g[0].append(n)
        g[1] += c
    want = Counter((k, tuple(sorted(v[0])), v[1]) for k, v in groups.items() if len(v[0]) >= 2)
    balls = parse.extract_deliveries(_files(spark, folder))
    got = players.name_form_variants(
        players.name_uses((tables.delivery_store(spark, base), ["batsman", "bowler"]), (balls, ["batsman", "bowler"]))
    )
    assert _bag(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_reports_within_tolerance(spark, folder):
    d = tables.delivery_store(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    play = d.filter("innings > 0 AND date IS NOT NULL").withColumn("season", F.year("date"))
    exact = {
        r.season: (r.b, r.w)
        for r in play.groupBy("season")
        .agg(
            F.count_distinct(F.when(F.trim("batsman") != "", F.col("batsman"))).alias("b"),
            F.count_distinct(F.when(F.trim("bowler") != "", F.col("bowler"))).alias("w"),
        )
        .collect()
    }
    for r in scoring.approx_distinct_players(d).collect():
        b, w = exact[r.season]
        assert abs(r.batters - b) <= 0.05 * b and abs(r.bowlers - w) <= 0.05 * w
    totals = scoring.approx_innings_total_quantiles(d).collect()
    assert all(t.p50 <= t.p90 for t in totals)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_tolerance(spark, folder):
    from crease.operators import features

    d = tables.delivery_store(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    venues = {r.match_id: r.venue for r in features.matches_table(d).collect() if r.venue is not None}
    totals = {}
    for r in features.innings_features(d).filter("innings IN (1, 2)").collect():
        if r.match_id in venues:
            totals.setdefault(venues[r.match_id], []).append(r.runs)
    for r in scoring.approx_innings_total_quantiles(d).collect():
        vals = sorted(totals[r.venue])
        assert r.innings == len(vals)
        slack = max(1, math.ceil(0.01 * len(vals)))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_venue_spellings_group_drifted_names(spark):
    # Made-up ground names with the kinds of drift the landing files show.
    rows = [
        ("m1", "Oak Park"), ("m2", "Oak Park"), ("m3", "Oak Park, Elmton"),
        ("m4", "oak park (Elmton)"), ("m5", "  Oak  Park "), ("m6", "Birch Oval"), ("m6", "Birch Oval"),
        ("m7", None), ("m8", "   "),
    ]
    df = spark.createDataFrame(rows, "match_id STRING, venue STRING")
    got = {r.venue: (r.canonical, r.matches) for r in players.venue_spellings(df).collect()}
    assert got == {
        "Oak Park": ("Oak Park", 2),
        "Oak Park, Elmton": ("Oak Park", 1),
        "oak park (Elmton)": ("Oak Park", 1),
        "  Oak  Park ": ("Oak Park", 1),
        "Birch Oval": ("Birch Oval", 1),
    }
