"""Version history, duplicate matches, team strengths and expected runs against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import brute
import brute_reports
import duckdb
import pytest

from crease import schemas
from crease.operators import history, ratings
from crease.plans import analytics
from crease.sources import tables


def _data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_version_history_equals_brute_force(spark, name):
    folder = _data(name)
    con = duckdb.connect()
    stored = con.execute(f"""
        SELECT m.match_id, venue, date, coalesce(r, 0), coalesce(w, 0), coalesce(n, 0) FROM '{folder}/match_store.parquet' m
        LEFT JOIN (SELECT match_id, sum(runs) AS r, sum(wicket) AS w, count(*) AS n FROM '{folder}/delivery_store.parquet'
                   WHERE innings > 0 GROUP BY match_id) d ON d.match_id = m.match_id""").fetchall()
    versions = defaultdict(list)
    for match_id, *known in stored:
        versions[match_id].append((None, None, *known))
    listed = {f["path"]: f for f in brute.load_files(f"{folder}/match_files.parquet")}
    for path, f in sorted(listed.items(), key=lambda x: (x[1]["modified_at"], x[0])):
        rows = brute.parse_file(brute.match_id(path), f["content"])
        play = [r for r in rows if r["innings"] > 0]
        first = lambda key: next((r[key] for r in sorted(rows, key=lambda r: (r["innings"], r["over"], r["ball"], r[key] or "")) if r[key]), None)
        dated = sorted((r["innings"], r["over"], r["ball"], r["date"]) for r in rows if r["date"])
        totals = sum(r["runs_off_bat"] + r["extras"] for r in play), sum(brute.strip(r["dismissal_kind"]) != "" for r in play), len(play)
        versions[brute.match_id(path)].append((path, f["modified_at"], first("venue"), dated[0][3] if dated else None, *totals))
    want = Counter()
    for match_id, of in versions.items():
        for k, (path, start, *known) in enumerate(of):
            number = k + (of[0][0] is not None)
            want[match_id, number, path, start, of[k + 1][1] if k + 1 < len(of) else None, *known] += 1
    assert Counter(map(tuple, analytics.match_version_history(spark, folder).collect())) == want


def _play(match, names):
    return [(match, 1, k // 6, k % 6 + 1, n, "B", 1, 0, None, None, False, False, False) for k, n in enumerate(names)]


def test_matches_stored_twice_are_found(spark):
    """Made-up matches: one stored under three ids, with nothing changed, one ball in ten, and two in ten."""
    rows = []
    for m in range(150):
        names = [f"{m}-{k % 11}-{k}" for k in range(100)]
        rows += _play(f"{m}", names) + _play(f"{m}", names[:5])
        rows += _play(f"{m}=", names) + _play(f"{m}~", [f"x{n}" if k % 10 == 0 else n for k, n in enumerate(names)])
        rows += _play(f"{m}?", [f"y{n}" if k % 5 == 0 else n for k, n in enumerate(names)])
    rows.append(("idle", 0, 0, 0, "", "", 0, 0, None, None, False, False, True))
    found = {(r.match_id, r.other_id): (r.shared, r.similarity) for r in history.duplicate_matches(spark.createDataFrame(rows, schemas.DELIVERIES_DDL)).collect()}
    want = {tuple(sorted(p)): s for m in range(150) for p, s in (((f"{m}", f"{m}="), (100, 1.0)), ((f"{m}", f"{m}~"), (90, 90 / 110)), ((f"{m}=", f"{m}~"), (90, 90 / 110)))}
    assert found.items() <= want.items() and len(found) >= 0.95 * len(want)
    assert all(p in found for p, (n, _) in want.items() if n == 100)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_duplicates_equal_sql(spark, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW delivery_store AS SELECT * FROM '{_data(name)}/delivery_store.parquet'")
    want = con.execute(history.DUPLICATE_MATCHES_SQL).fetchall()
    assert Counter(map(tuple, analytics.duplicate_matches(spark, _data(name)).collect())) == Counter(want)


def test_strengths_explain_the_wins(spark):
    folder = _data("sf0.01")
    results = tables.match_results(spark, folder).filter("date is not null and winner is not null").collect()
    found = {(r.season, r.team): r for r in analytics.team_strength(spark, folder).collect()}
    strength = {k: r.chance / (1 - r.chance) for k, r in found.items()}
    expected, played, won = (Counter() for _ in range(3))
    for r in results:
        a, b = ((r.date.year, t) for t in (r.team_a, r.team_b))
        if a != b and r.winner in (r.team_a, r.team_b):
            for x, y in ((a, b), (b, a)):
                expected[x] += strength[x] / (strength[x] + strength[y])
                played[x] += 1
                won[x] += x[1] == r.winner
    assert found.keys() == played.keys() and len(found) > 50
    for k, r in found.items():
        assert (r.played, r.won) == (played[k], won[k])
        assert math.isclose(r.won + 1, expected[k] + 2 * r.chance, rel_tol=1e-9)


def test_one_result(spark):
    row = ("1", "2020-05-01", "X", "Y", "X")
    frame = spark.createDataFrame([row, ("2", None, "X", "Y", "X"), ("3", "2020-05-01", "X", "Y", None)], "match_id string, date string, team_a string, team_b string, winner string")
    found = {r.team: r.chance for r in ratings.team_strength(frame.withColumn("date", frame.date.cast("date"))).collect()}
    assert found["X"] > 0.5 and math.isclose(found["X"] + found["Y"], 1)


def test_expected_runs_equal_plain_python(spark):
    folder = _data("sf0.01")
    overs = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for b in brute_reports.balls(f"{folder}/match_files.parquet"):
        if b["innings"] == 1 and 0 <= b["over"] <= 19:
            o = overs[b["match_id"]][b["over"]]
            o[0] += b["runs_off_bat"] + b["extras"]
            o[1] += b["kind_corrected"] not in ("", "retired hurt")
    begun = defaultdict(list)
    for innings in overs.values():
        down = 0
        for over, (runs, out) in sorted(innings.items()):
            if down < 10 and (over != max(innings) or over == 19 or down + out >= 10):
                begun[over, down].append((runs, down + out))
            down += out
    value, want = {}, {}
    for state in sorted(begun, reverse=True):
        ends = [(r, 0 if state[0] == 19 or w >= 10 else value.get((state[0] + 1, w))) for r, w in begun[state]]
        ends = [r + v for r, v in ends if v is not None]
        if ends:
            value[state] = sum(ends) / len(ends)
            want[state] = len(ends), value[state]
    found = {(r.over, r.wickets): r for r in analytics.resource_table(spark, folder).collect()}
    assert found.keys() == want.keys() and len(found) > 50
    for k, (n, runs) in want.items():
        assert found[k].overs == n and math.isclose(found[k].expected_runs, runs, rel_tol=1e-9)
        assert math.isclose(found[k].resource, runs / want[0, 0][1], rel_tol=1e-9)
