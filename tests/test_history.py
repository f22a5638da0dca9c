"""Standings, form and records before a match, on small rows with worked-out results."""

from __future__ import annotations

import datetime as dt

from crease import schemas
from crease.operators import form, players, store


def _day(k: int) -> dt.date:
    return dt.date(2020, 1, k)


def _ball(match, runs=1, day=1, batsman="A", venue="Oval", innings=1, ball=1, wicket=0):
    return (match, innings, 0, ball, batsman, "Z", runs, wicket, venue, day and _day(day), False, False, False)


def test_form_looks_back_ten_matches_and_never_at_its_own(spark):
    rows = [_ball(f"m{k:02}", runs=k, day=k) for k in range(1, 13)]
    rows += [rows[0], _ball("m99", runs=50, day=None), _ball("m12", batsman=" ", day=12)]
    out = {r.match_id: r for r in form.player_form(spark.createDataFrame(rows, schemas.DELIVERIES_DDL)).collect()}
    assert len(out) == 12
    assert (out["m01"].runs, out["m01"].balls) == (1, 1)  # the row stored twice counts once
    assert (out["m01"].form_matches, out["m01"].form_runs, out["m01"].form_balls) == (0, 0, 0)
    assert (out["m12"].form_matches, out["m12"].form_runs) == (10, sum(range(2, 12)))


def test_records_before_a_match_ignore_its_own_day(spark):
    ddl = "match_id string, date date, venue string, team_a string, team_b string, winner string"
    rows = [
        ("1", _day(1), "Oval", "X", "Y", "X"),
        ("2", _day(1), "oval (Town)", "Y", "X", "Y"),
        ("3", _day(2), "OVAL", "Y", "X", None),
        ("4", _day(3), " ", "X", "Z", "X"),
        ("5", None, "Oval", "X", "Y", "X"),
        ("6", _day(3), "Oval", "X", "X", "X"),
    ]
    got = {r[0]: tuple(r)[2:] for r in form.prematch_features(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {
        "1": (0,) * 10,
        "2": (0,) * 10,
        "3": (2, 1, 2, 1, 2, 1, 2, 1, 2, 1),
        "4": (2, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    }


def test_venue_report_counts_every_match_once(spark):
    balls = [_ball("1", 4), _ball("1", 4), _ball("2", 6, venue=None, day=None, wicket=1), _ball("3", 9, innings=0)]
    stored = [("2", "OVAL", _day(5), False, False, False), ("4", " ", None, False, False, True)]
    matches = spark.createDataFrame(
        stored, "match_id string, venue string, date date, is_dls boolean, is_super_over boolean, is_abandoned boolean"
    )
    spellings = spark.createDataFrame([("Oval", "Oval"), ("OVAL", "Oval")], "venue string, canonical string")
    deliveries = spark.createDataFrame(balls, schemas.DELIVERIES_DDL)
    got = {tuple(r) for r in players.season_venue_report(deliveries, matches, spellings).collect()}
    assert got == {("Oval", 2020, 3, 14, 1), (None, None, 1, 0, 0)}
    repaired = store.repair_matches(matches, deliveries)
    assert {r.match_id for r in repaired.collect()} == {"1", "2", "3", "4"}
    assert store.orphan_deliveries(deliveries, repaired).count() == 0
    assert sorted(store.repair_matches(repaired, deliveries).collect()) == sorted(repaired.collect())


def _file(name, winner, balls, teams_=("X", "Y")):
    """A made-up match file; ``balls`` are (innings, batting team, runs, extras, wides, dismissal kind)."""
    info = [f"info,team,{t}" for t in teams_] + ["info,event,Cup", "info,season,2020", f"info,winner,{winner}"]
    text = [f"ball,{i},0.1,{t},a,b,c,{r},{x},{w},,,,,{k},{'a' if k else ''}" for i, t, r, x, w, k in balls]
    content = "\n".join(info + text).encode()
    return (f"landing/{name}.csv", dt.datetime(2020, 1, 1), len(content), bytearray(content))
