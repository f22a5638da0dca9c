"""Ingest of small hand-written match files covering the awkward cases.

All names, teams and grounds below are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

from crease.operators import parse, records
from crease.operators.landing import quarantine_bad_files, scan_match_files
from crease.schemas import MATCH_FILES_SCHEMA

HEADER = "version,1.7.0\ninfo,team,Reds\ninfo,team,Blues\ninfo,venue,Oak Park\ninfo,date,2024/05/01\n"


def ball(inn="1", ob="0.1", striker="Ann", bowler="Cy", runs="1", extras="0", tail=',,,,,"",""'):
    return f"ball,{inn},{ob},Reds,{striker},Bea,{bowler},{runs},{extras},{tail}\n"


def files(spark, entries):
    """Landed-file rows from ``(path, text or bytes, landing time)`` entries."""
    rows = []
    for path, body, ts in entries:
        data = body.encode("utf-8") if isinstance(body, str) else body
        rows.append((path, ts or datetime(2024, 6, 1), len(data), bytearray(data)))
    return spark.createDataFrame(rows, MATCH_FILES_SCHEMA)


def parsed(spark, text, corrected=False, name="m1"):
    df = files(spark, [(f"landing/b/{name}.csv", text, None)])
    return parse.parse_matches(df, corrected).collect()


def test_info_only_gives_one_placeholder(spark):
    rows = parsed(spark, HEADER + "info,method,D/L\n")
    assert len(rows) == 1
    r = rows[0]
    assert (r.innings, r.over, r.ball, r.batsman, r.bowler, r.dismissal_kind) == (0, 0, 0, "", "", "")
    assert r.is_abandoned and not r.is_super_over and r.is_dls
    assert (r.venue, r.date, r.method) == ("Oak Park", date(2024, 5, 1), "D/L")


def test_zero_byte_file(spark):
    rows = parsed(spark, "")
    assert len(rows) == 1 and rows[0].is_abandoned and rows[0].venue is None and rows[0].date is None


def test_only_short_ball_is_rejected_and_abandoned(spark):
    df = files(spark, [("landing/b/m2.csv", HEADER + "ball,1,0.1,Reds,Ann,Bea,Cy,1\n", None)])
    assert [r.is_abandoned for r in parse.parse_matches(df).collect()] == [True]
    rej = records.reject_bad_records(df).collect()
    assert [(r.match_id, r.seq, r.n_fields, r.reason) for r in rej] == [("m2", 5, 8, "short_ball_record")]
    reasons = {r.reason for r in quarantine_bad_files(df).collect()}
    assert reasons == {"no_ball_records"}


def test_no_result_with_balls_is_not_abandoned(spark):
    rows = parsed(spark, HEADER + "info,outcome,no result\n" + ball())
    assert [r.is_abandoned for r in rows] == [False]


def test_super_over_flags_every_row(spark):
    rows = parsed(spark, HEADER + ball() + ball(ob="0.2") + ball(inn="3", ob="0.1"))
    assert [r.is_super_over for r in rows] == [True, True, True]


def test_two_dates_then_blank(spark):
    text = HEADER + "info,date,2024/05/02\ninfo,date,\n" + ball()
    assert [r.date for r in parsed(spark, text)] == [date(2024, 5, 2)]


def test_venue_after_first_ball(spark):
    text = "version,1\n" + ball() + "info,venue,Late Ground\n" + ball(ob="0.2")
    assert [r.venue for r in parsed(spark, text)] == [None, "Late Ground"]


def test_method_after_last_ball(spark):
    text = HEADER + ball() + "info,method,DLS\n"
    assert [r.is_dls for r in parsed(spark, text)] == [False]


def test_venue_with_comma_quoted_or_split(spark):
    a = parsed(spark, "info,venue,A,B\n" + ball(), name="a")
    b = parsed(spark, 'info,venue,"A,B"\n' + ball(), name="b")
    assert a[0].venue == b[0].venue == "A,B"


def test_two_field_info_is_ignored(spark):
    rows = parsed(spark, "info,DLS\n" + ball())
    assert [r.is_dls for r in rows] == [False]


def test_padding_crlf_blank_lines_and_bom(spark):
    text = "﻿version,1\r\n\r\n info ,venue, Oak Park \r\n BALL ,1,0.1,Reds,Ann,Bea,Cy,4,0,,,,,,\"\",\"\"\r\n\n"
    rows = parsed(spark, text)
    assert [(r.venue, r.runs_off_bat, r.batsman) for r in rows] == [("Oak Park", 4, "Ann")]


def test_unreadable_innings_kept_as_zero(spark):
    rows = parsed(spark, HEADER + ball(inn="x") + ball())
    assert [r.innings for r in rows] == [0, 1]
    assert [r.is_abandoned for r in rows] == [False, False]


def test_wide_counts_as_wicket_only_by_default(spark):
    text = HEADER + ball(runs="0", extras="1", tail='1,,,,,"",""')
    assert [r.dismissal_kind for r in parsed(spark, text)] == ["1"]
    assert [r.dismissal_kind for r in parsed(spark, text, corrected=True)] == [""]


def test_squad_name_sets_rain_rule_by_default_only(spark):
    text = HEADER + "info,player,Reds,QY Duckworth-Tallin\n" + ball()
    assert [r.is_dls for r in parsed(spark, text)] == [True]
    assert [r.is_dls for r in parsed(spark, text, corrected=True)] == [False]


def test_quoted_newline_and_doubled_quotes(spark):
    text = 'info,notes,"line one\nline ""two"""\n' + ball()
    df = files(spark, [("landing/b/q.csv", text, None)])
    recs = records.tokenize_records(df).orderBy("seq").collect()
    assert recs[0].fields == ["info", "notes", 'line one\nline "two"']
    assert recs[1].n_fields == 16


def test_unclosed_quote_is_ordinary(spark):
    text = 'info,notes,"open\n' + ball()
    df = files(spark, [("landing/b/u.csv", text, None)])
    recs = records.tokenize_records(df).orderBy("seq").collect()
    assert recs[0].fields == ["info", "notes", '"open']
    assert len(recs) == 2


def test_trailing_comma_keeps_a_field(spark):
    df = files(spark, [("landing/b/t.csv", "a,b,,\n", None)])
    assert records.tokenize_records(df).first().n_fields == 4


def test_invalid_utf8_is_parsed_and_listed(spark):
    body = (HEADER + "ball,1,0.1,Reds,Jos\xe9,Bea,Cy,1,0,,,,,,,\n").encode("latin-1")
    df = files(spark, [("landing/b/l1.csv", body, None)])
    rows = parse.parse_matches(df).collect()
    assert rows[0].batsman == "Jos�"
    reasons = [r.reason for r in records.reject_bad_records(df).collect()]
    assert reasons == ["invalid_utf8"]
    assert [r.is_utf8 for r in scan_match_files(df).collect()] == [False]


def test_current_version_and_copies(spark):
    old = HEADER + ball(runs="1")
    new = HEADER + ball(runs="6")
    df = files(
        spark,
        [
            ("landing/2024/01/01/b1/00012.csv", old, datetime(2024, 1, 1)),
            ("landing/2024/02/01/b2/00012.csv", new, datetime(2024, 2, 1)),
            ("landing/2024/02/01/b2/00012.csv", new, datetime(2024, 2, 1)),
            ("landing/2024/02/01/b3/12.csv", old, datetime(2024, 2, 1)),
        ],
    )
    rows = parse.ingest_deliveries(df).collect()
    assert sorted((r.match_id, r.runs) for r in rows) == [("00012", 6), ("12", 1)]
    scan = {(r.path, r.is_current) for r in scan_match_files(df).collect()}
    assert len(scan) == 3
    assert ("landing/2024/02/01/b2/00012.csv", True) in scan


def test_blank_striker_kept_in_deliveries(spark):
    rows = parsed(spark, HEADER + ball(striker="  "))
    assert [r.batsman for r in rows] == [""]
