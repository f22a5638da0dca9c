"""Plain-Python versions of the file-based reports, built on ``brute``."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
from brute import lenient_int, strip

BOWLER_KINDS = {"caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket"}


def current_records(listing):
    for mid, f in brute.current(brute.load_files(listing)).items():
        yield mid, brute.records(brute.decode(f["content"]))


def balls(listing):
    """Valid ball records of current files as dicts."""
    out = []
    for mid, recs in current_records(listing):
        for seq, r in enumerate(recs):
            if strip(r[0]).lower() != "ball" or len(r) < 9:
                continue

            def fld(i):
                return r[i] if i < len(r) else None

            out.append(
                dict(
                    match_id=mid, seq=seq, innings=lenient_int(r[1]), over=brute.over_ball(r[2])[0], batsman=strip(r[4]),
                    non_striker=strip(r[5]), bowler=strip(r[6]), runs_off_bat=lenient_int(r[7]),
                    extras=lenient_int(r[8]), wides=lenient_int(fld(9)), noballs=lenient_int(fld(10)),
                    byes=lenient_int(fld(11)), legbyes=lenient_int(fld(12)), penalty=lenient_int(fld(13)),
                    kind=brute.kind_default(r), kind_corrected=brute.kind_corrected(r),
                    player_out=strip(fld(15)) or "",
                )
            )
    return out


def in_play(listing):
    return [b for b in balls(listing) if b["innings"] > 0]


def extras_breakdown(listing):
    acc = defaultdict(lambda: [0] * 6)
    for b in in_play(listing):
        a = acc[(b["match_id"], b["innings"])]
        for i, k in enumerate(["wides", "noballs", "byes", "legbyes", "penalty", "extras"]):
            a[i] += b[k]
    return Counter(k + tuple(v) for k, v in acc.items())


def dismissal_breakdown(listing):
    n, m = Counter(), defaultdict(set)
    for b in in_play(listing):
        if b["kind_corrected"]:
            n[b["kind_corrected"]] += 1
            m[b["kind_corrected"]].add(b["match_id"])
    return Counter((k, n[k], len(m[k])) for k in n)


def _bowling(rows):
    legal = sum(1 for b in rows if b["wides"] == 0 and b["noballs"] == 0)
    runs = sum(b["runs_off_bat"] + b["wides"] + b["noballs"] + b["penalty"] for b in rows)
    wk = sum(1 for b in rows if b["kind_corrected"] in BOWLER_KINDS)
    return legal, runs, wk


def bowler_economy(listing):
    g = defaultdict(list)
    for b in in_play(listing):
        if b["bowler"]:
            g[b["bowler"]].append(b)
    out = Counter()
    for k, rows in g.items():
        legal, runs, wk = _bowling(rows)
        out[(k, legal, runs, wk, None if legal == 0 else round(runs / (legal / 6.0), 9))] += 1
    return out


def bowling_figures(listing):
    g = defaultdict(list)
    for b in in_play(listing):
        if b["bowler"]:
            g[(b["match_id"], b["innings"], b["bowler"])].append(b)
    out = Counter()
    for k, rows in g.items():
        legal, runs, wk = _bowling(rows)
        out[k + (legal, f"{legal // 6}.{legal % 6}", runs, wk)] += 1
    return out


def _batting(rows):
    return (
        sum(b["runs_off_bat"] for b in rows),
        sum(1 for b in rows if b["wides"] == 0),
        sum(1 for b in rows if b["runs_off_bat"] == 4),
        sum(1 for b in rows if b["runs_off_bat"] == 6),
    )


def batting_strike_rate(listing):
    g = defaultdict(list)
    for b in in_play(listing):
        if b["batsman"]:
            g[b["batsman"]].append(b)
    out = Counter()
    for k, rows in g.items():
        runs, faced, fours, sixes = _batting(rows)
        outs = sum(1 for b in rows if b["kind_corrected"] and b["player_out"] == k)
        rate = None if faced == 0 else round(100.0 * runs / faced, 9)
        out[(k, runs, faced, fours, sixes, outs, rate)] += 1
    return out


def innings_scorecard(listing):
    play = in_play(listing)
    g = defaultdict(list)
    for b in play:
        if b["batsman"]:
            g[(b["match_id"], b["innings"], b["batsman"])].append(b)
    first_out = {}
    for b in sorted(play, key=lambda b: b["seq"]):
        if b["kind_corrected"] and b["player_out"]:
            first_out.setdefault((b["match_id"], b["innings"], b["player_out"]), b["kind_corrected"])
    return Counter(k + _batting(rows) + (first_out.get(k),) for k, rows in g.items())


def partnerships(listing):
    by_inn = defaultdict(list)
    for b in in_play(listing):
        by_inn[(b["match_id"], b["innings"])].append(b)
    out = Counter()
    for key, rows in by_inn.items():
        rows.sort(key=lambda b: b["seq"])
        fallen = 0
        parts = defaultdict(list)
        for b in rows:
            parts[fallen + 1].append(b)
            if b["kind_corrected"]:
                fallen += 1
        for p, rs in parts.items():
            names = sorted({n for b in rs for n in (b["batsman"], b["non_striker"]) if n})
            out[key + (p, sum(b["runs_off_bat"] + b["extras"] for b in rs), len(rs), tuple(names))] += 1
    return out


def _info(listing):
    """Per current file: list of (key, value, fields) for info records with 3+ fields."""
    for mid, recs in current_records(listing):
        rows = []
        for r in recs:
            if strip(r[0]).lower() == "info" and len(r) >= 3:
                key = strip(r[1]).lower() or "unknown"
                rows.append((key, strip(",".join(r[2:])), r))
        yield mid, rows


def _last(rows, key, non_empty=True):
    vals = [v for k, v, _ in rows if k == key and (v or not non_empty)]
    return vals[-1] if vals else None


def team_results(listing):
    acc = defaultdict(lambda: [0, 0, 0])
    for mid, rows in _info(listing):
        teams = {v for k, v, _ in rows if k == "team"}
        season, winner = _last(rows, "season"), _last(rows, "winner")
        void = any(k == "outcome" and v.lower() == "no result" for k, v, _ in rows)
        for t in teams:
            a = acc[(t, season)]
            a[0] += 1
            a[1] += winner == t
            a[2] += void and winner is None
    return Counter((t, s, p, w, p - w - n, n) for (t, s), (p, w, n) in acc.items())


def toss_outcomes(listing):
    acc = defaultdict(lambda: [0, 0])
    for mid, rows in _info(listing):
        winner = _last(rows, "winner", non_empty=False)
        decision = _last(rows, "toss_decision", non_empty=False)
        decision = strip(decision).lower() if decision is not None else None
        if not winner or not decision:
            continue
        a = acc[decision]
        a[0] += 1
        a[1] += _last(rows, "toss_winner", non_empty=False) == winner
    return Counter((d, m, w, round(w / m, 9)) for d, (m, w) in acc.items())


def player_of_match_counts(listing):
    m = defaultdict(set)
    for mid, rows in _info(listing):
        for k, v, _ in rows:
            if k == "player_of_match" and v:
                m[v].add(mid)
    return Counter((p, len(s)) for p, s in m.items())


def squad_appearances(listing):
    m = defaultdict(set)
    for mid, rows in _info(listing):
        for k, _, r in rows:
            if k == "player" and len(r) >= 4:
                m[(strip(r[2]), strip(",".join(r[3:])))].add(mid)
    return Counter(k + (len(s),) for k, s in m.items())


def player_registry(listing):
    m = defaultdict(set)
    for mid, rows in _info(listing):
        for k, _, r in rows:
            if k == "registry" and len(r) >= 5 and strip(r[2]) == "people":
                m[(strip(r[3]), strip(r[4]))].add(mid)
    ids = Counter(name for name, _ in m)
    return Counter((n, i, len(s), ids[n]) for (n, i), s in m.items())


def match_metadata(listing):
    out = Counter()
    for mid, rows in _info(listing):
        out[(mid, _last(rows, "venue"), brute.lenient_date(_last(rows, "date")), _last(rows, "method"))] += 1
    return out


def _path_rows(listing):
    for f in brute.load_files(listing):
        text = brute.decode(f["content"])
        try:
            bytes(f["content"]).decode("utf-8")
            utf8 = True
        except UnicodeDecodeError:
            utf8 = False
        recs = brute.records(text)
        has_ball = any(strip(r[0]).lower() == "ball" and len(r) >= 9 for r in recs)
        short = sum(1 for r in recs if strip(r[0]).lower() == "ball" and len(r) < 9)
        dates = [strip(",".join(r[2:])) for r in recs
                 if strip(r[0]).lower() == "info" and len(r) >= 3 and strip(r[1]).lower() == "date"]
        dates = [d for d in dates if d]
        yield f, utf8, has_ball, short, brute.lenient_date(dates[-1]) if dates else None


def quarantine(listing):
    out = Counter()
    for f, utf8, has_ball, _, _ in _path_rows(listing):
        mid = brute.match_id(f["path"])
        if f["length"] == 0:
            out[(f["path"], mid, "empty")] += 1
        if not utf8:
            out[(f["path"], mid, "invalid_utf8")] += 1
        if not has_ball:
            out[(f["path"], mid, "no_ball_records")] += 1
    return out


def file_quality_summary(listing):
    rows = list(_path_rows(listing))
    first = {}
    for f, *_ in rows:
        mid = brute.match_id(f["path"])
        first[mid] = min(first.get(mid, f["modified_at"]), f["modified_at"])
    acc = defaultdict(lambda: [0] * 6)
    for f, utf8, has_ball, short, _ in rows:
        a = acc[f["modified_at"].date()]
        a[0] += 1
        a[1] += f["length"] == 0
        a[2] += not utf8
        a[3] += not has_ball
        a[4] += short
        a[5] += f["modified_at"] > first[brute.match_id(f["path"])]
    return Counter((d, *v) for d, v in acc.items())


def late_file_report(listing, days=7):
    out = Counter()
    for f, _, _, _, d in _path_rows(listing):
        if d is None:
            continue
        late = (f["modified_at"].date() - d).days
        if late > days:
            out[(f["path"], brute.match_id(f["path"]), d, f["modified_at"], late)] += 1
    return out


def components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = Counter()
    for members in groups.values():
        label = min(members)
        for m in members:
            out[(m, label, len(members))] += 1
    return out


