"""A plain-Python reading of landed match files, used only to check the Spark jobs.

It follows the documented rules record by record with the standard ``csv``
module, so it shares no parsing code with the library.
"""

from __future__ import annotations

import csv
import io
import re
import unicodedata
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
RAIN = re.compile(r"(?<!\w)(?:D/L|DLS|Duckworth|Lewis|Stern)(?!\w)", re.IGNORECASE)
NUM = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def strip(s):
    return None if s is None else s.strip(WS)


def lenient_int(s, default=0):
    """The number's exact value without its fraction, if it fits 64 bits."""
    text = strip(s or "")
    if not NUM.fullmatch(text):
        return default
    value = int(Decimal(text))
    return value if abs(2 * value + 1) < 2**64 else default


def over_ball(s):
    sides = re.fullmatch(r"([^.]*)\.(.*)", strip(s or ""), re.DOTALL)
    return tuple(map(lenient_int, sides.groups())) if sides else (0, 0)


def lenient_date(s):
    if s is None:
        return None
    t = strip(s)
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", t) or re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", t)
    if not m:
        return None
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def kind_default(fields):
    """The last text in the final eight detail fields; field 14 if it has text and the last one is all there is."""
    texts = list(map(strip, fields))
    found = [x for x in texts[9:][-8:] if x] or [""]
    named = texts[14:15] if found[-1] in ("", texts[-1]) else []
    return next(filter(None, named), found[-1])


def kind_corrected(row):
    return strip(row[14]) if len(row) > 14 else ""


def records(text):
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def load_files(path):
    t = pq.read_table(path).to_pylist()
    by_path = {}
    for r in t:
        by_path[r["path"]] = r
    return list(by_path.values())


def match_id(path):
    name = path.rsplit("/", 1)[-1]
    return name[:-4] if name.endswith(".csv") else name


def current(files):
    best = {}
    for f in files:
        mid = match_id(f["path"])
        key = (f["modified_at"], f["path"])
        if mid not in best or key > best[mid][0]:
            best[mid] = (key, f)
    return {mid: f for mid, (_, f) in best.items()}


def decode(content):
    return bytes(content).decode("utf-8", errors="replace")


def said(recs, key):
    """``(place, value)`` of every info record of one key, or of any key for None."""
    info = [(i, r) for i, r in enumerate(recs) if strip(r[0]).lower() == "info" and len(r) > 2]
    return [(i, strip(",".join(r[2:]))) for i, r in info if key is None or strip(r[1]).lower() == key]


def known_at(place, values):
    """The last non-blank value that stands before ``place``."""
    return max(((i, v) for i, v in values if v and i < place), default=(None, None))[1]


def parse_file(mid, content, corrected=False):
    """The 15 parsed columns of one file, each stated on its own over the list of records."""
    recs = records(decode(content))
    balls = [i for i, r in enumerate(recs) if strip(r[0]).lower() == "ball" and len(r) >= 9]
    rain = [i for i, v in said(recs, "method" if corrected else None) if RAIN.search(v)]
    if not corrected:
        rain += [i for i, _ in said(recs, None) if RAIN.search(recs[i][1])]
    venues, dates, methods = (said(recs, key) for key in ("venue", "date", "method"))
    no_ball = ["", "0", "0.0", "", "", "", "", "0", "0"]
    places = balls or [len(recs)]
    fields = [recs[i] for i in balls] or [no_ball]
    pairs = [over_ball(f[2]) for f in fields]
    columns = {
        "match_id": mid,
        "innings": [lenient_int(f[1]) for f in fields],
        "over": [o for o, _ in pairs],
        "ball": [b for _, b in pairs],
        "batsman": [strip(f[4]) for f in fields],
        "bowler": [strip(f[6]) for f in fields],
        "runs_off_bat": [lenient_int(f[7]) for f in fields],
        "extras": [lenient_int(f[8]) for f in fields],
        "dismissal_kind": [(kind_corrected if corrected else kind_default)(f) for f in fields],
        "venue": [known_at(i, venues) for i in places],
        "date": [lenient_date(known_at(i, dates)) for i in places],
        "method": [known_at(i, methods) for i in places],
        "is_dls": [min(rain, default=i) < i for i in places],
        "is_super_over": any(lenient_int(recs[i][1]) > 2 for i in balls),
        "is_abandoned": not balls,
    }
    whole = {k: v if isinstance(v, list) else [v] * len(places) for k, v in columns.items()}
    return [dict(zip(whole, values, strict=True)) for values in zip(*whole.values(), strict=True)]


def deliveries(listing_path, corrected=False):
    out = []
    for mid, f in current(load_files(listing_path)).items():
        for r in parse_file(mid, f["content"], corrected):
            out.append(
                (
                    r["match_id"], r["innings"], r["over"], r["ball"], r["batsman"], r["bowler"],
                    r["runs_off_bat"] + r["extras"], 1 if strip(r["dismissal_kind"]) else 0,
                    r["venue"], r["date"], r["is_dls"], r["is_super_over"], r["is_abandoned"],
                )
            )
    return out


def tokens(listing_path):
    out = []
    for mid, f in current(load_files(listing_path)).items():
        for seq, rec in enumerate(records(decode(f["content"]))):
            out.append((mid, seq, len(rec), tuple(rec)))
    return out


def nfc(s):
    return unicodedata.normalize("NFC", s)
