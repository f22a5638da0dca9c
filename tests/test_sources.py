"""Reading a real landing folder of CSV files (names and contents made up for the test)."""

from __future__ import annotations

import os
import time
from collections import Counter

from crease.operators import parse
from crease.plans.ingest import ingest
from crease.sources.files import read_landing_folder
from crease.storage import read_back

BODY = (
    "version,1.7.0\ninfo,venue,Oak Park\ninfo,date,2024/05/01\n"
    'ball,1,0.1,Reds,Ann,Bea,Cy,4,0,,,,,,"",""\n'
    'ball,1,0.2,Reds,Ann,Bea,Cy,0,1,1,,,,,"",""\n'
)


def _write(folder, rel, text, mtime):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_folder_reader_and_ingest(spark, scratch):
    landing = os.path.join(scratch, "landing")
    now = time.time()
    _write(landing, "2024/01/01/b1/00012345.csv", BODY, now - 100)
    _write(landing, "2024/01/02/b2/final 777.csv", BODY.replace("4,0", "6,0"), now - 50)
    _write(landing, "2024/01/02/b2/final+888.csv", "", now - 40)
    _write(landing, "2024/01/03/b3/00012345.csv", BODY.replace("Oak Park", "Elm Park"), now)
    _write(landing, "2024/01/03/b3/notes.txt", "not a match", now)
    files = read_landing_folder(spark, landing)
    assert files.count() == 4
    rows = Counter((r.match_id, r.venue, r.runs) for r in parse.ingest_deliveries(files).collect())
    assert rows == Counter(
        {
            ("00012345", "Elm Park", 4): 1,
            ("00012345", "Elm Park", 1): 1,
            ("final 777", "Oak Park", 6): 1,
            ("final 777", "Oak Park", 1): 1,
            ("final+888", None, 0): 1,
        }
    )
    out = ingest(spark, files, os.path.join(scratch, "out"))
    assert (out.deliveries_rows, out.matches_rows) == (5, 3)
    matches = {r.match_id: r.is_abandoned for r in read_back(spark, out.matches).collect()}
    assert matches == {"00012345": False, "final 777": False, "final+888": True}
