"""The command line runs the three batch jobs end to end (files made up for the test)."""

from __future__ import annotations

import os

from crease.__main__ import main


def test_cli_jobs(spark, scratch, capsys):
    landing = os.path.join(scratch, "landing", "2024", "b1")
    os.makedirs(landing)
    with open(os.path.join(landing, "501.csv"), "w", encoding="utf-8") as f:
        f.write('version,1\ninfo,venue,Oak Park\nball,1,0.1,Reds,Ann,Bea,Cy,2,0,,,,,,"",""\n')
    processed = os.path.join(scratch, "processed")
    assert main(["ingest", os.path.join(scratch, "landing"), processed, "--ordered"]) == 0
    assert main(["features", processed]) == 0
    assert main(["validate", processed]) == 0
    out = capsys.readouterr().out
    assert "deliveries rows: 1" in out
    assert "player_features rows: 2" in out
    assert "match_features: PASS" in out
