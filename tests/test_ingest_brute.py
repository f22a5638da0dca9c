"""Ingest and tokenizing checked against a plain-Python reading of the same files."""

from __future__ import annotations

from collections import Counter

import brute
import pytest

from crease.operators import parse, records
from crease.sources import tables

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_tokenize_matches_csv_module(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = records.tokenize_records(tables.match_files(spark, d))
    got = Counter((r.match_id, r.seq, r.n_fields, tuple(r.fields)) for r in got.collect())
    want = Counter(brute.tokens(tables.table_path(d, "match_files")))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("corrected", [False, True])
def test_deliveries_match_plain_python(spark, folder, corrected):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = _rows(parse.ingest_deliveries(tables.match_files(spark, d), corrected))
    want = Counter(brute.deliveries(tables.table_path(d, "match_files"), corrected))
    assert got == want
