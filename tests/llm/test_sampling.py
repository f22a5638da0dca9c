"""Resampling, vector links and source differences against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import resampling, source_audit, vector_links
from crease.llm.vector_links import Cells

SYLLABLES = ["ba", "Ko", "lé", "mi", "nu", "ß", "ra7", "ti"]


def _text(seed, n):
    """Made-up words, some much commoner than others."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, [9, 7, 5, 3, 2, 1, 1, 1], k=rng.randint(1, 3))) for _ in range(n))


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- resampling ---------------------------------------------------------------


def _features(text, runs=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    return words, [" ".join(words[k : k + n]) for n in range(1, runs + 1) for k in range(len(words) - n + 1)]


def _resampled(docs, target, percent, runs=1, buckets=10_000):
    bucket = lambda f: crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for x in texts for f in _features(x, runs)[1]) for texts in ([x for _, x in docs], target))
    s_all, t_all = float(s.total()), float(t.total())
    gain = {b: floor(1000 * log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets)))) for b in range(buckets)}
    rows = []
    for doc_id, text in docs:
        words, features = _features(text, runs)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in features)
        rows.append([doc_id, len(features), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None, len(words)])
    long = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for k, row in enumerate(long[: len(long) * percent // 100]):
        row[4] = k + 1
    return Counter(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize(("percent", "features"), [(10, None), (100, resampling.Features(3, 77))])
def test_resampling_equals_brute_force(spark, docs, percent, features):
    rows = [(k, _text(k, 3 * k % 90)) for k in range(150)]
    rows += [(200, None), (201, ""), (202, " .,\n"), (None, _text(5, 40)), (7, _text(7, 40)), (7, _text(7, 40)), (203, _text(9, 60_000))]
    target = [_text(1000 + k, 30).replace("ba", "nu") for k in range(5)] + [None]
    frame = spark.createDataFrame([(t,) for t in target], "text STRING")
    found = resampling.resample(docs(rows).repartition(5), frame, percent=percent, features=features)
    want = _resampled(rows, target, percent, *((features.run_words, features.buckets) if features else ()))
    assert Counter(map(tuple, found.collect())) == want


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(3)
    for n in (1, 64, 1000):
        gains, counts = rng.integers(-(10**4), 10**4, n), rng.integers(0, 10**6, n)
        assert resampling.GainPlanes(gains).weight(counts) == int(gains @ counts)
    assert resampling.GainPlanes(np.zeros(5, int)).weight(np.arange(5)) == 0


def test_resampling_of_empty_tables(spark, docs):
    none = spark.createDataFrame([], "text STRING")
    assert resampling.resample(docs([]), none).count() == 0
    assert resampling.resample(docs([(1, _text(1, 30))]), none, percent=100).first()["rank"] == 1


# --- vector links -------------------------------------------------------------


def _linked(rows, least):
    def near(a, b):
        x, y = (np.array([v if v is not None else np.nan for v in r[1] or []], float) for r in (a, b))
        if a[2] is None or a[2] != b[2] or len(x) != len(y) or not np.isfinite([*x, *y]).all() or not (x.any() and y.any()):
            return False
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= least

    links = {i: {j for j in range(len(rows)) if j != i and near(rows[i], rows[j])} for i in range(len(rows))}
    out = Counter()
    for i, (vec_id, *_) in enumerate(rows):
        group, new = set(), {i}
        while new:
            group |= new
            new = {j for k in new for j in links[k]} - group
        name = min((rows[k][0] for k in group if rows[k][0] is not None), default=None)
        out[vec_id, len(links[i]), name, vec_id == name] += 1
    return out


@pytest.mark.parametrize("cells", [Cells(), Cells(size=8), Cells(size=3, most=20)])
@pytest.mark.parametrize("size", [3, 12])
def test_vector_links_equal_brute_force(spark, cells, size):
    rng = np.random.default_rng(size)
    rows = []
    for label in (1, 2, 3):
        middle = rng.normal(size=(9, size))
        for k in range(50):
            rows.append((len(rows), (middle[k % 9] + rng.normal(size=size) * 0.18).tolist(), label))
    rows += [(500 + k, rows[0][1], 1) for k in range(20)] + [(600 + k, rows[1][1], 2) for k in range(3)]
    rows += [(700, None, 1), (701, [], 1), (702, [0.0] * size, 1), (703, [None, 1.0, 1.0], 1), (704, [float("nan")] * size, 1)]
    rows += [(705, [float("inf")] + [1.0] * (size - 1), 1), (706, rows[0][1], None), (707, rows[0][1][:-1], 1), (None, rows[3][1], 1)]
    rows += [(708, [3 * x for x in rows[0][1]], 1), (5, rows[5][1], 1), *[(800 + k, np.eye(size)[k % size].tolist(), 4) for k in range(30)]]
    frame = spark.createDataFrame([(*r, 1.0, "x") for r in rows], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, links DOUBLE, key STRING")
    found = vector_links.link_vectors(frame.repartition(4), cells=cells)
    assert Counter(map(tuple, found.collect())) == _linked(rows, 0.93)


def test_pivots_rule_out_far_cells():
    """Vectors in narrow groups far apart are sent to their own cell alone."""
    rng = np.random.default_rng(1)
    middle = np.eye(10)
    vectors = np.repeat(middle, 20, axis=0) + rng.normal(size=(200, 10)) * 0.02
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pivots = vector_links.Pivots(middle, np.ones(10, int), np.full(10, 0.2))
    own, cosines = pivots.nearest(vectors)
    assert (pivots.in_reach(own, cosines, float(np.arccos(0.93))).sum(axis=1) == 1).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    assert vector_links.link_vectors(none).count() == 0


# --- source differences -------------------------------------------------------


def _same_as_sql(found, folder=None, frame=None):
    con = duckdb.connect()
    if folder:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    else:
        con.register("documents", frame.toPandas())
    want = con.execute(source_audit.SOURCE_AUDIT_SQL).fetchall()
    assert Counter(map(tuple, found.collect())) == Counter(want)
    return len(want)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_source_differences_equal_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert _same_as_sql(source_audit.source_differences(spark, folder), folder) > 1000


def test_source_differences_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "_MAX_COUNTED", 40)
    rows = [(_text(k, 40), ["en", "xx", None][k % 3], ["a", "b", "c", None, "é"][k % 5]) for k in range(200)]
    rows += [(None, "en", "empty"), ("", "en", "empty"), ("zz", "rare", "a"), ("zz", "rare", "b"), ("1 2", "rare", None), ("q", "one", "a")]
    rows += [(" ".join(f"tie{chr(97 + k)}" for k in range(26)), "tie", "ab"[k % 2]) for k in range(12)] + [(_text(1, 60_000), "xx", "a")]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "text STRING, lang STRING, source STRING, n BIGINT, term STRING")
    assert _same_as_sql(source_audit.audit_sources(frame.repartition(6)), frame=frame) > 50
    assert source_audit.audit_sources(frame.filter(F.lit(False))).count() == 0
