"""Learned operators: held-out accuracy on generated data, and defined results for odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import divergence, language, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, folder):
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).join(truth, "doc_id").filter("held_out")
    right, all_of = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and all_of > 100


def test_language_of_odd_texts(spark, docs):
    model = language.fit(docs([(1, "the cat and the dog"), (2, None)]))
    frame = docs([(1, None), (2, ""), (3, "12 %%"), (4, "dog")])
    rows = frame.select("doc_id", language.identify(spark, model, "text").alias("x")).orderBy("doc_id").collect()
    assert [r.x.lang_pred for r in rows] == ["und", "und", "und", "en"]
    assert language.fit(docs([])).predict("some text") == ("und", 0.0)


@pytest.mark.parametrize("n", [2, 4, 5, 6, 40])
def test_codewords_differ(n):
    codes = language.codewords(n)
    assert len({tuple(c) for c in codes.tolist()}) == n
    assert (np.abs(codes.sum(axis=0)) < n).all()


def test_toxicity_ranks_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out").toPandas()
    rank, toxic = rows.score.rank(), rows.toxic == 1
    area = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / toxic.sum() / (~toxic).sum()
    assert area > 0.85


def test_toxicity_without_labels_or_text(spark, docs):
    rows = spark.createDataFrame([], "text STRING, label INT")
    assert toxicity.fit(rows, "text", "label") is None
    weights = toxicity.fit(spark.createDataFrame([("bad", 1), (None, 0)], "text STRING, label INT"), "text", "label")
    scores = [r[0] for r in docs([(1, None), (2, "")]).select(toxicity.toxicity(spark, weights, "text")).collect()]
    assert scores[0] == scores[1] and 0 <= scores[0] <= 1


def test_repeated_windows():
    assert divergence.words_in_repeats(b"a b c d a b c".split()) == 6
    assert divergence.words_in_repeats(b"a a a a".split()) == 4
    assert divergence.words_in_repeats(b"a b c d".split()) == 0
    assert divergence.words_in_repeats([]) == 0


def test_quality_of_odd_rows(docs):
    rows = [(1, None), (2, "a b\n\na b\n \na b"), (3, "# $x"), (3, "# $x")]
    found = divergence.quality_rules(docs(rows)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == [
        (0, 0, 0, 0, 0), (6, 6, 0, 2, 6), (2, 3, 2, 0, 0), (2, 3, 2, 0, 0),
    ]
    assert all(r.base_failed and not r.kept for r in found)
    assert divergence.quality_rules(docs([])).count() == 0


def test_distance_is_a_metric_of_histograms():
    a, b = np.array([1, 0]), np.array([0, 5])
    assert divergence.js_distance(a, a * 3) == 0 and divergence.js_distance(a, b) == 1


def _prose(seed, n=150):
    """Made-up text: some words are common, as in any language."""
    rng = np.random.default_rng(seed)
    return " ".join(f"w{'aeioubdfgk'[k % 10]}{'lmnrst'[k // 10 % 6]}{'aeiou'[k // 60 % 5]}" for k in rng.zipf(1.3, n) % 300)


def _noise(seed, n=150):
    """Made-up junk: digits and symbols."""
    return " ".join(f"#{x}%" for x in np.random.default_rng(seed).integers(10**4, 10**6, n))


def test_copies_turn_no_one_out(spark):
    rows = [(k, _prose(k), "en") for k in range(30)] + [(100 + k, _noise(1), "en") for k in range(60)]
    found = divergence.quality_rules(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")).collect()
    assert all(r.kept == (r.doc_id < 100) for r in found) and len(found) == 90


def test_rare_languages_are_judged_too(spark):
    rows = [(k, _prose(k), "xx") for k in range(15)] + [(100, _noise(2), "xx")]
    common = spark.range(1000, 31_000).selectExpr("id AS doc_id", "concat('short ', id) AS text", "'en' AS lang")
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING").unionByName(common)
    found = divergence.quality_rules(docs).filter("doc_id < 1000").collect()
    assert all(r.kept == (r.doc_id < 100) for r in found) and len(found) == 16


def test_every_word_counts_in_references(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_MAX_COUNTED", 50)
    texts = [_prose(k) for k in range(20)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts * 2)], "doc_id BIGINT, text STRING, lang STRING")
    want = Counter(" ".join(texts).encode().split())
    for parts in (1, 7):
        ref = divergence.references(docs.repartition(parts), divergence.Limits())["en"]
        assert {w: ref.shares[k] for w, k in ref.words.items()} == {w: want[w] for w in ref.words}
        assert len(ref.words) == 50 and ref.shares.sum() == want.total()


def test_only_repeated_texts_are_marked(spark):
    rows = spark.range(20_000).selectExpr("'en' AS lang", "xxhash64(id % 19000) AS print")
    found = rows.select("print", divergence.may_repeat(rows).alias("m")).groupBy("print").agg(F.count("*").alias("n"), F.max("m").alias("m")).collect()
    assert all(r.m for r in found if r.n > 1) and sum(r.m for r in found if r.n == 1) < 10


def test_languages_without_a_reference_of_their_own(spark):
    rows = [(k, _prose(k), "en") for k in range(40)] + [(100 + k, _prose(100 + k), f"l{k}") for k in range(9)] + [(200, _noise(3), "zz")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    found = divergence.quality_rules(docs, divergence.Limits(languages=1)).collect()
    assert len(found) == 50 and all(r.kept == (r.doc_id < 200) and r.class_distance is not None for r in found)


def _base_counts(text):
    """The counts as plainly as they are described."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_base_counts_equal_brute_force(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    docs = Counter((r.doc_id, *_base_counts(r.text)) for r in docs)
    found = divergence.document_quality(spark, folder).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == docs


def test_labels_and_clashing_columns(spark):
    """Made-up texts; both tables have columns named like those that are made on the way."""
    docs = spark.createDataFrame([(k, "bad" if k % 2 else "fine", "x", 7, 0) for k in range(40)], "doc_id BIGINT, text STRING, label STRING, id INT, own INT")
    labels = spark.createDataFrame([(k, k % 2, "y", None) for k in [*range(40), 1, 1]], "doc_id BIGINT, toxic INT, text STRING, id STRING")
    rows = toxicity.training_rows(docs, labels, "toxic", 100).collect()
    assert rows and all((r.text == "bad") == (r.label == 1) for r in rows)


def test_labels_beyond_the_most_are_left_out(docs, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    frame = docs([(k, "some text") for k in range(8)]).withColumn("lang", F.concat(F.lit("l"), F.col("doc_id") % 3))
    assert language.fit(frame).languages == ("l0", "l1")


def test_unclear_documents_go(spark, folder):
    source = spark.read.parquet(f"{folder}/documents.parquet").withColumn("ambiguous", F.lit(1))
    odd = source.limit(4).withColumns({"doc_id": F.col("doc_id") + 10**9, "text": F.when(F.col("doc_id") % 2 == 0, "12 %% 34")})
    left = language.keep_identified(source.unionByName(odd))
    assert left.columns == source.columns
    assert left.filter(F.col("doc_id") >= 10**9).count() == 0 and left.count() > 0.97 * source.count()
