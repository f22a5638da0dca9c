"""Exact round trips: tokens, archives, token files and shard tables."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crease.llm import bpe, sharding, token_counts, warc


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.default_tokenizer_file(), encoding="utf-8") as f:
        return bpe.Vocabulary.parse(f.read())


def _made_up(n):
    rng = random.Random(4)
    parts = [*"ab'sretvlmd  \n\t 12!.é漢😀", "'ll", "'ve", "<|endoftext|>", "the ", " and", "\r\n"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.mark.parametrize("lexicon", [[], [b" the", b"the", b" and", b" an", b"nd", b"\n", b"'ll"]])
def test_ids_equal_the_tokenizers_library(vocabulary, lexicon):
    codec = bpe.Codec(vocabulary, bpe.compile_lexicon(lexicon, vocabulary))
    known = Tokenizer.from_file(bpe.default_tokenizer_file())
    texts = [*_made_up(20_000), "", "x" * 5000 + "the" * 3000, " " * 300]
    ids, at = codec.encode(texts)
    for k, want in enumerate(known.encode_batch(texts, add_special_tokens=False)):
        own = ids[at[k] : at[k + 1]]
        assert own.tolist() == want.ids
        assert codec.decode(own) == texts[k]


def test_lexicon_shares_endings(vocabulary):
    words = [a + b"ation" for a in (b"st", b"n", b"rel", b"don")]
    flat = bpe.compile_lexicon(words, vocabulary)
    assert flat[4] < 1 + 3 + 1 + 5 + 5  # states: no second "ation"
    raw = np.frombuffer(b"".join(words) + b"natio", np.uint8)
    starts = np.cumsum([0, *map(len, words), 5])
    assert sorted(bpe.Codec(vocabulary, flat).look_up(raw, starts).tolist()) == [-1, 0, 1, 2, 3]


def test_spark_round_trip(docs):
    rows = [(1, None), (2, ""), (3, "the cat, the cat<|endoftext|> the dog"), (None, "été"), (3, "again")]
    found = bpe.round_trip(docs(rows), bpe.default_tokenizer_file()).collect()
    assert Counter((r.doc_id, r.decoded) for r in found) == Counter((i, t or "") for i, t in rows)
    assert bpe.round_trip(docs([]), bpe.default_tokenizer_file()).count() == 0


def test_tokens_are_kept_and_checked(docs):
    texts = {1: None, 2: "", 3: "the cat, the cat", 4: "été"}
    known = Tokenizer.from_file(bpe.default_tokenizer_file())
    for r in corpus_pipeline.encode_tokens(None, docs(list(texts.items())), "").collect():
        want = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want) and r.decodes


def test_each_text_is_encoded_once(docs):
    frame = bpe.checked_tokens(docs([(1, "the cat"), (2, None)]), bpe.default_tokenizer_file())
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan  # one call gives the ids and the decoded text


def test_memory_does_not_grow_with_the_batch(vocabulary):
    codec = bpe.Codec(vocabulary, bpe.compile_lexicon([b" international"], vocabulary))

    def peak(n):
        texts = pa.array([" international" * 900] * n)
        tracemalloc.start()
        assert sum(len(part) for part in bpe.coded_parts(codec, texts)) == n
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(80)  # what is made once
    assert peak(1600) < 1.2 * peak(160)


def test_columns_encode_and_decode(docs):
    texts = docs([(1, None), (2, ""), (3, "the cat"), (4, "été 😀" * 200_000), (5, "the dog")])
    tokenizer = bpe.Tokenizer.build(texts, bpe.default_tokenizer_file())
    both = texts.select("text", tokenizer.encode("text").alias("ids"), tokenizer.round_trip("text").alias("both"))
    for r in both.select("text", "ids", "both", tokenizer.decode("ids").alias("decoded")).collect():
        assert r.decoded == r.both.decoded == (r.text or "") and r.ids == r.both.ids


def test_archives_hold_each_payload_once(spark, scratch):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "u", None), (4, "u\r\nX: y", ""), (5, "u", "ü" * 9000), (None, "u", "same")]
    frame = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    index = warc.write_archives(frame, scratch, sizes=warc.Sizes(frame=500, file=2000))
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("revisit", "4"), "4": ("response", None),
        "5": ("response", None), None: ("response", None),
    }
    assert bytes(found["5"].payload).decode() == "ü" * 9000 and found["1"].payload is None
    for entry in index.collect():
        assert f"<urn:page:{entry.page_id or ''}>".encode() in warc.read_record(entry.asDict())
        assert (entry.frame_start, entry.frame_bytes) == warc.seek_table(entry.file)[entry.frame][:2]
    with open(index.first().file.removeprefix("file:"), "rb") as f, zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True) as plain:
        assert plain.read(8) == b"WARC/1.1"
    assert warc.read_archives(warc.write_archives(frame.limit(0), scratch)).count() == 0


def test_token_counts_do_not_depend_on_blocks(spark, scratch):
    rng, end, files, want = random.Random(2), 9, [], Counter()
    for k in range(3):
        sizes = [rng.choice([0, 0, 1, 5, 40]) for _ in range(60)]
        ids = [x for n in sizes for x in [1] * n + [end]] + [1] * k
        path = os.path.join(scratch, f"{k}.bin")
        np.array(ids, "<u2").tofile(path)
        files.append((path, 2 * len(ids)))
        want.update((path, d, n, True) for d, n in enumerate(sizes))
        want.update([(path, len(sizes), k, False)] if k else [])
    frame = spark.createDataFrame([*files, files[0], (None, 5), ("none.bin", 0)], "file STRING, bytes BIGINT")
    for block in (7, 64, 10_000):
        got = token_counts.count_tokens(frame, end, block_tokens=block).collect()
        assert Counter((r.file, r.doc, r.n_tokens, r.complete) for r in got) == want


def test_shards_get_equal_shares_and_keep_them(spark, docs):
    names = [f"s{k}" for k in range(20)]
    table = sharding.lookup_table(names, 2003)
    shares = np.bincount(table)
    assert shares.max() - shares.min() <= 1
    fewer = sharding.lookup_table(names[:-1], 2003)
    assert (table != fewer).mean() < 0.15
    rows = [(None, f"text {k}") for k in range(200)] + [(1, "a"), (1, "b")]
    found = sharding.place(docs(rows), names, slots=2003)
    assert found.count() == 202
    assert found.filter("doc_id is null").select(F.countDistinct("shard")).first()[0] > 10
    assert found.filter("doc_id = 1").select("shard").distinct().count() == 1
