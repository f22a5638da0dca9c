"""Near duplicates, shared passages and quoted benchmark items against brute force on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from crease.llm import decontaminate, passages, simhash

WORDS = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ("n", "st", "rk", "ß", "l")]


def _text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "One"), (905, "x" * 50_000), (None, "no id here at all")]


def _print_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(docs):
    base = _text(1, 900)
    rows = [(k, _text(k, 40)) for k in range(20, 40)] + [(k, base) for k in (3, 5)]
    rows += [(100 + k, base + " " + _text(k, 1)) for k in range(12)] + ODD
    found = {r.doc_id: r for r in simhash.near_duplicates(docs(rows)).collect()}
    prints = {i: _print_of(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    for i in prints:
        group, new = set(), {i}
        while new:
            group |= new
            new = {b for a in new for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2} - group
        assert found[i].component_id == min((x for x in group if x is not None), default=None)


def test_one_document_of_each_group_stays(docs):
    a, b, c = (_text(k, 60) for k in (1, 2, 3))
    rows = [(5, a), (7, a), (7, b), (7, b), (None, b), (None, c), (None, c), (8, None), (9, "")]
    source = docs(rows)
    left = simhash.drop_near_duplicates(source)
    assert left.columns == source.columns
    found = [(r.doc_id, r.text) for r in left.collect()]
    assert sorted(found, key=str) == sorted([(5, a), (7, b), (None, c), (8, None)], key=str)


def test_covering_masks_hide_every_pair_of_bits():
    for radius in (1, 2, 3):
        masks = [m % 2**64 for m in simhash.covering_masks(radius)]
        rng = random.Random(radius)
        for _ in range(3000):
            bits = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(m & bits == 0 for m in masks)


def test_links_connect_what_is_within_the_radius(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:30]:
        prints |= {p ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4)}
    signed = {p: p - 2**64 if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "fp BIGINT")
    for radius in (2, 3):
        links = {(r.a % 2**64, r.b % 2**64) for r in simhash.close_links(frame, radius).collect()}
        assert all((a ^ b).bit_count() <= radius for a, b in links)
        near = {p: {q for q in prints if (p ^ q).bit_count() <= radius} for p in prints}
        both = links | {(b, a) for a, b in links}
        for p in prints:
            seen, new = set(), {p}
            while new:
                seen |= new
                new = {b for a, b in both if a in new} - seen
            assert near[p] <= seen


def test_empty_tables(docs, spark):
    assert simhash.near_duplicates(docs([])).count() == 0
    assert passages.repeated_passages(docs([])).count() == 0
    items = spark.createDataFrame([], "item_id BIGINT, text STRING")
    assert decontaminate.quoted_items(docs([(1, "a b c")]), items).first().n_hit == 0


def test_passages_keep_one_copy(docs):
    shared = _text(7, 60)
    rows = [(k, f"{_text(50 + k, 80)}\n{shared} {_text(70 + k, 80)}") for k in range(4)] + [(9, _text(99, 300)), *ODD]
    source = docs(rows)
    left = passages.drop_repeated_passages(source)
    assert left.columns == source.columns
    found = {r.doc_id: r for r in left.collect()}
    middle = " ".join(shared.split()[15:45])
    assert sum(middle in found[k].text for k in range(4)) == 1
    for k in range(4):
        assert _text(50 + k, 80)[:300] in found[k].text and found[k].n_chars == len(found[k].text)
    assert all(found[i].text == t for i, t in [(9, rows[4][1]), *ODD])


def test_an_insertion_moves_only_nearby_cuts():
    words = passages.word_hashes(_text(3, 3000))
    for at in range(40, 2900, 97):
        more = np.concatenate([words[:at], passages.word_hashes(_text(at, 3)), words[at:]])
        old, new = passages.cuts(words, 30), passages.cuts(more, 30)
        reach = 30 // 2 + passages.GEAR_WORDS
        assert set(old[old < at - reach]) == set(new[new < at - reach])
        assert set(old[old >= at + reach]) == set(new[new >= at + 3 + reach] - 3)


@pytest.mark.parametrize("least", [5, 12, 30])
def test_equal_runs_share_a_whole_chunk(least):
    """Wherever a run of words stands, some digest of its chunks is the same, also if few words make it up."""
    for k in range(300):
        few = random.Random(k).choices(WORDS[: 2 + k % 20], k=least)
        texts = [" ".join([_text(7 * k + side, k % 40), *few, _text(9 * k + side, 40 - k % 40)]) for side in (0, 1)]
        found = [set(passages.chunks(passages.word_hashes(t), least)[0].tolist()) for t in texts]
        assert found[0] & found[1]


def test_text_of_common_phrases_stays_whole(docs):
    phrases = [_text(1000 + k, 8) for k in range(40)]
    rows = [(k, " ".join(random.Random(k).sample(phrases, 40))) for k in range(12)]
    for r in passages.repeated_passages(docs(rows)).collect():
        assert r.r.text == rows[r.row.doc_id][1] and r.r.repeated_words == 0


def test_every_passage_is_found_to_its_exact_ends(docs):
    sizes = {k: (29, 30, 31, 51, 55)[k % 5] for k in range(1000)}
    shared = {k: _text(5000 + k, n) for k, n in sizes.items()}
    rows = {2 * k + side: f"{side}a{k} {text} {side}b{k}" for k, text in shared.items() for side in (0, 1)}
    found = {r.row.doc_id: r.r for r in passages.repeated_passages(docs(list(rows.items()))).collect()}
    for k, n in sizes.items():
        pair = [found[2 * k], found[2 * k + 1]]
        assert [r.repeated_words for r in pair] == [n if n >= 30 else 0] * 2
        assert sorted(r.removed_words for r in pair) == [0, n if n >= 30 else 0]
        assert all(r.text == (f"{side}a{k} {side}b{k}" if r.removed_words else rows[2 * k + side]) for side, r in enumerate(pair))


def test_each_removed_word_stays_in_another_document(docs):
    a, b, c = (_text(k, 40) for k in (31, 32, 33))
    rows = [(1, f"{a} {b}"), (2, f"{b} {c}"), (3, f"{a} {b} {c}"), (4, f"{a} {b} {c}"), (None, b), (None, b), (5, f"{c} {a}")]
    left = [r.r.text for r in passages.repeated_passages(docs(rows)).collect()]
    assert len(left) == len(rows)
    kept = " ".join(sorted(set(left)))
    assert all(kept.split().count(w) >= 1 for x in (a, b, c) for w in x.split())
    assert all(sum(w in t for t in set(left)) == 1 for x in (a, b, c) for w in [" ".join(x.split()[5:10])])


def test_passages_spans_are_what_was_removed(docs):
    shared = _text(8, 70)
    rows = {k: f"Ünïcode {_text(k, 30)} {shared} {_text(k + 20, 30)}" for k in range(2)}
    for r in passages.repeated_passages(docs(list(rows.items()))).collect():
        text = rows[r.row.doc_id]
        for span in reversed(r.r.removed):
            text = text[: span.start] + text[span.end :]
        assert text == r.r.text and r.r.repeated_words >= passages.RUN_WORDS


def test_quoted_items_and_their_places(docs, spark):
    item = _text(11, 20)
    items = [(1, item), (2, "Short one!"), (3, None), (4, "  "), (None, "nameless item")]
    items = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    quote = item.upper().replace(" ", ", ").replace("SS", "ß")
    rows = [(1, f"Ähm. {quote}"), (2, "a SHORT... one b"), (3, item.split(" ", 9)[-1]), (4, "the nameless item"), *ODD]
    for most in (decontaminate.MAX_ITEM_BYTES, 10):
        found = {r.doc_id: r for r in decontaminate.quoted_items(docs(rows), items, max_item_bytes=most).collect()}
        assert (found[1].n_words, found[1].n_hit, found[1].item_ids) == (21, 20, ["1"])
        assert rows[0][1][found[1].spans[0].start : found[1].spans[0].end] == quote
        assert (found[2].n_hit, found[2].item_ids) == (2, ["2"])
        assert found[3].n_hit == 0 and found[4].item_ids == [""]
        assert all(found[i].n_hit == 0 for i, _ in ODD)


def _quoted(text, items, window):
    """Hit words and items by comparing every window with every place."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    places = {}
    for size in range(1, window + 1):
        for at in range(len(own) - size + 1):
            places.setdefault(tuple(own[at : at + size]), []).append(at)
    for name, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        for at in range(len(theirs) - size + 1 if size else 0):
            for place in places.get(tuple(theirs[at : at + size]), ()):
                hit |= set(range(place, place + size))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_every_window_is_found(window, monkeypatch):
    """Few different words, so that parts of items turn up everywhere."""
    monkeypatch.setattr(decontaminate, "_MOST_PLACES", 7)
    rng = random.Random(window)
    text = lambda n: " ".join(rng.choices("abc", [9, 2, 1], k=n))
    for _ in range(60):
        items = [(str(k), text(rng.randint(0, 30))) for k in range(4)]
        matcher = decontaminate.Matcher(tuple(items), window)
        for document in (text(rng.randint(0, 90)), text(20) + " x " + items[0][1] + ". " + items[1][1]):
            r = decontaminate.scan_text(document, matcher)
            assert (r["n_words"], r["n_hit"], r["item_ids"]) == _quoted(document, items, window)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_benchmark_overlap_equals_brute_force(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    items = [(r.item_id if r.item_id is not None else "", r.text) for r in items.collect()]
    want = Counter(repr((r.doc_id, *_quoted(r.text, items, 13))) for r in docs.collect())
    found = decontaminate.quoted_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert Counter(repr((r.doc_id, r.n_words, r.n_hit, r.item_ids)) for r in found.collect()) == want


def test_a_large_benchmark_takes_one_scan(docs, spark):
    items = spark.range(45_000).selectExpr("id AS item_id", "concat_ws(' ', transform(sequence(1, 40), k -> hex(pmod(xxhash64(id, k), 99999)))) AS text")
    assert 10**7 > items.selectExpr("sum(length(text))").first()[0] > 9 * 10**6
    line = items.filter("item_id = 777").first().text
    found = decontaminate.quoted_items(docs([(1, f"so {line} then"), (2, "none")]), items)
    assert "LogicalRDD" not in found._jdf.queryExecution().optimizedPlan().toString().replace("LogicalRDD [doc_id", "")
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect()} == {1: (40, ["777"]), 2: (0, [])}


def test_contaminated_documents_go(docs, spark):
    item = _text(12, 20)
    items = spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING")
    source = docs([(1, item), (2, f"{item} {_text(1, 370)}"), (3, f"{item} {_text(1, 390)}"), (4, _text(2, 50)), *ODD])
    left = decontaminate.drop_contaminated(source, items)
    assert left.columns == source.columns and {r.doc_id for r in left.collect()} == {3, 4, *(i for i, _ in ODD)}
