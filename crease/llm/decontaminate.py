"""Find benchmark questions and answers quoted in documents.

All benchmark items go into one Aho-Corasick automaton, over numbered words instead of
characters. It needs no pattern for each word window of an item: every window holds one of the blocks
of half its length that the item's words are dealt into, so the automaton knows these blocks, and each one
found is compared with the words around it. Each document is normalised once, scanned once, and
every hit is mapped back to the word and the character range of the original text it came from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from math import isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Digits, lower-cased letters and every byte above ASCII belong to words; the rest separates them.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
WINDOW_WORDS = 13
#: UTF-8 bytes of item text that one automaton holds; it takes about 35 bytes of memory a byte.
MAX_ITEM_BYTES = 16_000_000
_MOST_PLACES = 500_000  # places in items that are compared with a text at once
_OTHER = "\0\0"  # stands between items, and for words that no item has

RESULT = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
    "spans: array<struct<start: bigint, end: bigint>>>"
)

_ARROW = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def _words(text: str | None) -> bytes:
    """The text's bytes, each separator a space; offsets stay those of the text's UTF-8 form."""
    return (text or "").encode("utf-8", "replace").translate(_WORDS)


def _numbers(line: str) -> np.ndarray:
    """One number for each word of two characters."""
    return np.frombuffer(line.encode("utf-32-le"), np.int64)


class Matcher:
    """Finds every occurrence of the word windows of some items."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int) -> None:
        texts = [_words(text).split() for _, text in items]
        words = dict.fromkeys(w for t in texts for w in t)
        base = isqrt(len(words)) + 1  # a word is two characters: so no state of the automaton has very many next ones
        self.known = {w: chr(1 + k // base) + chr(1 + base + k % base) for k, w in enumerate(words)}
        self.names, self.window, gap = [name for name, _ in items], window, _OTHER * window
        numbers = _numbers(gap + "".join("".join(map(self.known.get, t)) + gap for t in texts))
        self.words = np.where(numbers == 0, -2, numbers)  # what stands between items is equal to no word
        self.item = np.repeat(np.arange(len(texts)), [len(t) + window for t in texts])
        self.needed = np.array([min(window, len(t)) for t in texts], np.int64)  # words in a window of each item
        places: dict[str, list[int]] = {}
        start = window
        for text in texts:
            size = len(text) if len(text) < window else (window + 1) // 2
            for at in range(0, len(text) - size + 1, size) if size else ():
                places.setdefault("".join(map(self.known.get, text[at : at + size])), []).append(start + at)
            start += len(text) + window
        self.automaton = ahocorasick.Automaton()
        for block, at in places.items():
            self.automaton.add_word(block, (len(block) // 2, at))
        self.automaton.make_automaton()

    def runs(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First and last word of each run that some item has too, if it holds a window, and the item's number."""
        if not words or not len(self.automaton):
            return
        line = "".join(map(self.known.get, words, repeat(_OTHER)))
        found = [((end + 1) // 2 - size, size, at) for end, (size, at) in self.automaton.iter(line)]
        text = np.pad(_numbers(line), self.window, constant_values=-1) if found else None
        while found:
            part, n = [], 0
            while found and n < _MOST_PLACES:
                part.append(found.pop())
                n += len(part[-1][2])
            counts = [len(at) for *_, at in part]
            first, size = (np.repeat([p[k] for p in part], counts) for k in (0, 1))
            place = np.concatenate([at for *_, at in part])
            item = self.item[place - self.window]
            before, behind = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
            for k in range(1, self.window // 2 + 1):
                before += (before == k - 1) & (text[self.window + first - k] == self.words[place - k])
                behind += (behind == k - 1) & (text[self.window + first + size + k - 1] == self.words[place + size + k - 1])
            whole = before + size + behind >= self.needed[item]
            yield (first - before)[whole], (first + size + behind - 1)[whole], item[whole]


@lru_cache(maxsize=1)
def _matcher(items: tuple[tuple[str, str], ...], window: int) -> Matcher:
    return Matcher(items, window)


def scan_text(text: str | None, matcher: Matcher, before: dict | None = None) -> dict:
    """Words, hit words, matching items and hit character ranges of one text.

    ``before`` is the text's result for other items, which the new hits join.
    """
    plain = _words(text)
    words = plain.split()
    steps, items = np.zeros(len(words) + 1, np.int64), set(before["item_ids"]) if before else set()
    for first, last, item in matcher.runs(words):
        np.add.at(steps, first, 1)
        np.add.at(steps, last + 1, -1)
        items |= {matcher.names[k] for k in np.unique(item)}
    if not steps.any():
        return before or {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []}

    raw = np.frombuffer(plain, np.uint8)
    edge = np.diff(np.concatenate(([0], (raw != 32).view(np.int8), [0])))
    whole = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    chars = np.concatenate(([0], np.cumsum((whole & 0xC0) != 0x80)))
    starts, stops = chars[np.flatnonzero(edge == 1)], chars[np.flatnonzero(edge == -1)]  # of each word
    for span in before["spans"] if before else []:
        steps[np.searchsorted(starts, span["start"])] += 1
        steps[np.searchsorted(stops, span["end"]) + 1] -= 1
    hit = np.cumsum(steps[:-1]) > 0
    edge = np.diff(np.concatenate(([0], hit.view(np.int8), [0])))
    spans = [
        {"start": int(starts[a]), "end": int(stops[b - 1])}
        for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True)
    ]
    return {"n_words": len(words), "n_hit": int(hit.sum()), "item_ids": sorted(items), "spans": spans}


def _scan(items: Broadcast, window: int, text: Column, before: Column) -> Column:
    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        matcher = _matcher(items.value, window)
        return pa.array([scan_text(x.as_py(), matcher, y.as_py()) for x, y in zip(texts, earlier, strict=True)], _ARROW)

    return scan(text, before)


def item_blocks(items: DataFrame, max_bytes: int) -> Iterator[tuple[tuple[str, str], ...]]:
    """Yield ``(item_id, text)`` in blocks of at most ``max_bytes`` of text, or of one longer item."""
    block, size = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        n = len((text or "").encode("utf-8", "replace"))
        if block and size + n > max_bytes:
            yield tuple(block)
            block, size = [], 0
        block.append((item or "", text or ""))
        size += n
    yield tuple(block)


def _scanned(docs: DataFrame, items: DataFrame, text_col: str, window: int, max_item_bytes: int) -> DataFrame:
    """``(row, r)``: each row of ``docs`` and its result.

    More than ``max_item_bytes`` of items take several automata. Each scans in a
    pass of its own, with the results so far carried along, so no worker holds more
    than one bounded automaton.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.lit(None).cast(RESULT).alias("r"))
    for k, block in enumerate(item_blocks(items, max_item_bytes)):
        rows = rows.checkpoint() if k else rows
        rows = rows.select("row", "text", _scan(context.broadcast(block), window, F.col("text"), F.col("r")).alias("r"))
    return rows.select("row", "r")


def quoted_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """``(id, n_words, n_hit, item_ids, spans)`` per document.

    A word inside any occurrence of ``window`` consecutive item words is hit; an
    item of fewer words is one window. ``spans`` are the hit character ranges
    (end exclusive) of the original text and ``item_ids`` the items found, as
    sorted strings. ``items`` needs columns ``item_id`` and ``text``.

    A null text has no words. Items without words match nothing; a null item id
    counts as an empty string. Repeated rows are scanned like others, other
    columns are ignored, and an empty table gives an empty one.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _scanned(own, items, "text", window, max_item_bytes).select(F.col("row.id").alias(id_col), "r.*")


def contaminated(n_words: Column | str = "n_words", n_hit: Column | str = "n_hit") -> Column:
    """At least one word in twenty was hit."""
    n_words, n_hit = (F.col(c) if isinstance(c, str) else c for c in (n_words, n_hit))
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs``, with all its columns, without the contaminated documents."""
    scanned = _scanned(docs, items, text_col, WINDOW_WORDS, MAX_ITEM_BYTES)
    return scanned.filter(~contaminated("r.n_words", "r.n_hit")).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents quote which benchmark items, and whether that contaminates them."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return quoted_items(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "spans",
    )
