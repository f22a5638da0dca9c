"""Remove passages that repeat across documents, found by content-defined chunks.

A passage repeats if another document has the same words in the same order, ``RUN_WORDS`` of
them or more. Comparing every window of every text would take too much, so each text is first cut into chunks
where a gear rolling hash of its words is the smallest around. Where a text is cut depends only on
the words nearby: an insertion moves no other cut, and texts that share a passage share its chunks. Any ``RUN_WORDS``
words hold a whole chunk, so only windows around chunks that other texts have too are then
compared, all of them. So passages are found up to their exact ends, and common phrases alone
are never taken for one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.storage import new_run_dir, read_back, write_table

_BLANK = bytes(32 if chr(c) in " \t\n\v\f\r" else c for c in range(256))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Words in a row that make a repeated passage if another document has them too.
RUN_WORDS = 30
#: Words that the rolling hash looks back on.
GEAR_WORDS = 2


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _ODD[0] + b
    h ^= h >> np.uint64(32)
    h *= _ODD[1]
    return h ^ (h >> np.uint64(29))


def _over(values: np.ndarray, n: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over every ``n`` neighbouring values; it may see a value twice."""
    if len(values) < n:
        return values[:0]
    size = 1
    while 2 * size <= n:
        values = join(values[:-size], values[size:])
        size *= 2
    return join(values[: size - n], values[n - size :]) if n > size else values


def word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "replace").split()
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def _group_words(least: int) -> int:
    """Words that a digest covers at least: fewer make more chance matches."""
    return max(1, least * 2 // 5)


def gear_hashes(words: np.ndarray) -> np.ndarray:
    """The rolling hash at each word from ``GEAR_WORDS`` on: every step shifts the oldest word out."""
    first, shift = GEAR_WORDS - 1, 64 // GEAR_WORDS
    return sum((words[first - k : len(words) - k] << np.uint64(shift * k) for k in range(1, GEAR_WORDS)), words[first:])


def cuts(words: np.ndarray, least: int) -> np.ndarray:
    """The words that end a chunk: their rolling hash is the smallest of some ``width`` neighbouring ones.

    So chunks have at most ``width`` words. That is half of the hashes in ``least`` words, so these
    have two cuts in common wherever they stand, and no text has further cuts between those.
    """
    hashes, width = gear_hashes(words), (least - GEAR_WORDS + 1) // 2
    lows = np.pad(_over(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(_over(lows, width, np.maximum) == hashes) + GEAR_WORDS - 1


def chunks(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the chunks, and where their last ``_group_words`` words start.

    Very short chunks would be common by chance. So a digest also covers the words before the chunk that led to
    its first cut, and as many more as make up ``_group_words``.
    """
    size = _group_words(least)
    if len(words) < least:
        return words[:0], np.zeros(0, np.int64)
    at = cuts(words, least)
    ends, first = at[1:] + 1, np.minimum(at[:-1] - GEAR_WORDS + 1, at[1:] + 1 - size)
    ends, first = ends[first >= 0], first[first >= 0]
    up, down = (np.cumprod(np.full(len(words), x, np.uint64)) for x in (_ODD[0], pow(int(_ODD[0]), -1, 2**64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up)))
    return _mixed((sums[ends] - sums[first]) * down[first], (ends - first).astype(np.uint64)), ends - size


def windows_around(words: np.ndarray, groups: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests and places of all windows of ``least`` words that hold the last words of a chunk, given where these start."""
    windows = _over(words, least, _mixed)
    near = np.zeros(len(words) + 1, np.int64)
    np.add.at(near, np.maximum(groups - (least - _group_words(least)), 0), 1)
    np.add.at(near, groups + 1, -1)
    at = np.flatnonzero(np.cumsum(near)[: len(windows)])
    return windows[at], at


def _digests(of: Callable[..., tuple[np.ndarray, np.ndarray]], least: int):
    """``(digest, print, at)`` for what ``of`` finds in each text; the first column is the text's print."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for own, text, *places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digests, at = of(word_hashes(text), *(np.array(p, np.int64) for p in places), least)
                found.append((digests.view(np.int64), np.full(len(at), own, np.int64), at.astype(np.int32)))
                size += len(at)
                if size >= 100_000:
                    yield _rows(found)
                    found, size = [], 0
            if found:
                yield _rows(found)

    return find


def _rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["digest", "print", "at"])


def _covered(n_words: int, windows: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in one of the windows."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, windows, 1)
    np.add.at(change, windows + least, -1)
    return np.cumsum(change)[:-1] > 0


def without_windows(text: str, repeated: np.ndarray, spare: np.ndarray, least: int) -> dict:
    """A text without its spare passages, given where its repeated windows start and which of these another text keeps."""
    whole = text.encode("utf-8", "replace")
    word = np.frombuffer(whole.translate(_BLANK), np.uint8) != 32
    starts = np.flatnonzero(word & ~np.concatenate(([False], word[:-1])))
    n_repeated = int(_covered(len(starts), repeated, least).sum())
    gone = _covered(len(starts), spare, least)
    if not gone.any():
        return {"text": text, "repeated_words": n_repeated, "removed_words": 0, "removed": []}
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    cuts = np.concatenate(([0], starts[1:], [len(whole)]))[edges].reshape(-1, 2).tolist()
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(whole, np.uint8) & 0xC0) != 0x80)))
    left, last = [], 0
    for a, b in cuts:
        left.append(whole[last:a])
        last = b
    spans = [{"start": int(chars[a]), "end": int(chars[b])} for a, b in cuts]
    left = b"".join([*left, whole[last:]]).decode()
    return {"text": left, "repeated_words": n_repeated, "removed_words": int(gone.sum()), "removed": spans}


_RESULT = (
    "struct<text: string, repeated_words: bigint, removed_words: bigint, removed: array<struct<start: bigint, end: bigint>>>"
)
_ARROW = pa.struct(
    {
        "text": pa.string(),
        "repeated_words": pa.int64(),
        "removed_words": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The column's lists, empty for null."""
    at, values = column.offsets.to_pylist(), column.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def _cleaned(least: int):
    def clean_one(text: str | None, hits: np.ndarray, spare_copy: bool | None) -> dict:
        if not text or (spare_copy is None and not len(hits)):
            return {"text": text, "repeated_words": 0, "removed_words": 0, "removed": []}
        repeated, spare = hits >> 1, hits[hits & 1 == 1] >> 1
        if spare_copy is not None:  # other documents have the whole text
            repeated = np.arange(max(0, len(text.encode("utf-8", "replace").split()) - least + 1))
            spare = repeated if spare_copy else spare
        return without_windows(text, repeated, spare, least)

    @F.arrow_udf(_RESULT)
    def clean(texts: pa.Array, hits: pa.Array, spare_copy: pa.Array) -> pa.Array:
        return pa.array(list(map(clean_one, texts.to_pylist(), _lists(hits), spare_copy.to_pylist())), _ARROW)

    return clean


def _stored(rows: DataFrame) -> DataFrame:
    """Read from a table, both sides of a join are dealt out anew, so Spark can split a key that very many rows have."""
    return read_back(rows.sparkSession, write_table(rows, new_run_dir(rows.sparkSession, "passages")))


def _in_several(found: DataFrame) -> DataFrame:
    """The digests that more than one text has, and the smallest print among these texts."""
    texts = found.groupBy("digest").agg(F.min("print").alias("first"), F.max("print").alias("last"))
    return _stored(texts.filter("first != last").select("digest", "first"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """``(row, r)``: each row of ``docs``, and its text without passages that another document keeps.

    ``r`` holds the ``text`` left, ``repeated_words`` (words in passages of ``run_words`` or more
    that other documents have as well), ``removed_words``, and the ``removed`` character ranges of
    the original. ``run_words`` is 5 or more. Of the documents that share a passage, the one whose text has the smallest hash
    keeps it; of equal texts, the one with the smallest hash of id and text. This order is the same for
    all passages, so each removed word stays in a document before it.

    Rows with equal ids and texts are one document and get the same result. A null or empty text
    has no passages and stays as it is. Passages that only repeat within one document stay.
    Words are compared without the white space between them.
    """
    own, text_print = F.xxhash64(F.col(id_col), F.col(text_col)), F.xxhash64(F.col(text_col))
    rows = docs.select(text_print.alias("print"), own.alias("doc"), F.struct("*").alias("row"), F.col(text_col).alias("text"))
    texts = rows.filter("text != ''").select("print", "doc", "text")
    copies = texts.groupBy("print").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last")).filter("keeper != last")
    copies = _stored(copies.select("print", F.lit(None).cast("int").alias("at"), "keeper"))

    def by_text(hits: DataFrame) -> DataFrame:
        both = hits.withColumn("keeper", F.lit(None).cast("bigint")).unionByName(copies)
        return _stored(both.groupBy("print").agg(F.collect_set("at").alias("hits"), F.min("keeper").alias("keeper")))

    schema = "digest bigint, print bigint, at int"
    groups = texts.select("print", "text").mapInArrow(_digests(chunks, run_words), schema)
    near = by_text(groups.join(_in_several(groups).hint("shuffle_hash"), "digest").select("print", "at")).filter("size(hits) > 0")
    near = _stored(texts.join(near, "print").filter("keeper is null or keeper = doc").select("print", "text", "hits"))
    windows = near.mapInArrow(_digests(windows_around, run_words), schema)
    spare = (F.col("first") != F.col("print")).cast("int")
    hits = windows.join(_in_several(windows).hint("shuffle_hash"), "digest").select("print", (2 * F.col("at") + spare).alias("at"))
    clean = _cleaned(run_words)("text", "hits", F.col("keeper") != F.col("doc"))
    return rows.join(by_text(hits), "print", "left").select("row", clean.alias("r"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size_col: str = "n_chars") -> DataFrame:
    """``docs`` with one copy of every repeated passage; ``size_col``, if there is one, follows the text."""
    clean = repeated_passages(docs, id_col, text_col)
    new = {text_col: F.col("r.text"), size_col: F.length("r.text").cast(dict(docs.dtypes).get(size_col, "bigint"))}
    return clean.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share a passage with another one, with what was removed and the text left."""
    found = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "r.*").filter("repeated_words > 0")
