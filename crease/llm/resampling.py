"""Resample documents towards a target distribution, by importance weights from hashed words.

A document's weight is the sum of its words' gains: how much likelier each word's bucket is in
the target than in the corpus, as a logarithm. It is worked out *bit-sliced*: the counts of all
buckets are laid out as planes of single bits, and so are the gains. One AND and a count of bits for each two
planes, times a power of two, sum up to the exact weight. The documents to keep are those with the highest
sums of weight and Gumbel noise, which is a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Digits, lower-cased letters and every byte above ASCII belong to words; the rest separates them.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_SCALE = 1000  # weights and noise are whole numbers of thousandths


@dataclass(frozen=True)
class Features:
    """Runs of one to ``run_words`` words, hashed into ``buckets``."""

    run_words: int = 1
    buckets: int = 10_000


def bucket_counts(raw: bytes, features: Features) -> tuple[int, np.ndarray]:
    """The number of words in a UTF-8 text, and how many features fall in each bucket."""
    words = raw.translate(_WORDS).split()
    runs = [words, *([b" ".join(words[k : k + n]) for k in range(len(words) - n + 1)] for n in range(2, features.run_words + 1))]
    hashes = np.concatenate([np.fromiter(map(crc32, r), np.int64, len(r)) for r in runs])
    return len(words), np.bincount(hashes % features.buckets, minlength=features.buckets)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Row ``k`` holds bit ``k`` of all values, 64 to a number; negative values are in two's complement."""
    planes = np.zeros((bits, -(-len(values) // 64) * 64), bool)
    for k in range(bits):
        planes[k, : len(values)] = values >> k & 1
    return np.packbits(planes, axis=1).view(np.uint64)


class GainPlanes:
    """Gains of all buckets as bit planes; the last plane counts negatively."""

    def __init__(self, gains: np.ndarray) -> None:
        bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(gains, bits)
        self.worth = 2 ** np.arange(bits)
        self.worth[-1] *= -1

    def weight(self, counts: np.ndarray) -> int:
        """The sum of ``counts * gains``."""
        own = bit_planes(counts, int(counts.max(initial=0)).bit_length())
        common = [np.bitwise_count(self.planes & plane).sum(axis=1, dtype=np.int64) for plane in own]
        return sum(int(bits @ self.worth) << k for k, bits in enumerate(common))


def corpus_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all rows of the one column of ``texts`` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += bucket_counts(text.as_py() or b"", features)[1]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = np.zeros(features.buckets, np.int64)
    raw = texts.select(F.col(texts.columns[0]).cast("string").cast("binary"))
    for bucket, n in raw.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed shares of the target and the corpus, in thousandths, rounded down."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([floor(_SCALE * log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in pairs], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise drawn from the hash of seed and id, in thousandths, so that every run draws alike."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-_SCALE * F.log(-F.log((h + F.lit(0.5)) / F.lit(4294967296.0))))


def _weighed(gains: np.ndarray, features: Features, text: Column) -> Column:
    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        planes, rows = GainPlanes(gains), []
        for raw in texts:
            n_words, counts = bucket_counts(raw.as_py() or b"", features)
            rows.append((n_words, int(counts.sum()), planes.weight(counts)))
        columns = list(zip(*rows, strict=True)) or [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text.cast("string").cast("binary"))


def with_ranks(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3... in the given order, without gathering them in one task.

    The rows are sorted over all partitions and stored; then each partition's ranks start behind
    the number of rows in those before it.
    """
    placed = rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)  # the upper bits number the partition, the lower ones its rows
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts, before = [], 0
    for p, n in sizes:
        starts.append((p, before))
        before += n
    starts = rows.sparkSession.createDataFrame(starts, "part bigint, before bigint")
    ranked = placed.withColumn("part", part).join(F.broadcast(starts), "part")  # one row for each partition
    return ranked.withColumn("rank", F.col("before") + F.col("at").bitwiseAND(2**33 - 1) + 1).drop("part", "before", "at")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: Features | None = None,
) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` per document; the drawn ones have a rank.

    ``percent`` of the documents with ``min_words`` or more are drawn, rounded down: those with the highest
    ``score`` (weight plus noise), smaller ids first among equals. ``target`` has the texts to come close to in
    ``text_col``.

    A null text has no words and weight 0. A null id draws its noise as an empty one and comes
    first among equals. Rows with equal ids and texts have equal scores and are drawn one by one.
    Other columns are ignored; an empty table gives an empty one and an empty target is uniform.
    """
    features = features or Features()
    gains = bucket_gains(*(corpus_counts(x.select(text_col), features) for x in (docs, target)))
    rows = docs.select(F.col(id_col).alias("id"), _weighed(gains, features, F.col(text_col)).alias("r")).select("id", "r.*")
    rows = rows.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)).checkpoint()
    long = F.col("n_words") >= min_words
    drawn = rows.filter(long).count() * percent // 100
    ranked = with_ranks(rows.filter(long), F.desc("score"), F.asc("id"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = rows.filter(~long).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the texts of the benchmark."""
    docs, target = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs, target)
