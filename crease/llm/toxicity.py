"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and pairs that skip one word. Every
coordinate has its own learning rate, and the L1 term keeps all but a few
weights at exactly zero, so the model that is sent to the workers is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.splits import held_out

BUCKETS = 1 << 19  # the last one is the bias
TOXIC_SCORE = 0.3
#: Lower-cased ASCII letters, digits and bytes above ASCII belong to words.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner. ``max_rows`` bounds the labelled rows that it learns from."""

    max_rows: int = 20_000
    learners: int = 4
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))


def feature_buckets(text: str | None) -> np.ndarray:
    """Buckets of all features of a text, repeats included; the bias is always there."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    h = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs, skips = h[:-1] * np.uint32(0x9E3779B1) + h[1:], h[:-2] * np.uint32(0x85EBCA6B) + h[2:] * np.uint32(3)
    keys = np.concatenate((h, pairs, skips)) * np.uint32(0xC2B2AE35) >> np.uint32(13)
    return np.append(np.minimum(keys, BUCKETS - 2), np.uint32(BUCKETS - 1)).astype(np.int64)


def _learn(settings: Ftrl, state: Broadcast):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One pass over this partition's rows, starting from the shared state."""
        (z, n), rows = (x.copy() for x in state.value), 0
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = np.unique(feature_buckets(text))
                w = settings.weights(z[at], n[at])
                slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                root = np.sqrt(n[at])
                n[at] += slope * slope
                z[at] += slope - (np.sqrt(n[at]) - root) / settings.alpha * w
                rows += 1
        if rows:
            yield pa.RecordBatch.from_pydict({"rows": [rows], "z": [z.tobytes()], "n": [n.tobytes()]})

    return learn


def fit(labelled: DataFrame, text_col: str, label_col: str, settings: Ftrl | None = None) -> np.ndarray | None:
    """Weights learned from ``labelled``; None without rows.

    Some learners each go through their share of the rows in a fixed order; after
    each epoch their states, of 4 MB each, are averaged.
    """
    settings, spark = settings or Ftrl(), labelled.sparkSession
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    rows = (
        rows.withColumn("at", F.xxhash64("text", "label"))
        .repartition(settings.learners)
        .sortWithinPartitions("at", "text")
        .select("text", "label")
        .checkpoint()
    )
    state, seen = (np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)), 0
    for _ in range(settings.epochs):
        shared = spark.sparkContext.broadcast(state)
        found = rows.mapInArrow(_learn(settings, shared), "rows bigint, z binary, n binary").collect()
        shared.destroy()
        seen = sum(r["rows"] for r in found)
        if not seen:
            return None
        state = tuple(sum(np.frombuffer(r[k], np.float32) * np.float32(r["rows"] / seen) for r in found) for k in ("z", "n"))
    return settings.weights(*state)


def toxicity(spark: SparkSession, weights: np.ndarray | None, text: Column | str) -> Column:
    """Column of scores from 0 to 1 for whole texts; an empty or null text has the bias alone."""
    if weights is None:
        return F.lit(0.0)
    at = np.flatnonzero(weights)
    compact = spark.sparkContext.broadcast((at, weights[at]))

    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        known, values = compact.value
        dense = np.zeros(BUCKETS, np.float32)
        dense[known] = values
        sums = []
        for text in texts:
            found = feature_buckets(text.as_py())
            sums.append(dense[np.unique(found[dense[found] != 0])].sum(dtype=np.float64))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -30, 30))), pa.float64())

    return of_batch(text)


def training_rows(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents that aren't held out.

    The rows are those whose ids have the smallest hashes, so a rerun learns from the same ones. Only
    their ids and labels are broadcast, which ``max_rows`` bounds. A document that has several labels, or
    several rows, is learned from with each. Other columns of either table are ignored.
    """
    chosen = (
        labels.filter(~held_out("doc_id") & F.col(label_col).isNotNull())
        .select(F.col("doc_id").alias("id"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").alias("own"), "text")
    return texts.join(F.broadcast(chosen), F.col("own") == F.col("id")).select("text", "label")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels that aren't held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    weights = fit(training_rows(docs, labels, "toxic", Ftrl().max_rows), "text", "label")
    score = toxicity(spark, weights, "text")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )
