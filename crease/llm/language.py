"""Language identification with error-correcting output codes.

Each language gets a binary codeword. One n-gram classifier per bit decides
between the languages with a 1 and those with a 0 there, so a few wrong bits
still leave the right codeword nearest. Decoding weighs each bit's loss by how well
that bit tells the language apart, and reports how clear the decision was.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.splits import held_out

BUCKETS = 4096
UNDETERMINED = "und"
#: More labels than this are no language column.
MAX_LANGUAGES = 1000
#: A decision with a lower score counts as ambiguous.
CLEAR_SCORE = 0.6
_UNIT = 10**12  # relative frequencies are summed as integers, so the order of the sum doesn't matter
#: Lower-cased ASCII letters and bytes above ASCII stay; everything else is a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
_BLANK = (32 * (961 + 31 + 1) * 40503 & 0xFFFFFFFF) >> 4 & BUCKETS - 1


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's letter trigrams (as bytes) in hashed buckets."""
    raw = np.frombuffer(f" {text} ".encode("utf-8", "replace").translate(_LETTERS), np.uint8).astype(np.uint32)
    keys = (raw[:-2] * 961 + raw[1:-1] * 31 + raw[2:]) * np.uint32(40503) >> 4 & np.uint32(BUCKETS - 1)
    counts = np.bincount(keys, minlength=BUCKETS)
    counts[_BLANK] = 0
    return counts


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of +1 and -1, far apart: all splits of up to 5 languages, else the best of random codes."""
    if n <= 5:
        splits = range(1, 2 ** max(n - 1, 0))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(n)], np.int8).reshape(n, len(splits))
    bits, rng = 15 + 4 * math.ceil(math.log2(n)), np.random.default_rng(seed)
    best, apart = None, -1
    for _ in range(50):
        code = rng.choice(np.array([-1, 1], np.int8), (n, bits))
        code[0] = np.where(np.abs(code.sum(axis=0)) == n, -code[0], code[0])  # every bit has two sides
        near = (bits - code.astype(np.int32) @ code.T.astype(np.int32)) // 2 + np.eye(n, dtype=np.int32) * bits
        if near.min() > apart:
            best, apart = code, near.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray  # language x bit, +1 or -1
    weights: np.ndarray  # bucket x bit: log-odds of an n-gram for the +1 side
    trust: np.ndarray  # language x bit: each bit's share in a language's loss

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest codeword's language, and its share (0 to 1) against the others."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        counts = ngram_counts(text)
        seen = max(int(counts.sum()), 1)
        margin = counts @ self.weights / seen * min(seen, 40)
        loss = (self.trust * np.logaddexp(0, -self.codes * margin)).sum(axis=1)
        share = np.exp(loss.min() - loss)
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: each language's summed relative n-gram frequencies."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts = ngram_counts(text or "")
            if total := int(counts.sum()):
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))[:] += counts * _UNIT // total
    for lang, all_of in sums.items():
        at = np.flatnonzero(all_of)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(all_of[at])], ["lang", "bucket", "n"])


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from every row with a language; rows without one, or without letters, teach nothing.

    Of more than ``MAX_LANGUAGES`` different labels, those with most documents are learned.
    Only one number per language and n-gram bucket reaches the driver.
    """
    rows = docs.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), text_col)
    sums = (
        rows.mapInArrow(_profiles, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum(F.col("n").cast("decimal(38,0)")).cast("double").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "n")).alias("of"), F.sum("n").alias("size"))
        .orderBy(F.desc("size"), "lang")
        .limit(MAX_LANGUAGES)
        .collect()
    )
    sums.sort(key=lambda r: r["lang"])
    shares = np.zeros((len(sums), BUCKETS))
    for k, row in enumerate(sums):
        shares[k, [x["bucket"] for x in row["of"]]] = [x["n"] for x in row["of"]]
    shares = shares / shares.sum(axis=1, keepdims=True) + 1e-6
    codes = codewords(len(sums))
    ones = codes > 0
    sides = [(side.T @ shares) / np.maximum(side.sum(axis=0), 1)[:, None] for side in (ones, ~ones)]
    weights = (np.log(sides[0]) - np.log(sides[1])).T
    weights[_BLANK] = 0
    trust = np.maximum(codes * (shares @ weights), 1e-3)
    trust = trust / trust.sum(axis=1, keepdims=True) * codes.shape[1] if codes.size else trust
    return LanguageModel(tuple(r["lang"] for r in sums), codes, weights, trust)


def identify(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """Column ``struct<lang_pred, score, ambiguous>`` for whole texts.

    A null text and a text without a letter are ``und`` with score 0, and ambiguous.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([lang for lang, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64()),
                pa.array([score < CLEAR_SCORE for _, score in found], pa.bool_()),
            ],
            ["lang_pred", "score", "ambiguous"],
        )

    return of_batch(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.filter(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), identify(spark, model, "text").alias("r")).select(
        "doc_id", "held_out", "r.*"
    )


def keep_identified(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` without those whose language can't be told: no letters, or an ambiguous decision."""
    model = fit(docs.filter(~held_out(id_col)), lang_col, text_col)
    return docs.filter(~identify(docs.sparkSession, model, text_col)["ambiguous"])
