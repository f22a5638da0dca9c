"""Quality rules by how far a document's make-up is from its language's.

Two histograms describe a text: its classes of characters, and its use of the
language's most common words. Each is compared with the language's reference by
the Jensen-Shannon distance. Short texts have noisy histograms, so a minimum
length guards each comparison and the allowed distance grows with the noise that the
length explains.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_CLASSES = 8  # lower case, upper case, digit, blank, line end, sentence mark, other ASCII, above ASCII


def _class_of(c: int) -> int:
    x = chr(c)
    if c > 127:
        return 7
    tests = (x.islower(), x.isupper(), x.isdigit(), x in " \t", x in "\n\r\v\f", x in ".,;:!?'\"()-")
    return next((k for k, yes in enumerate(tests) if yes), 6)


_CLASS = np.array([_class_of(c) for c in range(256)], np.uint8)
#: Lower-cased ASCII letters and bytes above ASCII belong to words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_MAX_COUNTED = 300_000  # different words that a task counts before it passes the counts on
_FLAGS = 2**25  # marks by text hash, 4 MB of bits: more of them send fewer texts to other tasks


@dataclass(frozen=True)
class Limits:
    """How much further than usual (of 0 to 1) a text may be from its language, and the lengths that needs."""

    classes: float = 0.13
    words: float = 0.1
    min_chars: int = 200
    min_words: int = 50
    common_words: int = 50
    languages: int = 1000


@dataclass(frozen=True)
class Reference:
    classes: np.ndarray
    words: dict[bytes, int]  # common word: its place in shares
    shares: np.ndarray  # of the common words, and of all others


def class_counts(raw: bytes) -> np.ndarray:
    of_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return np.bincount(_CLASS, of_byte, _CLASSES).astype(np.int64)


def js_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance (square root of the base-2 divergence) of two histograms."""
    a, b = a / a.sum(), b / b.sum()
    m = (a + b) / 2
    parts = (x[x > 0] @ np.log2(x[x > 0] / m[x > 0]) for x in (a, b))
    return float(np.sqrt(max(sum(parts) / 2, 0)))


def noise(bins: int, n: int) -> float:
    """The distance that a sample of ``n`` draws has from its own distribution, roughly."""
    return float(np.sqrt((bins - 1) / (8 * np.log(2) * n)))


def distances(text: str, references: list[Reference], limits: Limits) -> tuple[float | None, float | None]:
    """Excess distance from the nearest reference, for classes and for words; None where a guard applies."""
    raw, best = text.encode("utf-8", "replace"), (None, None)
    classes = class_counts(raw)
    if not references or classes.sum() < limits.min_chars:
        return best
    words = raw.translate(_LETTERS).split()
    for ref in references:
        by_class = max(js_distance(classes, ref.classes) - noise(_CLASSES, len(raw)), 0.0)
        by_word, bins = None, len(ref.shares)
        if len(words) >= limits.min_words and bins > 1:
            own = np.bincount([ref.words.get(w, bins - 1) for w in words], minlength=bins)
            by_word = max(js_distance(own, ref.shares) - noise(bins, len(words)), 0.0)
        if best[0] is None or by_class + (by_word or 0) < best[0] + (best[1] or 0):
            best = by_class, by_word
    return best


def words_in_repeats(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    keys = (h[:-2] * _ODD[0] + h[1:-1]) * _ODD[1] + h[2:]
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    if not same.any():  # equal windows have equal keys
        return 0
    at = order[np.concatenate((same, [False])) | np.concatenate(([False], same))].tolist()
    count = Counter(tuple(words[i : i + 3]) for i in at)
    hit = np.zeros(len(words), bool)
    for i in at:
        if count[tuple(words[i : i + 3])] > 1:
            hit[i : i + 3] = True
    return int(hit.sum())


def base_counts(text: str) -> dict[str, int]:
    """Plain counts of one text. Words are runs without white space, lines end at ``\\n``."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": words_in_repeats(words),
    }


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of character classes (``what`` is a number) and of words (with a blank before them), by language."""
    counts: Counter = Counter()
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            raw = text.encode("utf-8", "replace")
            counts.update({(lang, b"%d" % k): n for k, n in enumerate(class_counts(raw).tolist())})
            words = Counter(raw.translate(_LETTERS).split())
            counts.update({(lang, b" " + w): n for w, n in words.items()})
            if len(counts) > _MAX_COUNTED:
                yield _count_rows(counts)
                counts.clear()
    yield _count_rows(counts)


def _count_rows(counts: Counter) -> pa.RecordBatch:
    langs, whats = pa.array([k for k, _ in counts], pa.string()), pa.array([w for _, w in counts], pa.binary())
    return pa.RecordBatch.from_arrays([langs, whats, pa.array(list(counts.values()), pa.int64())], ["lang", "what", "n"])


def may_repeat(rows: DataFrame) -> Column:
    """Whether a row's ``print`` may be that of another row of its language too; never wrong where it says no.

    All prints that repeat set a mark in a fixed number of bits, by which every task tells
    apart the texts that it can count on its own.
    """
    repeated = rows.groupBy("lang", "print").count().filter("count > 1").select(F.pmod("print", F.lit(_FLAGS)).alias("at"))
    words = repeated.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")).alias("bits"))
    marks = np.zeros(_FLAGS // 64, np.int64)
    for word, bits in words.toLocalIterator():
        marks[word] = bits
    shared = rows.sparkSession.sparkContext.broadcast(marks)

    @F.arrow_udf("boolean")
    def marked(prints: pa.Array) -> pa.Array:
        at = prints.to_numpy() % _FLAGS
        return pa.array((shared.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return marked(F.col("print"))


def references(docs: DataFrame, limits: Limits) -> dict[str, Reference]:
    """Each language's histograms over all its different texts, so copies of a text count once.

    Only texts that may have copies move to other tasks; the rest is counted where it lies. The
    ``limits.languages`` languages with most text have a reference, if their texts together are as
    long as the guards ask of one text.
    """
    rows = docs.filter("lang is not null and text is not null").select(F.col("lang").cast("string").alias("lang"), "text")
    rows = rows.withColumn("print", F.xxhash64("text"))
    marked = may_repeat(rows.drop("text"))
    texts = rows.filter(~marked).unionByName(rows.filter(marked).distinct()).select("lang", "text")
    counts = texts.mapInArrow(_histograms, "lang string, what binary, n bigint").groupBy("lang", "what").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("word", F.substring("what", 1, 1) == F.lit(b" ")).checkpoint()
    largest = counts.filter("not word").groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").limit(limits.languages)
    counts = counts.join(F.broadcast(largest.select("lang")), "lang")
    classes: dict[str, np.ndarray] = {}
    for row in counts.filter("not word").collect():
        classes.setdefault(row["lang"], np.zeros(_CLASSES))[int(row["what"])] = row["n"]
    totals = dict(counts.filter("word").groupBy("lang").agg(F.sum("n")).collect())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "what"))
    common: dict[str, dict[bytes, int]] = {}
    top = counts.filter("word").withColumn("place", place).filter(F.col("place") <= limits.common_words)
    for row in top.orderBy("lang", "place").collect():
        common.setdefault(row["lang"], {})[bytes(row["what"][1:])] = row["n"]
    found = {}
    for lang, of in classes.items():
        if of.sum() >= limits.min_chars:
            words = common.get(lang, {}) if totals.get(lang, 0) >= limits.min_words else {}
            shares = np.array([*words.values(), max(totals.get(lang, 0) - sum(words.values()), 1)], np.float64)
            found[lang] = Reference(of, {w: k for k, w in enumerate(words)}, shares)
    return found


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FIELDS = ", ".join(f"{c}: bigint" for c in _COUNTS)


def measure(spark: SparkSession, found: dict[str, Reference], limits: Limits, text: Column, lang: Column) -> Column:
    """Column of a text's base counts, ``class_distance`` and ``word_distance``.

    A text is compared with its own language's reference, or with the nearest one if the language has none.
    """
    shared = spark.sparkContext.broadcast(found)

    @F.arrow_udf(f"struct<{_FIELDS}, class_distance: double, word_distance: double>")
    def of_batch(texts: pa.Array, langs: pa.Array) -> pa.Array:
        rows, known = [], shared.value
        for text, lang in zip(texts.to_pylist(), langs.to_pylist(), strict=True):
            refs = [known[lang]] if lang in known else list(known.values())
            row = base_counts(text or "")
            row["class_distance"], row["word_distance"] = distances(text or "", refs, limits)
            rows.append(row)
        columns = [pa.array([r[c] for r in rows], pa.int64()) for c in _COUNTS]
        columns += [pa.array([r[c] for r in rows], pa.float64()) for c in ("class_distance", "word_distance")]
        return pa.StructArray.from_arrays(columns, [*_COUNTS, "class_distance", "word_distance"])

    return of_batch(text, lang.cast("string"))


def quality_rules(docs: DataFrame, limits: Limits | None = None) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``, ``lang``) with counts, distances and verdict.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. ``kept``: the base rules passed, and neither distance exceeds by
    more than its limit what half of the language's different texts have. Copies of a text
    count once there and in the references, so a large group of them turns neither against
    other documents. A distance that a guard left out is no reason to drop.

    Documents without a language, and those of languages beyond the ``limits.languages`` with most text, are
    compared with the nearest reference, and with what half of them have.

    A null text has no words and fails. Very long texts are judged in full. Repeated rows are judged
    like others; further columns are ignored.
    """
    limits = limits or Limits()
    found = references(docs, limits)
    r = measure(docs.sparkSession, found, limits, F.col("text"), F.col("lang"))
    lang = F.col("lang").cast("string")
    ref = F.when(lang.isin(list(found)), lang)
    rows = docs.select("doc_id", ref.alias("ref"), F.xxhash64("text").alias("print"), r.alias("r"))
    rows = rows.select("doc_id", "ref", "print", "r.*").checkpoint()
    usual = rows.dropDuplicates(["ref", "print"]).groupBy("ref").agg(
        *[F.percentile_approx(f"{c}_distance", 0.5, 1000).alias(f"usual_{c}") for c in ("class", "word")]
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = F.coalesce(F.col("class_distance") > F.col("usual_class") + limits.classes, F.lit(False))
    far |= F.coalesce(F.col("word_distance") > F.col("usual_word") + limits.words, F.lit(False))
    return (
        rows.join(F.broadcast(usual.withColumnRenamed("ref", "of")), F.col("ref").eqNullSafe(F.col("of")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~far)
        .drop("ref", "print", "of", "usual_class", "usual_word")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like ordinary text of their language."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
