"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's fingerprint is the bitwise majority of its word shingles' hashes.
Fingerprints within a small Hamming distance are found with *covering* tables:
each table compares the bits that one mask keeps, and the masks are built so that
any two fingerprints within the radius agree under at least one of them. No link
can be missed, unlike with random bit sampling.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.components import connected_components

BITS = 64
SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    join, digest = b" ".join, xxhash.xxh64_digest
    shingles = zip(*(words[k : len(words) - size + 1 + k] for k in range(size)), strict=True)
    hashes = np.frombuffer(b"".join([digest(join(s), SEED) for s in shingles]), np.uint8)
    ones, count = np.zeros(BITS, np.int64), len(hashes) // 8
    for at in range(0, len(hashes), 8 * 65536):
        ones += np.unpackbits(hashes[at : at + 8 * 65536]).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Column of fingerprints (bigint) over whole texts."""

    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py(), shingle_words) for x in texts], pa.int64())

    return of_batch(text)


def covering_masks(radius: int) -> list[int]:
    """``2**(radius+1) - 1`` signed masks, one of which hides any ``radius`` bit positions.

    Every bit position gets a non-zero vector of ``radius + 1`` bits. The mask of
    a non-zero vector ``v`` keeps the positions whose vector has an odd number of
    bits in common with ``v``. To hide ``radius`` given positions, ``v`` must meet
    ``radius`` linear equations in ``radius + 1`` unknowns: a non-zero solution exists.
    """
    span = 2 ** (radius + 1)
    vector = [1 + i % (span - 1) for i in range(BITS)]
    masks = [sum(1 << i for i in range(BITS) if (vector[i] & v).bit_count() % 2) for v in range(1, span)]
    return [_signed(m) for m in masks]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(hidden: int, count: int) -> list[int]:
    """All ways to change ``count`` of the ``hidden`` bits."""
    places = [k for k in range(BITS) if hidden >> k & 1]
    return [_signed(sum(1 << k for k in at)) for at in combinations(places, count)]


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at ``radius`` or fewer differing bits.

    ``prints`` holds distinct values in column ``fp``. Two of them within the radius share a bucket
    in a table whose mask hides all bits in which they differ. There, some value lies half-way between
    them. So in each table, a fingerprint that isn't alone in its bucket goes to all values
    within half the radius that differ in hidden bits only, and every such meeting point links its
    visitors. A meeting point has few possible visitors, so a crowded bucket is never compared pair by pair.
    """
    masks = covering_masks(radius)
    keys = F.array(*[F.struct(F.lit(k).alias("table"), F.lit(m).alias("mask")) for k, m in enumerate(masks)])
    rows = prints.select("fp", F.explode(keys).alias("x")).select(
        "fp", F.col("x.table").alias("table"), F.col("fp").bitwiseAND(F.col("x.mask")).alias("bucket")
    )
    shared = (
        rows.groupBy("table", "bucket")
        .agg(F.min("fp").alias("lo"), F.max("fp").alias("hi"))
        .filter("lo != hi")
        .select("table", "bucket")
        .checkpoint()  # so both sides of the join are dealt out anew and Spark can split a crowded bucket
    )
    found = rows.join(shared, ["table", "bucket"], "left_semi")

    def visits(counts: list[int], near: bool) -> DataFrame:
        steps = F.array(*[F.array(*[F.lit(x) for n in counts for x in _flips(~m, n)]) for m in masks])
        return found.select("fp", "table", F.explode(F.get(steps, F.col("table"))).alias("x"), F.lit(near).alias("near"))

    met = visits(list(range(radius // 2 + 1)), True)
    if radius % 2:
        met = met.unionByName(visits([radius // 2 + 1], False))
    return (
        met.groupBy("table", F.col("fp").bitwiseXOR(F.col("x")).alias("point"))
        .agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("a"), F.collect_list("fp").alias("all"))
        .filter("size(all) > 1 and a is not null")
        .select("a", F.explode("all").alias("b"))
        .filter("a != b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row ``(id, fingerprint, component_id)`` per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included. ``fingerprint`` is 16 lowercase hexadecimal digits.

    A null or empty text has fingerprint zero and is linked like any other. Rows
    with a repeated id each keep their row; a null id takes part in links but
    never names a component unless all its ids are null. Other columns are ignored.
    """
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    linked = connected_components(close_links(distinct.select("fp"), radius), "a", "b")
    known = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", "copies", F.coalesce("component", "fp").alias("component"), F.col("component").isNotNull().alias("joined")
    )
    named = known.filter("joined").groupBy("component").agg(F.min("first").alias("name"))
    groups = (
        known.filter("joined or copies > 1")
        .join(named, "component", "left")
        .select("fp", F.coalesce("name", "first").alias("name"))
        .checkpoint()  # so that Spark can split the rows of a fingerprint that very many documents have
    )
    return prints.join(groups, "fp", "left").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.coalesce("name", "id").alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents: three-word shingles, at most two differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by id and text, so different texts under one id are judged each by itself.
    Of rows with equal ids and texts one stays. A document without an id stays only if its
    group has none with an id.
    """
    own = F.struct(F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"))
    groups = near_duplicates(docs.select(own.alias("key"), F.col(text_col).alias("text")), "key", "text")
    rows = groups.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("first")).filter("key != first or n > 1")
    single = docs.join(rows, own == rows["key"], "left_anti")
    repeated = rows.filter("key = first").select("key")
    return single.unionByName(docs.join(repeated, own == repeated["key"], "left_semi").dropDuplicates([id_col, text_col]))
