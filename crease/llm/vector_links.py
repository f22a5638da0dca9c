"""Link embedding vectors within an angle of each other: an exact range join over pivots.

Pivots split the vectors of a label into cells, each vector going to its nearest pivot. By the triangle
inequality, a vector can only have partners in cells that lie within the angle of it, so it is copied
to those and no others. Every two cells with such a border are then joined on their own. Cells of more
than a set size are cut into parts, so no task holds more than two parts, whatever the vectors are like.

How much the pivots save depends on the data. Vectors that gather in groups or near few directions
meet few others; evenly spread ones of many dimensions are close to every border, and
most parts are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.components import connected_components

_BLOCK = 512  # rows of one part that are compared with the other part at once
_TIE = 1e-9  # cosines this close count as equal, so that rounding never moves a vector between cells


@dataclass(frozen=True)
class Cells:
    """Vectors in a part; cells there are at most. Beyond ``size * most`` vectors, parts grow."""

    size: int = 2048
    most: int = 16_384


@dataclass
class Pivots:
    """The cells of one group of vectors: directions, and from the second pass on parts and widest angles."""

    directions: np.ndarray
    parts: np.ndarray
    widest: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell, the first of equally near ones, and the cosines to all pivots."""
        cosines = vectors @ self.directions.T
        return np.argmax(cosines >= cosines.max(axis=1, keepdims=True) - _TIE, axis=1), cosines

    def in_reach(self, own: np.ndarray, cosines: np.ndarray, angle: float) -> np.ndarray:
        """Which cells may hold a partner of which vector.

        A partner in another cell is nearer to that cell's pivot, so the vector is within ``angle`` of the border
        half-way between both pivots. And it is no further from the pivot than the cell's widest angle and ``angle``.
        """
        apart = np.sqrt(np.maximum(2 - 2 * self.directions @ self.directions.T, 0))[own]
        ahead = np.take_along_axis(cosines, own[:, None], 1) - cosines
        near = ahead <= np.sin(angle) * apart + 10 * _TIE
        near &= np.arccos(np.clip(cosines, -1, 1)) <= self.widest + angle + 1e-4
        near[np.arange(len(own)), own] = True
        return near


def unit_rows(vectors: pa.ListArray) -> np.ndarray:
    """The vectors, all of one size, scaled to length 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_group(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    groups = batch.column("group").to_numpy()
    for g in np.unique(groups):
        yield int(g), batch.filter(pa.array(groups == g))


def _measure(pivots: dict[int, Pivots]) -> Callable:
    """Count each cell's vectors and find its widest angle."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g, rows in _by_group(batch):
                own, cosines = pivots[g].nearest(unit_rows(rows.column("vector")))
                angles, n = np.arccos(np.clip(cosines[np.arange(len(own)), own], -1, 1)), len(pivots[g].directions)
                widest, count = np.zeros(n), np.bincount(own, minlength=n)
                np.maximum.at(widest, own, angles)
                at = np.flatnonzero(count)
                columns = [pa.array([g] * len(at), pa.int64()), pa.array(at, pa.int64()), pa.array(count[at]), pa.array(widest[at])]
                yield pa.RecordBatch.from_arrays(columns, ["group", "cell", "n", "widest"])

    return measure


def _deal(pivots: dict[int, Pivots], angle: float) -> Callable:
    """Send each vector to every pair of parts in which it may have a partner."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g, rows in _by_group(batch):
                p, keys = pivots[g], rows.column("key").to_numpy()
                own, cosines = p.nearest(unit_rows(rows.column("vector")))
                first = np.concatenate(([0], np.cumsum(p.parts)))
                mine = first[own] + keys % p.parts[own]
                near = np.repeat(p.in_reach(own, cosines, angle), p.parts, axis=1)
                for part in range(first[-1]):
                    at = np.flatnonzero(near[:, part])
                    if len(at):
                        pair = [np.minimum(mine[at], part), np.maximum(mine[at], part)]
                        yield pa.RecordBatch.from_arrays(
                            [*rows.take(pa.array(at)).columns, *map(pa.array, pair), pa.array(mine[at] == pair[1])],
                            [*rows.schema.names, "low", "high", "upper"],
                        )

    return deal


class _Forest:
    """Connected sets of rows; a set's root is its first row."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            x, y, a, b = x[apart], y[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def _join(least_cosine: float) -> Callable:
    def join(rows: pa.Table) -> pa.Table:
        """Links of the vectors of two parts (or within one): how many each has, and one of those it is connected with."""
        rows = rows.combine_chunks().sort_by("upper")
        vectors, copies = unit_rows(rows.column("vector").combine_chunks()), rows.column("copies").to_numpy()
        within = rows.column("low")[0] == rows.column("high")[0]
        low = len(rows) if within else len(rows) - int(np.count_nonzero(rows.column("upper")))
        start = 0 if within else low
        links, forest = np.zeros(len(rows), np.int64), _Forest(len(rows))
        for at in range(0, low, _BLOCK):
            stop = min(at + _BLOCK, low)
            near = vectors[at:stop] @ vectors[start:].T >= least_cosine
            if within:
                near[np.arange(stop - at), np.arange(at, stop)] = False
            links[at:stop] += near @ copies[start:]
            if not within:
                links[start:] += copies[at:stop] @ near
            a, b = np.nonzero(near)
            forest.join(a + at, b + start)
        keys, at = rows.column("key").to_numpy(), np.flatnonzero(links)
        return pa.table({"key": keys[at], "links": links[at], "near": keys[forest.root[at]]})

    return join


def _cells(nodes: DataFrame, cells: Cells) -> tuple[DataFrame, dict[int, Pivots]]:
    """Groups too large for one part, with their number, and the pivots of each: a fixed share of its vectors."""
    size = max(cells.size, -(-nodes.count() // cells.most))
    large = nodes.groupBy("label", "length").count().filter(F.col("count") > size).drop("count").collect()  # at most cells.most
    groups = nodes.sparkSession.createDataFrame(
        [(k, *row) for k, row in enumerate(large)], nodes.select(F.lit(0).cast("bigint").alias("group"), "label", "length").schema
    )
    mine = nodes.join(F.broadcast(groups), ["label", "length"])
    found: dict[int, list] = {k: [] for k in range(len(large))}
    for g, vector in mine.filter(F.pmod(F.xxhash64("vector"), F.lit(size)) == 0).select("group", "vector").toLocalIterator():
        found[g].append(vector)
    pivots = {}
    for g, vectors in found.items():
        vectors = vectors or [[1.0] * large[g]["length"]]  # any direction can be a pivot
        directions = unit_rows(pa.array(vectors, pa.list_(pa.float64())))
        pivots[g] = Pivots(directions, np.ones(len(directions), np.int64), np.zeros(len(directions)))
    measured = mine.select("group", "vector").mapInArrow(_measure(pivots), "group bigint, cell bigint, n bigint, widest double")
    for g, cell, n, widest in measured.groupBy("group", "cell").agg(F.sum("n"), F.max("widest")).collect():
        pivots[g].parts[cell], pivots[g].widest[cell] = -(-n // size), widest
    return groups, pivots


def _links(nodes: DataFrame, least_cosine: float, cells: Cells) -> DataFrame:
    """``(key, links, near)``: links of each vector of ``nodes`` that has any, in parts to sum up."""
    groups, pivots = _cells(nodes, cells)
    columns = ["key", "label", "length", "copies", "vector"]
    small = nodes.join(F.broadcast(groups), ["label", "length"], "left_anti")
    units = small.select(*columns, F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high"), F.lit(False).alias("upper"))
    if pivots:
        large = nodes.join(F.broadcast(groups), ["label", "length"]).select(*columns, "group")
        extra = large.select("*", F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high"), F.lit(False).alias("upper"))
        units = units.unionByName(large.mapInArrow(_deal(pivots, float(np.arccos(least_cosine))), extra.schema).drop("group"))
    return units.groupBy("label", "length", "low", "high").applyInArrow(_join(least_cosine), "key bigint, links bigint, near bigint")


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least_cosine: float = 0.93,
    cells: Cells | None = None,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row: how many other vectors are near, and the smallest id of its set.

    Two vectors are linked if their labels are equal and their cosine is ``least_cosine`` (above 0) or
    more; sets are what links connect. ``kept`` marks the row that gives its set the name. No pair is missed.

    Vectors that are null, empty or zero, or hold a null or a component that isn't finite, are linked with nothing,
    and neither are rows without a label. Vectors of different lengths aren't linked. Rows that repeat a vector are
    linked with each other, also if they repeat its id. A null id names a set only if all its ids are null. Other
    columns are ignored; an empty table gives an empty one.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    nodes = (
        rows.filter(usable)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("length", F.size("vector"))
        .withColumn("key", F.monotonically_increasing_id())
        .checkpoint()
    )
    found = _links(nodes, least_cosine, cells or Cells()).checkpoint()
    sets = connected_components(found, "key", "near").withColumnRenamed("node", "key")
    known = nodes.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(sets, "key", "left")
    known = known.filter("links > 0 or copies > 1").withColumn("component", F.coalesce("component", "key"))
    names = known.groupBy("component").agg(F.min("first").alias("name"))
    linked = (
        known.join(names, "component")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "name")
        .checkpoint()  # so that Spark can split the rows of a vector that very many rows have
    )
    return rows.join(linked, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("name", "id").alias("component_id"),
        F.coalesce("name", "id").eqNullSafe(F.col("id")).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
