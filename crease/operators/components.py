"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
    return (
        both.join(least, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    moved = edges.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: Column | str, b: Column | str) -> DataFrame:
    """``(node, component)`` for every node that an edge links to another one.

    ``component`` is the smallest node reachable. Alternating large-star and
    small-star steps halve the distance to that node, so the number of rounds
    grows with the logarithm of the longest chain and needs no limit. A node's
    neighbours are never gathered: each step joins the edges with one minimum
    per node. These are stored first, so both sides of the join are dealt out anew and adaptive
    execution can split the rows of a node with very many edges. Each round is
    checkpointed to the shared folder.

    Edges with a null end and edges from a node to itself are ignored; repeated
    edges count once; no edge gives an empty table.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    links = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("apart"))
        .filter("apart")
        .select("u", "v")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        now = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
        links = _small_star(_large_star(links)).checkpoint()
