"""Place documents on shards with a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own. The
shards take turns claiming their next free slot until the table is full. Each gets
an equal share, and when a shard joins or leaves, few slots change hands.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, at least a hundred times the number of shards, so that shares differ by a hundredth at most.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that owns each slot."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need different names, and no more of them than slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    at = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owner, left = [-1] * slots, slots
    while True:
        for k in range(len(shards)):
            while owner[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % slots
            owner[at[k]] = k
            left -= 1
            if not left:
                return np.array(owner)


def place(docs: DataFrame, shards: Sequence[str], id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``(id, slot, shard)`` per row of ``docs``, by the id's hash.

    The table that is broadcast has ``slots`` rows, whatever the input's size. Rows with equal ids
    share a shard. Rows without an id are spread by a hash of their other columns, so
    many of them don't end up together.
    """
    spark, owner = docs.sparkSession, lookup_table(shards, slots)
    table = spark.createDataFrame([(k, shards[s]) for k, s in enumerate(owner.tolist())], "slot long, shard string")
    others = [F.col(c) for c, kind in docs.dtypes if c != id_col and "map<" not in kind]
    key = F.when(F.col(id_col).isNull(), F.xxhash64(*others, F.lit(0))).otherwise(F.xxhash64(id_col))
    rows = docs.select(F.col(id_col).alias("id"), F.pmod(key, F.lit(slots)).alias("slot"))
    return rows.join(F.broadcast(table), "slot").select(F.col("id").alias(id_col), "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """Where every document goes among 256 training shards."""
    return place(spark.read.parquet(f"{data_dir}/documents.parquet"), [f"shard-{k:05d}" for k in range(shards)])
