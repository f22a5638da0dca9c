"""Count tokens per document in flat token files that have no index.

A flat file is one long row of token ids, with an end-of-document id behind each
document. Files are read in blocks, each searched for that id at once. Documents that
cross blocks are put together from one small row per block with a prefix scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.files import open_fs

BLOCK_TOKENS = 4 << 20
#: Blocks that one step of the prefix scan takes together.
GROUP = 1024


def _scan(end_id: int, token_type: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where the end marks of each block are, counted in tokens from the file's start."""
        width = np.dtype(token_type).itemsize
        for batch in batches:
            for file, block, start, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, inner = open_fs(file)
                with store.open_input_file(inner) as f:
                    ids = np.frombuffer(f.read_at(tokens * width, start * width), token_type)
                ends = pa.array([np.flatnonzero(ids == end_id) + start], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block]), ends], ["file", "block", "ends"])

    return scan


def count_tokens(files: DataFrame, end_id: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(file, doc, start, n_tokens, complete)`` per document of ``files`` (``file``, ``bytes``).

    ``doc`` counts a file's documents from 0, ``start`` is the first token's place and ``n_tokens``
    leaves out the end mark. Tokens behind a file's last mark are a document that isn't
    ``complete``. Neighbouring marks have an empty document between them. A file listed twice counts
    once; rows without a file or size, and files of no whole token, give nothing.
    """
    width = np.dtype(token_type).itemsize
    sizes = files.filter("file is not null and bytes is not null").groupBy("file").agg(F.max("bytes").alias("bytes"))
    sizes = sizes.select("file", F.floor(F.col("bytes") / width).alias("tokens")).filter("tokens > 0")
    blocks = sizes.select("file", "tokens", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
    start = F.col("block") * block_tokens
    blocks = blocks.select("file", "block", start.alias("start"), F.least(F.lit(block_tokens), F.col("tokens") - start).alias("tokens"))
    spread = blocks.repartition("file", "block")
    found = spread.mapInArrow(_scan(end_id, token_type), "file string, block bigint, ends array<bigint>").checkpoint()

    per_block = found.select(
        "file", "block", F.floor(F.col("block") / GROUP).alias("group"), F.size("ends").alias("n"), F.array_max("ends").alias("last")
    )
    before = Window.partitionBy("file", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_group = per_block.select("file", "block", "group", F.sum("n").over(before).alias("n"), F.max("last").over(before).alias("last"))
    earlier = Window.partitionBy("file").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = per_block.groupBy("file", "group").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    groups = groups.select("file", "group", F.sum("n").over(earlier).alias("n0"), F.max("last").over(earlier).alias("last0"))
    carried = in_group.join(groups, ["file", "group"]).select(
        "file",
        "block",
        (F.coalesce("n", F.lit(0)) + F.coalesce("n0", F.lit(0))).alias("docs"),
        F.coalesce("last", "last0", F.lit(-1)).alias("mark"),
    )
    ended = (
        found.join(carried, ["file", "block"])
        .select("file", "docs", F.concat(F.array("mark"), "ends").alias("marks"), F.posexplode("ends").alias("k", "end"))
        .select("file", (F.col("docs") + F.col("k")).alias("doc"), (F.col("marks")[F.col("k")] + 1).alias("start"), "end")
        .select("file", "doc", "start", (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("complete"))
    )
    totals = per_block.groupBy("file").agg(F.sum("n").alias("doc"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
    rest = (
        sizes.join(totals, "file")
        .select("file", "doc", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False).alias("complete"))
        .filter("n_tokens > 0")
    )
    return ended.unionByName(rest)
