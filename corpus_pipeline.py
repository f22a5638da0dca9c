"""Prepare the documents of a corpus for training, stage by stage.

Each stage works on everything that the one before it kept. Its result is written to the
shared folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm.bpe import checked_tokens, default_tokenizer_file
from crease.llm.decontaminate import drop_contaminated
from crease.llm.language import keep_identified
from crease.llm.passages import drop_repeated_passages
from crease.llm.simhash import drop_near_duplicates
from crease.storage import new_run_dir, read_back, write_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one copy of each passage that documents share."""
    return drop_repeated_passages(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote too much of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left; the token ids are kept, and each text is checked to decode to itself."""
    return checked_tokens(docs, default_tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark text", remove_benchmark_text),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, over the documents in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = read_back(spark, write_table(stage(spark, docs, data_dir), f"{folder}/{k}"))
    return docs
