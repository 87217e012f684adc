"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept; ``run`` writes every
stage's result to the shared checkpoint folder and reads it again, so a lost
executor costs a stage's unfinished tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.llm.contamination import drop_leaks
from paytally.llm.near_duplicates import keep_one_of_each_group
from paytally.llm.quality import keep_good_documents
from paytally.llm.secrets import hide_secrets
from paytally.llm.sequence_packing import pack_sequences
from paytally.llm.text import documents
from paytally.llm.tokens import tokenizer_file
from paytally.operators.joins import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops poor documents and takes lines out that a host repeats everywhere."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return drop_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blanks out passwords, keys and tokens."""
    return hide_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return pack_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the folder's documents."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
