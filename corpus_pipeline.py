"""Cleaning and packing a corpus: quality rules, near copies, repeated passages, benchmark leaks, packing.

Each stage takes (spark, docs, source_dir) and returns a table, which is written before the next
stage reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemart.llm import decontamination, packing, quality_rules, repeats, simhash
from telemart.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without strings of 200 bytes that occur more than once."""
    return repeats.without_repeats(docs, length=200)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    return decontamination.drop_leaking_documents(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the documents in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", good_documents),
    ("simhash_near_dedup", distinct_documents),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``source_dir``; returns what the last one makes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), "corpus", name)
    return docs
