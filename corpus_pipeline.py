"""Prepare the documents table for training: five stages, each on what the one before kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. :func:`run`
writes each stage's result to shared storage and reads it back for the next, so
a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradescreen.llm import bpe, decontamination, language_id, near_dedup, quality_rules
from tradescreen.llm.queries import tokenizer_file
from tradescreen.llm.text import read_table, set_batch_rows, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    set_batch_rows(spark)
    return language_id.with_known_language(docs, language_id.language_dictionaries(docs))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return quality_rules.with_good_quality(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    set_batch_rows(spark)
    return near_dedup.without_near_duplicates(docs, shingle_words=5, similarity=0.8)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to."""
    set_batch_rows(spark)
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn, from the whole documents table to its token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
