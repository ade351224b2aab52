"""Corpus queries with production settings: each takes (spark, data_dir) and returns a whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescreen.llm import (bpe, decontamination, embedding_dedup, language_id, lm_scoring, near_dedup, quality_classifier, quality_rules,
                             source_divergence, warc)
from tradescreen.llm import token_counts as tokens
from tradescreen.llm.text import id_remainder, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a 32,000-piece vocabulary, and which exceed a 4,096-token window."""
    return tokens.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = quality_classifier.train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (quality_classifier.score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of the dictionaries."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    dictionaries = language_id.language_dictionaries(docs.where(~held_out))
    return (language_id.identify_languages(docs, dictionaries)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2, similarity=0.8)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontamination.benchmark_overlaps(read_table(spark, data_dir, "documents"),
                                              read_table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from indexed WARC archives that were written from the pages."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.read_archives(warc.normalise_archives(archives))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a tenth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    model = lm_scoring.train_model(docs.where(~held_out))
    return (lm_scoring.score_documents(docs, model)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that mark each source."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of the same label whose cosine is at least 0.93."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
