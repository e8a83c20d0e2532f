"""The operators of this package applied to whole tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce.llm import (
    backoff_model, decontaminate, divergence, line_dedup, mixing, phrase_dedup, ranked_search, simhash, suffix_dedup, token_files,
    toxicity, vector_dedup, warc,
)
from sparsereduce.session import fresh_folder, table


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_copies(table(spark, tables_dir, "documents"), words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages of earlier documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return phrase_dedup.remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted in flat token files of a multilingual vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_files.document_token_counts(table(spark, tables_dir, "documents"), ranks)


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading order that evens out the sources, none of them read more than four times as often as another."""
    return mixing.mix(table(spark, tables_dir, "documents"), max_repeats=4.0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least 80% of the five-word shingles of a benchmark item."""
    return decontaminate.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def warc_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record reads after it was written to an archive."""
    index = warc.write_archives(table(spark, tables_dir, "pages"), fresh_folder(spark, "archives"))
    return warc.read_records(index, payloads=False).withColumnRenamed("page", "page_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out quarter."""
    held_out = backoff_model.in_fold(F.col("doc_id"), 4, 2)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def backoff_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model of those outside the held-out seventh."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return backoff_model.score_texts(docs, backoff_model.in_fold(F.col("doc_id"))).drop("text")


def vector_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vector its links to vectors of the same label with a cosine of at least 0.93, and its group."""
    return vector_dedup.near_vectors(table(spark, tables_dir, "embeddings"), least=0.93)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines of earlier documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that stand out in each."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))
