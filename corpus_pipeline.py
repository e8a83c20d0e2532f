"""From raw documents to a training mix, one written table after the other.

Toxic documents go, one document of each group of near copies stays, repeated passages are cut out, documents
that hold test items go, and what is left is mixed by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce.llm import backoff_model, decontaminate, mixing, simhash, suffix_dedup, toxicity
from sparsereduce.llm.tables import stored
from sparsereduce.session import table

#: Documents with at least this toxicity score are rejected.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity score is below the limit. A quarter of the labels is kept for tests."""
    held_out = backoff_model.in_fold(F.col("doc_id"), 4, 2)
    model = toxicity.learn(docs, table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = simhash.near_copies(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def whole_characters(data: Column) -> Column:
    """Bytes as text without the characters of which only a part is there.

    Spark puts U+FFFD in the place of such parts. Those that the text itself holds are written as two others meanwhile.
    """
    text = data.cast("string")
    for written, meanwhile in (("\0", "\0a"), ("\ufffd", "\0b")):
        text = F.replace(text, F.lit(written), F.lit(meanwhile))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for written, meanwhile in (("\ufffd", "\0b"), ("\0", "\0a")):
        text = F.replace(text, F.lit(meanwhile), F.lit(written))
    return text


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the 50-byte strings of earlier ones.

    A character that lost some of its bytes goes as a whole. A document of which nothing is left stays, empty.
    """
    left = whole_characters(F.col("kept"))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(left)
    cut = suffix_dedup.remove_repeats(docs).withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no test item."""
    return decontaminate.remove_leaked(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The order in which the documents are read in training."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark", drop_leaked),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
