"""Similarity search among samples in the reduced space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.operators.model import table_model
from sparsereduce.operators.nearest import nearest
from sparsereduce.plans.common import DECLARED_WIDTH, clean_condition, samples
from sparsereduce.plans.projection import EXPORTED_WIDTH, exported_matrix


def similar_samples(spark: SparkSession, tables_dir: str, kept: Column) -> DataFrame:
    """For every validation sample the five training samples whose projections lie closest.

    Samples with a defective vector take no part, nor do those whose projection isn't ``kept``.
    """
    finite = ~F.exists("features.values", lambda x: F.abs(x) == float("inf"))
    rows = samples(spark, tables_dir, where=clean_condition() & finite & F.col("split").isin("train", "valid"))
    model = table_model(exported_matrix(spark, tables_dir), DECLARED_WIDTH, EXPORTED_WIDTH)
    reduced = model.transform(rows.select(F.col("sample_id").alias("id"), "split", "features"))
    reduced = S.written(reduced.select("id", "split", "features.indices", "features.values"), "reduced").where(kept)
    found = nearest(reduced.where("split = 'valid'"), reduced.where("split = 'train'"), EXPORTED_WIDTH)
    return found.withColumnRenamed("id", "sample_id")


def projected_nearest_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five training samples closest to every validation sample, samples with an empty projection included."""
    return similar_samples(spark, tables_dir, F.lit(True))


def projected_nearest_nonempty_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same among samples whose projection has at least one component."""
    return similar_samples(spark, tables_dir, F.size("indices") > 0)
