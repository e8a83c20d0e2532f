"""Every version of every sample with its validity interval, and how far corrections moved the vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.operators.model import table_model
from sparsereduce.plans.common import DECLARED_WIDTH, clean_condition, samples
from sparsereduce.plans.projection import EXPORTED_WIDTH, exported_matrix
from sparsereduce.plans.quality import sq_dist
from sparsereduce.plans.updates import OPS, SAMPLE_COLUMNS, feed

BASE_COLUMNS = ["split", "ad_id", "user_id", "logged_at"]


def versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The versions of samples: the base row, then one for each upsert, each until the sample's next change.

    ``changes`` may repeat deliveries. Of changes made to a sample at the same instant only the one with the greatest
    ``update_id`` counts; a delete ends a version. ``shown`` marks the version that was current at ``logged_at``.
    Base rows and changes are brought together once, by sample.
    """
    op = F.lower(F.trim("op"))
    content = F.max_by(F.struct(op.alias("op"), "label", "features"), "update_id").alias("made")
    known = changes.where(op.isin(*OPS)).groupBy("sample_id", "changed_at").agg(content)
    events = base.select("sample_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit("upsert").alias("op"), "label", "features",
                         F.struct(*BASE_COLUMNS).alias("base")).unionByName(
        known.select("sample_id", F.col("changed_at").alias("valid_from"), "made.*"), allowMissingColumns=True)
    in_time = Window.partitionBy("sample_id").orderBy(F.asc_nulls_first("valid_from"))
    held = events.select(
        "*",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.count(F.when(F.col("op") == "upsert", 1)).over(in_time).cast("int").alias("version"),
        F.first("base").over(in_time).alias("of"),
    ).where(F.col("op") == "upsert")
    at = F.col("of.logged_at")
    shown = at.isNotNull() & (F.col("valid_from").isNull() | (at >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    columns = [F.col(f"of.{c}") if c in BASE_COLUMNS else F.col(c) for c in SAMPLE_COLUMNS[1:]]
    return held.select("sample_id", "version", "valid_from", "valid_to", shown.alias("shown"), *columns)


def sample_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every sample with the period it held, written and read back.

    Rows with ``shown`` are the samples as they were when the impression was logged, for training without hindsight.
    """
    return S.written(versions(samples(spark, tables_dir), feed(spark, tables_dir)), "sample-versions")


def correction_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each correction moved its sample, in the original space and in that of the exported matrix.

    Only corrections that replace a version at once count, and only if both vectors are free of defects.
    """
    held = versions(samples(spark, tables_dir), feed(spark, tables_dir))
    usable = clean_condition() & ~F.exists("features.values", lambda x: F.abs(x) == float("inf"))
    held = held.select("sample_id", "version", "valid_from", "valid_to", F.when(usable, F.col("features")).alias("new"))
    in_order = Window.partitionBy("sample_id").orderBy("version")
    pairs = held.select(
        "sample_id", "version", F.col("valid_from").alias("changed_at"), "new",
        F.lag("new").over(in_order).alias("old"), F.lag("valid_to").over(in_order).alias("ended"),
    ).where((F.col("ended") == F.col("changed_at")) & F.col("old").isNotNull() & F.col("new").isNotNull())
    model = table_model(exported_matrix(spark, tables_dir), DECLARED_WIDTH, EXPORTED_WIDTH)
    moved = pairs.select(
        "sample_id", "version", "changed_at", F.sqrt(sq_dist(F.col("old"), F.col("new"))).alias("dist"),
        model.projection(spark, "old").alias("old"), model.projection(spark, "new").alias("new"),
    )
    return moved.select("sample_id", "version", "changed_at", "dist", F.sqrt(sq_dist(F.col("old"), F.col("new"))).alias("proj_dist"))
