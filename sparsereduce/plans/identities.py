"""The reduction with identities: every ad and every user gets a position of its own beside the hashed features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.functions.vectors import make_vector
from sparsereduce.operators.model import SparseProjectionModel
from sparsereduce.plans.common import DECLARED_WIDTH, flat, global_rank, samples
from sparsereduce.plans.profile import refusal
from sparsereduce.plans.projection import default_spec

KINDS = ("ad_id", "user_id")


def positions(rows: DataFrame, first: int) -> tuple[DataFrame, int]:
    """``kind, id, position`` for the distinct ids of each kind, ascending from ``first`` on, and the position after the last."""
    found = []
    for kind in KINDS:
        ids = rows.where(F.col(kind).isNotNull()).select(F.col(kind).alias("id")).distinct()
        ranked = S.written(global_rank(ids, [F.col("id")]), "positions")
        found.append(ranked.select(F.lit(kind).alias("kind"), "id", (F.col("rank") + (first - 1)).cast("int").alias("position")))
        first += ranked.count()
    return found[0].union(found[1]), first


def widened(rows: DataFrame, held: DataFrame, width: int) -> DataFrame:
    """Vectors of ``width`` with a 1 at the positions of the row's ad and user; ids without a position add nothing."""
    for kind in KINDS:
        rows = rows.join(held.where(F.col("kind") == kind).select(F.col("id").alias(kind), F.col("position").alias(f"{kind}_at")), kind, "left")
    added = F.array_compact(F.array(*(f"{kind}_at" for kind in KINDS)))
    ones = F.transform(added, lambda _: F.lit(1.0))
    vector = make_vector(F.lit(width), F.concat("features.indices", added), F.concat("features.values", ones))
    return rows.withColumn("features", vector).drop(*(f"{kind}_at" for kind in KINDS))


def reduce_with_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples widened by the ads and users of the training samples, then projected.

    The positions are stored beside the model, so that later samples land in the same space. Samples with a missing or
    defective vector are written to a folder of their own, with the reason.
    """
    work = S.fresh_folder(spark, "identities")
    rows = S.written(samples(spark, tables_dir).withColumn("reason", refusal()), "checked-samples")
    rows.where("reason is not null").write.parquet(f"{work}/set-aside")
    kept = rows.where("reason is null").drop("reason")
    held, width = positions(kept.where(F.col("split") == "train"), DECLARED_WIDTH)
    held.write.parquet(f"{work}/positions")
    model = SparseProjectionModel(default_spec(n_features=width))
    model.save(f"{work}/model")
    wide = widened(kept, spark.read.parquet(f"{work}/positions"), width)
    reduced = model.transform(wide.select(F.col("sample_id").alias("id"), "split", F.col("label").cast("float"), "features"))
    reduced.write.parquet(f"{work}/reduced")
    return flat(spark.read.parquet(f"{work}/reduced"), ["id", "split", "label"])
