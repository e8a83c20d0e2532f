"""Laws between jobs: round trips, restarts and equal results along different plans."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparsereduce.functions.vectors import drop_zeros
from sparsereduce.plans import jobs, projection, scans


def _key(row):
    return tuple(
        tuple("NaN" if isinstance(x, float) and x != x else x for x in v) if isinstance(v, list)
        else ("NaN" if isinstance(v, float) and v != v else v)
        for v in row
    )


def bag(df):
    return Counter(_key(r) for r in df.collect())


def test_libsvm_sink_round_trip(spark, sf001):
    s = spark.read.parquet(f"{sf001}/samples.parquet").where(
        F.col("split").isin("train", "valid") & F.col("label").isNotNull() & F.col("features").isNotNull()
    )
    expect = s.select("label", drop_zeros("features").alias("f")).select("label", "f.indices", "f.values")
    assert bag(scans.libsvm_sink(spark, sf001)) == bag(expect)


def test_parquet_sink_round_trip(spark, sf001):
    s = spark.read.parquet(f"{sf001}/samples.parquet")
    expect = s.select("sample_id", "split", "label", "ad_id", "user_id", "logged_at",
                      "features.size", "features.indices", "features.values")
    assert bag(scans.parquet_sink(spark, sf001)) == bag(expect)


def test_resume_equals_uninterrupted_run(spark, sf0001):
    assert bag(jobs.reduce_resume(spark, sf0001)) == bag(jobs.reduce_datasets(spark, sf0001))


def test_exported_projection_equals_relational_product(spark, sf001):
    proj = projection.project_exported_matrix(spark, sf001)
    entries = proj.select("id", F.inline(F.arrays_zip(F.col("indices").alias("component"), F.col("values").alias("value"))))
    prod = projection.sparse_matmul(spark, sf001)
    ids = proj.select(F.col("id").alias("sample_id"))
    prod = prod.join(ids, "sample_id", "left_semi")
    assert bag(entries) == bag(prod)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_enlarged_copies_share_one_projection(spark, tables):
    out = jobs.reduce_enlarged_train(spark, os.path.join(os.environ["TEST_DATA_DIR"], tables))
    per_source = out.groupBy("source_id").agg(
        F.count("*").alias("n"), F.countDistinct(F.to_json(F.struct("indices", "values"))).alias("k")
    )
    assert per_source.where((F.col("n") != 9) | (F.col("k") > 1)).count() == 0
    assert out.select("id").distinct().count() == out.count()
