"""Laws of jobs on small tables with nulls, repeated rows and repeated keys."""

from sparsereduce.plans import profile, projection


def test_dedupe_keeps_one_row_per_key(spark, odd):
    df = profile.dedupe_samples(spark, odd)
    assert df.count() == df.select("sample_id").distinct().count()


def test_projection_keeps_every_distinct_labelled_row(spark, odd):
    from pyspark.sql import functions as F

    from sparsereduce.plans.common import DECLARED_WIDTH, samples

    expect = samples(spark, odd).where(
        F.col("label").isNotNull() & (F.col("features").isNull() | (F.col("features.size") == DECLARED_WIDTH))
    ).count()
    out = projection.project_labeled(spark, odd)
    assert out.count() == expect
    assert out.where(F.exists("values", lambda x: x == 0.0)).count() == 0
