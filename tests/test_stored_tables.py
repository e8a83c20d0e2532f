"""Versions of tables, and tables in buckets."""


import pytest
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.plans import updates
from sparsereduce.plans.profile import enlarge
from sparsereduce.sources.bucketed import catalog_name, read_bucketed, write_bucketed
from sparsereduce.sources.published import current, publish, versions
from sparsereduce.sources.tables import read_vectors, write_vectors


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_readers_see_the_old_or_the_new_table(spark):
    store = S.fresh_folder(spark, "versions")
    assert current(spark, store) is None
    for n in (3, 5):
        write_vectors(spark.range(n), store, mode="version")
        assert read_vectors(spark, store).count() == n

    def stopped(folder):
        spark.range(9).write.parquet(folder)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, store, stopped)
    old = read_vectors(spark, store)
    assert old.count() == 5
    write_vectors(spark.range(7), store, mode="version")
    assert (old.count(), read_vectors(spark, store).count(), len(versions(spark, store))) == (5, 7, 3)


def test_buckets_spare_shuffles(spark):
    folder = S.fresh_folder(spark, "buckets")
    rows = spark.range(1000).selectExpr("id % 100 as k", "id as v", "named_struct('a', id) as s")
    write_bucketed(rows, folder, "k", 8)
    held = read_bucketed(spark, folder)
    assert exchanges(held.dropDuplicates(["k"])) == 0 and held.dropDuplicates(["k"]).count() == 100
    other = spark.range(50).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert exchanges(held.join(other, "k", "full_outer")) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.sql(f"DROP TABLE {catalog_name(folder)}")  # as in a new session, whose catalog is empty
    again = read_bucketed(spark, folder)
    assert again.schema == held.schema and exchanges(again.groupBy("k").count()) == 0 and again.count() == 1000


def test_maintained_table_equals_the_merge(spark, odd):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = updates.maintained_samples(spark, odd)
        merged = updates.apply_sample_updates(spark, odd)
        assert kept.columns == merged.columns
        text = lambda df: df.selectExpr("to_json(struct(*)) as j")
        assert text(kept).exceptAll(text(merged)).count() == text(merged).exceptAll(text(kept)).count() == 0
        changes = updates.winners(updates.normalise_feed(updates.feed(spark, odd)))
        assert exchanges(updates.merge_changes(kept, changes)) == exchanges(changes)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

def test_copies_side_by_side_take_little_room(spark, tmp_path):
    # made-up vectors without any pattern
    rows = spark.range(0, 3000, 1, 1).select("id", F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.xxhash64("id", i).cast("double")).alias("values"))
    size = {}
    for k in (1, 9):
        write_vectors(enlarge(rows, k, "id").select("copy", "values"), str(tmp_path / str(k)), plain=True)
        size[k] = sum(f.stat().st_size for f in (tmp_path / str(k)).glob("*.parquet"))
    assert size[9] < 2 * size[1]
