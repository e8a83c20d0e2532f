import datetime

from pyspark.sql import functions as F

from sparsereduce.plans.updates import SAMPLE_COLUMNS, merge_changes, normalise_feed, winners

VEC = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
T = datetime.datetime


def test_latest_change_wins_whatever_the_delivery_order(spark):
    # made-up samples and change feed
    base = spark.createDataFrame(
        [(1, "train", 0.0, 10, 100, T(2026, 3, 2), (0, 8, [1], [1.0])),
         (2, "train", 0.0, 10, None, T(2026, 3, 2), (0, 8, [2], [1.0])),
         (3, "valid", 1.0, 11, 101, T(2026, 3, 3), None)],
        f"sample_id long, split string, label double, ad_id long, user_id long, logged_at timestamp, features {VEC}",
    )
    feed = spark.createDataFrame(
        [(1, 1, " UPSERT", 1.0, (0, 8, [3], [2.0]), T(2026, 3, 5), T(2026, 3, 9)),
         (2, 1, "upsert", 0.0, (0, 8, [4], [3.0]), T(2026, 3, 4), T(2026, 3, 5)),
         (2, 1, "upsert", 0.0, (0, 8, [4], [3.0]), T(2026, 3, 4), T(2026, 3, 5)),
         (3, 2, "delete", None, None, T(2026, 3, 6), T(2026, 3, 6)),
         (4, 2, "upsert", 1.0, (0, 8, [5], [1.0]), T(2026, 3, 6), T(2026, 3, 6)),
         (5, 9, "upsert", None, None, T(2026, 3, 7), T(2026, 3, 7)),
         (6, 8, "delete", None, None, T(2026, 3, 7), T(2026, 3, 7))],
        f"update_id long, sample_id long, op string, label double, features {VEC}, changed_at timestamp, received_at timestamp",
    )
    out = {r.sample_id: r for r in merge_changes(base, winners(normalise_feed(feed))).collect()}
    assert set(out) == {1, 2, 3, 9}
    assert out[1].features.indices == [3] and out[1].label == 1.0 and out[1].ad_id == 10
    assert out[2].features.indices == [5]  # tie on changed_at: greater update_id wins
    assert out[3].updated_at is None and out[3].features is None
    assert out[9].split is None and out[9].features is None


def test_as_of_after_every_change_equals_full_merge(spark, sf001):
    from sparsereduce.plans.updates import merged_table, samples_as_of

    a = merged_table(spark, sf001).select(*SAMPLE_COLUMNS, "updated_at")
    b = samples_as_of(spark, sf001, "2030-01-01 00:00:00").select(*SAMPLE_COLUMNS, "updated_at")
    ka = sorted(r.sample_id for r in a.select("sample_id").collect())
    kb = sorted(r.sample_id for r in b.select("sample_id").collect())
    assert ka == kb
    assert a.select(F.sum(F.size("features.indices"))).first()[0] == b.select(F.sum(F.size("features.indices"))).first()[0]
