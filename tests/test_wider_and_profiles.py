"""Projection from a grown feature space, and profiles of users, against their laws."""

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.plans import projection
from sparsereduce.plans.common import DECLARED_WIDTH, clean_condition, samples

VECTOR = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def test_width_makes_no_difference(spark):
    work = S.fresh_folder(spark, "tables")
    vec = lambda size, idx: (0, size, idx, [1.0] * len(idx))
    rows = [(1, 1.0, vec(DECLARED_WIDTH, [3, 9])), (2, None, vec(2 * DECLARED_WIDTH, [3, 9])), (3, 0.0, None), (4, 0.0, vec(9, [])),
            (5, 0.0, vec(9, [4, 2])), (6, 0.0, vec(4 * DECLARED_WIDTH, [1]))]
    spark.createDataFrame(rows, f"sample_id long, label double, features {VECTOR}").write.parquet(f"{work}/samples.parquet")
    found = {r.id: r for r in projection.widen_feature_space(spark, work).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert (found[1].indices, found[1]["values"]) == (found[2].indices, found[2]["values"])
    assert [found[i].from_size for i in (1, 2, 3, 4)] == [DECLARED_WIDTH, 2 * DECLARED_WIDTH, None, 9]
    assert found[3].indices is None and found[4].indices == [] and found[4].size == projection.PROJECTED_WIDTH


def test_profiles_add_up_the_projections(spark, sf0001):
    rows = samples(spark, sf0001, where=F.col("user_id").isNotNull())
    model = projection.SparseProjectionModel(projection.default_spec())
    parts = model.transform(rows.where(clean_condition()).select("user_id", "features")).collect()
    expected = {}
    for r in parts:
        own = expected.setdefault(r.user_id, np.zeros(projection.PROJECTED_WIDTH))
        own[r.features.indices] += r.features["values"]
    found = projection.user_profiles_projected(spark, sf0001).collect()
    assert len(found) == rows.select("user_id").distinct().count()
    for r in found:
        own = np.zeros(projection.PROJECTED_WIDTH)
        own[r.indices] = r["values"]
        assert np.allclose(own, expected.get(r.user_id, 0), rtol=1e-5, atol=1e-5)
    assert sum(r.n_vectors for r in found) == len(parts)


def test_profiles_of_busy_users_equal_those_of_others(spark, monkeypatch):
    """Users are multiplied in one of two ways, by how many samples they have; only busy users have products shuffled."""
    work = S.fresh_folder(spark, "tables")
    vector = lambda *entries: (0, DECLARED_WIDTH, [i for i, _ in entries], [x for _, x in entries])
    # samples made up for this test: one is repeated, one has no user and one no vector
    rows = [(i, "train", float(i % 2), 7, 1, datetime(2026, 3, 2), vector((i, 0.1), (50, 1.5), (2_000_000, -3.0))) for i in range(6)]
    rows += [rows[0], (10, "test", None, 7, 2, datetime(2026, 3, 3), vector((3, 2.5), (50, 1.0))), (11, "valid", 1.0, 7, 3, datetime(2026, 3, 4), None),
             (12, "valid", 1.0, 7, None, datetime(2026, 3, 4), vector((3, 2.5)))]
    schema = f"sample_id long, split string, label double, ad_id long, user_id long, logged_at timestamp, features {VECTOR}"
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/samples.parquet")
    shuffled, multiply = [], projection.matmul

    def counted(entries, matrix, id_col, tasks=None):
        if not tasks:
            shuffled.extend(r.user_id for r in entries.select("user_id").distinct().collect())
        return multiply(entries, matrix, id_col=id_col, tasks=tasks)

    monkeypatch.setattr(projection, "matmul", counted)
    usual = sorted(projection.user_profiles_projected(spark, work).collect())
    assert shuffled == []
    monkeypatch.setattr(projection, "BUSY_USER", 5)
    assert sorted(projection.user_profiles_projected(spark, work).collect()) == usual
    assert shuffled == [1]
    assert [(r.user_id, r.n_samples, r.n_clicks, r.n_vectors) for r in usual] == [(1, 6, 3, 6), (2, 1, 0, 1), (3, 1, 1, 0)]
