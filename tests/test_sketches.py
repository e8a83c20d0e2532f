"""Approximate profiles stay within their allowed error of exact answers computed by DuckDB."""

import os

import duckdb
import pytest

from sparsereduce.plans import profile

DISTINCT = "(SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(tables):
    c = duckdb.connect()
    c.execute(f"CREATE VIEW s AS SELECT * FROM read_parquet('{os.path.join(tables, 'samples.parquet')}')")
    return c


def test_users_per_ad(spark, tables, con):
    exact = dict(con.execute(f"SELECT ad_id, count(DISTINCT user_id) FROM {DISTINCT} GROUP BY ad_id").fetchall())
    rows = {r.ad_id: r for r in profile.approx_users_per_ad(spark, tables).collect()}
    assert set(rows) == set(exact)
    for ad, n in exact.items():
        est = rows[ad].n_users_est
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_distinct_features(spark, tables, con):
    exact = dict(con.execute(f"""
        SELECT split, count(DISTINCT f) FROM (
          SELECT split, unnest(features.indices) AS f, unnest(features.values) AS v FROM {DISTINCT} WHERE features IS NOT NULL)
        WHERE v <> 0 OR isnan(v) GROUP BY split""").fetchall())
    for r in profile.approx_distinct_features(spark, tables).collect():
        assert abs(r.n_features_est - exact[r.split]) <= 0.02 * exact[r.split]


def test_nnz_quantiles(spark, tables, con):
    values = {}
    for split, nnz in con.execute(f"SELECT split, len(features.values) FROM {DISTINCT} WHERE features IS NOT NULL").fetchall():
        values.setdefault(split, []).append(nnz)
    for r in profile.approx_nnz_quantiles(spark, tables).collect():
        v = values[r.split]
        n = len(v)
        assert r.nnz in v
        lo = sum(1 for x in v if x < r.nnz)
        hi = sum(1 for x in v if x <= r.nnz)
        assert lo - 0.001 * n <= r.q * n <= hi + 0.001 * n


def test_heavy_features(spark, tables, con):
    n = con.execute(f"SELECT count(*) FROM {DISTINCT} WHERE features IS NOT NULL").fetchone()[0]
    counts = dict(con.execute(f"""
        SELECT f, count(*) FROM (
          SELECT unnest(features.indices) AS f, unnest(features.values) AS v FROM {DISTINCT} WHERE features IS NOT NULL)
        WHERE v <> 0 OR isnan(v) GROUP BY f""").fetchall())
    got = {r.feature: r.est_count for r in profile.approx_heavy_features(spark, tables).collect()}
    assert {f for f, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[f] >= 0.005 * n and abs(c - counts[f]) <= 0.001 * n for f, c in got.items())
