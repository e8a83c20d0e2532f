"""The Spark plans against the reference SQL run by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from sparsereduce.plans import jobs, profile, projection, quality, scans, updates

PLANS = {
    "matrix_shape": profile.matrix_shape,
    "jl_min_dim": profile.jl_min_dim,
    "label_balance": profile.label_balance,
    "daily_ctr": profile.daily_ctr,
    "ctr_by_ad": profile.ctr_by_ad,
    "vectors_to_entries": profile.vectors_to_entries,
    "conform_schema": profile.conform_schema,
    "feature_click_counts": profile.feature_click_counts,
    "exported_matrix_check": profile.exported_matrix_check,
    "sparse_matmul": projection.sparse_matmul,
    "basket_supplier_product": projection.basket_supplier_product,
    "apply_sample_updates": updates.apply_sample_updates,
    "update_feed_audit": updates.update_feed_audit,
    "samples_as_of": updates.samples_as_of,
    "row_nnz_summary": profile.row_nnz_summary,
    "row_l2_norms": profile.row_l2_norms,
    "width_check_quarantine": profile.width_check_quarantine,
    "compact_vectors": profile.compact_vectors,
    "dedupe_samples": profile.dedupe_samples,
    "jl_dim_grid": profile.jl_dim_grid,
    "feature_frequency": profile.feature_frequency,
    "identical_vector_groups": profile.identical_vector_groups,
    "row_ids": profile.row_ids,
    "top_features_per_ad": profile.top_features_per_ad,
    "vector_float32": profile.vector_float32,
    "random_matrix": projection.random_matrix_rows,
    "libsvm_scan": scans.libsvm_scan,
    "libsvm_quarantine": scans.libsvm_quarantine,
    "svm_file_summary": scans.svm_file_summary,
    "parquet_sink": scans.parquet_sink,
    "parquet_scan": scans.parquet_scan,
    "libsvm_sink": scans.libsvm_sink,
    "reduce_datasets_fixed": jobs.reduce_datasets_fixed,
    "reduce_datasets": jobs.reduce_datasets,
    "reduce_resume": jobs.reduce_resume,
    "preview": projection.preview,
    "vector_quality_report": profile.vector_quality_report,
    "norm_distortion_summary": quality.norm_distortion_summary,
    "component_statistics": quality.component_statistics,
    "pair_distance_distortion": quality.pair_distance_distortion,
    "jl_width_search": quality.jl_width_search,
    "libsvm_infer_width": scans.libsvm_infer_width,
    "update_conflicts": updates.update_conflicts,
    "reproject_changed_samples": updates.reproject_changed_samples,
    "project_labeled": projection.project_labeled,
    "project_unlabeled": projection.project_unlabeled,
    "project_exported_matrix": projection.project_exported_matrix,
    "project_vector": projection.project_vector,
}

TABLES = ["samples", "svm_lines", "sample_updates", "projection_cells", "lineitem", "embeddings"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(tuple(v.asDict().values()))
    return v


def rounded(v):
    if isinstance(v, float):
        return f"{v:.4g}"
    if isinstance(v, tuple):
        return tuple(rounded(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(rounded(x))) for x in row)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def reference_sql(name):
    module = {"scans": scans, "profile": profile, "projection": projection, "updates": updates, "jobs": jobs, "quality": quality}
    for m in module.values():
        text = getattr(m, f"{name.upper()}_SQL", None)
        if text is not None:
            return text
    raise KeyError(name)


def test_every_plan_has_reference_sql():
    for name in PLANS:
        assert reference_sql(name)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_reference(spark, tables, name):
    """On ordinary tables and on small ones with nulls, repeated rows and repeated keys."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    sql = reference_sql(name)
    expect = [norm(tuple(r)) for r in con.execute(sql).fetchall()]
    cols = [d[0] for d in con.description]
    df = PLANS[name](spark, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [norm(tuple(r)) for r in df.collect()]
    assert len(got) == len(expect)
    for g, e in zip(sorted(got, key=key), sorted(expect, key=key)):
        assert close(g, e), (g, e)
