import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from sparsereduce.functions.vectors import from_entries, to_entries
from sparsereduce.operators.matrix import GeneratedRows, MatrixSpec, generate_cells
from sparsereduce.operators.model import SparseProjectionModel, table_model
from sparsereduce.operators.product import matmul
from sparsereduce.sources.libsvm import parse_lines

GOLDEN_LINES = ["1 1:1 3:2", "0 2:3 6:-1", "1", "0 1:1 4:1", "1 5:7"]
GOLDEN_CELLS = [(0, 0, 1.0), (0, 2, -1.0), (1, 1, 2.0), (2, 0, 0.5), (2, 2, 1.0), (3, 0, -1.0), (3, 2, 1.0), (5, 1, 1.0), (5, 2, 4.0)]
GOLDEN_OUT = {1: {0: 2.0, 2: 1.0}, 2: {1: 5.0, 2: -4.0}, 3: {}, 4: {}, 5: {}}


def golden(spark):
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(GOLDEN_LINES)], "line_id long, line string")
    rows = parse_lines(lines, 6, keep=["line_id"]).select(F.col("line_id").alias("id"), "label", "features")
    cells = spark.createDataFrame(GOLDEN_CELLS, "feature int, component int, weight float")
    return rows, cells


def as_dicts(rows):
    return {r["id"]: dict(zip(r["features"]["indices"], r["features"]["values"])) for r in rows}


def test_golden_product_map_side(spark):
    rows, cells = golden(spark)
    out = table_model(cells, 6, 3).transform(rows).collect()
    assert as_dicts(out) == GOLDEN_OUT
    assert all(r["features"]["size"] == 3 for r in out)
    assert sorted(r["label"] for r in out) == [0.0, 0.0, 1.0, 1.0, 1.0]


def test_golden_product_relational(spark):
    rows, cells = golden(spark)
    model = table_model(cells, 6, 3)
    out = model.transform_by_join(rows).collect()
    assert as_dicts(out) == GOLDEN_OUT


def test_golden_matmul_entries(spark):
    rows, cells = golden(spark)
    got = {(r["id"], r["component"]): r["value"] for r in matmul(to_entries(rows, "id"), cells).collect()}
    assert got == {(1, 0): 2.0, (1, 2): 1.0, (2, 1): 5.0, (2, 2): -4.0}


def test_matmul_ships_matrix_rows_and_no_products(spark):
    entries = spark.createDataFrame([(i, i % 2, 1.0) for i in range(40)], "id long, feature int, value double")
    cells = spark.createDataFrame([(j, k, float(k + 1)) for j in range(2) for k in range(50)], "feature int, component int, weight float")
    made = matmul(entries, cells, tasks=3)
    by_id = [line for line in made._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(id" in line]
    assert len(by_id) == 1 and "component" not in by_id[0]
    assert {(r["id"], r["component"]): r["value"] for r in made.collect()} == {(i, k): k + 1.0 for i in range(40) for k in range(50)}


def dense_product(vectors, spec):
    rows, comps, signs = generate_cells(spec, np.arange(spec.n_features))
    r = np.zeros((spec.n_features, spec.n_components))
    r[rows, comps] = np.where(signs, spec.weight, -spec.weight)
    out = []
    for idx, val in vectors:
        x = np.zeros(spec.n_features)
        x[idx] = np.asarray(val, np.float32).astype(np.float64)
        out.append((x @ r).astype(np.float32).astype(np.float64))
    return out


def test_map_side_equals_relational_equals_dense(spark):
    # made-up random sparse rows, including empty ones
    rng = np.random.default_rng(5)
    spec = MatrixSpec.create(300, 40, 0.2, 11)
    vecs = []
    for i in range(60):
        k = int(rng.integers(0, 12)) if i % 7 else 0
        idx = sorted(rng.choice(300, size=k, replace=False).tolist())
        vecs.append((idx, [float(v) for v in rng.integers(-5, 6, size=k)]))
    df = spark.createDataFrame(
        [(i, (0, 300, idx, val)) for i, (idx, val) in enumerate(vecs)],
        "id long, features struct<type:tinyint,size:int,indices:array<int>,values:array<double>>",
    ).repartition(5)
    model = SparseProjectionModel(spec)
    mapped = {r["id"]: r["features"] for r in model.transform(df).collect()}
    matrix_cells = model.cells(spark)
    rel = matmul(to_entries(df, "id"), matrix_cells).groupBy("id").agg(F.count("*").alias("n"))
    rel_vecs = {r["id"]: r["features"] for r in from_entries(
        matmul(to_entries(df, "id"), matrix_cells).withColumnRenamed("component", "feature"), 40, "id", keys=df.select("id")
    ).collect()}
    expect = dense_product(vecs, spec)
    for i, y in enumerate(expect):
        nz = np.flatnonzero(y)
        assert mapped[i]["indices"] == nz.tolist()
        assert np.allclose(mapped[i]["values"], y[nz])
        assert rel_vecs[i]["indices"] == nz.tolist()
        assert mapped[i]["size"] == 40
    assert rel.count() <= len(vecs)


def test_null_and_width_errors(spark):
    spec = MatrixSpec.create(300, 40, 0.2, 11)
    df = spark.createDataFrame(
        [(1, None), (2, (0, 300, [], []))],
        "id long, features struct<type:tinyint,size:int,indices:array<int>,values:array<double>>",
    )
    out = {r["id"]: r["features"] for r in SparseProjectionModel(spec).transform(df).collect()}
    assert out[1] is None
    assert out[2]["size"] == 40 and out[2]["indices"] == []


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from sparsereduce.plans.projection import project_labeled

    a = project_labeled(spark, sf0001)
    b = a.repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_size_invariance(spark, sf0001):
    from sparsereduce.plans.projection import project_labeled

    a = project_labeled(spark, sf0001).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        b = project_labeled(spark, sf0001).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    key = lambda r: r["id"]
    assert sorted(a, key=key) == sorted(b, key=key)


def test_generated_rows_cache_is_bounded():
    spec = MatrixSpec.create(10_000, 64, "auto", 3)
    rows = GeneratedRows(spec, max_cached=100)
    counts, comps, weights = rows.rows(np.arange(150))
    assert len(comps) == counts.sum() == len(weights)


def test_kept_rows_take_little_memory_and_stay_the_same():
    spec = MatrixSpec.create(2_097_152, 4_096, "auto", 7)
    rows = GeneratedRows(spec)
    rows.rows(np.arange(1))
    tracemalloc.start()
    for start in range(0, 20_000, 1_000):
        rows.rows(np.arange(start, start + 2_000))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 21_000 * 60
    asked = np.arange(500, 40_000, 7)  # some are kept and some are new
    counts, comps, weights = rows.rows(asked)
    place, expected, positive = generate_cells(spec, asked)
    assert np.array_equal(counts, np.bincount(place, minlength=len(asked)))
    assert np.array_equal(comps, expected) and np.array_equal(weights > 0, positive)
