import json
import os
import tempfile
import warnings

import pytest
from pyspark.sql import functions as F

from sparsereduce.operators.matrix import MatrixSpec, random_matrix
from sparsereduce.operators.model import SparseProjectionModel, SparseProjector, load_or_fit, shape, split_by_width, table_model

VEC = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def table(spark, rows):
    return spark.createDataFrame(rows, f"id long, label double, features {VEC}")


def test_fit_reads_width_and_count(spark):
    df = table(spark, [(i, 1.0, (0, 50, [i % 50], [1.0])) for i in range(500)])
    model = SparseProjector(n_components="auto", eps=0.5).fit(df)
    assert model.spec.n_features == 50
    assert model.spec.n_components == 298  # the bound for 500 rows at eps 0.5
    with warnings.catch_warnings(record=True):
        warnings.simplefilter("always")
        SparseProjector(n_components=64).fit(df)


def test_mixed_widths_are_an_error(spark):
    df = table(spark, [(1, 1.0, (0, 50, [1], [1.0])), (2, 0.0, (0, 60, [1], [1.0]))])
    with pytest.raises(ValueError, match="50 and 60"):
        shape(df)
    kept, bad = split_by_width(df, 50)
    assert [r.id for r in kept.collect()] == [1]
    assert "60" in bad.first().reason and "50" in bad.first().reason


def test_width_mismatch_fails_in_transform(spark):
    df = table(spark, [(1, 1.0, (0, 60, [1], [1.0]))])
    model = SparseProjectionModel(MatrixSpec.create(50, 8, "auto", 1))
    with pytest.raises(Exception, match="60"):
        model.transform(df).collect()


def test_invalid_parameters():
    with pytest.raises(ValueError):
        SparseProjector(eps=1.5)
    with pytest.raises(ValueError):
        SparseProjector(density=0.0)
    with pytest.raises(ValueError):
        SparseProjector(n_components=0)


def test_save_load_gives_identical_output(spark):
    spec = MatrixSpec.create(1000, 64, "auto", 5)
    model = SparseProjectionModel(spec)
    path = os.path.join(tempfile.mkdtemp(), "model")
    model.save(path, spark)
    loaded = SparseProjectionModel.load(path)
    assert loaded.spec == spec
    stored = spark.read.parquet(f"{path}/matrix")
    fresh = random_matrix(spark, spec)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0
    df = table(spark, [(i, 0.0, (0, 1000, [i, i + 7], [1.0, 2.0])) for i in range(100)])
    a = sorted(model.transform(df).collect())
    b = sorted(loaded.transform(df).collect())
    assert a == b


def test_load_or_fit(spark):
    folder = tempfile.mkdtemp()
    spec = MatrixSpec.create(1000, 32, "auto", 9)
    _, first = load_or_fit(spark, folder, spec)
    _, second = load_or_fit(spark, folder, spec)
    assert (first, second) == ("fit", "load")
    before = open(os.path.join(folder, "p=32", "params.json")).read()
    with pytest.raises(ValueError, match="'seed': 10"):
        load_or_fit(spark, folder, MatrixSpec.create(1000, 32, "auto", 10))
    assert open(os.path.join(folder, "p=32", "params.json")).read() == before
    assert json.loads(before)["seed"] == 9


def test_projection_plan_has_no_exchange(spark, sf0001):
    from sparsereduce.plans.common import DECLARED_WIDTH, PROJECTED_WIDTH
    from sparsereduce.session import table as read

    df = read(spark, sf0001, "samples").where(F.col("features.size") == DECLARED_WIDTH)
    model = SparseProjectionModel(MatrixSpec.create(DECLARED_WIDTH, PROJECTED_WIDTH, "auto", 123))
    plan = model.transform(df.select("sample_id", "features"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "ArrowEvalPython" in plan


def test_projection_by_join_has_no_python(spark):
    cells = spark.createDataFrame([(0, 0, 1.0), (1, 1, -1.0)], "feature int, component int, weight float")
    model = table_model(cells, 4, 2)
    df = table(spark, [(1, 1.0, (0, 4, [0, 1], [1.0, 2.0])), (2, 0.0, (0, 4, [], []))])
    out = model.transform_by_join(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    got = {r.id: (r.features.indices, r.features.values) for r in out.collect()}
    assert got == {1: ([0, 1], [1.0, -2.0]), 2: ([], [])}


@pytest.mark.parametrize("group_bytes,held_bytes", [(1 << 20, 256 << 20), (1, 1)])
def test_matrix_table_projects_beside_each_row(spark, monkeypatch, group_bytes, held_bytes):
    """A table gives what the same generated matrix gives, also when its row groups don't fit in memory at once."""
    from sparsereduce.operators import stored_rows

    monkeypatch.setattr(stored_rows, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(stored_rows.StoredRows.__init__, "__defaults__", (held_bytes,))
    spec = MatrixSpec.create(3000, 40, 0.1, 2)
    rows = [(i, 0.0, (0, 3000, sorted({(i * 37 + k * k) % 3000 for k in range(i % 50)}), None)) for i in range(300)]
    rows = [(i, y, (*v[:3], [float(k + 1) for k in range(len(v[2]))])) for i, y, v in rows] + [(900, 1.0, None)]
    df = table(spark, rows).repartition(4)
    given = table_model(random_matrix(spark, spec), 3000, 40)
    out = given.transform(df)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1  # that of repartition above
    assert sorted(out.collect()) == sorted(SparseProjectionModel(spec).transform(df).collect())
    path = os.path.join(tempfile.mkdtemp(), "given")
    given.save(path)
    assert sorted(SparseProjectionModel.load(path).transform(df).collect()) == sorted(out.collect())


def test_pipeline_of_projection_and_classifier(spark):
    """Fitted, saved and loaded as one unit; settings of the estimator survive, too."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression

    df = table(spark, [(i, float(i % 3 == 0), (0, 500, [i % 3, 3 + i], [1.0, 2.0])) for i in range(300)])
    stages = [SparseProjector(n_components=32, density=0.2, output_col="x"), LogisticRegression(featuresCol="x", maxIter=20)]
    folder = tempfile.mkdtemp()
    Pipeline(stages=stages).save(f"{folder}/unfitted")
    model = Pipeline.load(f"{folder}/unfitted").fit(df)
    model.write().overwrite().save(f"{folder}/fitted")
    loaded = PipelineModel.load(f"{folder}/fitted")
    assert loaded.stages[0].spec == MatrixSpec(500, 32, 0.2, 123) == model.stages[0].spec
    scored = [sorted((r.id, r.features, r.x, r.probability) for r in m.transform(df).collect()) for m in (model, loaded)]
    assert scored[0] == scored[1]
    hits = [r.prediction == r.label for r in loaded.transform(df).collect()]
    assert sum(hits) > 280


def test_ml_vectors_in_and_out(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1, Vectors.sparse(9, [2], [3.0])), (2, Vectors.dense(range(9))), (3, None)], ["id", "features"])
    model = SparseProjector(n_components=4, density=1.0, seed=3).fit(df)
    stored = {r.id: r.features for r in SparseProjectionModel(model.spec).transform(df).collect()}
    for r in model.transform(df).collect():
        expected = stored[r.id]
        assert r.features == (expected and Vectors.sparse(4, expected.indices, expected["values"]))
