"""Streams, incremental files and reruns over small tables made up for the tests."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.operators.matrix import MatrixSpec
from sparsereduce.operators.model import SparseProjectionModel, table_model
from sparsereduce.plans import jobs, projection, quality
from sparsereduce.streaming import jobs as streams

LINES = "line_id long, file_name string, split string, line_no long, line string"
VECTOR = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def vector(size, entries):
    return (0, size, [i for i, _ in entries], [float(v) for _, v in entries])


@pytest.fixture(scope="module")
def model():
    return SparseProjectionModel(MatrixSpec.create(6, 4, 1.0, 1))


def test_daily_counts_take_late_rows_and_survive_a_restart(spark):
    day = lambda d: dt.datetime(2026, 3, d, 12)
    waves = [
        [(1, "train", 1.0, day(28)), (2, "train", 0.0, day(28)), (2, "train", 0.0, day(28))],
        [(3, "train", 1.0, day(2)), (1, "train", 1.0, day(28)), (4, "test", None, day(2))],
    ]
    work = S.fresh_folder(spark, "late")
    for rows in waves:
        df = spark.createDataFrame(rows, "sample_id long, split string, label double, logged_at timestamp")
        df.write.mode("append").parquet(f"{work}/in")
        streams.daily_ctr_stream(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint", df.schema)
    found = {(r.split, r.day.day): (r.n_impressions, r.n_clicks, r.ctr) for r in streams.read_daily_ctr(spark, f"{work}/out").collect()}
    assert found == {("train", 28): (2, 1, 0.5), ("train", 2): (1, 1, 1.0)}


def test_changes_of_another_width_end_a_projection(spark, model):
    at = lambda h: dt.datetime(2026, 3, 1, h)
    schema = f"update_id long, sample_id long, op string, label double, features {VECTOR}, changed_at timestamp, received_at timestamp"
    waves = [
        [(1, 10, " Upsert", 1.0, vector(6, [(0, 1)]), at(5), at(5)), (2, 11, "upsert", 1.0, vector(9, [(7, 1)]), at(5), at(5))],
        [(1, 10, " Upsert", 1.0, vector(6, [(0, 1)]), at(5), at(5)), (3, 10, "upsert", 0.0, vector(6, [(1, 1)]), at(2), at(9)), (4, 12, "delete", None, None, at(3), at(9))],
    ]
    work = S.fresh_folder(spark, "changes")
    for rows in waves:
        df = spark.createDataFrame(rows, schema)
        df.write.mode("append").parquet(f"{work}/in")
        streams.merge_projected_stream(spark, f"{work}/in", f"{work}/log", f"{work}/merge-checkpoint", df.schema, model)
        streams.project_updates_stream(spark, f"{work}/in", f"{work}/out", f"{work}/project-checkpoint", df.schema, model)
    base = spark.createDataFrame([(i, 0.5, vector(4, [(2, 1)])) for i in (10, 11, 12, 13)], f"id long, label float, features {VECTOR}")
    current = streams.current_projected(spark, base, f"{work}/log")
    assert {r.id: r.label for r in current.collect()} == {10: 1.0, 13: 0.5}
    streams.compact_log(spark, f"{work}/log")
    late = [(5, 12, "upsert", 1.0, vector(6, []), at(1), at(10)), (6, 13, "upsert", 0.25, vector(6, []), at(1), at(10))]
    spark.createDataFrame(late, schema).write.mode("append").parquet(f"{work}/in")
    streams.merge_projected_stream(spark, f"{work}/in", f"{work}/log", f"{work}/merge-checkpoint", df.schema, model, compact_every=1)
    assert "upto=2" in S.list_names(spark, f"{work}/log")
    current = streams.current_projected(spark, base, f"{work}/log")
    assert {r.id: r.label for r in current.collect()} == {10: 1.0, 13: 0.25}
    assert sorted(r.update_id for r in streams.read_projected_updates(spark, f"{work}/out").collect()) == [1, 3]


def test_every_new_file_counts_once_whatever_its_name(spark, model):
    work = S.fresh_folder(spark, "arrivals")
    model.save(f"{work}/model", spark)
    names = ["plain", "part#2.svm", "a=b", "list[1]", "comment"]
    for i, name in enumerate(names):
        text = "# only a comment" if name == "comment" else "1 1:1 3:2"
        spark.createDataFrame([(i, name, "train", 1, text)], LINES).coalesce(1).write.parquet(f"{work}/tmp-{i}")
        part = next(n for n in S.list_names(spark, f"{work}/tmp-{i}") if n.endswith(".parquet"))
        S.write_text_file(spark, f"{work}/landing/.keep", "") if i == 0 else None
        assert S.rename_path(spark, f"{work}/tmp-{i}/{part}", f"{work}/landing/{name}.parquet")
        if i == 1:
            assert len(jobs.project_new_files(spark, f"{work}/landing", f"{work}/out", f"{work}/model", 6)) == 2
    assert sorted(jobs.project_new_files(spark, f"{work}/landing", f"{work}/out", f"{work}/model", 6)) == sorted(names[2:])
    assert jobs.project_new_files(spark, f"{work}/landing", f"{work}/out", f"{work}/model", 6) == []
    valid, _ = jobs.read_new_files_output(spark, f"{work}/out")
    assert sorted(r.file_name for r in valid.collect()) == sorted(names[:-1])


def test_other_input_or_seed_never_returns_old_output(spark):
    work = S.fresh_folder(spark, "rerun")
    lines = lambda n: spark.createDataFrame([(i, "f", "train", i, "1 1:1 2:1") for i in range(n)], LINES)
    run = lambda n, seed: jobs.reduce_lines(spark, lines(n), f"{work}/out", f"{work}/models-{seed}", 4, seed=seed, num_features=6)["projected"]
    first = run(5, 1)
    assert run(5, 1) == first and run(5, 2) != first
    assert jobs.read_projected(spark, run(9, 1)).count() == 9


def test_distances_by_hand():
    kind = pa.struct([("type", pa.int8()), ("size", pa.int32()), ("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])
    column = lambda rows: pa.array([dict(zip(("type", "size", "indices", "values"), vector(9, r))) for r in rows], kind)
    a = column([[(0, 1), (3, 2)], [], [(5, 1)], [(1, 4)]])
    b = column([[(3, 5), (8, 1)], [], [(5, 1)], []])
    assert quality.squared_distances(a, b).tolist() == [1 + 9 + 1, 0, 0, 16]
    long = column([[(i, 1) for i in range(4000)]] * 50)
    assert not quality.squared_distances(long, long).any()


def test_preview_gives_null_for_another_width(spark):
    work = S.fresh_folder(spark, "tables")
    rows = [(1, 1.0, vector(4_194_304, [(0, 1)])), (2, None, vector(2_097_152, [])), (3, 0.0, None)]
    spark.createDataFrame(rows, f"sample_id long, label double, features {VECTOR}").write.parquet(f"{work}/samples.parquet")
    found = [(r.sample_id, r.nnz_before, r.nnz_after) for r in projection.preview(spark, work).collect()]
    assert found == [(1, 1, None), (2, 0, 0), (3, None, None)]


def test_stored_model_keeps_its_columns_and_refuses_other_widths(spark):
    path = S.fresh_folder(spark, "columns")
    SparseProjectionModel(MatrixSpec.create(6, 4, 1.0, 1), None, "vec", "out").save(path, spark)
    loaded = SparseProjectionModel.load(path)
    assert (loaded.input_col, loaded.output_col) == ("vec", "out")
    cells = spark.createDataFrame([(0, 0, 1.0)], "feature int, component int, weight float")
    wide = spark.createDataFrame([(vector(9, [(0, 1)]),)], f"features {VECTOR}")
    with pytest.raises(Exception, match="differs from the model's width"):
        table_model(cells, 6, 4).transform(wide).collect()


def test_written_tables_train_a_model(spark):
    """The whole job from files with odd names; its output goes straight into an estimator."""
    from pyspark.ml.classification import LogisticRegression

    work = S.fresh_folder(spark, "files")
    text = {"train/a b.svm": "# head\n1 1:1 3:2\r\n0 2:5\nbad\n1 1:1 3:2", "train/50%#1=.svm": "0 2:1\n", "valid.svm": "1 1:1\n0\n"}
    for name, lines in text.items():
        S.write_text_file(spark, f"{work}/{name}", lines)
    paths = {"train": f"{work}/train", "valid": f"{work}/valid.svm"}
    report = jobs.reduce_files(spark, paths, f"{work}/out", num_features=6, eps=0.9)
    assert report["n_rows"] == 4
    train = spark.read.parquet(report["folders"]["train"])
    assert train.select("id").distinct().count() == 4 and report["previews"]["valid"].count() == 2
    assert LogisticRegression(maxIter=2).fit(train).numFeatures == report["n_components"]
    S.write_text_file(spark, f"{work}/valid.svm", "1 1:1\n")
    again = jobs.reduce_files(spark, paths, f"{work}/out", num_features=6, eps=0.9)
    assert spark.read.parquet(again["folders"]["valid"]).count() == 1


def test_rows_of_another_width_are_set_aside(spark):
    work = S.fresh_folder(spark, "tables")
    rows = [(1, 1.0, vector(9, [(0, 1)])), (2, None, vector(9, [])), (3, 0.0, vector(2_097_152, [])), (4, 0.0, None)]
    spark.createDataFrame(rows, f"sample_id long, label double, features {VECTOR}").write.parquet(f"{work}/samples.parquet")
    aside = spark.read.parquet(projection.set_aside(spark, work, F.col("label").isNotNull())).collect()
    assert [r.sample_id for r in aside] == [1] and "9" in aside[0].reason and "2097152" in aside[0].reason


def test_width_search_projects_each_pair_once_per_width(spark, sf0001, monkeypatch):
    tried = []
    project = quality.pair_ratios

    def watched(pairs, model, session):
        counted = session.sparkContext.accumulator(0)
        tried.append((pairs.count(), counted))

        @F.udf("boolean")
        def seen(_):
            counted.add(1)
            return True

        found = project(pairs, model, session)
        return found.withColumn("ratio", F.when(seen("proj_dist2"), F.col("ratio")))

    monkeypatch.setattr(quality, "pair_ratios", watched)
    assert quality.jl_width_search(spark, sf0001).count() == len(tried)
    assert [counted.value for _, counted in tried] == [n for n, _ in tried]
