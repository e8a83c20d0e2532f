"""Models learned from the samples keep their laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.functions.vectors import to_entries
from sparsereduce.plans import learn, structure
from sparsereduce.streaming import jobs as streams


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_feature_weights_give_the_model_scores(spark, tables):
    scores = {r.sample_id: r.score for r in learn.click_model_projected(spark, tables).collect()}
    rows = learn.labelled_rows(spark, tables)
    assert sorted(scores) == sorted(r.sample_id for r in rows.where("split = 'valid'").select("sample_id").collect())
    weights = {r.feature: r for r in learn.click_model_feature_weights(spark, tables).collect()}
    intercept = next(iter(weights.values())).intercept
    loss, clicks, losses = lambda p, y: -math.log(p if y else 1 - p), [], []
    for r in rows.collect():
        # features that only validation samples have get no row; their matrix cells aren't known here
        if all(i in weights for i in r.features["indices"]):
            z = intercept + sum(x * weights[i].weight for i, x in zip(r.features["indices"], r.features["values"]))
            p = 1 / (1 + math.exp(-z))
            if r.split == "valid":
                assert abs(p - scores[r.sample_id]) < 1e-3
            else:
                clicks.append(r.label == 1.0)
                losses.append(loss(p, clicks[-1]))
    share = sum(clicks) / len(clicks)
    assert sum(losses) <= sum(loss(share, y) for y in clicks) + 1e-9


def test_samples_are_scored_once(spark, sf0001):
    """Measures of quality and the result read stored scores instead of applying the classifier again."""
    data, classifier = learn.fit(learn.labelled_rows(spark, sf0001), 64, spark)
    scored = learn.scores(classifier, data)
    assert scored.inputFiles() and not set(scored.inputFiles()) & set(data.inputFiles())
    assert scored.count() == data.where("split = 'valid'").count()


def test_scores_of_a_stream_are_those_of_the_stored_model(spark, tables):
    """Impressions come in two runs of the stream; the second brings some of the first again."""
    work, rows = S.fresh_folder(spark, "clicks"), S.table(spark, tables, "samples")
    learn.store_click_model(spark, tables, f"{work}/model")
    for part in ("sample_id % 3 != 0", "sample_id % 2 = 0 or sample_id % 3 = 0"):
        rows.where(part).write.mode("append").parquet(f"{work}/in")
        streams.click_score_stream(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint", rows.schema, f"{work}/model")
    found = streams.read_click_scores(spark, f"{work}/out").join(rows.select("sample_id", "features").dropDuplicates(["sample_id"]), "sample_id").collect()
    assert len(found) == rows.where("split = 'test'").select("sample_id").distinct().count()
    assert all((r.score is None) != (r.reason is None) for r in found)
    assert all(r.reason == "null_vector" for r in found if r.features is None)
    same = {}
    for r in found:
        if r.score is not None:
            assert 0 <= r.score <= 1
            assert same.setdefault((tuple(r.features["indices"]), tuple(r.features["values"])), r.score) == r.score


def test_segments_lie_around_their_means(spark, tables):
    found = structure.segment_projected_samples(spark, tables).collect()
    assert len({r.sample_id for r in found}) == len(found)
    assert {r.segment for r in found} == {r.segment for r in found if r.split == "train"} <= set(range(20))
    total = sum(r.distance**2 for r in found if r.split == "train")
    assert total < 0.9 * sum(r.split == "train" for r in found)  # vectors of length 1 around nothing would give 1 each


def test_training_of_segments_deals_a_stored_file_out(spark, sf0001, monkeypatch):
    """However large the stored files are, a task holds a bounded part of them."""
    held, fit = [], structure.KMeans.fit

    def counted(estimator, rows):
        held.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        return fit(estimator, rows)

    monkeypatch.setattr(structure.KMeans, "fit", counted)
    monkeypatch.setattr(structure, "TRAINING_SPLIT", 20_000)
    structure.segment_projected_samples(spark, sf0001)
    assert max(held) < sum(held) / 3


def test_directions_equal_a_dense_decomposition(spark, tables):
    found = {r.sample_id: r for r in structure.svd_reduced_samples(spark, tables).collect()}
    kept = structure.finite_samples(spark, tables)
    assert kept.count() == len(found)
    entries = to_entries(kept.where("split = 'train'"), "sample_id").collect()
    rows, row = np.unique([e.sample_id for e in entries], return_inverse=True)
    features, feature = np.unique([e.feature for e in entries], return_inverse=True)
    dense = np.zeros((len(rows), len(features)))
    dense[row, feature] = [e.value for e in entries]
    squares = np.linalg.eigvalsh(dense @ dense.T)[::-1][:10]
    coords = np.array([found[i].coords for i in rows.tolist()])
    products = coords.T @ coords
    assert np.allclose(np.diag(products), squares, rtol=0.02, atol=1e-6)
    assert np.all(np.abs(products - np.diag(np.diag(products))) <= 0.05 * np.sqrt(np.outer(squares, squares)) + 1e-6)
    assert not any(any(found[r.sample_id].coords) for r in kept.where(F.size("features.values") == 0).collect())


def test_one_unit_takes_raw_vectors(spark, odd):
    """The unit gives the projected table's vectors, and the same scores before and after it was stored."""
    from sparsereduce.plans import learn, projection

    rows = learn.click_model_one_unit(spark, odd).collect()
    projected = {r.id: (r.size, r.indices, r["values"]) for r in projection.project_labeled(spark, odd).collect()}
    assert rows and all((r.size, r.indices, r["values"]) == projected[r.sample_id] for r in rows)
    assert all(r.score == r.score_before and 0 <= r.score <= 1 for r in rows)
    kept = learn.labelled_rows(spark, odd).where("split = 'valid'")
    assert len(rows) == len({r.sample_id for r in rows}) == kept.count()


def test_products_with_directions_shuffle_only_sums_per_feature(spark):
    """Vectors times directions and back, with an empty vector, a stored zero and a feature without a direction."""
    rng, n = np.random.default_rng(1), 3
    dense = rng.integers(-2, 3, (40, 12)) * (rng.random((40, 12)) < 0.4).astype(float)
    dense[0] = 0
    rows = [([*np.flatnonzero(r).tolist(), 12, 13], [*r[r != 0].tolist(), 0.0, 5.0]) for r in dense]
    directions = rng.standard_normal((13, n))
    folder = S.fresh_folder(spark, "directions")
    spark.createDataFrame([(i, v) for i, v in enumerate(directions.tolist())], "feature int, v array<double>").write.parquet(folder)
    made = structure.multiplied(spark.createDataFrame(rows, "indices array<int>, values array<double>"), folder, n)
    assert made._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    found = {r.feature: r.made for r in made.collect()}
    expected = dense.T @ (dense @ directions[:12])
    assert sorted(found) == np.flatnonzero(dense.any(axis=0)).tolist()
    assert all(np.allclose(found[i], expected[i]) for i in found)
