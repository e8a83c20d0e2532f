"""Click models on projected vectors: train, score, explain, and compare widths.

The classifier is Spark ML's logistic regression (log loss, with an intercept): its
gradient is a tree aggregate over the partitions, so training scales with the cluster and
only the ``p``-wide coefficient vector travels. The projected rows are written
once and read back as ML vectors.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.functions.vectors import to_entries, vector_columns
from sparsereduce.operators.matrix import MatrixSpec, random_matrix
from sparsereduce.operators.model import SparseProjectionModel, SparseProjector
from sparsereduce.plans.common import DECLARED_WIDTH, PROJECTED_WIDTH, SEED, clean_condition, samples
from sparsereduce.plans.projection import default_spec
from sparsereduce.sources.tables import from_ml_vector, read_vectors

WIDTHS = [256, 1024, 4096, 0]  # 0: the raw vectors
MAX_ITER = 30
REG_PARAM = 1e-3
EPS = 1e-15


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = samples(spark, tables_dir, where=clean_condition() & F.col("label").isNotNull())
    return s.where(F.col("split").isin("train", "valid")).select("sample_id", "split", "label", "features")


def fit(rows: DataFrame, n_components: int, spark: SparkSession) -> tuple[DataFrame, LogisticRegressionModel]:
    """Fit on the train rows, projected to ``n_components`` or raw when 0; returns the projected rows, too."""
    feats = F.col("features")
    if n_components:
        model = SparseProjectionModel(MatrixSpec.create(DECLARED_WIDTH, n_components, "auto", SEED))
        feats = model.projection(spark, "features")
    data = rows.select(
        "sample_id", "split", "label", (F.col("label") == 1.0).cast("double").alias("y"), feats.alias("x")
    )
    folder = S.fresh_folder(spark, "click-data")
    data.write.parquet(folder)
    data = read_vectors(spark, folder, "x", ml=True)
    lr = LogisticRegression(featuresCol="x", labelCol="y", maxIter=MAX_ITER, regParam=REG_PARAM, fitIntercept=True)
    return data, lr.fit(data.where(F.col("split") == "train"))


def scores(classifier: LogisticRegressionModel, data: DataFrame) -> DataFrame:
    """Validation samples with their click probabilities, stored, as each measure of quality reads them again."""
    valid = classifier.transform(data.where(F.col("split") == "valid"))
    return S.written(valid.select("sample_id", "label", "y", click_probability()), "click-scores")


def click_probability() -> Column:
    return F.element_at(vector_to_array("probability"), 2).alias("score")


def quality(scored: DataFrame) -> tuple[float, float]:
    """Validation AUC (exact: tied scores count half) and mean log loss."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", metricName="areaUnderROC", numBins=0).evaluate(scored)
    p = F.least(F.greatest(F.col("score"), F.lit(EPS)), F.lit(1.0 - EPS))
    ll = scored.agg(F.avg(-(F.col("y") * F.log(p) + (1.0 - F.col("y")) * F.log(1.0 - p))).alias("ll")).first()["ll"]
    return float(auc), float(ll)


def click_model_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on projected training samples, score every validation sample; the classifier and
    its validation AUC and log loss are stored."""
    work = S.fresh_folder(spark, "click-model")
    data, classifier = fit(labelled_rows(spark, tables_dir), PROJECTED_WIDTH, spark)
    classifier.save(f"{work}/classifier")
    scored = scores(classifier, data)
    auc, ll = quality(scored)
    S.write_text_file(spark, f"{work}/metrics.json", json.dumps({"auc": auc, "log_loss": ll}))
    return scored.select("sample_id", "label", "score")


def click_model_width_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same classifier on raw vectors and projections of several widths."""
    rows = S.written(labelled_rows(spark, tables_dir), "labelled-samples")
    out = []
    for p in WIDTHS:
        data, classifier = fit(rows, p, spark)
        scored = scores(classifier, data)
        c = data.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("k")).collect()
        counts = {r["split"]: (int(r["n"]), int(r["k"] or 0)) for r in c}
        auc, ll = quality(scored)
        tr, va = counts.get("train", (0, 0)), counts.get("valid", (0, 0))
        out.append((p, tr[0], va[0], tr[1], va[1], auc, ll))
    return spark.createDataFrame(
        out, "p int, train_rows bigint, valid_rows bigint, train_clicks bigint, valid_clicks bigint, auc double, log_loss double"
    )


def store_click_model(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Fit the click model and store its projection and classifier, for jobs that only apply them."""
    _, classifier = fit(labelled_rows(spark, tables_dir), PROJECTED_WIDTH, spark)
    SparseProjectionModel(default_spec()).save(f"{folder}/projection", spark)
    classifier.save(f"{folder}/classifier")


def click_unit() -> Pipeline:
    """Projection and classifier as one pipeline from raw wide vectors in ``features`` and clicks in ``y``.

    Its model adds the projected vector as ``x`` and the class probabilities as ``probability``.
    """
    projector = SparseProjector(n_components=PROJECTED_WIDTH, seed=SEED, n_features=DECLARED_WIDTH, output_col="x")
    classifier = LogisticRegression(
        featuresCol="x", labelCol="y", maxIter=MAX_ITER, regParam=REG_PARAM, rawPredictionCol="", predictionCol=""
    )
    return Pipeline(stages=[projector, classifier])


def click_model_one_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click model fitted, stored, loaded and applied to raw vectors as one unit.

    Every validation sample is scored by the unit before it was stored and by the one loaded, in one pass over the rows.
    """
    rows = labelled_rows(spark, tables_dir).withColumn("y", (F.col("label") == 1.0).cast("double"))
    unit = click_unit().fit(rows.where(F.col("split") == "train"))
    folder = f"{S.fresh_folder(spark, 'click-unit')}/model"
    unit.save(folder)
    valid = unit.transform(rows.where(F.col("split") == "valid").select("sample_id", "label", "features"))
    before = valid.select("sample_id", "label", "features", click_probability().alias("score_before"))
    scored = PipelineModel.load(folder).transform(before).withColumn("x", from_ml_vector("x"))
    return vector_columns(scored, "x", ["sample_id", "label", click_probability(), "score_before"]).select(
        "sample_id", "label", "size", "indices", "values", "score", "score_before"
    )


def click_model_feature_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the click model has learned about each original feature.

    The model weighs projected components. A feature's weight is the sum of those weights over its row of
    the projection matrix, so only the rows of features that occur are generated.
    """
    rows = labelled_rows(spark, tables_dir)
    _, classifier = fit(rows, PROJECTED_WIDTH, spark)
    clicked = rows.where(F.col("split") == "train").select((F.col("label") == 1.0).cast("long").alias("click"), "features")
    counts = to_entries(clicked, "click").where("value != 0").groupBy("feature").agg(
        F.count("*").alias("n_rows"), F.sum("click").alias("n_clicks")
    )
    folder = S.fresh_folder(spark, "feature-clicks")
    counts.write.parquet(folder)
    counts = spark.read.parquet(folder)
    learned = spark.createDataFrame(list(enumerate(classifier.coefficients.toArray().tolist())), "component int, learned double")
    weights = (
        random_matrix(spark, default_spec(), counts.select("feature")).join(F.broadcast(learned), "component")
        .groupBy("feature").agg(F.sum(F.col("weight").cast("double") * F.col("learned")).alias("weight"))
    )
    return counts.join(weights, "feature", "left").select(
        "feature", "n_rows", "n_clicks", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.lit(float(classifier.intercept)).alias("intercept"),
    )
