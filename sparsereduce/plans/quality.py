"""Quality gates of a projection: kept lengths, kept distances, width search, component health.

Neighbouring pairs (each sample with the next by key within its split) come from a windowed
``lead`` over ranges of the key, not over the whole split: a split holding most rows would
otherwise be sorted in one task. Spark cuts the ranges so that they hold about equally many rows, however the
keys are spread. The last row of a range takes the first of the next one from a table with a row per range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.functions.vectors import squared_norm
from sparsereduce.operators.matrix import MatrixSpec
from sparsereduce.operators.model import SparseProjectionModel
from sparsereduce.operators.project import project_arrays
from sparsereduce.plans.common import DECLARED_WIDTH, PROJECTED_WIDTH, SEED, clean_condition, samples
from sparsereduce.plans.projection import default_spec
from sparsereduce.session import ship_package
from sparsereduce.plans.sqltext import DISTINCT_SAMPLES, LAYOUT_OK, generated_cells, number_literal, projection_sql

TOLERANCES = [0.1, 0.2, 0.5]
SEARCH_WIDTHS = [256, 512, 1024, 2048, 4096, 8192]


def squared_distances(a: pa.StructArray, b: pa.StructArray) -> np.ndarray:
    """Squared Euclidean distances between the sparse vectors of two columns, row by row.

    The entries of both sides, those of ``b`` negated, are sorted by row and index together, so that
    equal indices meet. The work grows with the number of entries.
    """
    keys, values = [], []
    for side, sign in ((a, 1.0), (b, -1.0)):
        indices, entries = side.field("indices"), side.field("values")
        lengths = np.asarray(pc.fill_null(pc.list_value_length(indices), 0))
        rows = np.repeat(np.arange(len(side), dtype=np.int64), lengths)
        keys.append(rows << 32 | np.asarray(pc.list_flatten(indices), np.int64))
        values.append(sign * np.asarray(pc.list_flatten(entries), np.float64))
    key, value = np.concatenate(keys), np.concatenate(values)
    if not len(key):
        return np.zeros(len(a))
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    difference = np.add.reduceat(value[order], starts)
    return np.bincount(key[starts] >> 32, weights=difference**2, minlength=len(a))


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two sparse vectors; null if either is null."""
    ship_package()

    @F.arrow_udf("double")
    def distance(x: pa.Array, y: pa.Array) -> pa.Array:
        missing = np.asarray(pc.or_(x.is_null(), y.is_null()))
        return pa.array(squared_distances(x, y), pa.float64(), mask=missing)

    return distance(a, b)


def projected_sq_dist(a: Column, b: Column, model: SparseProjectionModel) -> Column:
    """Squared distance of two vectors after projection; null if either is null.

    Both are projected at once, as they share matrix rows, and only the distance leaves the worker.
    """
    ship_package()
    rows, p, width = model.rows(), model.n_components, model.n_features

    @F.arrow_udf("double")
    def distance(x: pa.Array, y: pa.Array) -> pa.Array:
        both = project_arrays(pa.concat_arrays([x, y]), rows, p, width)
        missing = np.asarray(pc.or_(x.is_null(), y.is_null()))
        return pa.array(squared_distances(both[: len(x)], both[len(x) :]), pa.float64(), mask=missing)

    return distance(a, b)


def clean_samples(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    s = samples(spark, tables_dir, where=clean_condition())
    return s.where(F.col("split") == split) if split else s


def neighbour_pairs(clean: DataFrame) -> DataFrame:
    """Each sample with the next larger key of its split, and both vectors: ``split, left_id, right_id, lf, rf``.

    The next row brings its vector along, so vectors aren't joined to the pairs.
    """
    row = F.struct(F.col("sample_id").alias("id"), F.col("features").alias("v"))
    ranged = clean.select("split", "sample_id", "features").repartitionByRange("split", "sample_id")
    ranged = S.written(ranged.withColumn("range", F.spark_partition_id()), "ordered-samples")
    following = F.lead(row).over(Window.partitionBy("split", "range").orderBy("sample_id"))
    firsts = ranged.groupBy("split", "range").agg(F.min_by(row, "sample_id").alias("first"))
    firsts = firsts.select("split", "range", F.lead("first").over(Window.partitionBy("split").orderBy("range")).alias("across"))
    pairs = ranged.withColumn("next", following).join(firsts, ["split", "range"])
    pairs = pairs.withColumn("next", F.coalesce("next", "across")).where("next is not null")
    return pairs.select("split", F.col("sample_id").alias("left_id"), F.col("next.id").alias("right_id"), F.col("features").alias("lf"), F.col("next.v").alias("rf"))


def pair_ratios(pairs: DataFrame, model: SparseProjectionModel, spark: SparkSession) -> DataFrame:
    vectors = F.col("lf"), F.col("rf")
    return pairs.select(
        "split", "left_id", "right_id", sq_dist(*vectors).alias("dist2"), projected_sq_dist(*vectors, model).alias("proj_dist2")
    ).withColumn("ratio", F.when(F.col("dist2") != 0, F.col("proj_dist2") / F.col("dist2")))


def pair_distance_distortion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared distance of neighbouring samples before and after projection to 4,096."""
    pairs = neighbour_pairs(clean_samples(spark, tables_dir))
    return pair_ratios(pairs, SparseProjectionModel(default_spec()), spark)


def jl_width_search(spark: SparkSession, tables_dir: str, tolerance: float = 0.2, target: float = 0.99) -> DataFrame:
    """Double the width until neighbouring training pairs keep their squared distance
    within ``tolerance`` for ``target`` of the pairs.

    The pairs and their original vectors are written once; each candidate width is then a
    map-only pass over that table.
    """
    folder = S.fresh_folder(spark, "pairs")
    neighbour_pairs(clean_samples(spark, tables_dir, "train")).write.parquet(folder)
    pairs = spark.read.parquet(folder)
    results = []
    for p in SEARCH_WIDTHS:
        model = SparseProjectionModel(MatrixSpec.create(DECLARED_WIDTH, p, "auto", SEED))
        # a filter on the ratio would project every vector once more
        r = pair_ratios(pairs, model, spark).agg(
            F.count("ratio").alias("n"), F.count(F.when(F.abs(F.col("ratio") - 1.0) <= tolerance, 1)).alias("k")
        ).first()
        share = (r["k"] / r["n"]) if r["n"] else None
        hit = share is not None and share >= target
        results.append((p, int(r["n"]), share, hit))
        if hit:
            break
    return spark.createDataFrame(results, "p int, n_pairs bigint, share double, chosen boolean")


def norm_distortion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and tolerance, the share of samples whose squared length is kept."""
    model = SparseProjectionModel(default_spec())
    s = clean_samples(spark, tables_dir)
    r = s.select(
        "split", squared_norm("features").alias("n0"), squared_norm(model.projection(spark, "features")).alias("n1")
    ).where(F.col("n0") > 0).withColumn("ratio", F.col("n1") / F.col("n0"))
    eps = F.explode(F.array(*[F.lit(e) for e in TOLERANCES])).alias("eps")
    r = r.select("split", "ratio", eps)
    return r.groupBy("split", "eps").agg(
        F.count(F.lit(1)).alias("n_vectors"),
        F.count(F.when(F.abs(F.col("ratio") - 1.0) <= F.col("eps"), 1)).alias("n_within"),
        F.avg("ratio").alias("mean_ratio"),
    ).select("split", "eps", "n_vectors", "n_within", (F.col("n_within") / F.col("n_vectors")).alias("share"), "mean_ratio")


def component_statistics(spark: SparkSession, tables_dir: str, p: int = PROJECTED_WIDTH) -> DataFrame:
    """Per output component: fill, mean, population variance and largest magnitude over the
    projected training vectors (components absent from a vector count as zero)."""
    model = SparseProjectionModel(default_spec(p))
    s = clean_samples(spark, tables_dir, "train")
    n = s.count()
    if n == 0:
        return spark.createDataFrame([], "component int, n_nonzero bigint, mean double, variance double, max_abs double")
    proj = s.select(model.projection(spark, "features").alias("y"))
    e = proj.select(F.inline(F.arrays_zip(F.col("y.indices").alias("component"), F.col("y.values").alias("v"))))
    g = e.groupBy("component").agg(
        F.count(F.lit(1)).alias("n_nonzero"), F.sum("v").alias("s1"), F.sum(F.col("v") * F.col("v")).alias("s2"),
        F.max(F.abs("v")).alias("max_abs"),
    )
    comps = spark.range(p).select(F.col("id").cast("int").alias("component"))
    out = comps.join(g, "component", "left").fillna({"n_nonzero": 0, "s1": 0.0, "s2": 0.0, "max_abs": 0.0})
    mean = F.col("s1") / F.lit(float(n))
    var = F.greatest(F.col("s2") / F.lit(float(n)) - mean * mean, F.lit(0.0))
    return out.select("component", "n_nonzero", mean.alias("mean"), var.alias("variance"), "max_abs")


def _clean_rows_sql(where: str = "TRUE") -> str:
    return (
        f"(SELECT * FROM {DISTINCT_SAMPLES} WHERE features IS NOT NULL AND features.size = {DECLARED_WIDTH}"
        f" AND {LAYOUT_OK} AND len(list_filter(features.values, lambda x: isnan(x))) = 0 AND {where})"
    )


def _projected_clean_sql(where: str = "TRUE") -> str:
    rows = _clean_rows_sql(where)
    feats = f"SELECT unnest(features.indices) AS feature FROM {rows}"
    return projection_sql(rows, "sample_id", generated_cells(default_spec(), feats), PROJECTED_WIDTH, ["split"], False)


NORM_DISTORTION_SUMMARY_SQL = f"""
WITH o AS (SELECT sample_id, list_sum(list_transform(features.values, lambda x: x * x)) AS n0 FROM {_clean_rows_sql()}),
p AS ({_projected_clean_sql()}),
r AS (
  SELECT p.split, coalesce(list_sum(list_transform(p."values", lambda x: x * x)), 0.0) / o.n0 AS ratio
  FROM p JOIN o ON o.sample_id = p.id WHERE o.n0 > 0)
SELECT split, eps, count(*) AS n_vectors, count(*) FILTER (WHERE abs(ratio - 1.0) <= eps) AS n_within,
       count(*) FILTER (WHERE abs(ratio - 1.0) <= eps) / count(*) AS share, avg(ratio) AS mean_ratio
FROM r, (SELECT unnest([{number_literal(0.1)}, {number_literal(0.2)}, {number_literal(0.5)}]) AS eps)
GROUP BY split, eps
"""

COMPONENT_STATISTICS_SQL = f"""
WITH p AS ({_projected_clean_sql("split = 'train'")}),
n AS (SELECT count(*) AS n FROM p),
e AS (SELECT unnest(indices) AS component, unnest("values") AS v FROM p),
g AS (SELECT component, count(*) AS k, sum(v) AS s1, sum(v * v) AS s2, max(abs(v)) AS m FROM e GROUP BY component)
SELECT c.component::INTEGER AS component, coalesce(g.k, 0) AS n_nonzero, coalesce(g.s1, 0.0) / n.n AS mean,
       greatest(coalesce(g.s2, 0.0) / n.n - (coalesce(g.s1, 0.0) / n.n) * (coalesce(g.s1, 0.0) / n.n), 0.0) AS variance,
       coalesce(g.m, 0.0) AS max_abs
FROM (SELECT range AS component FROM range({PROJECTED_WIDTH})) c CROSS JOIN n LEFT JOIN g USING (component)
WHERE n.n > 0
"""

PAIR_DISTANCE_DISTORTION_SQL = f"""
WITH c AS {_clean_rows_sql()},
pairs AS (
  SELECT * FROM (SELECT split, sample_id AS left_id, lead(sample_id) OVER (PARTITION BY split ORDER BY sample_id) AS right_id FROM c)
  WHERE right_id IS NOT NULL),
e AS (SELECT sample_id AS id, unnest(features.indices) AS i, unnest(features.values) AS v FROM c),
p AS ({_projected_clean_sql()}),
pe AS (SELECT id, unnest(indices) AS i, unnest("values") AS v FROM p),
d AS (
  SELECT coalesce(l.left_id, r.left_id) AS left_id, sum(pow(coalesce(l.v, 0.0) - coalesce(r.v, 0.0), 2)) AS d2
  FROM (SELECT pairs.left_id, e.i, e.v FROM pairs JOIN e ON e.id = pairs.left_id) l
  FULL JOIN (SELECT pairs.left_id, e.i, e.v FROM pairs JOIN e ON e.id = pairs.right_id) r
    ON l.left_id = r.left_id AND l.i = r.i
  GROUP BY 1),
pd AS (
  SELECT coalesce(l.left_id, r.left_id) AS left_id, sum(pow(coalesce(l.v, 0.0) - coalesce(r.v, 0.0), 2)) AS d2
  FROM (SELECT pairs.left_id, pe.i, pe.v FROM pairs JOIN pe ON pe.id = pairs.left_id) l
  FULL JOIN (SELECT pairs.left_id, pe.i, pe.v FROM pairs JOIN pe ON pe.id = pairs.right_id) r
    ON l.left_id = r.left_id AND l.i = r.i
  GROUP BY 1)
SELECT pairs.split, pairs.left_id, pairs.right_id, coalesce(d.d2, 0.0) AS dist2, coalesce(pd.d2, 0.0) AS proj_dist2,
       CASE WHEN coalesce(d.d2, 0.0) <> 0 THEN coalesce(pd.d2, 0.0) / d.d2 END AS ratio
FROM pairs LEFT JOIN d USING (left_id) LEFT JOIN pd USING (left_id)
"""


def _jl_width_search_sql(tolerance: float = 0.2, target: float = 0.99) -> str:
    rows = _clean_rows_sql("split = 'train'")
    feats = f"SELECT unnest(features.indices) AS feature FROM {rows}"
    parts = []
    for p in SEARCH_WIDTHS:
        spec = MatrixSpec.create(DECLARED_WIDTH, p, "auto", SEED)
        proj = projection_sql(rows, "sample_id", generated_cells(spec, feats), p, [], False)
        parts.append(f"SELECT {p} AS p, id, indices, \"values\" FROM ({proj})")
    projected = " UNION ALL ".join(parts)
    return f"""
WITH c AS {rows},
pairs AS (
  SELECT * FROM (SELECT sample_id AS left_id, lead(sample_id) OVER (ORDER BY sample_id) AS right_id FROM c)
  WHERE right_id IS NOT NULL),
e AS (SELECT sample_id AS id, unnest(features.indices) AS i, unnest(features.values) AS v FROM c),
d AS (
  SELECT coalesce(l.left_id, r.left_id) AS left_id, sum(pow(coalesce(l.v, 0.0) - coalesce(r.v, 0.0), 2)) AS d2
  FROM (SELECT pairs.left_id, e.i, e.v FROM pairs JOIN e ON e.id = pairs.left_id) l
  FULL JOIN (SELECT pairs.left_id, e.i, e.v FROM pairs JOIN e ON e.id = pairs.right_id) r
    ON l.left_id = r.left_id AND l.i = r.i
  GROUP BY 1),
pr AS ({projected}),
pe AS (SELECT p, id, unnest(indices) AS i, unnest("values") AS v FROM pr),
widths AS (SELECT unnest([{", ".join(str(w) for w in SEARCH_WIDTHS)}]) AS p),
pd AS (
  SELECT coalesce(l.p, r.p) AS p, coalesce(l.left_id, r.left_id) AS left_id,
         sum(pow(coalesce(l.v, 0.0) - coalesce(r.v, 0.0), 2)) AS d2
  FROM (SELECT pe.p, pairs.left_id, pe.i, pe.v FROM pairs JOIN pe ON pe.id = pairs.left_id) l
  FULL JOIN (SELECT pe.p, pairs.left_id, pe.i, pe.v FROM pairs JOIN pe ON pe.id = pairs.right_id) r
    ON l.p = r.p AND l.left_id = r.left_id AND l.i = r.i
  GROUP BY 1, 2),
ratios AS (
  SELECT widths.p, coalesce(pd.d2, 0.0) / d.d2 AS ratio
  FROM widths CROSS JOIN pairs JOIN d USING (left_id)
  LEFT JOIN pd ON pd.p = widths.p AND pd.left_id = pairs.left_id
  WHERE coalesce(d.d2, 0.0) <> 0),
shares AS (
  SELECT p, count(*) AS n_pairs, count(*) FILTER (WHERE abs(ratio - 1.0) <= {number_literal(tolerance)}) / count(*) AS share
  FROM ratios GROUP BY p),
stop AS (SELECT min(p) AS p FROM shares WHERE share >= {number_literal(target)})
SELECT shares.p::INTEGER AS p, n_pairs, share, coalesce(shares.p = stop.p, false) AS chosen
FROM shares, stop WHERE stop.p IS NULL OR shares.p <= stop.p
"""


JL_WIDTH_SEARCH_SQL = _jl_width_search_sql()
