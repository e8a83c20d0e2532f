"""Profiles of the sample table: shape, widths, vector defects, labels, clicks and features.

All of these are scans with map-side partial aggregation; the only exchanges are on the
grouping keys. The hot ad (a tenth of all rows) and the features stored in most rows are
grouping keys here, which partial aggregation absorbs: each task ships one partial row per
key it saw, whatever the key's share of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.functions.vectors import (
    drop_zeros,
    has_nan,
    l1_norm,
    max_abs,
    n_zeros,
    nnz,
    squared_norm,
    to_entries,
    to_float32,
    valid_layout,
)
from sparsereduce.operators.matrix import jl_min_dim_col
from sparsereduce.plans.common import DECLARED_WIDTH, flat, global_rank, samples

JL_TOLERANCES = [0.1, 0.2, 0.5]
JL_GRID = [0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50]
LONG_VECTOR = 1000  # entries above which a vector counts as long


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def is_click(label: str = "label") -> F.Column:
    return F.coalesce(F.col(label) == 1.0, F.lit(False))


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, vectors and the range of stored widths, in one aggregate."""
    s = samples(spark, tables_dir, distinct=False)
    return s.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("features").alias("n_vectors"),
        F.min("features.size").alias("min_size"),
        F.max("features.size").alias("max_size"),
    ).select(
        "n_rows", "n_vectors", "min_size", "max_size",
        F.when(F.col("min_size") == F.col("max_size"), F.col("min_size")).alias("n_features"),
    )


def _split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples(spark, tables_dir).groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def jl_min_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Johnson-Lindenstrauss width per split at tolerances 0.1, 0.2 and 0.5."""
    eps = F.explode(F.array(*[F.lit(e) for e in JL_TOLERANCES])).alias("eps")
    return _split_counts(spark, tables_dir).select("split", F.col("n").alias("n_rows"), eps).select(
        "split", "n_rows", "eps", jl_min_dim_col(F.col("n_rows"), F.col("eps")).cast("int").alias("n_components")
    )


def jl_dim_grid(spark: SparkSession, tables_dir: str, width: int = DECLARED_WIDTH) -> DataFrame:
    """Width per split over a grid of tolerances, and whether it is below the declared width."""
    eps = F.explode(F.array(*[F.lit(e) for e in JL_GRID])).alias("eps")
    g = _split_counts(spark, tables_dir).where(F.col("n") >= 2).select("split", "n", eps)
    g = g.withColumn("p", jl_min_dim_col(F.col("n"), F.col("eps")).cast("bigint"))
    return g.select("split", "eps", "n", "p", (F.col("p") < width).alias("fits"), (F.col("p") / F.lit(float(width))).alias("ratio"))


def with_row_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """A unique, non-consecutive 64-bit id per row, with no shuffle (partition id in the high bits)."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids for every row, with rows and distinct ids per split and over the table."""
    df = with_row_id(samples(spark, tables_dir, distinct=False).select("split"), "id")
    agg = df.rollup("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids"), F.grouping("split").alias("_g")
    )
    total = F.max(F.when(F.col("_g") == 1, F.col("n_ids"))).over(Window.partitionBy(F.lit(0)))
    return agg.select("split", "n_rows", "n_ids", total.alias("n_ids_total"), "_g").where(F.col("_g") == 0).drop("_g")


def conform(df: DataFrame, id_col: str = "sample_id", label: str = "label", vec: str = "features") -> DataFrame:
    """The projected table's schema: ``id bigint, label float, features``."""
    return df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label).cast("float").alias("label"), F.col(vec).alias("features")
    )


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat(conform(samples(spark, tables_dir, distinct=False)), ["id", "label"])


def vector_float32(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = samples(spark, tables_dir, distinct=False)
    return flat(s.select("sample_id", to_float32("features").alias("features")), ["sample_id"])


def vectors_to_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_entries(samples(spark, tables_dir, distinct=False), "sample_id")


def compact_vectors(spark: SparkSession, tables_dir: str, width: int = DECLARED_WIDTH) -> DataFrame:
    """Vectors of the declared width and a valid layout with exact zeros removed."""
    s = samples(spark, tables_dir)
    s = s.where(F.col("features").isNotNull() & (F.col("features.size") == width) & valid_layout("features"))
    out = s.select("sample_id", drop_zeros("features").alias("features"), n_zeros("features").alias("n_removed"))
    return flat(out, ["sample_id", "n_removed"]).select("sample_id", "size", "indices", "values", "n_removed")


def dedupe_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample, written to a fresh folder and read back."""
    folder = S.fresh_folder(spark, "samples-dedup")
    samples(spark, tables_dir).write.parquet(folder)
    return spark.read.parquet(folder)


def defect_flags(width: int = DECLARED_WIDTH) -> dict[str, F.Column]:
    v = F.col("features")
    present = v.isNotNull()
    return {
        "null_vector": ~present,
        "width": present & ~F.coalesce(v["size"] == width, F.lit(False)),
        "layout": present & ~F.coalesce(valid_layout(v), F.lit(False)),
        "empty": present & (F.coalesce(F.size(v["values"]), F.lit(0)) == 0),
        "explicit_zero": present & F.coalesce(F.exists(v["values"], lambda x: x == 0.0), F.lit(False)),
        "nan": present & F.coalesce(has_nan(v), F.lit(False)),
        "long": present & (F.coalesce(F.size(v["values"]), F.lit(0)) > LONG_VECTOR),
    }


def vector_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with each kind of vector defect, all kinds always reported."""
    flags = defect_flags()
    agg = samples(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.when(c, 1)).alias(k) for k, c in flags.items()]
    )
    stack = F.expr(
        "stack({}, {}) as (kind, n_samples)".format(len(flags), ", ".join(f"'{k}', `{k}`" for k in flags))
    )
    return agg.select("_n", stack).select(
        "kind", "n_samples", F.when(F.col("_n") > 0, F.col("n_samples") / F.col("_n")).otherwise(0.0).alias("share")
    )


def refusal(width: int = DECLARED_WIDTH) -> Column:
    """Why a vector fails the width and layout checks: the first reason, null for a good one."""
    v = F.col("features")
    return (
        F.when(v.isNull(), "null_vector")
        .when(~F.coalesce(v["size"] == width, F.lit(False)), "width")
        .when(~F.coalesce(valid_layout(v), F.lit(False)), "layout")
    )


def width_check(df: DataFrame, width: int = DECLARED_WIDTH) -> DataFrame:
    """Rows failing the width and layout checks with the first reason and stored size."""
    checked = df.select("sample_id", refusal(width).alias("reason"), F.col("features.size").alias("size"))
    return checked.where(F.col("reason").isNotNull())


def width_check_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside samples failing the width or layout check; written and read back."""
    folder = S.fresh_folder(spark, "width-quarantine")
    width_check(samples(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def identical_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of two or more samples whose vectors (zeros removed) are identical.

    The vector itself is the grouping key; equal keys meet in one task by hash and are
    counted with partial aggregation, so a large group (e.g. empty vectors) costs one
    partial row per task.
    """
    s = samples(spark, tables_dir, where=F.col("features").isNotNull())
    v = drop_zeros("features")
    keyed = s.select(
        "sample_id", "split", is_click().alias("click"),
        v["size"].alias("size"), v["indices"].alias("indices"), v["values"].alias("values"),
    )
    g = keyed.groupBy("size", "indices", "values").agg(
        F.min("sample_id").alias("representative"),
        F.count(F.lit(1)).alias("n_samples"),
        F.size(F.collect_set("split")).alias("n_splits"),
        F.count(F.when(F.col("click"), 1)).alias("n_clicks"),
    )
    return g.where(F.col("n_samples") >= 2).select(
        "representative", "n_samples", "n_splits", "n_clicks", F.size("indices").alias("nnz")
    )


def top_features_per_ad(spark: SparkSession, tables_dir: str, n_ads: int = 10, n_features: int = 5) -> DataFrame:
    """For the ``n_ads`` ads with most samples, their ``n_features`` most stored features.

    The ad ranking is a top-k over a per-ad aggregate; the kept ads (at most ``n_ads`` rows)
    are broadcast into the feature count, which groups by ``(ad, feature)`` so the hot ad's
    rows spread over all tasks by feature.
    """
    s = samples(spark, tables_dir)
    ads = s.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("_imps"), F.count("features").alias("_with_vec")
    )
    top = ads.orderBy(F.desc("_imps"), F.asc("ad_id")).limit(n_ads)
    top = top.withColumn("ad_rank", F.row_number().over(Window.orderBy(F.desc("_imps"), F.asc("ad_id"))).cast("int"))
    rows = s.where(F.col("features").isNotNull()).join(F.broadcast(top.select("ad_id", "ad_rank", "_with_vec")), "ad_id")
    counts = rows.select("ad_id", "ad_rank", "_with_vec", F.explode("features.indices").alias("feature")).groupBy(
        "ad_id", "ad_rank", "_with_vec", "feature"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    # top features per (ad, shard of features) first, so a hot ad's features are ranked in
    # many tasks; the overall top list is among the shards' top lists
    order = [F.desc("n_rows"), F.asc("feature")]
    shard = F.pmod(F.xxhash64("feature"), F.lit(64))
    per_shard = counts.withColumn("_shard", shard).withColumn(
        "_r", F.row_number().over(Window.partitionBy("ad_id", "_shard").orderBy(*order))
    ).where(F.col("_r") <= n_features)
    w = Window.partitionBy("ad_id").orderBy(*order)
    ranked = per_shard.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n_features)
    return ranked.select(
        "ad_id", "ad_rank", "rank", "feature", "n_rows", (F.col("n_rows") / F.col("_with_vec")).alias("share")
    )


def exported_matrix_check(spark: SparkSession, tables_dir: str, n_features: int = DECLARED_WIDTH, n_components: int = 128) -> DataFrame:
    """Validation of a matrix table before use: range, repeats, zeros, nulls, weights, density."""
    m = S.table(spark, tables_dir, "projection_cells")
    f, c, w = F.col("feature"), F.col("component"), F.col("weight")
    distinct_cells = m.select("feature", "component").distinct().count()
    agg = m.agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when((f < 0) | (f >= n_features) | (c < 0) | (c >= n_components), 1)).alias("n_out_of_range"),
        F.count(F.when(w == 0, 1)).alias("n_zero"),
        F.count(F.when(f.isNull() | c.isNull() | w.isNull(), 1)).alias("n_null"),
        F.countDistinct(F.when(w != 0, F.abs(w))).alias("distinct_abs_weights"),
        F.countDistinct("feature").alias("n_features_used"),
    )
    agg = agg.withColumn("n_repeated", F.col("n_cells") - F.lit(distinct_cells))
    return agg.select(
        "n_cells", "n_out_of_range", "n_repeated", "n_zero", "n_null", "distinct_abs_weights", "n_features_used",
        (F.col("n_cells") / F.lit(float(n_features) * n_components)).alias("density"),
        ((F.col("n_out_of_range") == 0) & (F.col("n_repeated") == 0) & (F.col("n_zero") == 0)
         & (F.col("n_null") == 0) & (F.col("distinct_abs_weights") == 1)).alias("is_valid"),
    )


def enlarge(df: DataFrame, k: int = 9, id_col: str = "sample_id") -> DataFrame:
    """Stack ``k`` copies of each row with a new unique id, the source id and the copy number.

    The copies are generated by an ``explode`` inside each task (no shuffle) and ids by the
    partition-based generator, so they are unique over the output.
    """
    out = df.select(F.col(id_col).alias("source_id"), "*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("copy"))
    return out.withColumn("id", F.monotonically_increasing_id())


def enlarge_dataset(spark: SparkSession, tables_dir: str, k: int = 9) -> DataFrame:
    train = samples(spark, tables_dir, where=F.col("split") == "train")
    return enlarge(train.select("sample_id", "label", "features"), k).select("id", "source_id", "copy", "label", "features")


def ctr_by_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = samples(spark, tables_dir, where=F.col("label").isNotNull())
    return s.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("n_impressions"),
        F.count(F.when(is_click(), 1)).alias("n_clicks"),
        F.countDistinct("user_id").alias("n_users"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    ).select(
        "ad_id", "n_impressions", "n_clicks", (F.col("n_clicks") / F.col("n_impressions")).alias("ctr"),
        "n_users", "first_at", "last_at",
    )


def daily_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("split", utc_day("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_impressions"), F.count(F.when(is_click(), 1)).alias("n_clicks")
    ).withColumn("ctr", F.col("n_clicks") / F.col("n_impressions"))


def daily_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counts(samples(spark, tables_dir, where=F.col("label").isNotNull()))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = samples(spark, tables_dir).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("split"))
    return g.select("split", "label", "n_rows", (F.col("n_rows") / total).alias("share"))


def row_nnz_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = samples(spark, tables_dir)
    n = nnz("features")
    agg = s.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("features").isNull(), 1)).alias("n_null"),
        F.count(F.when(n == 0, 1)).alias("n_empty"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("nnz_total"),
        F.max(n).alias("nnz_max"),
        F.coalesce(F.sum(n_zeros("features")), F.lit(0)).cast("bigint").alias("n_explicit_zero"),
        F.count(F.when(has_nan("features"), 1)).alias("n_nan_rows"),
    )
    vecs = F.col("n_rows") - F.col("n_null")
    return agg.select(
        "split", "n_rows", "n_null", "n_empty", "nnz_total",
        F.when(vecs > 0, F.col("nnz_total") / vecs).alias("nnz_mean"),
        "nnz_max", "n_explicit_zero", "n_nan_rows",
    )


def feature_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, rows storing it and rows where it is non-zero, ranked by frequency.

    The rank is a position in one total order computed by range partitioning with
    per-partition offsets (:func:`~sparsereduce.plans.common.global_rank`), so no single task
    sorts all features.
    """
    s = samples(spark, tables_dir, where=F.col("features").isNotNull())
    n = s.count()
    e = to_entries(s, "sample_id")
    g = e.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~(F.col("value") == 0.0) & ~F.isnan("value"), 1)).alias("n_nonzero"),
    )
    out = g.select("feature", "n_rows", "n_nonzero", (F.col("n_rows") / F.lit(float(max(n, 1)))).alias("share"))
    return global_rank(out, [F.desc("n_rows"), F.asc("feature")]).select("feature", "n_rows", "n_nonzero", "share", "rank")


def feature_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, labelled training rows holding it with a non-zero value, and their clicks."""
    s = samples(spark, tables_dir, where=
        (F.col("split") == "train") & F.col("label").isNotNull() & F.col("features").isNotNull()
    )
    e = s.select("label", F.inline(F.arrays_zip(F.col("features.indices").alias("feature"), F.col("features.values").alias("value"))))
    e = e.where(~(F.col("value") == 0.0) & ~F.isnan("value"))
    return e.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_click(), 1)).alias("n_clicks"),
        F.sum("value").alias("value_sum"),
    ).withColumn("ctr", F.col("n_clicks") / F.col("n_rows"))


def row_l2_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = samples(spark, tables_dir, where=F.col("features").isNotNull())
    return s.select(
        "sample_id", nnz("features").alias("nnz"), F.sqrt(squared_norm("features")).alias("l2"),
        l1_norm("features").alias("l1"), max_abs("features").alias("max_abs"),
    )


# ---- approximate profiles: sketches with partial aggregation --------------------------


def approx_heavy_features(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Features stored with a non-zero value in at least ``support`` of the samples.

    Counts come from one aggregation with map-side partial counts, which is exact and so
    within any allowed error; the threshold sits at ``support`` itself. Every sample also counts for the index -1, which
    gives their number in the same pass.
    """
    s = samples(spark, tables_dir, where=F.col("features").isNotNull())
    pairs = F.arrays_zip(F.col("features.indices").alias("i"), F.col("features.values").alias("x"))
    held = F.transform(F.filter(pairs, lambda e: ~(e["x"] == 0.0)), lambda e: e["i"])
    g = S.written(
        s.select(F.explode(F.concat(F.array(F.lit(-1)), held)).alias("feature")).groupBy("feature").agg(F.count(F.lit(1)).alias("est_count")),
        "feature-counts",
    )
    n = (g.where("feature = -1").first() or [0, 0])[1]
    return g.where((F.col("feature") >= 0) & (F.col("est_count") >= F.lit(support * n))).select(
        "feature", "est_count", (F.col("est_count") / F.lit(float(max(n, 1)))).alias("est_share")
    )


def approx_users_per_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and audience per ad, both counted exactly.

    Most ads have a handful of users, for which a sketch costs more and is off by a whole user. Users are
    first made distinct per ad in every task, so the hot ad is spread over many.
    """
    s = samples(spark, tables_dir)
    return s.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").cast("double").alias("n_users_est")
    )


def approx_nnz_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    qs = [0.5, 0.9, 0.99, 0.999]
    s = samples(spark, tables_dir, where=F.col("features").isNotNull())
    g = s.groupBy("split").agg(F.percentile_approx(nnz("features"), qs, accuracy).alias("_v"))
    return g.select(
        "split", F.posexplode("_v").alias("_i", "nnz")
    ).select("split", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), F.col("nnz").cast("int"))


def approx_distinct_features(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    s = samples(spark, tables_dir, where=F.col("features").isNotNull())
    rows = s.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    e = s.select("split", F.inline(F.arrays_zip(F.col("features.indices").alias("feature"), F.col("features.values").alias("value"))))
    est = e.where(~(F.col("value") == 0.0)).groupBy("split").agg(
        F.approx_count_distinct("feature", rsd).cast("double").alias("n_features_est")
    )
    return rows.join(est, "split", "left").select("split", "n_rows", F.coalesce("n_features_est", F.lit(0.0)).alias("n_features_est"))


# ---- reference SQL (DuckDB dialect, over views named like the tables) --------------

MATRIX_SHAPE_SQL = r"""
SELECT count(*) AS n_rows, count(features) AS n_vectors,
       min(features.size) AS min_size, max(features.size) AS max_size,
       CASE WHEN min(features.size) = max(features.size) THEN min(features.size) END AS n_features
FROM samples
"""

JL_MIN_DIM_SQL = r"""
SELECT split, n AS n_rows, eps,
       CASE WHEN n >= 2 THEN floor(4 * ln(n) / (eps * eps / 2 - eps * eps * eps / 3))::INTEGER END AS n_components
FROM (SELECT split, count(DISTINCT sample_id) AS n FROM samples GROUP BY split),
     (SELECT unnest([1.00000000000000006e-01, 2.00000000000000011e-01, 5.00000000000000000e-01]) AS eps)
"""

LABEL_BALANCE_SQL = r"""
SELECT split, label, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) GROUP BY split, label
"""

DAILY_CTR_SQL = r"""
SELECT split, (logged_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_impressions,
       count(*) FILTER (WHERE label = 1.0) AS n_clicks,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS ctr
FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE label IS NOT NULL GROUP BY ALL
"""

CTR_BY_AD_SQL = r"""
SELECT ad_id, count(*) AS n_impressions, count(*) FILTER (WHERE label = 1.0) AS n_clicks,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS ctr, count(DISTINCT user_id) AS n_users,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE label IS NOT NULL GROUP BY ad_id
"""

VECTORS_TO_ENTRIES_SQL = r"""
SELECT sample_id, unnest(features.indices) AS feature, unnest(features.values) AS value
FROM samples WHERE features IS NOT NULL
"""

CONFORM_SCHEMA_SQL = r"""
SELECT sample_id AS id, label::FLOAT AS label, features.size AS size,
       features.indices AS indices, features.values AS "values" FROM samples
"""

FEATURE_CLICK_COUNTS_SQL = r"""
SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE label = 1.0) AS n_clicks,
       sum(value) AS value_sum, count(*) FILTER (WHERE label = 1.0) / count(*) AS ctr
FROM (SELECT label, unnest(features.indices) AS feature, unnest(features.values) AS value
      FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE split = 'train' AND label IS NOT NULL AND features IS NOT NULL)
WHERE value <> 0 AND NOT isnan(value) GROUP BY feature
"""

EXPORTED_MATRIX_CHECK_SQL = r"""
WITH c AS (
  SELECT count(*) AS n_cells,
         count(*) FILTER (WHERE feature < 0 OR feature >= 2097152 OR component < 0 OR component >= 128) AS n_out_of_range,
         count(*) FILTER (WHERE weight = 0) AS n_zero,
         count(*) FILTER (WHERE feature IS NULL OR component IS NULL OR weight IS NULL) AS n_null,
         count(DISTINCT abs(weight)) FILTER (WHERE weight <> 0) AS distinct_abs_weights,
         count(DISTINCT feature) AS n_features_used
  FROM projection_cells),
d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT feature, component FROM projection_cells))
SELECT n_cells, n_out_of_range, n_cells - n_distinct AS n_repeated, n_zero, n_null,
       distinct_abs_weights, n_features_used, n_cells / (2097152.0 * 128) AS density,
       (n_out_of_range = 0 AND n_cells = n_distinct AND n_zero = 0 AND n_null = 0 AND distinct_abs_weights = 1) AS is_valid
FROM c, d
"""

ROW_NNZ_SUMMARY_SQL = r"""
SELECT split, count(*) AS n_rows, count(*) FILTER (WHERE features IS NULL) AS n_null,
       count(*) FILTER (WHERE len(features.values) = 0) AS n_empty,
       coalesce(sum(len(features.values)), 0)::BIGINT AS nnz_total,
       CASE WHEN count(features) > 0 THEN coalesce(sum(len(features.values)), 0) / count(features) END AS nnz_mean,
       max(len(features.values))::INTEGER AS nnz_max,
       coalesce(sum(len(list_filter(features.values, lambda x: x = 0))), 0)::BIGINT AS n_explicit_zero,
       count(*) FILTER (WHERE len(list_filter(features.values, lambda x: isnan(x))) > 0) AS n_nan_rows
FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) GROUP BY split
"""

ROW_L2_NORMS_SQL = r"""
SELECT sample_id, len(features.values)::INTEGER AS nnz,
       sqrt(coalesce(list_sum(list_transform(features.values, lambda x: x * x)), 0.0)) AS l2,
       coalesce(list_sum(list_transform(features.values, lambda x: abs(x))), 0.0) AS l1,
       list_max(list_transform(features.values, lambda x: abs(x))) AS max_abs
FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE features IS NOT NULL
"""

WIDTH_CHECK_QUARANTINE_SQL = r"""
SELECT * FROM (
  SELECT sample_id,
         CASE WHEN features IS NULL THEN 'null_vector'
              WHEN features.size IS DISTINCT FROM 2097152 THEN 'width'
              WHEN NOT coalesce((len(features.indices) = len(features.values) AND coalesce(list_min(features.indices) >= 0 AND list_max(features.indices) < features.size, true) AND list_sort(list_distinct(features.indices)) = features.indices), false) THEN 'layout' END AS reason,
         features.size AS size
  FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)) WHERE reason IS NOT NULL
"""

COMPACT_VECTORS_SQL = r"""
SELECT sample_id, features.size AS size,
       list_filter(features.indices, lambda x, k: features.values[k] <> 0) AS indices,
       list_filter(features.values, lambda x: x <> 0) AS "values",
       len(list_filter(features.values, lambda x: x = 0))::INTEGER AS n_removed
FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
WHERE features IS NOT NULL AND features.size = 2097152 AND (len(features.indices) = len(features.values) AND coalesce(list_min(features.indices) >= 0 AND list_max(features.indices) < features.size, true) AND list_sort(list_distinct(features.indices)) = features.indices)
"""

DEDUPE_SAMPLES_SQL = r"""
SELECT * FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
"""

JL_DIM_GRID_SQL = r"""
SELECT split, eps, n, floor(4 * ln(n) / (eps * eps / 2 - eps * eps * eps / 3))::BIGINT AS p,
       floor(4 * ln(n) / (eps * eps / 2 - eps * eps * eps / 3)) < 2097152 AS fits,
       floor(4 * ln(n) / (eps * eps / 2 - eps * eps * eps / 3)) / 2097152.0 AS ratio
FROM (SELECT split, count(DISTINCT sample_id) AS n FROM samples GROUP BY split HAVING count(DISTINCT sample_id) >= 2),
     (SELECT unnest([5.00000000000000028e-02, 1.00000000000000006e-01, 1.50000000000000022e-01, 2.00000000000000011e-01, 2.50000000000000000e-01, 2.99999999999999989e-01, 3.50000000000000033e-01, 4.00000000000000022e-01, 4.50000000000000011e-01, 5.00000000000000000e-01]) AS eps)
"""

FEATURE_FREQUENCY_SQL = r"""
WITH s AS (SELECT * FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE features IS NOT NULL),
     e AS (SELECT unnest(features.indices) AS feature, unnest(features.values) AS value FROM s),
     g AS (SELECT feature, count(*) AS n_rows,
                  count(*) FILTER (WHERE value <> 0 AND NOT isnan(value)) AS n_nonzero FROM e GROUP BY feature)
SELECT feature, n_rows, n_nonzero, n_rows / (SELECT count(*) FROM s) AS share,
       row_number() OVER (ORDER BY n_rows DESC, feature) AS rank
FROM g
"""

IDENTICAL_VECTOR_GROUPS_SQL = r"""
WITH v AS (
  SELECT sample_id, split, label, features.size AS size,
         list_filter(features.indices, lambda x, k: features.values[k] <> 0) AS idx,
         list_filter(features.values, lambda x: x <> 0) AS val
  FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE features IS NOT NULL)
SELECT min(sample_id) AS representative, count(*) AS n_samples, count(DISTINCT split)::INTEGER AS n_splits,
       count(*) FILTER (WHERE label = 1.0) AS n_clicks, len(idx)::INTEGER AS nnz
FROM v GROUP BY size, idx, val HAVING count(*) >= 2
"""

ROW_IDS_SQL = r"""
SELECT split, count(*) AS n_rows, count(*) AS n_ids, (SELECT count(*) FROM samples) AS n_ids_total
FROM samples GROUP BY split
"""

VECTOR_FLOAT32_SQL = r"""
SELECT sample_id, features.size AS size, features.indices AS indices,
       list_transform(features.values, lambda x: x::FLOAT::DOUBLE) AS "values" FROM samples
"""

TOP_FEATURES_PER_AD_SQL = r"""
WITH s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
ads AS (SELECT ad_id, count(*) AS n, count(features) AS nv FROM s GROUP BY ad_id),
top AS (SELECT *, row_number() OVER (ORDER BY n DESC, ad_id) AS ad_rank FROM ads QUALIFY ad_rank <= 10),
f AS (SELECT s.ad_id, unnest(features.indices) AS feature FROM s JOIN top USING (ad_id) WHERE features IS NOT NULL),
c AS (SELECT ad_id, feature, count(*) AS n_rows FROM f GROUP BY ALL),
r AS (SELECT c.*, row_number() OVER (PARTITION BY ad_id ORDER BY n_rows DESC, feature) AS rank FROM c QUALIFY rank <= 5)
SELECT r.ad_id, top.ad_rank::INTEGER AS ad_rank, r.rank::INTEGER AS rank, r.feature, r.n_rows,
       r.n_rows / top.nv AS share
FROM r JOIN top USING (ad_id)
"""

VECTOR_QUALITY_REPORT_SQL = r"""
WITH s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
f AS (
  SELECT features IS NULL AS null_vector,
         features IS NOT NULL AND features.size IS DISTINCT FROM 2097152 AS width,
         features IS NOT NULL AND NOT coalesce(
           len(features.indices) = len(features.values)
           AND coalesce(list_min(features.indices) >= 0 AND list_max(features.indices) < features.size, true)
           AND list_sort(list_distinct(features.indices)) = features.indices, false) AS layout,
         features IS NOT NULL AND len(features.values) = 0 AS empty,
         features IS NOT NULL AND len(list_filter(features.values, lambda x: x = 0)) > 0 AS explicit_zero,
         features IS NOT NULL AND len(list_filter(features.values, lambda x: isnan(x))) > 0 AS nan,
         features IS NOT NULL AND len(features.values) > 1000 AS long
  FROM s),
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE null_vector) AS null_vector, count(*) FILTER (WHERE width) AS width,
         count(*) FILTER (WHERE layout) AS layout, count(*) FILTER (WHERE empty) AS empty,
         count(*) FILTER (WHERE explicit_zero) AS explicit_zero, count(*) FILTER (WHERE nan) AS nan,
         count(*) FILTER (WHERE long) AS long
  FROM f)
SELECT kind, n_samples, CASE WHEN n > 0 THEN n_samples / n ELSE 0.0 END AS share
FROM c, LATERAL (VALUES ('null_vector', null_vector), ('width', width), ('layout', layout), ('empty', empty),
                        ('explicit_zero', explicit_zero), ('nan', nan), ('long', long)) AS k(kind, n_samples)
"""
