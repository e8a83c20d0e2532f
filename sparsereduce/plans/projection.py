"""Projection jobs over the sample tables, products on entry tables, and model storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.functions.vectors import dense_array_to_vector, from_entries, nnz, to_entries, valid_layout
from sparsereduce.operators.matrix import MatrixSpec, random_matrix
from sparsereduce.operators.model import (
    SparseProjectionModel,
    SparseProjector,
    load_or_fit,
    shape,
    split_by_width,
    table_model,
)
from sparsereduce.operators.product import matmul
from sparsereduce.plans.common import DECLARED_WIDTH, PROJECTED_WIDTH, SEED, clean_condition, distinct_by, flat, samples, spread
from sparsereduce.plans.sqltext import DISTINCT_SAMPLES, generated_cells, projection_sql

EXPORTED_WIDTH = 128  # components of the matrix exported from another system
LINES_PER_TASK = 100_000  # order lines whose products one task adds up; each may have dozens

BUSY_USER = 10_000  # samples of a user from which they are added up by many tasks
SAMPLES_PER_TASK = 100_000  # samples whose products one task adds up per user


def default_spec(n_components: int = PROJECTED_WIDTH, n_features: int = DECLARED_WIDTH, seed: int = SEED) -> MatrixSpec:
    return MatrixSpec.create(n_features, n_components, "auto", seed)


def projected_output(df: DataFrame, keep: list[str], label: bool = True) -> DataFrame:
    """Flatten a projected table: ``keep``, label narrowed to float, then the vector parts."""
    cols = [F.col(c) for c in keep]
    if label:
        cols.append(F.col("label").cast("float").alias("label"))
    out = df.select(*cols, "features")
    return flat(out, [c for c in out.columns if c != "features"])


def set_aside(spark: SparkSession, tables_dir: str, where: Column) -> str:
    """Write the chosen samples whose vector has another width than the model, with both widths named."""
    folder = S.fresh_folder(spark, "set-aside")
    _, other = split_by_width(samples(spark, tables_dir, where=where & (F.col("features.size") != DECLARED_WIDTH)), DECLARED_WIDTH)
    other.write.parquet(folder)
    return folder


def project_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled samples projected from the declared width to 4,096 components.

    Rows of another width are written to a folder of their own and give no row here.
    """
    set_aside(spark, tables_dir, F.col("label").isNotNull())
    rows = samples(spark, tables_dir, where=F.col("label").isNotNull())
    kept, _ = split_by_width(rows, DECLARED_WIDTH)
    model = SparseProjectionModel(default_spec())
    out = model.transform(kept.select(F.col("sample_id").alias("id"), "label", "features"))
    return projected_output(out, ["id"])


def project_unlabeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled test samples projected with the training model; other columns pass through.

    Rows of another width are written to a folder of their own.
    """
    set_aside(spark, tables_dir, F.col("split") == "test")
    rows = samples(spark, tables_dir, where=F.col("split") == "test")
    kept, _ = split_by_width(rows, DECLARED_WIDTH)
    model = SparseProjectionModel(default_spec())
    out = model.transform(kept.select(F.col("sample_id").alias("id"), "ad_id", "user_id", "logged_at", "features"))
    return projected_output(out, ["id", "ad_id", "user_id", "logged_at"], label=False)


def exported_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.table(spark, tables_dir, "projection_cells")


def project_exported_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled samples projected by the exported 128-component matrix table."""
    rows = samples(spark, tables_dir, where=
        F.col("label").isNotNull() & F.col("features").isNotNull() & (F.col("features.size") == DECLARED_WIDTH)
    )
    model = table_model(exported_matrix(spark, tables_dir), DECLARED_WIDTH, EXPORTED_WIDTH)
    out = model.transform(rows.select(F.col("sample_id").alias("id"), "label", "features"))
    return projected_output(out, ["id"])


def sparse_matmul(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample matrix times the exported matrix as a relational product of entry tables."""
    rows = samples(spark, tables_dir, where=
        F.col("features").isNotNull() & (F.col("features.size") == DECLARED_WIDTH)
    )
    entries = to_entries(rows, "sample_id")
    return matmul(entries, exported_matrix(spark, tables_dir), id_col="sample_id")


def basket_supplier_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders x parts (summed quantities) times parts x suppliers (line counts).

    Both operands are pre-aggregated from ``lineitem`` before the join on part, so each side
    ships one row per non-zero cell; the product is then one grouped sum in double. Its cells are sorted
    within each task, as they take far less room in files then.
    """
    li = S.table(spark, tables_dir, "lineitem")
    tasks = max(spark.sparkContext.defaultParallelism, li.count() // LINES_PER_TASK)
    li = spread(li)
    a = (
        li.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull())
        .groupBy(F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part"))
        .agg(F.sum(F.col("l_quantity").cast("double")).alias("value"))
    )
    b = (
        li.where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull())
        .groupBy(F.col("l_partkey").alias("part"), F.col("l_suppkey").alias("supp_key"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    prod = matmul(
        a.withColumnRenamed("part", "feature"), b.withColumnRenamed("part", "feature"),
        id_col="order_key", component="supp_key", float32=False, tasks=tasks,
    ).sortWithinPartitions("order_key")
    return prod.select(F.col("order_key").cast("bigint"), F.col("supp_key").cast("bigint"), "value")


def project_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real-valued 64-wide embeddings projected by a generated 64 x 32 matrix, as a column
    function."""
    emb = spread(S.table(spark, tables_dir, "embeddings"))
    spec = MatrixSpec.create(64, 32, 1.0 / 8.0, SEED)
    model = SparseProjectionModel(spec)
    vec = dense_array_to_vector(F.col("embedding"), 64)
    out = emb.select("vec_id", vec.alias("features"))
    out = out.withColumn("features", model.projection(spark, "features"))
    return flat(out, ["vec_id"])


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` samples by key with stored entries before and after projection.

    ``orderBy(...).limit(n)`` plans as a per-task top-n and a final merge: no full sort.
    """
    first = samples(spark, tables_dir, distinct=False).orderBy("sample_id").limit(n)
    model = SparseProjectionModel(default_spec())
    # a vector of another width is nulled before it gets to the projection, which refuses it
    first = first.withColumn("fitting", F.when(F.col("features.size") == DECLARED_WIDTH, F.col("features")))
    projected = model.projection(spark, "fitting")
    return first.select(
        "sample_id", "label", nnz("features").alias("nnz_before"), nnz(projected).alias("nnz_after")
    )


def widen_feature_space(spark: SparkSession, tables_dir: str, n_features: int = 2 * DECLARED_WIDTH) -> DataFrame:
    """Every sample projected from a feature space that has grown, old and new widths alike.

    A narrower vector counts as padded with zeros. The model of the wider space is stored in a folder of its
    own, the projected table in another, and samples whose vector doesn't fit in a third, with the reason.
    """
    work = S.fresh_folder(spark, "widened")
    spec = default_spec(n_features=n_features)
    model, _ = load_or_fit(spark, f"{work}/models", spec)
    vec = F.col("features")
    reason = F.when(vec["size"] > n_features, F.concat(F.lit("width "), vec["size"].cast("string"))).when(
        vec.isNotNull() & ~F.coalesce(valid_layout(vec), F.lit(False)), "layout"
    )
    rows = samples(spark, tables_dir).select("sample_id", "label", "features", reason.alias("reason"))
    rows.where("reason is not null").write.parquet(f"{work}/set-aside")
    padded = F.when(vec.isNotNull(), vec.withField("size", F.lit(n_features)))
    kept = rows.where("reason is null").select(
        F.col("sample_id").alias("id"), "label", vec["size"].alias("from_size"), padded.alias("features")
    )
    model.transform(kept).write.parquet(f"{work}/projected")
    return projected_output(spark.read.parquet(f"{work}/projected").withColumn("label", F.col("label").cast("float")), ["id", "label", "from_size"], label=False)


def user_profiles_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reduced vector per user, the sum of the projections of all the user's samples.

    The sum is taken over the products of entries and matrix cells. They far outnumber the entries, so most users are multiplied
    and added up where all their entries are. A user with very many samples is added up in every task first instead.
    Vectors with a defect count as samples but add nothing.
    """
    table, known = S.table(spark, tables_dir, "samples"), F.col("user_id").isNotNull()
    # copies are dropped without their vectors here, as only the flag is needed of these
    rows = distinct_by(table.where(known).select("sample_id", "user_id", "label", "logged_at", clean_condition().alias("clean")), "sample_id")
    users = S.written(rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count(F.when(F.col("label") == 1.0, 1)).alias("n_clicks"),
        F.max("logged_at").alias("last_at"), F.count(F.when(F.col("clean"), 1)).alias("n_vectors"),
    ), "users")
    work = S.fresh_folder(spark, "profiles")
    to_entries(samples(spark, tables_dir, where=known & clean_condition()), "user_id").write.parquet(f"{work}/entries")
    entries = spark.read.parquet(f"{work}/entries")
    random_matrix(spark, default_spec(), entries.select("feature").distinct()).write.parquet(f"{work}/cells")
    cells = spark.read.parquet(f"{work}/cells")
    busy = F.broadcast(users.where(F.col("n_vectors") > BUSY_USER).select("user_id"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (users.agg(F.sum("n_vectors")).first()[0] or 0) // SAMPLES_PER_TASK)
    profiles = []
    for kind, n in (("left_anti", tasks), ("left_semi", None)):
        product = matmul(entries.join(busy, "user_id", kind), cells, id_col="user_id", tasks=n)
        found = users.join(busy, "user_id", kind)
        vectors = from_entries(product.withColumnRenamed("component", "feature"), PROJECTED_WIDTH, "user_id", keys=found.select("user_id"))
        profiles.append(flat(found.join(vectors, "user_id"), ["user_id", "n_samples", "n_clicks", "last_at", "n_vectors"]))
    return profiles[0].union(profiles[1])


def random_matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generated 2,097,152 x 4,096 matrix, restricted to the rows of features stored in
    samples of the declared width: ``(feature, component, weight)``.

    The distinct features are found by a grouped aggregate; the rows are generated inside the
    executors for exactly those features.
    """
    s = samples(spark, tables_dir, where=F.col("features.size") == DECLARED_WIDTH)
    feats = to_entries(s, "sample_id").select("feature").distinct()
    return random_matrix(spark, default_spec(), feats)


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the sample table's width, save to a fresh folder, load and list the cells."""
    rows = S.table(spark, tables_dir, "samples").where(F.col("features.size") == DECLARED_WIDTH)
    model = SparseProjector(n_components=PROJECTED_WIDTH, seed=SEED).fit(rows)
    path = S.fresh_folder(spark, "model")
    model.save(path, spark)
    loaded = SparseProjectionModel.load(path)
    s = loaded.spec
    return spark.read.parquet(f"{path}/matrix").select(
        "feature", "component", "weight",
        F.lit(s.n_features).cast("int").alias("n_features"),
        F.lit(s.n_components).cast("int").alias("n_components"),
        F.lit(s.density).cast("double").alias("density"),
        F.lit(s.seed).cast("bigint").alias("seed"),
    )


def model_load_or_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three runs on one model folder for the sample table's width: fit and store, load, and refuse other parameters."""
    _, width = shape(S.table(spark, tables_dir, "samples").where(F.col("features.size") == DECLARED_WIDTH))
    folder = S.fresh_folder(spark, "models")
    results = []
    for run, seed in [(1, SEED), (2, SEED), (3, SEED + 1)]:
        spec = MatrixSpec.create(width, PROJECTED_WIDTH, "auto", seed)
        try:
            model, action = load_or_fit(spark, folder, spec)
        except ValueError:
            results.append((run, "error", None, None))
            continue
        stored = spark.read.parquet(f"{folder}/p={PROJECTED_WIDTH}/matrix")
        fresh = random_matrix(spark, spec)
        diff = stored.exceptAll(fresh).limit(1).count() + fresh.exceptAll(stored).limit(1).count()
        results.append((run, action, stored.count(), diff == 0))
    return spark.createDataFrame(results, "run int, action string, n_cells bigint, cells_equal boolean")


# ---- reference SQL (DuckDB dialect, over views named like the tables) --------------

SPARSE_MATMUL_SQL = r"""
WITH e AS (SELECT sample_id, unnest(features.indices) AS feature, unnest(features.values) AS value
           FROM (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) WHERE features IS NOT NULL AND features.size = 2097152)
SELECT * FROM (
  SELECT sample_id, component, (sum(value::FLOAT::DOUBLE * weight::FLOAT::DOUBLE))::FLOAT::DOUBLE AS value
  FROM e JOIN projection_cells USING (feature) GROUP BY sample_id, component
) WHERE value <> 0 OR isnan(value)
"""

BASKET_SUPPLIER_PRODUCT_SQL = r"""
WITH a AS (SELECT l_orderkey AS o, l_partkey AS q, sum(l_quantity::DOUBLE) AS v FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY ALL),
     b AS (SELECT l_partkey AS q, l_suppkey AS s, count(*)::DOUBLE AS w FROM lineitem
           WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT o::BIGINT AS order_key, s::BIGINT AS supp_key, sum(v * w) AS value
               FROM a JOIN b USING (q) GROUP BY o, s) WHERE value <> 0
"""


def _labeled_rows_sql(where: str) -> str:
    return f"(SELECT * FROM {DISTINCT_SAMPLES} WHERE {where})"


def _features_sql(rows_sql: str) -> str:
    return f"SELECT unnest(features.indices) AS feature FROM {rows_sql}"


_LABELED_ROWS = _labeled_rows_sql(
    f"label IS NOT NULL AND (features IS NULL OR features.size = {DECLARED_WIDTH})"
)
_TEST_ROWS = _labeled_rows_sql(f"split = 'test' AND (features IS NULL OR features.size = {DECLARED_WIDTH})")
_EXPORTED_ROWS = _labeled_rows_sql(
    f"label IS NOT NULL AND features IS NOT NULL AND features.size = {DECLARED_WIDTH}"
)

PROJECT_LABELED_SQL = projection_sql(
    _LABELED_ROWS, "sample_id", generated_cells(default_spec(), _features_sql(_LABELED_ROWS)), PROJECTED_WIDTH, [], True
)

PROJECT_UNLABELED_SQL = projection_sql(
    _TEST_ROWS, "sample_id", generated_cells(default_spec(), _features_sql(_TEST_ROWS)), PROJECTED_WIDTH,
    ["ad_id", "user_id", "logged_at"], False,
)

PROJECT_EXPORTED_MATRIX_SQL = projection_sql(
    _EXPORTED_ROWS, "sample_id", "(SELECT feature, component, weight FROM projection_cells)", EXPORTED_WIDTH, [], True
)

RANDOM_MATRIX_SQL = generated_cells(
    default_spec(),
    f"SELECT unnest(features.indices) AS feature FROM {DISTINCT_SAMPLES} WHERE features.size = {DECLARED_WIDTH}",
).strip()[1:-1]

PROJECT_VECTOR_SQL = f"""
WITH ok AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64
),
e AS (SELECT vec_id, unnest(range(0, 64)) AS feature, unnest(embedding)::DOUBLE AS value FROM ok),
c AS {generated_cells(MatrixSpec.create(64, 32, 1.0 / 8.0, SEED), "SELECT range AS feature FROM range(64)")},
prod AS (
  SELECT vec_id, component, (sum(value::FLOAT::DOUBLE * weight::FLOAT::DOUBLE))::FLOAT::DOUBLE AS v
  FROM e JOIN c USING (feature) GROUP BY vec_id, component
),
nz AS (
  SELECT vec_id, list(component ORDER BY component) AS indices, list(v ORDER BY component) AS vals
  FROM prod WHERE v <> 0 GROUP BY vec_id
)
SELECT x.vec_id,
       CASE WHEN ok.vec_id IS NOT NULL THEN 32 END::INTEGER AS size,
       CASE WHEN ok.vec_id IS NOT NULL THEN coalesce(nz.indices, []::INTEGER[]) END AS indices,
       CASE WHEN ok.vec_id IS NOT NULL THEN coalesce(nz.vals, []::DOUBLE[]) END AS "values"
FROM embeddings x LEFT JOIN ok USING (vec_id) LEFT JOIN nz USING (vec_id)
"""


def _preview_sql(n: int = 20) -> str:
    first = f"(SELECT sample_id, label, features FROM samples ORDER BY sample_id LIMIT {n})"
    rows = (
        f"(SELECT sample_id, any_value(features) AS features FROM {first}"
        f" WHERE features.size = {DECLARED_WIDTH} GROUP BY sample_id)"
    )
    feats = f"SELECT unnest(features.indices) AS feature FROM {rows}"
    proj = projection_sql(rows, "sample_id", generated_cells(default_spec(), feats), PROJECTED_WIDTH, [], False)
    return f"""
WITH f AS {first}, p AS ({proj})
SELECT f.sample_id, f.label, len(f.features.values)::INTEGER AS nnz_before,
       CASE WHEN f.features.size = {DECLARED_WIDTH} THEN len(p.indices) END::INTEGER AS nnz_after
FROM f LEFT JOIN p ON p.id = f.sample_id
"""


PREVIEW_SQL = _preview_sql()
