"""What the samples are like as a whole: segments of similar samples, and their leading directions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs as fs
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from sparsereduce import session as S
from sparsereduce.functions.vectors import squared_norm
from sparsereduce.operators.model import SparseProjectionModel
from sparsereduce.plans.common import clean_condition, samples, written
from sparsereduce.plans.profile import is_click
from sparsereduce.plans.projection import default_spec
from sparsereduce.sources.tables import read_vectors

SEGMENTS = 20
#: Bytes of stored projections that one task of the k-means training holds; in memory they take about eight times as much.
TRAINING_SPLIT = 16 << 20
DIRECTIONS = 10
#: Directions that are followed beside the wanted ones, which makes these settle sooner.
SPARE = 10
MAX_PASSES = 20


def finite_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct samples of the declared width whose values are all finite."""
    finite = F.forall("features.values", lambda x: F.abs(x) < float("inf"))
    return samples(spark, tables_dir, where=clean_condition() & finite)


# ---- segments --------------------------------------------------------------------------


def nearest_centres(vectors: pa.StructArray, centres: np.ndarray) -> pa.StructArray:
    """For each sparse vector the nearest centre, the first of equally near ones, and its distance."""
    indices, values = vectors.field("indices"), vectors.field("values")
    lengths = np.asarray(pc.list_value_length(indices))
    rows = np.repeat(np.arange(len(vectors)), lengths)
    feature, value = np.asarray(pc.list_flatten(indices)), np.asarray(pc.list_flatten(values))
    length = np.bincount(rows, weights=value**2, minlength=len(vectors))
    squared = np.stack([
        length - 2 * np.bincount(rows, weights=value * centre[feature], minlength=len(vectors)) + centre @ centre
        for centre in centres
    ])
    distance = np.sqrt(np.maximum(squared.min(axis=0), 0))
    return pa.StructArray.from_arrays(
        [pa.array(squared.argmin(axis=0), pa.int32()), pa.array(distance, pa.float64())], ["segment", "distance"]
    )


def nearest_centre(vector: Column | str, centres: np.ndarray) -> Column:
    """Column form of :func:`nearest_centres`. The centres are few, so they travel with the function."""
    S.ship_package()

    @F.arrow_udf("segment int, distance double")
    def nearest(vectors: pa.Array) -> pa.Array:
        return nearest_centres(vectors, centres)

    return nearest(vector)


def small_splits(spark: SparkSession) -> SparkSession:
    """A session of the same application whose tasks read at most ``TRAINING_SPLIT`` bytes of a file."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(TRAINING_SPLIT))
    return session


def segment_projected_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the training samples around 20 means of their projections, and assign every sample to one.

    Projections are scaled to length 1; empty ones take no part. The centres are stored for later samples,
    beside a report of samples and click-through rate per segment. Without training samples there are no
    segments, and the result is empty.
    """
    work = S.fresh_folder(spark, "segments")
    projected = finite_samples(spark, tables_dir).select(
        "sample_id", "split", "label", SparseProjectionModel(default_spec()).projection(spark, "features").alias("y")
    )
    length = F.sqrt(squared_norm("y"))
    scaled = F.col("y").withField("values", F.transform("y.values", lambda x: x / F.col("length")))
    # empty projections are left out when the rows are read, as a condition on the length here would project every sample twice
    stored = projected.withColumn("length", length).withColumn("y", scaled)
    stored.write.option("parquet.block.size", str(TRAINING_SPLIT)).parquet(f"{work}/rows")
    train = read_vectors(small_splits(spark), f"{work}/rows", "y", ml=True).where((F.col("split") == "train") & (F.col("length") > 0))
    rows = spark.read.parquet(f"{work}/rows").where("length > 0")
    if train.isEmpty():
        return rows.select("sample_id", "split", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")).limit(0)
    centres = np.array(KMeans(featuresCol="y", k=SEGMENTS, seed=1, maxIter=100).fit(train).clusterCenters())
    table = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "segment int, centre array<double>")
    table.write.parquet(f"{work}/centres")
    found = written(rows.withColumn("found", nearest_centre("y", centres)).select("sample_id", "split", "label", "found.*"), "segmented")
    report = found.groupBy("segment").agg(F.count("*").alias("n_samples"), F.avg(is_click().cast("double")).alias("ctr"))
    report.write.parquet(f"{work}/report")
    return found.drop("label")


# ---- leading directions ----------------------------------------------------------------


def turned(vector: str, weights: np.ndarray) -> Column:
    """Short dense arrays times a small matrix."""

    @F.arrow_udf("array<double>")
    def turn(arrays: pa.Array) -> pa.Array:
        return short_arrays(arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(weights)) @ weights)

    return turn(vector)


def inner_products(table: DataFrame, n: int) -> np.ndarray:
    """The sums of products of every two places in the arrays ``v``, added up in each task first."""

    def partial(batches):
        total = np.zeros((n, n))
        for batch in batches:
            arrays = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, n)
            total += arrays.T @ arrays
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    sums = table.select("v").mapInArrow(partial, "sums array<double>").select(F.posexplode("sums"))
    found = np.zeros(n * n)
    for r in sums.groupBy("pos").agg(F.sum("col").alias("total")).collect():
        found[r.pos] = r.total
    return found.reshape(n, n)


def read_directions(folder: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The features of a stored table of arrays ``v`` of length ``n`` in order, and the arrays as rows of a matrix."""
    store, path = fs.FileSystem.from_uri(folder)
    stored = ds.dataset(path, format="parquet", filesystem=store)
    feature = stored.to_table(["feature"]).column("feature").to_numpy()
    order = np.argsort(feature)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    rows, done = np.empty((len(feature), n), stored.schema.field("v").type.value_type.to_pandas_dtype()), 0
    # a part at a time, as the arrays of all features take hundreds of megabytes
    for part in stored.to_batches(["v"], batch_size=1 << 16, batch_readahead=1, fragment_readahead=1):
        rows[place[done : done + len(part)]] = part.column(0).flatten().to_numpy().reshape(-1, n)
        done += len(part)
    pa.default_memory_pool().release_unused()
    return feature[order], rows


def known_entries(batch: pa.RecordBatch, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in ``features`` and value of the entries of sparse vectors that aren't zero and have a known feature."""
    indices, values = batch.column("indices"), batch.column("values")
    row = pc.list_parent_indices(indices).to_numpy()
    feature, value = indices.flatten().to_numpy(), values.flatten().to_numpy()
    place = np.minimum(np.searchsorted(features, feature), max(len(features) - 1, 0))
    good = (value != 0) & (features[place] == feature) if len(features) else np.zeros(len(row), bool)
    return row[good], place[good], value[good]


def sums_by(key: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and for each the sum of its rows."""
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    return key[order[starts]], np.add.reduceat(rows[order], starts) if len(key) else rows


def short_arrays(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def multiplied(vectors: DataFrame, folder: str, n: int) -> DataFrame:
    """The matrix of the ``vectors``, transposed, times itself times the stored directions: ``feature, made``.

    Each task reads the directions, which are as long as the features, and multiplies its vectors by them and back. So only
    its sums per feature are shuffled, and neither the entries nor anything as long as the samples. Directions stored as
    ``float`` take half the memory; so do the sums then.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, directions = read_directions(folder, n)
        total, met = np.zeros_like(directions), np.zeros(len(features), bool)
        for batch in batches:
            row, place, value = known_entries(batch, features)
            if len(row):
                seen = np.zeros((batch.num_rows, n))
                met_rows, sums = sums_by(row, value[:, None] * directions[place])
                seen[met_rows] = sums
                places, sums = sums_by(place, value[:, None] * seen[row])
                total[places] += sums
                met[places] = True
        found = np.flatnonzero(met)
        for start in range(0, len(found), 1 << 14):
            part = found[start : start + (1 << 14)]
            yield pa.RecordBatch.from_arrays([pa.array(features[part]), short_arrays(total[part])], ["feature", "v"])

    stored = f"v {vectors.sparkSession.read.parquet(folder).schema['v'].dataType.simpleString()}"
    sums = F.array(*(F.sum(F.get("v", F.lit(i))) for i in range(n)))
    return vectors.select("indices", "values").mapInArrow(multiply, f"feature int, {stored}").groupBy("feature").agg(sums.alias("made"))


def coordinates(vectors: DataFrame, folder: str, n: int) -> DataFrame:
    """``sample_id, split, coords``: the products of each vector with the stored directions."""
    schema = to_arrow_schema(vectors.select("sample_id", "split").schema).append(pa.field("coords", pa.list_(pa.float64())))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, directions = read_directions(folder, n)
        for batch in batches:
            row, place, value = known_entries(batch, features)
            found = np.zeros((batch.num_rows, n))
            if len(row):
                met_rows, sums = sums_by(row, value[:, None] * directions[place])
                found[met_rows] = sums
            yield pa.RecordBatch.from_arrays([batch.column("sample_id"), batch.column("split"), short_arrays(found).cast(schema.field("coords").type)], schema=schema)

    return vectors.mapInArrow(multiply, from_arrow_schema(schema))


def orthogonal(table: DataFrame, held: int, added: int) -> DataFrame:
    """Make the last ``added`` places of the arrays ``v`` orthonormal, also to the ``held`` orthonormal ones before them.

    Places that depend on others become zero. Rounding spoils the first attempt where little is left of a place, so
    there is a second.
    """
    for _ in range(2):
        products = inner_products(table, held + added)
        shared = products[:held, held:]
        size, turn = np.linalg.eigh(products[held:, held:] - shared.T @ shared)
        good = size > 1e-12 * max(products[held:, held:].diagonal().max(), 1e-300)
        turn = turn * np.where(good, 1 / np.sqrt(np.where(good, size, 1)), 0)
        kept = np.vstack([np.eye(held, held + added), np.hstack([(-shared @ turn).T, turn.T])])
        table = table.select("feature", turned("v", kept.T).alias("v"))
    return written(table, "basis")


def leading_directions(vectors: DataFrame, k: int = DIRECTIONS, tolerance: float = 2e-3) -> tuple[DataFrame, list[float]]:
    """The ``k`` leading singular directions of a sparse matrix, and its singular values.

    ``vectors`` has the rows' ``indices`` and ``values``. Some random directions are multiplied by the matrix and its
    transpose again and again. Every product is made orthogonal to those before it and kept, and the answer is sought among
    all of them together (a block Krylov basis). So a few passes over the vectors are enough, also if singular values lie close
    together. They end when no squared singular value grows by more than ``tolerance``; if ``MAX_PASSES`` aren't enough for that,
    it is an error. Tables as long as the features or the samples stay in Spark; only products of single columns are
    fetched. Directions beyond the rank of the matrix are zero. Returns (feature, v), the largest direction first in ``v``.
    """
    S.ship_package()
    n = k + SPARE
    start = F.array(*((F.xxhash64(F.lit(i), "feature") % 1_000_003) / 1_000_003.0 for i in range(n)))
    entries = vectors.select(F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("values").alias("value"))))
    features = entries.where("value != 0").select("feature").distinct()
    basis = orthogonal(written(features.select("feature", start.alias("v")), "directions"), 0, n)
    within, before = np.zeros((0, 0)), None
    for held in range(n, n * (MAX_PASSES + 1), n):
        latest = S.fresh_folder(vectors.sparkSession, "latest")
        basis.select("feature", F.slice("v", held - n + 1, n).cast("array<float>").alias("v")).write.parquet(latest)
        wider = written(basis.join(multiplied(vectors, latest, n), "feature").select("feature", F.concat("v", "made").alias("v")), "directions")
        # what the matrix does within the basis: the new products seen from every direction held
        column = inner_products(wider, held + n)[:held, held:]
        within = np.block([[within, column[: held - n]], [column.T]])
        squares, order = np.linalg.eigh((within + within.T) / 2)
        squares, order = np.maximum(squares[::-1][:k], 0), order[:, ::-1][:, :k]
        if before is not None and np.all(squares - before <= tolerance * squares + 1e-12 * squares.max()):
            # no direction for values of zero: they would be arbitrary
            order = order * (squares > 1e-12 * max(squares.max(), 1e-300))
            return basis.select("feature", turned("v", order).alias("v")), np.sqrt(squares).tolist()
        before, basis = squares, orthogonal(wider, held, n)
    raise RuntimeError(f"the singular values still change after {MAX_PASSES} passes: {np.sqrt(squares)}")


def svd_reduced_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample by its coordinates along the ten leading singular directions of the training samples.

    The directions are stored for later samples, beside each singular value and its share of the total
    squared length. An empty vector has coordinates of zero, and so has a sample without an id.
    """
    work = S.fresh_folder(spark, "svd")
    vec = F.when(F.col("sample_id").isNotNull(), F.col("features"))
    places = F.when(vec["type"] == 1, F.sequence(F.lit(0), F.size(vec["values"]) - 1)).otherwise(vec["indices"])
    kept = written(finite_samples(spark, tables_dir).select(
        "sample_id", "split", places.alias("indices"), vec["values"].alias("values")), "finite-samples")
    train = kept.where(F.col("split") == "train")
    directions, values = leading_directions(train)
    directions.write.parquet(f"{work}/directions")
    total = train.agg(F.sum(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))).first()[0] or 0.0
    report = [(i, s, s * s / total if total else 0.0) for i, s in enumerate(values)]
    spark.createDataFrame(report, "direction int, singular_value double, share double").write.parquet(f"{work}/report")
    return coordinates(kept, f"{work}/directions", DIRECTIONS)
