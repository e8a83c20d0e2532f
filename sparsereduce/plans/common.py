"""Shared pieces of the jobs over the sample tables: loading, de-duplication, spreading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsereduce import session as S

from sparsereduce.functions.vectors import valid_layout, vector_columns, has_nan
from sparsereduce.session import table, written

DECLARED_WIDTH = 2_097_152  # hashed feature space of the click samples
PROJECTED_WIDTH = 4_096  # output width of the cluster job
SEED = 123


#: A scan with more partitions is never spread: at the usual 128 MB each, that would shuffle more than 2 GB.
SMALL_SCAN = 16


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan that gives fewer partitions than the session has cores.

    A table stored as one row group would otherwise run in a single task. Larger inputs are left alone.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < min(want, SMALL_SCAN) else df


def dealt_out(df: DataFrame, n_rows: int, rows_per_task: int, *keys: str) -> DataFrame:
    """Repartition ``n_rows`` rows, by the keys if there are any, so that a task's share doesn't grow with the table."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // rows_per_task)), *keys)


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key for tables whose rows with equal keys are copies.

    Hashing on the key alone is exact here and cheaper than comparing whole rows (vectors).
    """
    return df.dropDuplicates([key])


def samples(spark: SparkSession, tables_dir: str, distinct: bool = True, where: Column | None = None) -> DataFrame:
    """The sample table, one row per ``sample_id`` unless ``distinct`` is false.

    ``where`` is applied before the de-duplication: copies of a sample agree in every column,
    so filtering first keeps exactly the copies of the kept samples and shuffles only them.
    """
    df = table(spark, tables_dir, "samples")
    if not distinct:
        df = spread(df)
    if where is not None:
        df = df.where(where)
    return distinct_by(df, "sample_id") if distinct else df  # this shuffle spreads the rows, too


def clean_condition(width: int = DECLARED_WIDTH, vec: str = "features") -> Column:
    """A non-null vector of ``width`` with a valid layout and no NaN value."""
    v = F.col(vec)
    return v.isNotNull() & (v["size"] == width) & F.coalesce(valid_layout(v), F.lit(False)) & ~F.coalesce(has_nan(v), F.lit(True))


def clean_vectors(df: DataFrame, width: int = DECLARED_WIDTH, vec: str = "features") -> DataFrame:
    """Rows with a non-null vector of ``width``, a valid layout and no NaN value."""
    return df.where(clean_condition(width, vec))


def flat(df: DataFrame, keep: list[str], vec: str = "features") -> DataFrame:
    return vector_columns(df, vec, keep)


def global_rank(df: DataFrame, order: list[Column], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total order, without one-task sorting.

    Rows are range-partitioned on the order and numbered within each partition; the numbered
    table is written once, then a small table of per-partition counts gives each partition's
    offset (a running sum over at most ``partitions`` rows).
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # the generated id holds the partition index in its upper bits and the row's position
    # within the (sorted) partition in its lower 33 bits
    mid = F.monotonically_increasing_id()
    local = ranged.withColumn("_mid", mid).select(
        "*", F.shiftright("_mid", 33).alias("_part"), (F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local")
    ).drop("_mid")
    folder = S.fresh_folder(spark, "ranked")
    local.write.parquet(folder)
    local = spark.read.parquet(folder)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    return local.join(F.broadcast(offsets), "_part").withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )
