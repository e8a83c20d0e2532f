"""Parquet vector tables, and the conversion between the stored layout and ML vectors.

Parquet stores an ML vector as the struct ``(type, size, indices, values)``; writing that
struct keeps vectors sparse on disk (no dense expansion), and reading it back gives the same
struct. Reading with a schema that names ``VectorUDT`` gives ML vectors without any conversion, and
:func:`from_ml_vector` unwraps them again.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparsereduce.functions.vectors import VECTOR_DDL
from sparsereduce.sources.published import current, publish


def from_ml_vector(vec: Column | str) -> Column:
    """An ML ``VectorUDT`` column as the stored layout struct."""
    v = F.col(vec) if isinstance(vec, str) else vec
    return F.unwrap_udt(v).cast(VECTOR_DDL)


def write_vectors(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, plain: bool = False) -> None:
    """Write a vector table to Parquet, replacing earlier output by default.

    Overwrite replaces the folder's content as a whole, so writing twice leaves one copy. With mode ``version``
    the table is written beside earlier versions, and :func:`read_vectors` gives those until the new one is complete.
    With ``plain`` values are stored as they are and not in dictionaries, which suits repeated neighbouring vectors.
    """
    if mode == "version":
        publish(df.sparkSession, path, lambda folder: write_vectors(df, folder, "error", partition_by, plain))
        return
    w = df.write.mode(mode)
    if plain:
        w = w.option("parquet.enable.dictionary", "false").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_vectors(spark: SparkSession, path: str, vec: str = "features", ml: bool = False) -> DataFrame:
    """Read a vector table or its latest version; with ``ml`` the vector column is an ML vector column."""
    path = current(spark, path) or path
    df = spark.read.parquet(path)
    if not ml or vec not in df.columns:
        return df
    fields = [T.StructField(f.name, VectorUDT() if f.name == vec else f.dataType) for f in df.schema]
    return spark.read.schema(T.StructType(fields)).parquet(path)
