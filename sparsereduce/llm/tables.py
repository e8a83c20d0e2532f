"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sparsereduce.session import fresh_folder

#: Bytes of a row group in tables whose rows have megabytes each. Spark writes and reads a row group as a whole.
GROUP_BYTES = 16 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed_after_use(spark: SparkSession):
    """Within this block, Spark deletes a query's shuffle files as soon as the query has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(frame: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and return a reader of the files.

    Later steps start from these files, so a lost executor costs only the tasks it was running. With ``large_rows``
    a task holds a few rows at a time, however many it has; Parquet else first looks at their size after a hundred.
    """
    spark = frame.sparkSession
    folder = fresh_folder(spark, name)
    with shuffles_removed_after_use(spark):
        options = {"parquet.block.size": GROUP_BYTES, "parquet.page.size.row.check.min": 1} if large_rows else {}
        frame.write.options(**options).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
