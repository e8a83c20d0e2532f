"""Tables stored in buckets by a key, so that Spark needs no shuffle to bring equal keys together.

Spark keeps the bucketing of a table in its catalog, which may not outlive a session. It is therefore also noted in a small
file beside the data, from which another session registers the table again.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from sparsereduce import session as S

NOTE = "_bucketing.json"


def catalog_name(folder: str) -> str:
    return f"bucketed_{hashlib.sha1(folder.encode()).hexdigest()[:20]}"


def write_bucketed(df: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Write a table to a new folder in ``buckets`` buckets by ``key``, each sorted by it.

    A table that is not yet dealt out by the key is shuffled once, so that every bucket is one file. Choose as many buckets
    as keep one in a task's memory; tables that are joined by the key should have equally many.
    """
    spark = df.sparkSession
    name = catalog_name(folder)
    df.write.format("parquet").option("path", folder).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    S.write_text_file(spark, f"{folder}/{NOTE}", json.dumps({"key": key, "buckets": buckets}))


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table that :func:`write_bucketed` has written, in this session or another."""
    name = catalog_name(folder)
    if not spark.catalog.tableExists(name):
        note = json.loads(S.read_text_file(spark, f"{folder}/{NOTE}"))
        columns = spark.read.parquet(folder).schema.toDDL()
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{note['key']}`) SORTED BY (`{note['key']}`)"
            f" INTO {note['buckets']} BUCKETS LOCATION '{folder}'"
        )
    return spark.table(name)
