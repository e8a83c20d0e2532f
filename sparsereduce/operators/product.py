"""Relational sparse x sparse products over long-form entry tables.

``left`` holds ``(row, feature, value)`` entries and ``right`` ``(feature, column, weight)``
cells. The product is an equi-join on the shared index followed by a grouped sum, both built-in
operators: the partial sum runs before the exchange, so each task ships at most one value per
``(row, column)`` it saw.

Where few products meet in a cell, that sum saves nothing, and products far outnumber entries. Then each entry can take
its row of ``right`` along, packed in two arrays, to the task that has all of its own row, and is multiplied there.

Spark chooses the join: a side whose size in bytes is under its broadcast threshold is broadcast.
Otherwise both sides shuffle on the index, and adaptive execution splits partitions of hot indices
(a feature held by most rows) into several tasks, replicating the small matching side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matmul(
    entries: DataFrame,
    matrix: DataFrame,
    id_col: str = "id",
    feature: str = "feature",
    component: str = "component",
    weight: str = "weight",
    value: str = "value",
    float32: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Cells ``(id, component, value)`` of ``entries x matrix`` that are not zero.

    With ``float32`` (the projection's rule) values and weights are rounded to float, products
    summed in double and each sum rounded to float; NaN is kept. Otherwise all in double. With ``tasks`` entries
    are dealt out to so many tasks by id and multiplied there, so products are never shuffled. That suits tables that
    hold each ``(id, feature)`` once; otherwise an id with very many entries would burden one task.
    """
    left = entries.select(F.col(id_col), F.col(feature), F.col(value).alias("_x"))
    right = matrix.select(F.col(feature), F.col(component), F.col(weight).alias("_w"))
    if float32:
        left = left.withColumn("_x", F.col("_x").cast("float").cast("double"))
        right = right.withColumn("_w", F.col("_w").cast("float").cast("double"))
    if tasks:
        rows = right.groupBy(feature).agg(F.collect_list(F.struct(F.col(component).alias("c"), F.col("_w").alias("w"))).alias("_packed"))
        packed = left.join(rows, feature).select(id_col, "_x", F.col("_packed.c").alias("_c"), F.col("_packed.w").alias("_ws"))
        joined = packed.repartition(tasks, id_col).select(
            id_col, "_x", F.inline(F.arrays_zip(F.col("_c").alias(component), F.col("_ws").alias("_w"))))
    else:
        joined = left.join(right, feature)
    summed = joined.groupBy(id_col, component).agg(F.sum(F.col("_x") * F.col("_w")).alias("_s"))
    out = F.col("_s").cast("float").cast("double") if float32 else F.col("_s")
    return summed.select(F.col(id_col), F.col(component), out.alias(value)).where(~(F.col(value) == 0.0))

