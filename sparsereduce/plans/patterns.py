"""Sets of features that go with more clicks than usual."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.plans.common import distinct_by, table
from sparsereduce.plans.profile import is_click

MIN_ROWS = 10
MIN_PERCENT = 1
#: Pairs of items that a task holds at a time, unless one item has more.
PAIRS_HELD = 1 << 20


def beside_rarer(held: pa.Array, order: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of items that a row holds, from frequent to rare by ``order``: the place of the rarer one, and both as one number, it in the upper half."""
    ranks = pc.index_in(held.flatten(), value_set=order)
    row = pc.list_parent_indices(held).filter(ranks.is_valid()).to_numpy()
    ranks = ranks.drop_null().to_numpy()
    ranked = np.lexsort((ranks, row))
    row, items = row[ranked], order.to_numpy()[ranks[ranked]].astype(np.int64)
    before = np.arange(len(row)) - np.searchsorted(row, row)
    for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(np.cumsum(before) // PAIRS_HELD)) + 1):
        rarer = np.repeat(part, before[part])
        back = np.arange(len(rarer)) - np.repeat(np.cumsum(before[part]) - before[part], before[part])
        yield rarer, items[rarer] << 32 | items[rarer - 1 - back] & 0xFFFFFFFF


def by_rarest(rows: DataFrame, least: int) -> DataFrame:
    """``items``: for each item of each row, its pairs with the more frequent items there, as numbers.

    Pairs that fewer than ``least`` rows hold are left out, as no frequent set has them. Every set of two or more items that
    ``least`` rows hold is found here once, as the pairs of its rarest item with the others, and as often as in the rows.
    """
    S.ship_package(rows.sparkSession)
    rows = rows.select("held")
    # a row holds few items, so few of them, and few pairs, can be in so many rows
    counts = rows.select(F.explode("held").alias("item")).groupBy("item").count().where((F.col("count") >= least) & F.col("item").isNotNull())
    order = counts.orderBy(F.desc("count"), "item").select("item").toArrow()["item"].combine_chunks()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, pairs in beside_rarer(batch["held"], order):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(pairs, return_counts=True)], ["pair", "n"])

    frequent = rows.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = frequent.select("pair").toArrow()["pair"].combine_chunks()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rarer, pairs in beside_rarer(batch["held"], order):
                kept = pc.is_in(pa.array(pairs), value_set=frequent).to_numpy(zero_copy_only=False)
                sizes = np.unique(rarer[kept], return_counts=True)[1]
                items = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(pairs[kept]))
                yield pa.RecordBatch.from_arrays([items], ["items"])

    return rows.mapInArrow(keep, "items array<long>")


def frequent_sets(rows: DataFrame, share: float) -> DataFrame:
    """``items, freq`` for the sets of two or more items that at least ``share`` of the rows hold, items ascending.

    Sets are grown apart for each rarest item. Most combinations in whole rows are rare, and trees of them would grow with the rows.
    """
    # a little less than the share, as rounding could shut out a set that just reaches it
    least = max(1, math.ceil(share * (1 - 1e-9) * rows.agg(F.count("held")).first()[0]))
    pairs = S.written(by_rarest(rows, least), "pairs-by-rarest")
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, pairs.count()))).fit(pairs).freqItemsets
    rarest = F.shiftright(F.col("items")[0], 32)
    others = F.transform("items", lambda pair: F.shiftright(F.shiftleft(pair, 32), 32))
    return found.select(F.array_sort(F.array_append(others, rarest)).cast("array<int>").alias("items"), "freq")


def raised_sets(rows: DataFrame) -> DataFrame:
    """``features, n_rows, n_clicks, ctr, lift`` for frequent sets with a raised click-through rate.

    ``rows`` has ``held``, an array of distinct features, and ``click``. A set is frequent if at least 1% of the rows and at least
    ten hold it all. If its rate is above that of all rows, then more than 1% of the clicks hold it, too. So frequent
    sets are grown twice, among all rows and among the clicks, instead of counting the clicks of every set.
    """
    n, clicks = rows.agg(F.count("*"), F.count(F.when(F.col("click"), 1))).first()
    empty = "features array<int>, n_rows bigint, n_clicks bigint, ctr double, lift double"
    if n < MIN_ROWS or not clicks:
        return rows.sparkSession.createDataFrame([], empty)
    among_all = frequent_sets(rows, max(MIN_PERCENT / 100, MIN_ROWS / n)).withColumnRenamed("freq", "n_rows")
    among_clicks = frequent_sets(rows.where("click"), MIN_PERCENT / 100).withColumnRenamed("freq", "n_clicks")
    whole = lambda column: F.col(column).cast("decimal(19,0)")  # products of counts may not fit in 64 bits
    return among_all.join(among_clicks, "items").where(
        (F.col("n_rows") >= MIN_ROWS) & (whole("n_rows") * 100 >= MIN_PERCENT * F.lit(n)) & (whole("n_clicks") * F.lit(n) > whole("n_rows") * F.lit(clicks))
    ).select(
        F.col("items").alias("features"), "n_rows", "n_clicks", (F.col("n_clicks") / F.col("n_rows")).alias("ctr"),
        (F.col("n_clicks") / F.col("n_rows") / F.lit(clicks / n)).alias("lift"),
    )


def click_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All frequent feature sets of the labelled training samples with a raised click-through rate."""
    rows = table(spark, tables_dir, "samples").where((F.col("split") == "train") & F.col("label").isNotNull() & F.col("features").isNotNull())
    pairs = F.arrays_zip(F.col("features.indices").alias("i"), F.col("features.values").alias("x"))
    held = F.array_distinct(F.transform(F.filter(pairs, lambda e: (e["x"] != 0) & ~F.isnan(e["x"])), lambda e: e["i"]))
    # copies of a sample agree, so what is needed of them is taken first and little is shuffled
    rows = distinct_by(rows.select("sample_id", held.alias("held"), is_click().alias("click")), "sample_id")
    return raised_sets(S.written(rows.select("held", "click"), "held-features"))
