"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsereduce.llm.tables import stored


def spanning_links(n: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` places, the first place of its group, from portions of linked pairs of places."""
    root = np.arange(n)
    for left, right in pairs:
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as (node, component).

    ``links`` has the columns a and b. Nodes without a link to another node are left out.

    Every node of a link points to the smaller one. In each pass all neighbours of a node are
    pointed at the smallest of them, first for the larger neighbours and then for the smaller ones
    (the large-star and small-star steps of Kiveris et al., 2014). The number of links never grows and
    the passes grow with the logarithm of the largest component. Every pass is written, so a lost
    executor never costs more than the pass it was working on.
    """
    pairs = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.where("least < a"))
            .where("a != b").distinct()
        )
        large = stored(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least)
            .distinct()
        )
        pairs = stored(small, "small-star")
        size = pairs.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_distinct("a")
        ).first()
        if size[0] == size[2] and size == before:
            break
        before = size
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
