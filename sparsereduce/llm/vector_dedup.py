"""Near-duplicate vectors, found with a forest of random-projection trees.

Each tree splits the space at random hyperplanes, again and again, near the median of a sample. Vectors close
to a plane go to both sides, so that few near pairs are ever parted, and what one tree parts another keeps
together. Vectors are compared only within leaves, by their exact cosine. Planes can't split a large group of
near copies, so a leaf that holds one is dealt out in portions, and each task compares one portion with another.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsereduce.llm.components import components, spanning_links
from sparsereduce.llm.tables import stored
from sparsereduce.session import ship_package

TREES = 4
#: Vectors of a label that a leaf holds, about.
LEAF = 1_000
#: Vectors that the planes are fitted on, at most. All vectors are put into the trees.
SAMPLE = 20_000
#: Half the width of the band around a plane whose vectors go to both sides, for vectors of length 1.
SPILL = 0.35
#: Vectors of a leaf that a task compares with as many others, about.
PORTION = 4_096
#: Rows of a leaf that are compared with the leaf at a time.
STEP = 256


class Forest:
    """Planes and thresholds of ``trees`` complete binary trees of equal depth."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, spill: float, seed: int = 0):
        random = np.random.default_rng(seed)
        dims = sample.shape[1]
        self.trees, self.depth = trees, depth
        self.planes = random.standard_normal((trees, (1 << depth) - 1, dims))
        self.planes /= np.linalg.norm(self.planes, axis=2, keepdims=True)
        self.cuts = np.zeros(self.planes.shape[:2])
        self.margin = spill / np.sqrt(max(dims, 1))
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range((1 << depth) - 1):
                own = members.pop(node, np.empty(0, np.int64))
                at = sample[own] @ self.planes[tree, node]
                cut = self.cuts[tree, node] = np.median(at) if len(at) else 0.0
                members[2 * node + 1], members[2 * node + 2] = own[at < cut], own[at >= cut]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of vectors and the leaves they are in; a vector is in at least one leaf of each tree."""
        rows, found = [], []
        for tree in range(self.trees):
            who, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                planes = self.planes[tree, node, : vectors.shape[1]]
                beyond = np.einsum("ij,ij->i", vectors[who], planes) - self.cuts[tree, node]
                left, right = beyond < self.margin, beyond >= -self.margin
                node = np.r_[2 * node[left] + 1, 2 * node[right] + 2]
                who = np.r_[who[left], who[right]]
            rows.append(who)
            found.append(node + (tree << (self.depth + 1)))
        return np.concatenate(rows), np.concatenate(found)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length in double precision, scaled to length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / largest / np.linalg.norm(rows / largest, axis=1, keepdims=True)


def compare(vectors: np.ndarray, copies: np.ndarray, leaves: list[np.ndarray], leaf: int, least: float, cut: int | None = None):
    """Links in a leaf: for each vector the number of vectors linked to it, and the first place of its group.

    With ``cut``, only the vectors before that place are compared with those from there on. A pair that shares
    several leaves counts in the first of them. Pairs are dropped as soon as they are counted.
    """
    size = max(map(len, leaves), default=0)
    codes = np.full((len(leaves), size), -1)
    for i, own in enumerate(leaves):
        codes[i, : len(own)] = own
    earlier = np.where(codes < leaf, codes, -1)
    linked = np.zeros(len(vectors), np.int64)
    end = len(vectors) if cut is None else cut

    def pairs():
        for i in range(0, end, STEP):
            start = i if cut is None else cut
            left, right = np.nonzero(vectors[i : min(i + STEP, end)] @ vectors[start:].T >= least)
            left, right = left + i, right + start
            left, right = left[left < right], right[left < right]
            for k in range(0, len(left), 1 << 17):
                a, b = left[k : k + (1 << 17)], right[k : k + (1 << 17)]
                met = np.zeros(len(a), bool)
                for column in range(size):
                    own = earlier[a, column]
                    met |= (own >= 0) & (earlier[b] == own[:, None]).any(axis=1)
                a, b = a[~met], b[~met]
                np.add.at(linked, a, copies[b])
                np.add.at(linked, b, copies[a])
                yield a, b

    root = spanning_links(len(vectors), pairs())
    return linked, root


def near_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93,
    trees: int = TREES, leaf: int = LEAF, sample: int = SAMPLE, spill: float = SPILL,
    portion: int = PORTION,
) -> DataFrame:
    """Link vectors of equal label and length whose cosine is at least ``least``, and group them.

    Returns for every row ``key``, n_links (other vectors linked to it), component_id (the smallest key that
    links lead to, itself included) and kept (whether it is that one). Equal vectors are compared as one, so a
    vector with any number of copies takes one place in a leaf. No pair below ``least`` is linked; a pair above
    it is missed only if all trees part it.

    The planes are fitted on at most ``sample`` vectors, every vector is put into the trees. Rows whose label,
    key or vector is null, or whose vector is empty, zero or has a null, infinite or NaN component, are linked
    with nothing. Rows that repeat a key count as vectors of their own. An empty table gives an empty result.
    """
    ship_package(table.sparkSession)
    rows = table.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite, F.lit(False))
    distinct = stored(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors"
    )
    sizes = distinct.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dims"))
    most, dims = (x or 1 for x in sizes.agg(F.max("n"), F.max("dims")).first())
    fitted = distinct.where(F.size("vector") == dims).orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow()
    depth = max(0, math.ceil(math.log2(max(1, min(most / leaf, sample / 16)))))
    forest = Forest(matrix(fitted.column(0)) if len(fitted) else np.zeros((0, dims)), trees, depth, spill)

    def place(batches):
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                who, leaves = forest.leaves(matrix(part.column("vector")))
                order = np.lexsort((leaves, who))
                bounds = np.searchsorted(who[order], np.arange(part.num_rows + 1))
                codes = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(leaves[order], pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, codes], [*part.schema.names, "leaves"])

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        one, other = group.column("one")[0].as_py(), group.column("other")[0].as_py()
        cut = None if one == other else int((group.column("part").to_numpy() == one).sum())
        ids = group.column("id").to_numpy()
        leaves = [np.array(x) for x in group.column("leaves").to_pylist()]
        linked, root = compare(
            matrix(group.column("vector")), group.column("copies").to_numpy(), leaves, group.column("leaf")[0].as_py(), least, cut
        )
        own = np.flatnonzero((linked > 0) | (root != np.arange(len(ids))))
        return pa.table({"a": ids[own], "b": ids[root[own]], "n": linked[own]}).cast(made)

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema.fields}
    made = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])
    placed = stored(distinct.withColumn("id", F.col("id").cast("long")).mapInArrow(
        place, f"label {kinds['label']}, vector {kinds['vector']}, id long, copies long, leaves array<long>"
    ), "placed-vectors")
    where = ["label", "dims", "leaf"]
    members = placed.select("*", F.size("vector").alias("dims"), F.explode("leaves").alias("leaf"))
    large = members.groupBy(*where).agg(F.ceil(F.count("*") / portion).alias("parts")).where("parts > 1")
    dealt = (
        members.join(F.broadcast(large), where, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("vector", "id"), "parts"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumns({"one": F.least("part", "with"), "other": F.greatest("part", "with")}).drop("parts", "with")
    )
    found = stored(dealt.groupBy(*where, "one", "other").applyInArrow(link, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "id")
    classes = stored(
        distinct.join(counts, "id", "left").join(groups, "id", "left").select(
            "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ), "vector-classes",
    )
    own = rows.withColumn("usable", usable)
    joined = own.where("usable").join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = own.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"))
    return joined.union(alone).select(
        F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
