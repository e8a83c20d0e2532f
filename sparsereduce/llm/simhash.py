"""Near copies of documents by SimHash fingerprints, linked by a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsereduce.llm.components import components, spanning_links
from sparsereduce.llm.tables import stored
from sparsereduce.session import ship_package

BITS = 64
SEED = 42
#: Sums of bits are taken over so many shingles at a time.
STEP = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased, words end at ASCII white space, and a bit is set if more than half of the
    shingles' XXH64 hashes (seed 42) have it; repeated shingles count each time. A text with fewer
    words than a shingle is one shingle, and one without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.r_[np.flatnonzero(np.frombuffer(line, np.uint8) == 32), len(line)]
    starts = np.r_[0, ends[:-1] + 1]
    count = len(found) - words + 1
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, np.int64)
    bounds = list(zip(starts[:count].tolist(), ends[words - 1 :].tolist()))
    for i in range(0, count, STEP):
        hashes = b"".join([digest(line[a:b], SEED) for a, b in bounds[i : i + STEP]])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def trie_pairs(sorted_keys: np.ndarray, budget: int, shared: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct sorted keys that agree in the first ``shared`` bits and differ in at most ``budget``.

    The sorted array is a binary trie: a node is the range of keys that share a prefix. Pairs of
    nodes are followed downwards together, starting with every node of depth ``shared`` and itself.
    Each step sets one more bit on both sides; a pair whose prefixes differ in more bits than the
    budget is dropped with all that lies below. Pairs are taken from a stack in portions, so memory
    stays bounded.
    """
    one = np.uint64(1)
    prefix = sorted_keys >> np.uint64(BITS - shared) if shared else np.zeros_like(sorted_keys)
    low = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]][: len(prefix)])
    high = np.r_[low[1:], len(prefix)][: len(low)]
    low, high = low[high - low > 1], high[high - low > 1]
    stack = [(BITS - shared, np.stack([low, high, low, high, np.zeros_like(low)], axis=1))]
    while stack:
        depth, nodes = stack.pop()
        if len(nodes) > STEP:
            stack += [(depth, nodes[STEP:]), (depth, nodes[:STEP])]
            continue
        small = (nodes[:, 1] - nodes[:, 0] == 1) & (nodes[:, 3] - nodes[:, 2] == 1)
        left, right = nodes[small, 0], nodes[small, 2]
        apart = left != right
        left, right = left[apart], right[apart]
        near = np.bitwise_count(sorted_keys[left] ^ sorted_keys[right]) <= budget
        if near.any():
            yield left[near], right[near]
        nodes = nodes[~small]
        if not len(nodes) or not depth:
            continue
        bit = np.uint64(depth - 1)

        def middle(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Where the keys of a range begin to have the bit set."""
            prefix = (sorted_keys[low] >> bit) | one
            return np.clip(np.searchsorted(sorted_keys, prefix << bit), low, high)

        a, b, c, d, spent = nodes.T
        ab, cd = middle(a, b), middle(c, d)
        same = a == c
        parts = [
            (a, ab, c, cd, spent, None),
            (ab, b, cd, d, spent, None),
            (a, ab, cd, d, spent + 1, None),
            (ab, b, c, cd, spent + 1, ~same),  # a node with itself: this mirrors the pair before
        ]
        below = []
        for *columns, which in parts:
            part = np.stack(columns, axis=1)
            good = (part[:, 0] < part[:, 1]) & (part[:, 2] < part[:, 3]) & (part[:, 4] <= budget)
            good &= True if which is None else which
            # a single key with itself leads nowhere
            good &= ~((part[:, 0] == part[:, 2]) & (part[:, 1] - part[:, 0] == 1))
            below.append(part[good])
        stack.append((depth - 1, np.concatenate(below)))


def forest_links(keys: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """For every key with a pair, the first key of its group: as many links as keys at most."""
    root = spanning_links(len(keys), pairs)
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return keys[linked], keys[root[linked]]


def near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits.

    Returns ``key``, ``fingerprint`` (a signed 64-bit number) and ``component_id``, the smallest key
    that can be reached over links, for every row of ``docs``. Equal fingerprints are joined before
    the search, so a text with a million copies costs as much as one. Two fingerprints within the
    budget agree in at least one of ``max_bits + 1`` bands of bits: each band deals the distinct
    fingerprints out to tries, in which near pairs are found.

    Null and empty texts have fingerprint 0 and are linked like any other. A row with a null key
    joins its group but never names it, unless all keys of the group are null. Rows that repeat a
    key are kept. An empty table gives an empty result.
    """

    ship_package(docs.sparkSession)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            values = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["id", "fingerprint"])

    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All fingerprints that agree in a band are in one task: its bits come first in their tries."""
        held = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if not held:
            return
        band, keys = (np.concatenate(column) for column in zip(*held))
        keys = keys.view(np.uint64)
        for i, (low, high) in enumerate(zip(edges, edges[1:])):
            turn, back = np.uint64(BITS - high), np.uint64(high % BITS)
            own = keys[band == i]
            turned = np.sort(own << turn | own >> back if high < BITS else own)
            pair = forest_links(turned, trie_pairs(turned, max_bits, high - low))
            a, b = (x >> turn | x << back if high < BITS else x for x in pair)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    id_type = docs.schema[key].dataType.simpleString()
    marked = stored(
        docs.select(F.col(key), F.col(text)).mapInArrow(fingerprints, f"id {id_type}, fingerprint long"), "fingerprints"
    )
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    bands = F.array(*(
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - high), BITS - high + low).alias("value"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ))
    found = (
        distinct.select("fingerprint", F.inline(bands)).repartition("band", "value")
        .select("band", "fingerprint").mapInArrow(links, "a long, b long")
    )
    groups = components(found)
    named = stored(
        distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")),
        "fingerprint-groups",
    )
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = stored(named.join(names, "component").select("fingerprint", "component_id"), "fingerprint-names")
    return marked.join(names, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
