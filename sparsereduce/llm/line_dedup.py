"""Removal of lines that an earlier document holds too.

Most lines occur once, so most never travel. For each range of hashes two Bloom filters are filled, one with the
hashes seen once and one with those seen again; they grow with the number of hashes in their range. Only lines
that the second filter holds are shuffled, as text, to confirm that they are equal and to find the first
document. A filter never misses a hash, so no repeated line is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sparsereduce.llm.blocks import answers, exchange, pack, unpacked, with_answers
from sparsereduce.llm.tables import stored
from sparsereduce.llm.texts import ids_of, smallest_owner

WHITE = " \t\n\v\f\r"
#: Cells of a filter for each hash, and cells that a hash sets.
ROOM, PROBES = 16, 4
#: Ranges of hashes for each block of documents.
RANGES = 1 / 16
BLOCK_BYTES = 8 << 20

RESULT = [
    T.StructField("n_lines", T.LongType()),
    T.StructField("n_dropped", T.LongType()),
    T.StructField("kept", T.StringType()),
]


class BloomFilter:
    """Which hashes were added: some that weren't may seem to be, but never the other way round."""

    def __init__(self, expected: int):
        self.cells = np.zeros(1 << max(10, int(expected * ROOM).bit_length()), bool)

    def places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        step = (hashes >> np.uint64(20)) | np.uint64(1)
        for _ in range(PROBES):
            yield hashes & np.uint64(len(self.cells) - 1)
            hashes = hashes + step

    def add(self, hashes: np.ndarray) -> None:
        for place in self.places(hashes):
            self.cells[place] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in self.places(hashes):
            found &= self.cells[place]
        return found


def seen_again(arrays: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
    """Which hashes seem to occur in several blocks, or are known to occur in several documents of one.

    Hashes come block by block and ascend within a block, so those up to the next fall are all different.
    """
    hashes, several = arrays
    once, again = BloomFilter(len(hashes)), BloomFilter(len(hashes))
    falls = np.flatnonzero(hashes[1:] <= hashes[:-1]) + 1
    for part, known in zip(np.split(hashes, falls), np.split(several > 0, falls)):
        again.add(part[once.holds(part) | known])
        once.add(part)
    return [again.holds(hashes).astype(np.int64)], []


class Lines:
    """The lines of one block's texts, and the distinct keys of those long enough to count."""

    def __init__(self, column: pa.ChunkedArray, ids: np.ndarray, least: int):
        texts = pa.concat_arrays(column.cast(pa.large_string()).chunks or [pa.array([], pa.large_string())])
        split = pc.split_pattern(texts.fill_null(""), "\n")
        self.lines, self.text = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy().astype(np.int64)
        self.owner = ids[self.text]
        keys = pc.ascii_lower(pc.utf8_trim(self.lines, characters=WHITE))
        self.counted = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), least).to_numpy(zero_copy_only=False))
        coded = keys.take(pa.array(self.counted)).dictionary_encode()
        self.keys, self.code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        _, self.first, self.several, _ = smallest_owner(self.code, self.owner[self.counted])

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the distinct keys in ascending order, and the places of the keys in that order."""
        data = self.keys.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(k) for k in data), np.uint64, len(data))
        order = np.argsort(hashes, kind="stable")
        return hashes[order], order

    def without(self, gone: np.ndarray, n_texts: int) -> pa.Array:
        """The texts without some of their lines."""
        left = np.bincount(self.text[~gone], minlength=n_texts)
        kept = pa.ListArray.from_arrays(np.r_[0, np.cumsum(left)].astype(np.int32), self.lines.filter(pa.array(~gone)))
        return pc.binary_join(kept, pa.scalar("\n", pa.large_string()))


def remove_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 10) -> DataFrame:
    """Remove every line that an earlier document holds too, where earlier means a smaller ``key``.

    Lines end at ``\\n`` and are compared without white space at their ends and with A-Z lower-cased. Lines of
    fewer than ``least`` characters always stay, and so do repeats within the first document that holds a line.
    Returns the columns of ``docs`` with ``n_lines``, ``n_dropped`` and ``kept``, the other lines; columns of
    ``docs`` with those names give way to them.

    A null or empty text is one empty line. Rows with equal keys don't count as earlier than each other; a null
    key counts as the largest. An empty table gives an empty result.
    """
    result = [f.name for f in RESULT]
    docs = docs.drop(*(c for c in result if c not in (key, text)))
    schema = T.StructType([*(f for f in docs.schema.fields if f.name not in result), *RESULT])

    def lines(rows: pa.Table) -> Lines:
        return Lines(rows.column(text), ids_of(rows.column(key)), least)

    def ask(rows: pa.Table, _) -> list[np.ndarray]:
        own = lines(rows)
        hashes, order = own.hashes()
        return [hashes, own.several[order]]

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, told in unpacked(batches):
            own, again = lines(rows), answers(told["again"])
            places = own.hashes()[1][again[0] > 0] if again else np.empty(0, np.int64)
            last = np.full(len(own.keys), np.iinfo(np.int64).min)
            np.maximum.at(last, own.code, own.owner[own.counted])
            table = pa.table({
                "block": np.full(len(places), block), "place": places, "line": own.keys.take(pa.array(places)).cast(pa.string()),
                "first": own.first[places], "last": last[places],
            })
            yield from table.to_batches(max_chunksize=10_000)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for _, rows, told in unpacked(batches):
            own = lines(rows)
            first = own.first.copy()
            for found in told["firsts"].as_py() or ():
                first[found["place"]] = found["first"]
            gone = np.zeros(len(own.lines), bool)
            gone[own.counted] = own.owner[own.counted] > first[own.code]
            count = [np.bincount(own.text[which], minlength=len(rows)) for which in (slice(None), gone)]
            made = {**{n: rows.column(n) for n in rows.column_names}, **dict(zip(result, (*count, own.without(gone, len(rows)))))}
            yield from pa.table(made).select(target.names).cast(target).to_batches(max_chunksize=2_000)

    blocks = pack(docs, text, "line-blocks", BLOCK_BYTES)
    blocks = with_answers(blocks, exchange(blocks, ask, seen_again, "lines-seen-again", RANGES), "again")
    suspects = stored(
        blocks.mapInArrow(suspected, "block long, place long, line string, first long, last long"), "suspected-lines"
    )
    shared = suspects.groupBy("line").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    firsts = suspects.select("block", "place", "line").join(shared, "line").groupBy(F.col("block").alias("of")).agg(
        F.collect_list(F.struct("place", "first")).alias("firsts")
    )
    told = blocks.drop("again").join(firsts.hint("shuffle_hash"), F.col("block") == F.col("of"), "left").drop("of")
    return told.mapInArrow(judge, schema)
