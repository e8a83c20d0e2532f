"""Texts in blocks, and a way for blocks to learn what the rest of the corpus holds.

Several operators must know, for millions of fingerprints in each part of a corpus, whether other
parts hold them too. Here a part is a *block*: some megabytes of whole rows, written once. Each
block asks about every fingerprint it holds once, however often it occurs there, so a passage that
a third of all documents share costs one question per block and no task gets them all. Questions
travel as packed arrays to one bucket per range of fingerprints; the answers come back in the order
of the questions, which the block works out again from its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from sparsereduce.llm.tables import stored
from sparsereduce.llm.texts import smallest_owner
from sparsereduce.session import ship_package

BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = "block long, rows binary"


def pack(frame: DataFrame, text: str, name: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the rows of a table in blocks of about ``block_bytes`` of text each.

    A text longer than that has a block of its own. The rows are kept whole, all columns included.
    """

    ship_package(frame.sparkSession)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        held, size, made = [], 0, 0

        def block():
            nonlocal held, size, made
            sink = pa.BufferOutputStream()
            rows = pa.Table.from_batches(held).combine_chunks()
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
            with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                out.write_table(rows)
            row = pa.RecordBatch.from_arrays(
                [pa.array([first + made], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                ["block", "rows"],
            )
            held, size, made = [], 0, made + 1
            return row

        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            total = np.cumsum(lengths, dtype=np.int64)
            start = 0
            while start < batch.num_rows:
                done = total[start - 1] if start else 0
                end = int(np.searchsorted(total, done + block_bytes - size, "left")) + 1
                end = min(max(end, start + 1), batch.num_rows)
                held.append(batch.slice(start, end - start))
                size += int(total[end - 1] - done)
                start = end
                if size >= block_bytes:
                    yield block()
        if held:
            yield block()

    return stored(frame.mapInArrow(packed, BLOCK_SCHEMA), name)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table, dict]]:
    """The blocks of a task one at a time, with the answers that were joined to them."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {k: batch.column(k)[i] for k in batch.schema.names if k != "rows"}
            with pa.ipc.open_stream(batch.column("rows")[i].as_buffer()) as rows:
                yield row.pop("block").as_py(), rows.read_all().combine_chunks(), row


def narrow(values: np.ndarray) -> tuple[bytes, int | None, str]:
    """Signed integers as bytes of the narrowest type that holds their distance to the smallest."""
    if not len(values) or values.dtype.kind != "i":
        return values.tobytes(), None, values.dtype.str
    low = int(values.min())
    span = int(values.max()) - low
    if span >= 1 << 63:
        return values.tobytes(), None, values.dtype.str
    kind = np.min_scalar_type(span)
    return (values - low).astype(kind).tobytes(), low, kind.str


#: The kind of arrays that are packed as gaps.
GAPS = "gaps"


def gaps(keys: np.ndarray) -> tuple[bytes, int | None, str]:
    """Keys in order as the gaps between them: all lowest bytes, then all second ones, and so on.

    The highest bytes of gaps are nearly all zero and take no room once Spark compresses its shuffle files.
    """
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), None, GAPS


def widen(data: bytes, low: int | None, kind: str) -> np.ndarray:
    if kind == GAPS:
        return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)
    values = np.frombuffer(data, np.dtype(kind))
    return values.astype(np.int64) + low if low is not None else values


def exchange(
    blocks: DataFrame,
    question: Callable[[pa.Table, list[np.ndarray]], list[np.ndarray]],
    answer: Callable[[list[np.ndarray]], tuple[list[np.ndarray], list[int]]],
    name: str,
    share: float = 0.25,
    small: bool = False,
) -> DataFrame:
    """Ask about values that every block holds; :func:`with_answers` joins the answers to the blocks.

    ``question(rows, answers so far)`` gives arrays of equal length; the first is a sorted array of
    evenly spread unsigned 64-bit numbers, by which questions are brought together.
    ``answer(arrays)`` gets the questions of one range of those numbers from all blocks. It gives arrays in
    the same order, and totals for the column ``tally``, which stand in one row for each range.
    ``share`` is the number of ranges for each block. With ``small``, the numbers take a quarter less room on disk and
    some more time.
    """
    earlier = [c for c in blocks.columns if c not in ("block", "rows")]
    buckets = max(1, int(blocks.count() * share + 0.999))
    part = pa.struct([("data", pa.binary()), ("low", pa.int64()), ("kind", pa.string())])
    asked_rows = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("asked", pa.list_(part))])
    told_rows = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("told", pa.list_(part)), ("tally", pa.list_(pa.int64()))])
    asked_schema, told_schema = from_arrow_schema(asked_rows), from_arrow_schema(told_rows)

    def parts(arrays: list[np.ndarray]) -> list[dict]:
        return [dict(zip(("data", "low", "kind"), narrow(a))) for a in arrays]

    def packed(arrays: list[np.ndarray]) -> list[dict]:
        return [dict(zip(("data", "low", "kind"), gaps(arrays[0]))), *parts(arrays[1:])] if small else parts(arrays)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, before in unpacked(batches):
            arrays = question(rows, [answers(before[c]) for c in earlier])
            bucket = ((arrays[0] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            out = [
                {"bucket": b, "block": block, "asked": packed([a[cuts[b] : cuts[b + 1]] for a in arrays])}
                for b in np.flatnonzero(np.diff(cuts)).tolist()
            ]
            for i in range(0, len(out), 64):
                yield pa.RecordBatch.from_pylist(out[i : i + 64], asked_rows)

    def tell(group: pa.Table) -> pa.Table:
        asked = [[widen(**p) for p in row] for row in group.column("asked").to_pylist()]
        sizes = [len(row[0]) for row in asked]
        told, tally = answer([np.concatenate(a) for a in zip(*asked)])
        cuts = np.cumsum(sizes)[:-1]
        rows = zip(
            group.column("block").to_pylist(),
            group.column("bucket").to_pylist(),
            zip(*(np.split(a, cuts) for a in told)),
        )
        return pa.Table.from_pylist(
            [{"block": k, "bucket": b, "told": parts(list(r)), "tally": [] if i else tally} for i, (k, b, r) in enumerate(rows)],
            told_rows,
        )

    asked = blocks.mapInArrow(ask, asked_schema)
    return stored(asked.groupBy("bucket").applyInArrow(tell, told_schema), name)


def with_answers(blocks: DataFrame, told: DataFrame, column: str) -> DataFrame:
    """The blocks with the answers to their questions in a column, which :func:`answers` reads."""
    whole = told.groupBy(F.col("block").alias("of")).agg(
        F.array_sort(F.collect_list(F.struct("bucket", "told"))).alias(column)
    )
    return blocks.join(whole.hint("shuffle_hash"), F.col("block") == F.col("of"), "left").drop("of")


def answers(told: pa.Scalar) -> list[np.ndarray]:
    """The answers to a block's questions, in their order; an empty list if it asked nothing."""
    rows = told.as_py()
    return [np.concatenate([widen(**p) for p in a]) for a in zip(*(r["told"] for r in rows))] if rows else []


def judged(
    blocks: DataFrame, judge: Callable[[pa.Table, list], pa.Table], schema: T.StructType
) -> DataFrame:
    """Turn each block and its answers into rows of the given schema."""
    earlier = [c for c in blocks.columns if c not in ("block", "rows")]

    target = to_arrow_schema(schema)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, before in unpacked(batches):
            made = judge(rows, [answers(before[c]) for c in earlier])
            yield from made.select(target.names).cast(target).to_batches(max_chunksize=2_000)

    return blocks.mapInArrow(rows_of, schema)


#: What :func:`first_owners` answers about a key.
ALONE, FIRST, LATER = 0, 1, 2


def first_owners(arrays: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
    """Who holds a key: questions are (key, smallest owner in the block, whether it has more owners).

    The answer is ``LATER`` if another block has a smaller owner, ``FIRST`` if the key has several
    owners and none elsewhere is smaller, and ``ALONE`` if it has one owner only.
    """
    keys, owners, many = arrays
    _, smallest, several, which = smallest_owner(keys, owners)
    shared = several > 0
    shared[which[many > 0]] = True
    met = np.bincount(which, minlength=len(smallest)) > 1
    told = np.where((shared | met)[which], FIRST, ALONE)
    told[owners > smallest[which]] = LATER
    return [told], []
