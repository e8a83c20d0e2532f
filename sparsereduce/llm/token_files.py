"""Token counts of documents in flat token files, found by a scan for the end-of-document id.

A token file is nothing but token ids, one after the other, each document closed by a separator id. It
has no index. Files are cut into blocks of equal size without regard to documents; each task searches
its blocks for the separator in one vectorised comparison, and a prefix scan over the blocks' summaries
tells every block how many documents ended before it and where the last of them ended.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsereduce.llm.files import new_file, new_name, opened
from sparsereduce.llm.tables import stored
from sparsereduce.session import fresh_folder, ship_package

#: How the rank files of byte-level BPE split a text before they merge its bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FILE_BYTES = 256 << 20
BLOCK_BYTES = 4 << 20


def token_type(separator: int) -> str:
    """Ids are stored as the smallest unsigned integers that hold the separator, the largest id."""
    return "<u2" if separator < 1 << 16 else "<u4"


def write_token_files(
    docs: DataFrame, ranks_file: str, folder: str, key: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, int]:
    """Tokenise every text and write flat token files to ``folder``.

    Returns which document stands where, as (file, place, ``key``), and the separator: the first id
    that the vocabulary leaves free. ``ranks_file`` is a tiktoken rank file; its size doesn't depend on
    the corpus, so it is sent along with the task. A null text has no tokens.
    """
    ship_package(docs.sparkSession)
    with open(ranks_file, "rb") as source:
        vocabulary = source.read()
    separator = max(int(line.split()[1]) for line in vocabulary.splitlines() if line.strip()) + 1
    kind = token_type(separator)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines()) if t}
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        rows = (row for batch in batches for row in zip(batch.column(0), batch.column(1)))
        row = next(rows, None)
        while row is not None:
            name, size, ids = new_name(folder, ".tokens"), 0, []
            with new_file(name) as out:
                while row is not None and size < FILE_BYTES:
                    tokens = np.array([*encode(row[1].as_py() or ""), separator], kind)
                    out.write(tokens.tobytes())
                    size += tokens.nbytes
                    ids.append(row[0])
                    row = next(rows, None)
            for i in range(0, len(ids), 10_000):
                part = ids[i : i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(part)), pa.array(range(i, i + len(part)), pa.int64()),
                     pa.array([x.as_py() for x in part], part[0].type)],
                    ["file", "place", key],
                )

    kept = docs.schema[key].dataType.simpleString()
    order = docs.select(key, text).mapInArrow(write, f"file string, place long, `{key}` {kept}")
    return stored(order, "token-file-order"), separator


def count_tokens(files: DataFrame, separator: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The number of tokens of every document in flat token files, as (file, place, n_tokens).

    ``files`` has a column ``file``. The separator isn't counted. Tokens after the last separator of a
    file belong to a document that was never closed; it counts as one if it has tokens. A document may
    be longer than many blocks, and a file may be empty.
    """
    ship_package(files.sparkSession)
    kind = np.dtype(token_type(separator))
    per_block = block_bytes // kind.itemsize

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with opened(name) as source:
                    n = source.size() // kind.itemsize
                starts = range(0, n, per_block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                     pa.array([min(s + per_block, n) for s in starts], pa.int64())],
                    ["file", "start", "stop"],
                )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                with opened(name) as source:
                    source.seek(start * kind.itemsize)
                    tokens = np.frombuffer(source.read((stop - start) * kind.itemsize), kind)
                ends = np.flatnonzero(tokens == separator) + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([start], pa.int64()), pa.array([stop], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))],
                    ["file", "start", "stop", "ends"],
                )

    blocks = files.select("file").distinct().mapInArrow(sized, "file string, start long, stop long")
    found = blocks.repartition("file", "start").mapInArrow(scan, "file string, start long, stop long, ends array<long>")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    final = F.lead("start").over(Window.partitionBy("file").orderBy("start")).isNull()
    stitched = stored(found, "separators").select(
        "file", "stop", "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("place"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last"),
        final.alias("final"),
    )
    # an unclosed document ends where the file does
    open_end = F.col("final") & (F.greatest("last", F.coalesce(F.array_max("ends"), F.lit(-1))) + 1 < F.col("stop"))
    ends = F.when(open_end, F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    begins = F.concat(F.array("last"), ends)
    return (
        stitched.select("file", "place", F.posexplode(F.arrays_zip(ends.alias("end"), begins.alias("begin"))))
        .where("col.end is not null")
        .select("file", (F.col("place") + F.col("pos")).alias("place"), (F.col("col.end") - F.col("col.begin") - 1).alias("n_tokens"))
    )


def document_token_counts(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write documents as flat token files, scan the files, and return (``key``, n_tokens) for each row.

    Null and empty texts have 0 tokens. Repeated keys keep a row each; an empty table gives no rows.
    """
    folder = fresh_folder(docs.sparkSession, "token-files")
    order, separator = write_token_files(docs, ranks_file, folder, key, text)
    return order.join(count_tokens(order, separator), ["file", "place"]).select(key, "n_tokens")
