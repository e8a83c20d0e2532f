"""Rows of a projection matrix kept as a table, read by the workers that need them.

The table is written sorted by feature, in row groups of about a megabyte whose feature ranges Parquet notes in each
file. A worker reads these notes once. For a batch of vectors it then opens only the row groups that overlap the
batch's features, and keeps those used last in memory up to a fixed size. So a matrix of any size can be applied beside
each vector, without a shuffle and without sending the matrix to anyone.
"""

from __future__ import annotations

from collections import OrderedDict

import numpy as np
import pyarrow.fs as fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsereduce.session import fresh_folder

#: Bytes of a row group in the files, and of the row groups that a worker holds.
GROUP_BYTES = 1 << 20
HELD_BYTES = 256 << 20


def sorted_cells(cells: DataFrame) -> DataFrame:
    """A matrix ``(feature, component, weight)`` with each range of features in one partition, in order."""
    typed = cells.select(F.col("feature").cast("int"), F.col("component").cast("int"), F.col("weight").cast("float"))
    return typed.repartitionByRange("feature").sortWithinPartitions("feature", "component")


def store_rows(cells: DataFrame) -> StoredRows:
    """Write a matrix table below ``spark.checkpoint.dir``, from where workers read its rows."""
    folder = fresh_folder(cells.sparkSession, "matrix-rows")
    sorted_cells(cells).write.option("parquet.block.size", GROUP_BYTES).parquet(folder)
    return StoredRows(folder)


class StoredRows:
    """Rows of the matrix in a folder written by :func:`store_rows`."""

    #: Per worker process: the row groups of each folder, and the cells held, the latest used at the end.
    _groups: dict[str, list[tuple[int, int, str, int]]] = {}
    _held: OrderedDict[tuple[str, int], tuple[np.ndarray, ...]] = OrderedDict()

    def __init__(self, folder: str, held_bytes: int = HELD_BYTES):
        self.folder = folder
        self.held_bytes = held_bytes

    def groups(self) -> list[tuple[int, int, str, int]]:
        """(lowest feature, highest feature, file, place in it) of every row group, in order."""
        if self.folder not in StoredRows._groups:
            store, path = fs.FileSystem.from_uri(self.folder)
            found = []
            for info in store.get_file_info(fs.FileSelector(path)):
                if not info.path.endswith(".parquet"):
                    continue
                with store.open_input_file(info.path) as source:
                    meta = pq.ParquetFile(source).metadata
                    for i in range(meta.num_row_groups):
                        if meta.row_group(i).num_rows:
                            features = meta.row_group(i).column(0).statistics
                            found.append((features.min, features.max, info.path, i))
            StoredRows._groups[self.folder] = sorted(found)
        return StoredRows._groups[self.folder]

    def cells(self, path: str, group: int) -> tuple[np.ndarray, ...]:
        """Features, components and weights of one row group."""
        held = StoredRows._held
        if (path, group) not in held:
            store, _ = fs.FileSystem.from_uri(self.folder)
            with store.open_input_file(path) as source:
                read = pq.ParquetFile(source).read_row_group(group, ["feature", "component", "weight"])
            held[path, group] = tuple(c.to_numpy() for c in read.columns)
            size = sum(a.nbytes for arrays in held.values() for a in arrays)
            while size > self.held_bytes and len(held) > 1:
                _, dropped = held.popitem(last=False)
                size -= sum(a.nbytes for a in dropped)
        held.move_to_end((path, group))
        return held[path, group]

    def rows(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For ascending distinct ``features``: cell counts, flat components, flat weights."""
        places, components, weights = [], [], []
        for low, high, path, group in self.groups():
            first, last = np.searchsorted(features, low), np.searchsorted(features, high, "right")
            if first == last:
                continue
            feature, component, weight = self.cells(path, group)
            start = np.searchsorted(feature, features[first:last])
            count = np.searchsorted(feature, features[first:last], "right") - start
            at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
            places.append(np.repeat(np.arange(first, last), count))
            components.append(component[at])
            weights.append(weight[at].astype(np.float64))
        if not places:
            return np.zeros(len(features), np.int64), np.empty(0, np.int32), np.empty(0, np.float64)
        counts = np.bincount(np.concatenate(places), minlength=len(features))
        return counts, np.concatenate(components), np.concatenate(weights)
