"""NumPy helpers for the UTF-8 bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Words that are hashed at a time.
STEP = 1 << 16
NO_ID = np.iinfo(np.int64).max


def bytes_of(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text ends; a null has no bytes."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def ids_of(column: pa.ChunkedArray) -> np.ndarray:
    """Ids as 64-bit integers; a null id counts as larger than every other."""
    return column.cast(pa.int64()).fill_null(int(NO_ID)).to_numpy()


def chunks(bounds: np.ndarray, size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each."""
    start, n = 0, len(bounds) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield start, min(end, n)
        start = end


def power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 1 << 64))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a base, from 0, modulo 2**64."""
    steps = np.full(n, np.uint64(base))
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash, modulo 2**64, of the ``length`` numbers that start at each position."""
    held, width, result, done = units, 1, units[:0], 0
    while len(units) >= length:
        if length & width:
            n = len(units) - done - width + 1
            result = result[:n] * power(width) + held[done : done + n] if done else held
            done += width
        if done == length:
            return result
        held = held[:-width] * power(width) + held[width:]
        width *= 2
    return units[:0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits (the finishing step of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def window_minima(h: np.ndarray, length: int) -> np.ndarray:
    """The smallest of the ``length`` values that start at each position."""
    width = 1
    while width * 2 <= length:
        h = np.minimum(h[:-width], h[width:]) if len(h) > width else h[:0]
        width *= 2
    rest = length - width
    return np.minimum(h[:-rest], h[rest:]) if rest and len(h) > rest else h[:0] if rest else h


def smallest_owner(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the smallest owner of each, whether it has more, and each entry's key."""
    order = np.argsort(keys)
    in_order = keys[order]
    new = np.r_[True, in_order[1:] != in_order[:-1]] if len(keys) else np.empty(0, bool)
    starts = np.flatnonzero(new)
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    owners = owners[order]
    if not len(keys):
        return keys, owners, np.empty(0, np.int64), which
    low, high = np.minimum.reduceat(owners, starts), np.maximum.reduceat(owners, starts)
    return in_order[starts], low, (high > low).astype(np.int64), which


class Words:
    """The words of many texts, split at ASCII white space, as one line of bytes.

    ``bounds`` counts the words before each text; ``text`` is the text of each word.
    """

    def __init__(self, column: pa.ChunkedArray, lower: bool = False):
        data, ends = bytes_of(column)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        # a space closes every text, so that no word crosses its end
        self.data = np.insert(data, ends[1:], 32) if len(ends) > 1 else data
        ends = ends + np.arange(len(ends))
        gap = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        edge = np.diff(np.r_[True, gap].astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        self.bounds = np.searchsorted(self.starts, ends)
        self.text = np.repeat(np.arange(len(ends) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit key for each word."""
        found = np.empty(len(self.starts), np.uint64)
        for i in range(0, len(found), STEP):
            starts, ends = self.starts[i : i + STEP], self.ends[i : i + STEP]
            part = self.data[starts[0] : ends[-1]].astype(np.uint64) + np.uint64(1)
            # sums of bytes times rising powers; a word's sum is brought back to the power 0
            total = np.r_[np.uint64(0), np.cumsum(part * powers(BASE, len(part)))]
            starts, ends = starts - starts[0], ends - starts[0]
            found[i : i + STEP] = (total[ends] - total[starts]) * powers(INVERSE, len(part))[starts]
        return mixed(found)

    def joined(self, first: int, last: int) -> str:
        """Words ``first`` to ``last`` between single spaces, each byte as one character."""
        if first >= last:
            return "  "
        data = self.data[self.starts[first] : self.ends[last - 1]].tobytes()
        return f" {b' '.join(data.split()).decode('latin-1')} "

    def without(self, gone: np.ndarray) -> pa.Array:
        """The texts without some of their words, the rest joined by single spaces."""
        kept = np.flatnonzero(~gone)
        size = self.ends[kept] - self.starts[kept] + 1
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts[kept]] += 1
        edges[self.ends[kept] + 1] -= 1
        line = self.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
        after = np.r_[0, np.cumsum(size)]
        line = line.copy()
        line[after[1:] - 1] = 32
        bounds = after[np.r_[0, np.cumsum(~gone)][self.bounds]]
        # the space after a text's last word goes
        filled = np.diff(bounds) > 0
        line = np.delete(line, bounds[1:][filled] - 1)
        bounds = bounds - np.r_[0, np.cumsum(filled)]
        return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(line))
