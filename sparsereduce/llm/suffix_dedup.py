"""Removal of byte strings that an earlier document holds too, by sorting suffixes in buckets.

A full suffix array of a corpus needs many times its size. Here a suffix is compared only as far as
the length that counts as a repeat, and the work is done in three steps over blocks of text:

1. *Cover samples.* From every stretch as long as a repeat, one short string is sampled: the one
   with the smallest hash. As with the positions of a difference cover, two equal stretches always
   have a sample at the same distance from their starts; picking it by content makes this hold
   between documents whose positions have nothing to do with each other. The samples, about one for
   14 bytes, are ranked over the whole corpus: alone, first, or later than another document's.
2. *Suffix buckets.* Only suffixes whose sample occurs in several places can tie. Neighbouring suffixes
   with the same sample form a run. A run that an earlier document holds as a whole is settled with one
   key. Each other suffix gets a key for its first ``length`` bytes; the keys are dealt out to buckets by range, and one bucket at a
   time is sorted, so memory is bounded by the bucket and not by the corpus.
3. *Removal.* A suffix that ties with one of an earlier document has its bytes removed.

Keys have 64 bits. Among n suffixes that share samples, about n**2 / 2**65 pairs of different
strings are taken for equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sparsereduce.llm.blocks import ALONE, LATER, exchange, first_owners, judged, pack, with_answers
from sparsereduce.llm.texts import (
    BASE, bytes_of, chunks, ids_of, mixed, smallest_owner, window_hashes, window_minima,
)

RESULT = [
    T.StructField("n_bytes", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("n_spans", T.LongType()),
    T.StructField("kept", T.BinaryType()),
]


def whole_text_keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    found = (hashlib.blake2b(view[a:b], digest_size=8).digest() for a, b in zip(bounds, bounds[1:]))
    return np.frombuffer(b"".join(found), np.uint64)


def is_later(keys: np.ndarray, owners: np.ndarray, told: list[np.ndarray]) -> np.ndarray:
    """Whether a key has a smaller owner in the block or, as the other blocks told, elsewhere."""
    _, smallest, _, which = smallest_owner(keys, owners)
    return (owners > smallest[which]) | ((told[0] == LATER)[which] if told else False)


class Suffixes:
    """The suffixes of one block's texts, by their cover samples.

    ``runs``: of at most ``length`` + 1 neighbouring suffixes with the same sample, the first position,
    their number and the sample's key. ``texts``: one key for each whole text, so that copies are settled at once.
    """

    def __init__(self, column: pa.ChunkedArray, ids: np.ndarray, length: int):
        self.data, self.bounds = bytes_of(column)
        self.length, self.ids = length, ids
        sample = (length + 1) // 2
        starts, sizes, keys = [], [], []
        for first, last in chunks(self.bounds):
            low, high = self.bounds[first], self.bounds[last]
            if high - low < length:
                continue
            hashes = mixed(window_hashes(self.data[low:high].astype(np.uint64) + np.uint64(1), sample))
            least = window_minima(hashes, length - sample + 1)
            ends = self.bounds[first + 1 : last + 1] - low
            room = np.repeat(ends, np.diff(np.r_[0, ends]))[: len(least)] - np.arange(len(least))
            fits = room >= length
            new = np.r_[True, (least[1:] != least[:-1]) | (fits[1:] != fits[:-1]) | (room[1:] > room[:-1])]
            at = np.flatnonzero(new)
            # in periodic text one sample recurs without end; the first and last suffix of a run must meet
            parts = (np.diff(np.r_[at, len(least)]) + length) // (length + 1)
            within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            at = np.repeat(at, parts) + within * (length + 1)
            size = np.diff(np.r_[at, len(least)])
            good = fits[at]
            starts.append(at[good] + low)
            sizes.append(size[good])
            keys.append(mixed(least[at[good]]))  # minima are small; keys must be even
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        self.starts, self.sizes = join(starts, np.int64), join(sizes, np.int64)
        self.keys = join(keys, np.uint64)
        self.text_of_run = np.searchsorted(self.bounds, self.starts, "right") - 1
        self.texts = whole_text_keys(self.data, self.bounds)

    def samples(self):
        """Keys of samples and whole texts with their smallest owners."""
        keys = np.concatenate([self.keys, self.texts])
        distinct, owner, several, which = smallest_owner(keys, np.concatenate([self.ids[self.text_of_run], self.ids]))
        return distinct, owner, several | (np.bincount(which, minlength=len(distinct)) > 1), which

    def tied(self, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Which texts copy an earlier one, and the other texts' runs whose sample is not alone."""
        _, owner, _, which = self.samples()
        told = ranks[0] if ranks else np.empty(0, np.int64)
        of_text = which[len(self.keys) :]
        copies = (told[of_text] == LATER) | (self.ids > owner[of_text])
        return copies, np.flatnonzero((told[which[: len(self.keys)]] != ALONE) & ~copies[self.text_of_run])

    def run_keys(self, runs: np.ndarray) -> np.ndarray:
        """A key for all suffixes of a run together: its first and last suffix leave no gap and so hold all its text."""
        first, last = self.suffix_keys(self.starts[runs]), self.suffix_keys(self.starts[runs] + self.sizes[runs] - 1)
        return mixed(first * np.uint64(BASE) + last + self.sizes[runs].astype(np.uint64))

    def settled(self, ranks: list[np.ndarray], told: list[np.ndarray]):
        """The copies, the runs that an earlier text holds as a whole, and the suffixes of the other tied runs."""
        copies, runs = self.tied(ranks)
        later = is_later(self.run_keys(runs), self.ids[self.text_of_run[runs]], told)
        open_runs = runs[~later]
        starts, sizes = self.starts[open_runs], self.sizes[open_runs]
        before = np.cumsum(sizes) - sizes
        positions = np.arange(sizes.sum()) + np.repeat(starts - before, sizes)
        return copies, runs[later], positions, self.ids[np.repeat(self.text_of_run[open_runs], sizes)]

    def suffix_keys(self, positions: np.ndarray) -> np.ndarray:
        """A key for the first ``length`` bytes of each suffix."""
        found = np.empty(len(positions), np.uint64)
        for first, last in chunks(self.bounds):
            low, high = self.bounds[first], self.bounds[last]
            a, b = np.searchsorted(positions, (low, high))
            if a < b:
                hashes = window_hashes(self.data[low:high].astype(np.uint64) + np.uint64(1), self.length)
                found[a:b] = mixed(hashes[positions[a:b] - low])
        return found


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts in an earlier document too.

    Earlier means a smaller ``key``. Strings are judged on the input, not on what is left of it,
    never cross documents, and may overlap. Returns the columns of ``docs`` with ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining bytes, which may cut a
    character in two); columns of ``docs`` with those names give way to them.

    A null text has no bytes and shorter texts than ``length`` stay whole. Rows with equal keys don't
    count as earlier than each other; a null key counts as the largest. An empty table gives an
    empty result.
    """
    result = [f.name for f in RESULT]
    docs = docs.drop(*(c for c in result if c not in (key, text)))

    def suffixes(rows: pa.Table) -> Suffixes:
        return Suffixes(rows.column(text), ids_of(rows.column(key)), length)

    def ask_samples(rows: pa.Table, _) -> list[np.ndarray]:
        return list(suffixes(rows).samples()[:3])

    def ask_runs(rows: pa.Table, told) -> list[np.ndarray]:
        own = suffixes(rows)
        _, runs = own.tied(told[0])
        return list(smallest_owner(own.run_keys(runs), own.ids[own.text_of_run[runs]])[:3])

    def ask_suffixes(rows: pa.Table, told) -> list[np.ndarray]:
        own = suffixes(rows)
        _, _, positions, owners = own.settled(told[0], told[1])
        return list(smallest_owner(own.suffix_keys(positions), owners)[:3])

    def judge(rows: pa.Table, told) -> pa.Table:
        own = suffixes(rows)
        copies, runs, positions, owners = own.settled(told[0], told[1])
        hit = positions[is_later(own.suffix_keys(positions), owners, told[2])]
        edges = np.zeros(len(own.data) + 1, np.int32)
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + length, -1)
        np.add.at(edges, own.starts[runs], 1)
        np.add.at(edges, own.starts[runs] + own.sizes[runs] - 1 + length, -1)
        gone = np.cumsum(edges[:-1]) > 0
        sizes = np.diff(own.bounds)
        for i in np.flatnonzero(copies & (sizes >= length)):
            gone[own.bounds[i] : own.bounds[i + 1]] = True
        count = np.r_[0, np.cumsum(gone)]
        n_removed = np.diff(count[own.bounds])
        begins = gone & ~np.r_[False, gone[:-1]]
        inner = own.bounds[:-1][sizes > 0]
        begins[inner] = gone[inner]
        n_spans = np.diff(np.r_[0, np.cumsum(begins)][own.bounds])
        kept_bounds = own.bounds - count[own.bounds]
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(kept_bounds), pa.py_buffer(own.data[~gone])]
        )
        for name, values in zip(result, (pa.array(sizes), pa.array(n_removed), pa.array(n_spans), kept)):
            rows = rows.append_column(name, values)
        return rows

    blocks = pack(docs, text, "suffix-blocks")
    for name, question in (("samples", ask_samples), ("runs", ask_runs), ("suffixes", ask_suffixes)):
        blocks = with_answers(blocks, exchange(blocks, question, first_owners, f"suffix-{name}"), name)
    return judged(blocks, judge, T.StructType([*docs.schema.fields, *RESULT]))
