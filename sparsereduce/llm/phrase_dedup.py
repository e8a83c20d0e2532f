"""Removal of passages that an earlier document holds too, located by phrase automata.

1. *Recurring phrases.* From every stretch of words as long as a repeat, one short phrase is sampled, the
   one with the smallest hash; equal stretches give the same phrase. The whole corpus confirms which
   phrases recur.
2. *Automata.* The confirmed phrases of each block of documents are compiled into an Aho-Corasick
   automaton, the block's shard of the corpus-wide dictionary, and all its documents are streamed through
   it. Shards are as large as their block, however large the corpus.
3. *Passages.* Around every occurrence, each window of words gets a key, and windows that start in an
   earlier document too are removed.

Keys have 64 bits. Among n windows around recurring phrases, about n**2 / 2**65 pairs of different
windows are taken for equal.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sparsereduce.llm.blocks import ALONE, LATER, exchange, first_owners, judged, pack, with_answers
from sparsereduce.llm.texts import Words, ids_of, mixed, smallest_owner, window_hashes, window_minima

RESULT = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("kept", T.StringType()),
]


class Passages:
    """The words of one block's texts; phrases and windows are given by the place of their first word."""

    def __init__(self, column: pa.ChunkedArray, ids: np.ndarray, length: int):
        self.words, self.ids, self.length = Words(column), ids, length
        self.phrase = max(1, length // 5)
        self.keys = self.words.hashes()
        self.owner = ids[self.words.text]
        last = self.words.bounds[1:][self.words.text]
        self.room = last - np.arange(len(self.keys))

    def samples(self):
        """Keys of the sampled phrases with their smallest owners, each phrase's key, and its place."""
        hashes = mixed(window_hashes(self.keys, self.phrase))
        span = self.length - self.phrase + 1
        least = window_minima(hashes, span)
        least = np.where(self.room[: len(least)] >= self.length, least, np.uint64(0))
        # a phrase is sampled if it is the least of any window: of the least values around it, the largest
        around = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
        places = np.flatnonzero(hashes == ~window_minima(~around, span)[: len(hashes)]) if len(least) else np.empty(0, np.int64)
        return *smallest_owner(mixed(hashes[places]), self.owner[places]), places

    def windows(self, told: list[np.ndarray]) -> np.ndarray:
        """First words of the windows that hold a recurring phrase."""
        distinct, _, _, which, places = self.samples()
        one_place = np.zeros(len(distinct), np.int64)
        one_place[which] = places
        found = self.occurrences(one_place[told[0] != ALONE] if told else places[:0])
        near = np.zeros(len(self.keys) + 1, np.int32)
        np.add.at(near, np.maximum(found - (self.length - self.phrase), 0), 1)
        np.add.at(near, found + 1, -1)
        return np.flatnonzero((np.cumsum(near[:-1]) > 0) & (self.room >= self.length))

    def occurrences(self, places: np.ndarray) -> np.ndarray:
        """Where the phrases that start at the given places occur in the block's texts."""
        if not len(places):
            return np.empty(0, np.int64)
        machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for place in places.tolist():
            machine.add_word(self.words.joined(place, place + self.phrase))
        machine.make_automaton()
        found = []
        for first, last in zip(self.words.bounds[:-1].tolist(), self.words.bounds[1:].tolist()):
            if last - first < self.length:
                continue
            line = self.words.joined(first, last)
            ends = np.array([end for end, _ in machine.iter(line)], np.int64)
            if len(ends):
                spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                found.append(first + np.searchsorted(spaces, ends) - self.phrase)
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def window_keys(self, starts: np.ndarray) -> np.ndarray:
        return mixed(window_hashes(self.keys, self.length)[starts])


def remove_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that start in an earlier document too.

    Earlier means a smaller ``key``; words end at ASCII white space and are compared unchanged. Windows are
    judged on the input, not on what is left of it, and may overlap. Returns the columns of ``docs`` with
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces; columns of
    ``docs`` with those names give way to them.

    A null text has no words, and texts of fewer words than ``length`` stay whole. Rows with equal keys
    don't count as earlier than each other; a null key counts as the largest. An empty table gives an
    empty result.
    """
    result = [f.name for f in RESULT]
    docs = docs.drop(*(c for c in result if c not in (key, text)))

    def passages(rows: pa.Table) -> Passages:
        return Passages(rows.column(text), ids_of(rows.column(key)), length)

    def ask_phrases(rows: pa.Table, _) -> list[np.ndarray]:
        return list(passages(rows).samples()[:3])

    def ask_windows(rows: pa.Table, told) -> list[np.ndarray]:
        own = passages(rows)
        starts = own.windows(told[0])
        return list(smallest_owner(own.window_keys(starts), own.owner[starts])[:3])

    def judge(rows: pa.Table, told) -> pa.Table:
        own = passages(rows)
        starts = own.windows(told[0])
        _, owner, _, which = smallest_owner(own.window_keys(starts), own.owner[starts])
        later = told[1][0] == LATER if told[1] else np.empty(0, bool)
        hit = starts[later[which] | (own.owner[starts] > owner[which])]
        edges = np.zeros(len(own.keys) + 1, np.int32)
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + length, -1)
        gone = np.cumsum(edges[:-1]) > 0
        count = np.r_[0, np.cumsum(gone)]
        columns = (pa.array(np.diff(own.words.bounds)), pa.array(np.diff(count[own.words.bounds])), own.words.without(gone))
        for name, values in zip(result, columns):
            rows = rows.append_column(name, values)
        return rows

    blocks = pack(docs, text, "passage-blocks")
    for name, question in (("phrases", ask_phrases), ("windows", ask_windows)):
        blocks = with_answers(blocks, exchange(blocks, question, first_owners, f"recurring-{name}"), name)
    return judged(blocks, judge, T.StructType([*docs.schema.fields, *RESULT]))
