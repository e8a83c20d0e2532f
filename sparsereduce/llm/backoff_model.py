"""Log-probabilities of texts under a smoothed n-gram model, run as a weighted backoff automaton.

A state of the automaton is the history that it remembers: the last two words, the last word, or nothing. A
state has an arc for each word that followed it in the training texts, and a failure arc to the state that
forgets its earliest word; the state without a history has an arc for every word. A text is read once from left
to right. Each word adds the weight of its arc, in which the weights behind the failure arcs are included, or
falls back along failure arcs until a state knows it.

Weights come from absolute discounting: an arc keeps its count less ``DISCOUNT``, and what all arcs of a
state have given up is the weight of the failure arc. The weights of a state sum to one over all words, unknown
ones included.

The model grows with the corpus, so it is never held as a whole. Every block of texts asks for the part that
its own words can reach, and builds its automaton from the answers. The followers of a frequent word are too many
for one task: sequences are dealt out by all their words, and only then are the arcs of a state counted, from one
row for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparsereduce.llm.blocks import exchange, judged, pack, with_answers
from sparsereduce.llm.texts import BASE, Words, mixed

DISCOUNT = 0.75
#: The key of the token that ends every text and is the state before its first word.
END = np.uint64(0x5851F42D4C957F2D)
FOLDS, HELD_OUT = 7, 2

RESULT = [
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("train_tokens", T.LongType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
]


def in_fold(key: Column, folds: int = FOLDS, fold: int = HELD_OUT) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


class Sequences:
    """The distinct sequences of words that end at some tokens: a state each, and the word read in it.

    ``keys`` are in order; ``which`` is the sequence at each token, ``state`` the state of each sequence.
    """

    def __init__(self, state_keys: np.ndarray, states: np.ndarray, words: np.ndarray):
        keys = mixed(state_keys[states] * np.uint64(BASE) + words)
        self.keys, self.which = np.unique(keys, return_inverse=True)
        self.state = np.empty(len(self.keys), np.int64)
        self.state[self.which] = states

    def arcs(self, told: list[np.ndarray], states: int) -> np.ndarray:
        """The number of each state's arcs that this block answers for."""
        if not told:
            return np.zeros(states, np.int64)
        return np.bincount(self.state[told[0] > 0], minlength=states)


class Tokens:
    """The tokens of one block's texts as ranks in its vocabulary, and the pairs and triples that end at them.

    The first token of a text is read in the state of the end token, so it ends a pair but no triple; ``later``
    are the others.
    """

    def __init__(self, column: pa.ChunkedArray, held_out: np.ndarray):
        words = Words(column, lower=True)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        keys = np.insert(words.hashes(), words.bounds[1:], END)
        self.vocabulary, self.token = np.unique(keys, return_inverse=True)
        self.training = np.repeat(~held_out, np.diff(self.bounds))
        before = np.r_[np.searchsorted(self.vocabulary, END), self.token[:-1]] if len(keys) else self.token
        self.pairs = Sequences(self.vocabulary, before, keys)
        self.later = np.setdiff1d(np.arange(len(keys)), self.bounds[:-1], assume_unique=True)
        self.triples = Sequences(self.pairs.keys, self.pairs.which[self.later - 1], keys[self.later])

    def triple_question(self) -> list[np.ndarray]:
        return self.question(self.triples.keys, self.triples.which, self.later)

    def pair_question(self, triples: list[np.ndarray]) -> list[np.ndarray]:
        return self.question(self.pairs.keys, self.pairs.which, slice(None), self.triples.arcs(triples, len(self.pairs.keys)))

    def word_question(self, pairs: list[np.ndarray]) -> list[np.ndarray]:
        return self.question(self.vocabulary, self.token, slice(None), self.pairs.arcs(pairs, len(self.vocabulary)))

    def question(self, keys: np.ndarray, which: np.ndarray, at: np.ndarray | slice, arcs: np.ndarray | None = None) -> list[np.ndarray]:
        """Keys, how often each occurs in this block's training texts, and the arcs that the block answers for."""
        counts = np.bincount(which[self.training[at]], minlength=len(keys))
        return [keys, counts, np.zeros(len(keys), np.int64) if arcs is None else arcs]


def add_up(arrays: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
    """Training counts and arcs of each key. One of the blocks that hold it answers for its arc; the others get the count below zero.

    The totals are the sum of the counts and the number of keys that occur in training.
    """
    keys, counts, arcs = arrays
    distinct, place, which = np.unique(keys, return_index=True, return_inverse=True)
    total, out = np.zeros((2, len(distinct)), np.int64)
    np.add.at(total, which, counts)
    np.add.at(out, which, arcs)
    count = -total[which]
    count[place] = total
    return [count, out[which]], [int(total.sum()), int((total > 0).sum())]


def weights(sequences: Sequences, told: list[np.ndarray], states: list[np.ndarray], shorter: np.ndarray) -> np.ndarray:
    """The probability of each token in its state, given its probability in the state behind the failure arc.

    A state is followed as often as it occurs. One that never occurs is left at once.
    """
    count = np.abs(told[0])[sequences.which]
    seen, arcs = (np.abs(x)[sequences.state][sequences.which] for x in states)
    return np.where(seen > 0, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * arcs * shorter) / np.maximum(seen, 1), shorter)


def score_texts(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """Score every text with a model of the texts that are not held out.

    Returns the columns of ``docs`` with ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability with single words and add-one smoothing) and ``score``
    (that of the automaton); columns of ``docs`` with those names give way to them. A-Z are lower-cased,
    words end at ASCII white space, and every text ends with a token of its own.

    A null or empty text is just that token. Without training texts both scores are 0 for every text, as
    then the unknown token is certain. An empty table gives an empty result.
    """
    result = ["held_out", *(f.name for f in RESULT)]
    docs = docs.withColumn("held_out", held_out).drop(*(c for c in result[1:] if c != text))

    def tokens(rows: pa.Table) -> Tokens:
        return Tokens(rows.column(text), rows.column("held_out").to_numpy())

    blocks = pack(docs, text, "model-blocks")
    triples = exchange(blocks, lambda rows, _: tokens(rows).triple_question(), add_up, "triple-counts", small=True)
    blocks = with_answers(blocks, triples, "triples")
    pairs = exchange(blocks, lambda rows, told: tokens(rows).pair_question(told[0]), add_up, "pair-counts", small=True)
    blocks = with_answers(blocks, pairs, "pairs")
    words = exchange(blocks, lambda rows, told: tokens(rows).word_question(told[1]), add_up, "word-counts", small=True)
    size, distinct = (
        x or 0 for x in words.select(F.get("tally", F.lit(0)).alias("n"), F.get("tally", F.lit(1)).alias("v")).agg(F.sum("n"), F.sum("v")).first()
    )

    def judge(rows: pa.Table, told) -> pa.Table:
        own = tokens(rows)
        triples, pairs, words = told
        count = np.abs(words[0])
        base = (count + 1) / (size + distinct + 1)
        weight = weights(own.pairs, pairs, words, base[own.token])
        if len(own.later):
            weight[own.later] = weights(own.triples, triples, pairs, weight[own.later])
        weight = np.log10(weight)
        starts = own.bounds[:-1]
        for name, values in zip(result[1:], (
            np.diff(own.bounds), np.add.reduceat((count > 0)[own.token].astype(np.int64), starts),
            np.full(len(starts), size), np.add.reduceat(np.log10(base)[own.token], starts), np.add.reduceat(weight, starts),
        )):
            rows = rows.append_column(name, pa.array(values))
        return rows

    return judged(with_answers(blocks, words, "words"), judge, T.StructType([*docs.schema.fields, *RESULT]))

