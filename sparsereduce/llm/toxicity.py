"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words, and beginnings that words share, which are much more frequent in toxic texts than
in others. It is learned from labelled documents and forms a trie. The words of many texts are looked up
together: they walk the trie with their Levenshtein automata, whose states are rows of edit distances, and a
word leaves a branch as soon as nothing below it can be within the allowed distance.

A hit counts by its context: between quotation marks or after a word of reporting it says little about the
writer, close to other hits it says more. A logistic curve over the sums of exact and misspelled hits and
their density gives the score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsereduce.llm.texts import Words, bytes_of
from sparsereduce.session import ship_package

#: Labelled documents to learn from, at most; a random choice.
SAMPLE = 6_000
#: Entries of the lexicon, at most: those that set most toxic texts apart.
ENTRIES = 200
#: Lengths in bytes of beginnings that may become entries.
BEGINNINGS = (4, 5, 6, 7)
#: Bytes of a word that are compared.
WIDTH = 24
#: Edits that the automata can count.
EDITS = 2
#: Words before a hit that may introduce it, and the distance at which hits strengthen each other.
WINDOW = 6
#: Texts scored together.
PORTION = 1_000
QUOTE = ord('"')
#: Words that introduce what somebody else said, in English, German, French and Spanish.
REPORTING = (
    "said says saying called wrote quote quoted term sagte nannte schrieb zitat "
    "dit disait appelle mot citation dijo llamado palabra cita"
)


def spelling() -> np.ndarray:
    """What each byte is read as: small letters, letters for the signs that disguise them, or a gap."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    for sign, letter in zip(b"@$01345", b"asoieas"):
        table[sign] = letter
    return table


class Batch:
    """The words of some texts: keys, distinct words as rows of a matrix, and where quotations are."""

    def __init__(self, texts: pa.Array):
        raw, ends = bytes_of(texts)
        plain = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(spelling()[raw])]
        )
        words = Words(plain)
        self.bounds, self.text = words.bounds, words.text
        self.keys = words.hashes()
        self.distinct, first, self.word = np.unique(self.keys, return_index=True, return_inverse=True)
        self.length = np.minimum(words.ends[first] - words.starts[first], WIDTH + 1)
        places = words.starts[first].astype(np.int32)[:, None] + np.arange(WIDTH, dtype=np.int32)
        self.letters = np.where(
            np.arange(WIDTH) < self.length[:, None], words.data[np.minimum(places, max(0, len(words.data) - 1))], 0
        ).astype(np.uint8)
        # the k-th text was shifted by k bytes when the gaps between texts were put in
        quotes = np.flatnonzero(raw == QUOTE)
        self.quotes = quotes + np.searchsorted(ends, quotes, "right") - 1
        self.starts, self.text_starts = words.starts, ends[:-1] + np.arange(len(ends) - 1)

    def quoted(self, places: np.ndarray) -> np.ndarray:
        """Whether words stand after an odd number of quotation marks in their text, with another to come."""
        text = self.text[places]
        before = np.searchsorted(self.quotes, self.starts[places])
        opened = before - np.searchsorted(self.quotes, self.text_starts[text])
        total = np.searchsorted(self.quotes, np.r_[self.text_starts[1:], np.inf])[text]
        return (opened % 2 == 1) & (before < total)


def allowed(length: int) -> int:
    """Edits that an entry of a given length allows: short ones are too close to other words."""
    return 0 if length < 5 else 1 if length < 9 else EDITS


class Lexicon:
    """Entries with weights in a trie. ``entries``: text to (weight, whether it is only a beginning)."""

    def __init__(self, entries: dict[bytes, tuple[float, bool]], harmless: np.ndarray):
        self.entries, self.harmless, self.root = entries, harmless, {}
        for entry, (weight, beginning) in entries.items():
            node, edits = self.root, allowed(len(entry))
            for letter in entry:
                node = node.setdefault(letter, {"edits": 0})
                node["edits"] = max(node["edits"], edits)
            node["entry"] = (weight, beginning, edits)

    def spelled(self, batch: Batch) -> np.ndarray:
        """For each distinct word, the largest weight of an entry that it is or begins with."""
        found = np.zeros(len(batch.distinct))
        stack = [(self.root, np.arange(len(found)), 0)]
        while stack:
            node, who, depth = stack.pop()
            if "entry" in node:
                weight, beginning, _ = node["entry"]
                hit = who if beginning else who[batch.length[who] == depth]
                found[hit] = np.maximum(found[hit], weight)
            following = batch.letters[who, depth] if depth < WIDTH else who[:0]
            for letter, below in node.items():
                if not isinstance(letter, str) and (same := who[following == letter]).size:
                    stack.append((below, same, depth + 1))
        return found

    def meant(self, batch: Batch, words: np.ndarray) -> np.ndarray:
        """For some distinct words, the largest weight of an entry within the allowed edits, halved by each edit.

        At depth d of the trie, a word's automaton is in the state of its distances between the first d letters
        of the entries and its own first d - 2 to d + 2 letters. Further cells are beyond the allowed edits.
        """
        found = np.zeros(len(words))
        letters = np.pad(batch.letters[words], ((0, 0), (EDITS + 1, 2 * EDITS + 1)))
        length = batch.length[words]
        cells = np.arange(-EDITS, EDITS + 1)
        far = np.int8(50)
        start = np.where(cells < 0, far, cells).astype(np.int8)
        stack = [(self.root, np.arange(len(words)), np.tile(start, (len(words), 1)), 0)]
        while stack:
            node, who, state, depth = stack.pop()
            if "entry" in node:
                weight, beginning, edits = node["entry"]
                at_end = cells + depth == length[who][:, None]
                distance = state.min(axis=1) if beginning else np.where(at_end, state, far).min(axis=1)
                hit = distance <= edits
                found[who[hit]] = np.maximum(found[who[hit]], weight * 0.5 ** distance[hit])
            if depth == WIDTH:
                continue
            own = letters[who, depth + 1 : depth + 2 * EDITS + 2]
            past = cells + depth + 1 > length[who][:, None]
            for letter, below in node.items():
                if isinstance(letter, str) or not below["edits"]:
                    continue
                made = state + (own != letter)
                np.minimum(made[:, :-1], state[:, 1:] + np.int8(1), out=made[:, :-1])
                if depth < EDITS:
                    made[:, EDITS - depth - 1] = depth + 1  # nothing of the word has been read
                    made[:, : EDITS - depth - 1] = far
                for i in range(1, made.shape[1]):
                    np.minimum(made[:, i], made[:, i - 1] + np.int8(1), out=made[:, i])
                made[past] = far
                alive = made.min(axis=1) <= below["edits"]
                if alive.any():
                    stack.append((below, who[alive], made[alive], depth + 1))
        return found

    def look_up(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct word, the weight of its entry, or else of the entry that it may be meant for.

        Words that harmless texts use are never taken for misspelled.
        """
        exact, meant = self.spelled(batch), np.zeros(len(batch.distinct))
        odd = np.flatnonzero((exact == 0) & (batch.length > 3) & ~np.isin(batch.distinct, self.harmless))
        meant[odd] = self.meant(batch, odd)
        return exact, meant

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: the sums of exact and of misspelled hits in context, and the share of exact hits."""
        parts = [self.portion(texts.slice(i, PORTION)) for i in range(0, len(texts), PORTION)]
        return np.concatenate(parts) if parts else np.zeros((0, 3))

    def portion(self, texts: pa.Array) -> np.ndarray:
        batch = Batch(texts)
        exact, meant = self.look_up(batch)
        places = np.flatnonzero((exact + meant)[batch.word] > 0)
        text = batch.text[places]
        reporting = np.unique(Words(pa.array([REPORTING])).hashes())
        around = places[:, None] - np.arange(1, WINDOW + 1)
        said = np.isin(batch.keys[np.maximum(around, 0)], reporting) & (around >= batch.bounds[text][:, None])
        close = (np.diff(places) <= WINDOW) & (np.diff(text) == 0)
        near = np.r_[False, close][: len(places)] | np.r_[close, False][: len(places)]
        context = np.where(batch.quoted(places), 0.3, np.where(said.any(axis=1), 0.6, 1.0)) * np.where(near, 1.25, 1.0)
        n = len(batch.bounds) - 1
        sums = [np.bincount(text, weights=w[batch.word[places]] * context, minlength=n) for w in (exact, meant)]
        return np.stack([*map(np.log1p, sums), np.sqrt(sums[0] / np.maximum(np.diff(batch.bounds), 1))], axis=1)


def learn_lexicon(texts: pa.Array, toxic: np.ndarray) -> Lexicon:
    """Words and beginnings by how much likelier a toxic text has them than another."""
    batch = Batch(texts)
    harmful, harmless = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    pairs = np.unique(batch.text.astype(np.int64) * len(batch.distinct) + batch.word) if len(batch.word) else batch.word
    text, word = np.divmod(pairs, max(1, len(batch.distinct)))
    usual = np.unique(batch.distinct[word[toxic[text] == 0]])
    found: dict[bytes, tuple[float, int, bool]] = {}
    for size in (*BEGINNINGS, WIDTH):
        fits = batch.length >= size if size < WIDTH else (batch.length > 2) & (batch.length <= WIDTH)
        spelled = np.ascontiguousarray(batch.letters[:, :size]).view(f"S{size}").ravel()
        names, name = np.unique(spelled, return_inverse=True)
        own = fits[word]
        each = np.unique(text[own] * len(names) + name[word[own]])
        label = toxic[each // max(1, len(names))]
        counts = [np.bincount(each[label == k] % max(1, len(names)), minlength=len(names)) for k in (0, 1)]
        odds = np.log((counts[1] + 0.5) / (harmful + 1)) - np.log((counts[0] + 0.5) / (harmless + 1))
        for i in np.flatnonzero((counts[1] >= max(3, harmful // 100)) & (odds > 3)).tolist():
            found.setdefault(bytes(names[i]), (float(odds[i]), int(counts[1][i]), size < WIDTH))
    entries: dict[bytes, tuple[float, bool]] = {}
    for entry, (weight, _, beginning) in sorted(found.items(), key=lambda x: (-x[1][0] * x[1][1] ** 0.5, len(x[0]), x[0])):
        if len(entries) < ENTRIES and not any(b and entry.startswith(e) for e, (_, b) in entries.items()):
            entries[entry] = (weight, beginning)
    return Lexicon(entries, usual)


def curve(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.c_[np.ones(len(features)), features] @ weights, -30, 30)))


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a little ridge, by Newton's method."""
    x = np.c_[np.ones(len(features)), features]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = curve(weights, features)
        slope = x.T @ (toxic - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1]), slope)
    return weights


class Model:
    """A lexicon and the curve over its features."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        """The curve is fitted on texts that the lexicon hasn't seen; then the lexicon is learned from all."""
        features, half = np.zeros((len(texts), 3)), np.arange(len(texts)) % 2 == 0
        for part in (half, ~half):
            if part.any() and (~part).any():
                features[~part] = learn_lexicon(texts.filter(pa.array(part)), toxic[part]).features(texts.filter(pa.array(~part)))
        self.weights = fit_curve(features, toxic)
        self.lexicon = learn_lexicon(texts, toxic)

    def score(self, texts: pa.Array) -> np.ndarray:
        return curve(self.weights, self.lexicon.features(texts))


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = SAMPLE
) -> Model:
    """Learn from at most ``sample`` labelled documents, chosen by the hash of their key.

    The bound lets one task do it, which hands over the model and no texts; scoring covers every row. Rows
    without a label or key are left out. Without labelled documents every score is one half.
    """
    ship_package(docs.sparkSession)

    def fitted(rows: pa.Table) -> Model:
        rows = rows.sort_by([("key", "ascending"), ("text", "ascending")])  # the same model in whatever order rows come
        return Model(rows.column("text").cast(pa.large_string()).combine_chunks(), rows.column("toxic").to_numpy())

    chosen = (
        labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).select(key, F.col(toxic).cast("long").alias("toxic"))
        .orderBy(F.xxhash64(key), "toxic").limit(sample)
    )
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select(F.col(key).alias("key"), "text", "toxic")
    models = rows.groupBy().applyInArrow(lambda rows: pa.table({"model": [pickle.dumps(fitted(rows))]}), "model binary").collect()
    return pickle.loads(models[0].model) if models else fitted(rows.limit(0).toArrow())


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row; a column of that name gives way to it.

    Whole texts are scored. Null and empty texts have no hits and get the score of a text without any.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch.column(text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{fields}, score double")
