"""The backoff model and the toxicity scores, over texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sparsereduce.llm import backoff_model, toxicity


def expected_scores(rows):
    """Both scores by the textbook, from dictionaries."""
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    grams = Counter()
    for _, text, held_out in rows:
        own = [None, *tokens(text)]
        if not held_out:
            grams.update(tuple(own[i - n + 1 : i + 1]) for i in range(1, len(own)) for n in (1, 2, 3) if i - n + 1 >= 0)
    total, distinct = sum(n for g, n in grams.items() if len(g) == 1), sum(len(g) == 1 for g in grams)
    seen, followers = Counter(), Counter()
    for g, n in grams.items():
        seen[g[:-1]] += n
        followers[g[:-1]] += 1

    def chance(history, word):
        if not history:
            return (grams[(word,)] + 1) / (total + distinct + 1)
        shorter = chance(history[1:], word)
        if not seen[history]:
            return shorter
        kept = max(grams[(*history, word)] - backoff_model.DISCOUNT, 0)
        return (kept + backoff_model.DISCOUNT * followers[history] * shorter) / seen[history]

    out = {}
    for key, text, _ in rows:
        own = [None, *tokens(text)]
        read = [(tuple(own[max(i - 2, 0) : i]), own[i]) for i in range(1, len(own))]
        out[key] = (
            len(read), sum(grams[(w,)] > 0 for _, w in read), total,
            sum(math.log10(chance((), w)) for _, w in read), sum(math.log10(chance(h, w)) for h, w in read),
        )
    return out


def test_scores_equal_the_textbook(spark):
    rng = random.Random(1)
    line = lambda: " ".join(rng.choice(["the cat", "The dog", "sat", "ran\n", "É", "x"]) for _ in range(rng.randint(0, 30)))
    rows = [(i, line(), i % 4 == 0) for i in range(80)] + [(90, None, False), (91, "", True), (92, "never seen", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(4)
    found = backoff_model.score_texts(docs, F.col("held")).collect()
    expected = expected_scores(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:3]
        assert np.allclose([r.base_score, r.score], expected[r.doc_id][3:], rtol=1e-5)
    assert backoff_model.score_texts(docs.where("false"), F.col("held")).count() == 0


def test_followers_of_one_word_are_dealt_out():
    text = " ".join(f"the w{k}" for k in range(4000))
    tokens = backoff_model.Tokens(pa.chunked_array([pa.array([text])]), np.array([False]))
    # pairs and triples are brought together by ranges of these keys
    for keys in (tokens.pair_question([])[0], tokens.triple_question()[0]):
        assert np.bincount((keys >> np.uint64(60)).astype(np.int64), minlength=16).max() < 1000


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    r = backoff_model.score_texts(docs, F.lit(True)).first()
    assert (r.n_known, r.train_tokens, r.base_score, r.score) == (0, 0, 0, 0)


def distances(entry, word):
    """Edit distances between an entry and each beginning of a word."""
    row = list(range(len(word) + 1))
    for i, a in enumerate(entry, 1):
        made = [i]
        for j, b in enumerate(word, 1):
            made.append(min(made[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = made
    return row


def test_automata_equal_edit_distances():
    rng = random.Random(2)
    word = lambda low, high: "".join(rng.choice("abc") for _ in range(rng.randint(low, high))).encode()
    entries = {word(3, 11): (1 + rng.random(), rng.random() < 0.5) for _ in range(30)}
    words = sorted({word(4, 13) for _ in range(1500)})
    batch = toxicity.Batch(pa.array([b" ".join(words).decode()]))
    exact, meant = toxicity.Lexicon(entries, np.empty(0, np.uint64)).look_up(batch)
    for w, i in zip(words, batch.word):
        spelled = near = 0
        for entry, (weight, beginning) in entries.items():
            row = distances(entry, w)
            distance = min(row) if beginning else row[-1]
            if w.startswith(entry) if beginning else w == entry:
                spelled = max(spelled, weight)
            elif distance <= toxicity.allowed(len(entry)):
                near = max(near, weight * 0.5**distance)
        assert math.isclose(exact[i], spelled)
        assert spelled or math.isclose(meant[i], near)


def test_context_and_misspelling():
    lexicon = toxicity.Lexicon({b"rotten": (4.0, False)}, np.empty(0, np.uint64))
    plain, quoted, said, wrong, harmless, nothing, empty = lexicon.features(pa.array(
        ["you rotten man", 'a "you rotten man" b', "he said rotten things", "you rottn man", "you r0tten man", None, "good day"]
    ))
    assert plain[0] > said[0] > quoted[0] > 0
    assert wrong[0] == 0 and 0 < wrong[1] < plain[0]
    assert (harmless == plain).all()
    assert not nothing.any() and not empty.any()


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    insults = ["blockhead", "nitwit", "dunderhead"]  # made up for the test, mild on purpose
    usual = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(300)]
    rows = []
    for i in range(600):
        words = [rng.choice(usual) for _ in range(40)]
        if i % 5 == 0:
            words[rng.randrange(40)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(700, None, None), (701, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i].score >= 0.3) == bool(label) for i, _, label in rows[400:])
    assert scored[700].score == scored[701].score < 0.3
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0
