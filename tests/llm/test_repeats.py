"""Removal of repeated strings and passages against brute force, over texts made up for the tests."""

import random

import pytest

from sparsereduce.llm import phrase_dedup, suffix_dedup


def texts(seed):
    rng = random.Random(seed)
    words = ["ab", "é", "c", "longer", "ß\t", "D,"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(12), line(30), "x" * 40]
    rows = [None, "", "short", shared[1], shared[1], "x" * 60, "x" * 25]
    rows += [f"{line(rng.randint(0, 9))} {rng.choice(shared)}\n{line(rng.randint(0, 20))}" for _ in range(60)]
    rng.shuffle(rows)
    return rows


def brute(rows, length, units, join):
    """Per row, the units left and the number removed."""
    first, out = {}, {}
    order = sorted(range(len(rows)), key=lambda i: float("inf") if rows[i][0] is None else rows[i][0])
    for i in order:
        key = float("inf") if rows[i][0] is None else rows[i][0]
        own = units(rows[i][1])
        gone = [False] * len(own)
        for at in range(len(own) - length + 1):
            if first.setdefault(join(own[at : at + length]), key) < key:
                gone[at : at + length] = [True] * length
        spans = sum(g and (not at or not gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(own), sum(gone), spans, join([u for u, g in zip(own, gone) if not g]))
    return sorted(out.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_equal_brute_force(spark, seed):
    rows = [(i // 2 if i < 8 else i, t, "kept by name") for i, t in enumerate(texts(seed))] + [(None, "x" * 60, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    found = suffix_dedup.remove_repeats(docs, length=20).select("n_bytes", "n_removed", "n_spans", "kept").collect()
    as_bytes = lambda t: [bytes([b]) for b in (t or "").encode()]
    assert sorted((*r[:3], bytes(r[3])) for r in found) == brute(rows, 20, as_bytes, b"".join)


def test_periodic_texts_that_differ_in_the_middle(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(150):
        fixed = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(10))
        periods = lambda n: "".join(fixed + rng.choice("+-") for _ in range(n))
        first, last = periods(7), periods(7)
        rows += [(len(rows) + i, f"{first}{fixed}{i}{last}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = suffix_dedup.remove_repeats(docs, length=20).select("n_bytes", "n_removed", "n_spans", "kept").collect()
    as_bytes = lambda t: [bytes([b]) for b in t.encode()]
    assert sorted((*r[:3], bytes(r[3])) for r in found) == brute(rows, 20, as_bytes, b"".join)


@pytest.mark.parametrize("seed", [1, 2])
def test_words_equal_brute_force(spark, seed):
    rows = [(i // 2 if i < 8 else i, t, 1) for i, t in enumerate(texts(seed))] + [(None, "ab c " * 9, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(5)
    found = phrase_dedup.remove_passages(docs, length=8).select("n_words", "n_removed", "kept").collect()
    expected = brute(rows, 8, lambda t: (t or "").encode().split(), b" ".join)
    assert sorted((r[0], r[1], r[2].encode()) for r in found) == sorted((a, b, d) for a, b, _, d in expected)


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a", [1, 2])], "doc_id long, text string, extra array<int>")
    for remove in (suffix_dedup.remove_repeats, phrase_dedup.remove_passages):
        assert remove(docs.where("false")).count() == 0
        assert remove(docs).first()["extra"] == [1, 2]
