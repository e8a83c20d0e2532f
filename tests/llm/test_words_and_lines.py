"""Ranked search, repeated lines and differing sources against brute force, over texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparsereduce.llm import divergence, line_dedup, queries, ranked_search, terms
from sparsereduce.llm.tables import GROUP_BYTES, stored
from sparsereduce.session import table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(seed, n):
    rng = random.Random(seed)
    words = ["Ab", "é", "c3", "Émile", "d-d", "x", "ß", "same", "of", " wide"] + [f"w{i}" for i in range(30)]
    line = lambda k: " ".join(rng.choice(words[: rng.randint(1, 40)]) for _ in range(k))
    return [None, "", "  \n\t", "?! \x00", *(("\n" if i % 3 else ", ").join(line(rng.randint(0, 12)) for _ in range(rng.randint(1, 6))) for i in range(n))]


def ranked(docs, items, top=10):
    """The documented score, spelled out."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    held = [(d, Counter(split(t))) for d, t in docs]
    filled = [(d, c) for d, c in held if c]
    n, length = len(filled), sum(sum(c.values()) for _, c in filled)
    df = Counter(t for _, c in filled for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in filled:
            m = 100 - 75 + (75 * sum(c.values()) * n) // length
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in split(text) if t in c)
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("piece", [1 << 23, 200])
def test_search_equals_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(terms, "PIECE", piece)
    docs = list(enumerate(texts(1, 300)))
    items = [(i, t) for i, t in enumerate(texts(2, 20))] + [(50, " ".join(f"w{i % 30}" for i in range(200))), (51, "unknownword")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, rank int").repartition(5)
    found = ranked_search.search(frame, spark.createDataFrame(items * 2, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items)


def test_search_in_several_passes_and_of_more_than_64_terms(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 40)
    rng = random.Random(4)
    docs = [(i, " ".join(f"t{rng.randint(0, 150)}" for _ in range(rng.randint(1, 150)))) for i in range(120)]
    items = [(i, " ".join(f"t{rng.randint(0, 150)}" for _ in range(130))) for i in range(4)]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), top=3)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 3)


def test_search_with_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "q q q q q"), (3, "z")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (7, None), (8, "a"), (8, "q")], "item_id long, text string")
    found = ranked_search.search(docs, items).collect()
    assert sorted((str(r.item_id), r.rank, str(r.doc_id)) for r in found) == sorted(
        [(i, k, d) for i in ("None", "8") for k, d in ((1, "1"), (2, "1"), (3, "None"))] + [("8", 1, "2")])
    assert ranked_search.search(docs.where("false"), items).count() == ranked_search.search(docs, items.where("false")).count() == 0


def without_lines(docs, least=10):
    keys = lambda t: [x.strip(" \t\n\v\f\r").translate(LOWER) for x in (t or "").split("\n")]
    order = lambda d: float("inf") if d is None else d
    holders = defaultdict(set)
    for d, t in docs:
        for k in keys(t):
            holders[k].add(order(d))
    out = []
    for d, t in docs:
        gone = [len(k) >= least and min(holders[k]) < order(d) for k in keys(t)]
        kept = "\n".join(x for x, g in zip((t or "").split("\n"), gone) if not g)
        out.append((d, len(gone), sum(gone), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [300, 1 << 23])
def test_lines_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    pool = ["short", "exactly 10", " Exactly 10\r", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "same line as before", "SAME line as before \t", " ten chars?"]
    pool += [f"number {i} of the lines" for i in range(40)]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 9)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "\n\n"), (None, pool[6]), (3, pool[6]), (-5, "only here\nonly here, twice\nonly here, twice"), (300, "x" * 5000)]
    frame = spark.createDataFrame([(*d, [1], "x") for d in docs], "doc_id long, text string, block array<int>, kept string").repartition(7)
    found = line_dedup.remove_lines(frame)
    assert found.columns == ["doc_id", "text", "block", "n_lines", "n_dropped", "kept"]
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in found.collect()), key=str) == without_lines(docs)
    assert line_dedup.remove_lines(frame.where("false")).count() == 0


def test_filters_miss_no_repeat():
    import numpy as np

    rng = np.random.default_rng(1)
    blocks = [np.unique(rng.integers(0, 1 << 63, 3000, np.uint64)) for _ in range(9)]
    shared = blocks[0][::10]
    blocks = [np.unique(np.r_[b, shared]) if i in (0, 3, 8) else b for i, b in enumerate(blocks)]
    hashes = np.concatenate(blocks)
    known = np.zeros(len(hashes), np.int64)
    known[5000] = 1
    (again,), _ = line_dedup.seen_again([hashes, known])
    expected = np.isin(hashes, shared)
    expected[5000] = True
    assert again[expected].all() and again[~expected].mean() < 0.001


def differences(docs, least, top):
    split = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    out = []
    for lang in {lang or "" for _, _, lang, _ in docs}:
        rows = [(s or "", Counter(split(t))) for _, t, x, s in docs if (x or "") == lang]
        held = Counter(t for _, c in rows for t in c)
        kept = [t for t, n in held.items() if n >= least]
        groups = defaultdict(Counter)
        for s, c in rows:
            groups[s].update({t: c[t] for t in kept if t in c})
        whole = sum(groups.values(), Counter())
        share = lambda c, t: 1 + 1000000000 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept))
        for s, c in groups.items():
            pairs = [(-sum(abs(share(c, t) - share(o, t)) for t in kept), x) for x, o in groups.items() if x != s]
            terms = [(share(whole, t) - share(c, t), t) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda p: (p[0], p[1].encode()))
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found[:limit])]
    return sorted(out)


@pytest.mark.parametrize("cells,piece", [(1 << 21, 1 << 23), (40, 100)])
def test_differences_equal_brute_force(spark, monkeypatch, cells, piece):
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(terms, "PIECE", piece)
    rng = random.Random(6)
    docs = [(i, t, rng.choice(["en", "en", "en", None, "", "fr"]), rng.choice(["a", "a", "B", "é", None])) for i, t in enumerate(texts(7, 400))]
    docs += [(900, None, "xx", "empty"), (901, "", "xx", "also"), (902, "lone", "yy", "one")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, source string, term string").repartition(6)
    found = divergence.source_divergence(frame, least_docs=12, top_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == differences(docs, 12, 4)
    assert divergence.source_divergence(frame.where("false")).count() == 0


def test_jobs_over_whole_tables(spark, odd):
    docs = [tuple(r) for r in table(spark, odd, "documents").select("doc_id", "text", "lang", "source").collect()]
    items = {tuple(r) for r in table(spark, odd, "benchmark").select("item_id", "text").collect()}
    found = queries.benchmark_search(spark, odd)
    assert sorted(map(tuple, found.collect()), key=str) == ranked([d[:2] for d in docs], items)
    found = queries.source_differences(spark, odd)
    assert sorted(map(tuple, found.collect())) == differences(docs, 30, 50)
    expected = [(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in without_lines([d[:2] for d in docs])]
    assert sorted(map(tuple, queries.repeated_lines(spark, odd).collect()), key=str) == sorted(expected, key=str)


def test_large_rows_are_held_a_few_at_a_time(spark):
    """Parquet alone would put the first hundred rows in one row group, whatever their size."""
    rows = spark.range(0, 30, 1, 1).select("id", F.randstr(F.lit(2_000_000), F.lit(1)).alias("text"))
    files = stored(rows, "large-rows", large_rows=True).inputFiles()
    found = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in files]
    groups = [m.row_group(i) for m in found for i in range(m.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 30 and max(g.total_byte_size for g in groups) < 3 * GROUP_BYTES
