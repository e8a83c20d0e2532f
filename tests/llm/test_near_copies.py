"""SimHash groups and near vectors against brute force, over rows made up for the tests."""

import random
import tracemalloc

import numpy as np
import xxhash

from sparsereduce.llm import simhash, vector_dedup


def groups(items, near):
    root = list(range(len(items)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(items)):
        for j in range(i):
            if near(items[i], items[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(items))]


def test_fingerprint_follows_its_definition():
    text = "The quick\tbrown fox  the quick brown É"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(" ") == simhash.fingerprint(None) == 0
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_trie_finds_every_near_pair():
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    keys = {s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(8)} | set(seeds)
    keys = np.array(sorted(keys), np.uint64)
    for budget in (0, 1, 2, 4):
        found = [tuple(sorted(p)) for a, b in simhash.trie_pairs(keys, budget) for p in zip(a.tolist(), b.tolist())]
        expected = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys)) if (int(keys[i]) ^ int(keys[j])).bit_count() <= budget}
        assert len(found) == len(set(found))
        assert set(found) == expected


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefgh") * 2 for _ in range(200)) for _ in range(12)]
    rows = [t.replace("aa", "zz", k) for t in base for k in range(4)] + [None, "", " ", base[0], "one"]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(10 * i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, component_id string")
    found = {r.doc_id: r.component_id for r in simhash.near_copies(docs.repartition(4), max_bits=6).collect()}
    marks = [simhash.fingerprint(t) for t in rows]
    expected = groups(marks, lambda a, b: (a ^ b).bit_count() <= 6)
    assert found == {10 * i: 10 * g for i, g in enumerate(expected)}
    assert simhash.near_copies(docs.where("false")).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.2 * rng.standard_normal(16)).tolist(), i % 2) for i in range(300)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, rows[0][1], None), (2005, [], 1), (2006, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3)
    found = {r.vec_id: r for r in vector_dedup.near_vectors(table, leaf=40, spill=1.0).collect()}
    unit = lambda v: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float))
    items = [(label, unit(v)) for _, v, label in rows]
    near = lambda a, b: a[0] == b[0] and a[1] @ b[1] >= 0.93
    ids = [r[0] for r in rows]
    links = {i: sum(near(a, b) for b in items) - 1 for i, a in zip(ids, items)}
    assert sum(r.n_links for r in found.values()) >= 0.98 * sum(links.values())
    assert all(found[i].n_links <= n for i, n in links.items())
    expected = groups(items, near)
    assert np.mean([found[i].component_id == ids[g] for i, g in zip(ids, expected)]) > 0.98
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in odd)
    assert vector_dedup.near_vectors(table.where("false")).count() == 0


def test_pairs_of_near_copies_are_not_kept():
    n = 4_000  # eight million pairs, 128 MB
    vectors = np.random.default_rng(6).standard_normal((n, 8)) * 0.001 + 1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tracemalloc.start()
    linked, _ = vector_dedup.compare(vectors, np.ones(n, np.int64), [np.array([7])] * n, 7, 0.93)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (linked == n - 1).all()
    assert peak < 100e6


def test_a_large_leaf_is_dealt_out(spark):
    rng = np.random.default_rng(7)
    rows = [(i, (1 + 0.01 * rng.standard_normal(8)).tolist(), 0) for i in range(300)]
    rows += [(300 + i, [-1.0] * 8, 0) for i in range(2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(table, leaf=100, portion=40).collect()}
    assert found == {i: (299, 0) if i < 300 else (1, 300) for i in range(302)}
