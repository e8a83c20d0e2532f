"""The jobs over whole tables with the settings used in production, over small tables made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from sparsereduce.llm import queries

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def written(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def documents(spark, folder, texts):
    return written(spark, folder, "documents", list(texts.items()), "doc_id long, text string")


def sha(data):
    return hashlib.sha256(data).hexdigest()


def groups(keys, linked):
    """The smallest key that links lead to, for every key."""
    smallest = {k: k for k in keys}
    for _ in keys:
        for a in keys:
            for b in keys:
                if linked(a, b):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_strings_of_50_bytes(spark, tmp_path):
    shared = "".join(random.Random(1).choices("abcdefgh", k=50))
    texts = {2: f"1{shared}", 5: f"{shared}23{shared}", 7: f"4{shared[1:]}5", 8: f"é{shared}", 9: None, 10: ""}
    found = {r.doc_id: tuple(r)[1:] for r in queries.suffix_array_dedup(spark, documents(spark, tmp_path, texts)).collect()}
    assert found == {
        2: (51, 0, 0, sha(texts[2].encode())), 5: (102, 100, 2, sha(b"23")), 7: (51, 0, 0, sha(texts[7].encode())),
        8: (52, 50, 1, sha("é".encode())), 9: (0, 0, 0, sha(b"")), 10: (0, 0, 0, sha(b"")),
    }


def test_passages_of_50_words(spark, tmp_path):
    words = [f"w{i}" for i in range(50)]
    texts = {1: " ".join(words), 3: "A\n" + "\t".join(words) + " b", 4: " ".join(words[1:]), 6: " ".join(words).upper(), 7: None}
    found = {r.doc_id: tuple(r)[1:] for r in queries.passage_dedup(spark, documents(spark, tmp_path, texts)).collect()}
    whole = {k: " ".join((t or "").split()).encode() for k, t in texts.items()}
    assert found == {
        1: (50, 0, sha(whole[1])), 3: (52, 50, sha(b"A b")), 4: (49, 0, sha(whole[4])), 6: (50, 0, sha(whole[6])), 7: (0, 0, sha(b"")),
    }


def test_fingerprints_of_three_words(spark, tmp_path):
    rng = random.Random(2)
    long = [rng.choice("abcdefghijklmnop") * 3 for _ in range(400)]
    texts = {4: " ".join(long), 6: " ".join(long).upper(), 7: " ".join([*long[:-1], "other"]), 9: "One two", 10: "x", 11: None, 12: " \n", 13: "a b c a b c"}
    prints = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42) for i in range(max(len(words) - 2, min(len(words), 1)))]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = groups(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = queries.simhash_near_dedup(spark, documents(spark, tmp_path, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {k: (f"{prints[k]:016x}", group[k]) for k in texts}


def test_scores_of_the_held_out_seventh(spark, tmp_path):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choice(["a", "B", "b", "cc", "d e"]) for _ in range(i % 9)) for i in range(60)} | {70: None}
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    tokens = {k: [*WORD.findall((t or "").encode().lower()), None] for k, t in texts.items()}
    known = [w for k, own in tokens.items() if not held_out[k] for w in own]
    chance = lambda w: math.log10((known.count(w) + 1) / (len(known) + len(set(known)) + 1))
    found = queries.backoff_scores(spark, documents(spark, tmp_path, texts)).collect()
    assert len(found) == len(texts) and 0 < sum(held_out.values()) < len(texts)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(w in known for w in own), len(known))
        assert r.base_score == pytest.approx(sum(map(chance, own))) and r.score < 0


def test_vectors_linked_from_093(spark, tmp_path):
    at = lambda cosine: [cosine, math.sqrt(1 - cosine**2), 0.0]
    rows = [
        (3, at(1.0), "a"), (1, at(0.9301), "a"), (2, at(0.9299), "a"), (4, at(1.0), "b"), (5, at(1.0), None), (6, None, "a"),
        (7, [0.0] * 3, "a"), (8, [float("nan"), 1.0, 0.0], "a"), (9, [5.0, 0.0, 0.0], "b"), (10, [0.0, 0.0, 1.0], "a"),
    ]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows if label and k not in (6, 7, 8)}
    label = {k: l for k, _, l in rows}
    linked = lambda a, b: a != b and a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.93
    group = groups(list(label), linked)
    found = queries.vector_near_dedup(spark, written(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<double>, label string"))
    expected = {k: (sum(linked(k, o) for o in label), group[k], group[k] == k) for k in label}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == expected
    assert expected[3][0] == 1 and expected[9][0] == 1


def test_archived_pages_of_1000_bytes(spark, tmp_path):
    pages = {1: "x" * 1000, 2: "x" * 1000, 3: "x" * 999, 4: "x" * 999, 5: "é" * 500, 6: "é" * 500, 7: None, 8: "x" * 1000}
    folder = written(spark, tmp_path, "pages", [(k, "http://page", t) for k, t in pages.items()], "page_id long, url string, html string")
    latest = {1: 8, 2: 8, 5: 6}
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.warc_archives(spark, folder).collect()}
    data = {k: (t or "").encode() for k, t in pages.items()}
    assert found == {
        k: (len(d), hashlib.sha1(d).hexdigest(), "revisit" if k in latest else "response", latest.get(k)) for k, d in data.items()
    }


def test_toxicity_of_the_held_out_quarter(spark, tmp_path):
    rng = random.Random(4)
    usual = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(200)]
    # a mild insult made up for the test marks every fifth document
    texts = {i: " ".join(["dunderhead"] * (i % 5 == 0) + rng.choices(usual, k=30)) for i in range(400)} | {500: None}
    folder = documents(spark, tmp_path, texts)
    held_out = {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in texts}
    # labels of the held-out quarter are wrong on purpose: they must not be learned from
    labels = [(k, int((k % 5 == 0) != held_out[k])) for k in texts if k < 400]
    written(spark, tmp_path, "labels", labels, "doc_id long, toxic int")
    found = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert {k: r.held_out for k, r in found.items()} == held_out
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    assert all(found[k].predicted == (k % 5 == 0) for k in range(400)) and not found[500].predicted
