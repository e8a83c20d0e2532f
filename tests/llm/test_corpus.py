"""Token files, archives, test items and mixing, over rows made up for the tests."""

import hashlib
import os
import random
import re
from functools import lru_cache

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from sparsereduce.llm import decontaminate, mixing, token_files, warc
from sparsereduce.session import fresh_folder, table

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_counts_equal_the_tokenizer(spark):
    import base64

    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    encode = tiktoken.Encoding("x", pat_str=token_files.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    rows = [(1, "one two"), (2, None), (2, ""), (3, "Ünïcode <|endoftext|> " * 50), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = token_files.document_token_counts(docs, RANKS).collect()
    assert sorted(map(str, found)) == sorted(f"Row(doc_id={k}, n_tokens={len(encode(t or ''))})" for k, t in rows)
    assert token_files.document_token_counts(docs.where("false"), RANKS).count() == 0


@pytest.mark.parametrize("block_bytes", [2, 6, 1000])
def test_documents_across_blocks(spark, tmp_path, block_bytes):
    sizes = [[3, 0, 0, 7], [], [0], [5, 9, 1]]
    for i, lengths in enumerate(sizes):
        np.concatenate([np.array([1] * n + [9], "<u2") for n in lengths] or [np.array([], "<u2")]).tofile(tmp_path / f"{i}")
    np.array([1, 9, 4, 4], "<u2").tofile(tmp_path / "4")  # the last document was never closed
    files = spark.createDataFrame([(str(tmp_path / str(i)),) for i in range(5)], "file string")
    found = token_files.count_tokens(files, 9, block_bytes).collect()
    expected = {(i, k, n) for i, lengths in enumerate([*sizes, [1, 2]]) for k, n in enumerate(lengths)}
    assert {(int(r.file[-1]), r.place, r.n_tokens) for r in found} == expected


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\n</p>" * 100
    rows = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", long), (7, "u", long + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(pages, str(tmp_path))
    found = {r.page: r for r in warc.read_records(index).collect()}
    for key, _, html in rows:
        data = (html or "").encode()
        revisit = key in (1, None)
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[key].record_type, found[key].refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert found[key].payload == (None if revisit else data)
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read() for f in tmp_path.iterdir())
    assert whole.count(b"WARC/1.1\r\n") == len(rows)
    chosen = spark.createDataFrame([(4,)], "page long")
    assert [r.payload for r in warc.records_of(spark, index, chosen).collect()] == [b"short"]
    assert warc.read_records(warc.write_archives(pages.where("false"), str(tmp_path))).count() == 0


def test_leaks_equal_brute_force(spark):
    rng = random.Random(1)
    line = lambda n: " ".join(rng.choice("abcdefghij") * 3 for _ in range(n))
    items = [(i, line(rng.randint(5, 60))) for i in range(20)] + [(90, "iii jjj"), (91, None), (None, line(9)), (0, "aaa " * 8), (1, line(60)), (92, "?"), (93, "AAA bbb, ccc ddd")]
    broken = lambda t: " ".join("zzz" if rng.random() < 0.03 else w for w in t.split())
    docs = [(i, f"{line(50)}. {broken(rng.choice(items)[1] or '').upper()}, {line(300)}", "x") for i in range(80)] + [(98, f"So: {items[-3][1]}", "x"), (99, None, "x"), (None, items[0][1], "x")]
    words = lambda t: [x for x in re.split(r"\W+", (t or "").lower()) if x]
    shingles = lru_cache(None)(lambda t, n: {tuple(w[i : i + n]) for w in [words(t)] for i in range(len(w) - n + 1)})
    expected = set()
    for i, item in items:
        n = min(5, len(words(item)))
        own = shingles(item, n) if n else set()
        expected |= {(d, i) for d, text, _ in docs if d is not None and i is not None and own and len(own & shingles(text, n)) >= 0.8 * len(own)}
    assert {i for _, i in expected} >= {0, 1, 90}
    frame = spark.createDataFrame(docs, "doc_id long, text string, hash string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontaminate.leaks(frame, tests).collect()]
    assert expected and len(found) == len(set(found)) and set(found) == expected
    left = decontaminate.remove_leaked(frame, tests)
    assert left.columns == frame.columns and left.count() == len(docs) - len({d for d, _ in expected})
    assert decontaminate.leaks(frame, tests.where("false")).count() == decontaminate.leaks(frame.where("false"), tests).count() == 0


def test_mix_meets_the_weights(spark):
    rows = [(i, "w " * (5 + i % 7), "big" if i < 800 else f"s{i % 3}") for i in range(1000)] + [(2000, None, None), (2001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    plan = mixing.mix(docs.where("source is not null"), max_repeats=3.0, block_tokens=2000).cache()
    assert plan.select("doc_id").distinct().count() == 1000  # every document is read
    assert plan.count() == plan.select("block", "place").distinct().count()
    tokens = {r.source: r for r in plan.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.max("epoch").alias("e")).collect()}
    have = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.n_tokens(F.col("text"))).alias("n")).collect()}
    repeats = {s: r.n / have[s] for s, r in tokens.items()}
    assert repeats["big"] == pytest.approx(1, abs=0.02) and max(repeats.values()) == pytest.approx(3, rel=0.05)
    blocks = plan.groupBy("block").agg(F.sum("n_tokens").alias("n"), F.sum(F.when(F.col("source") == "big", F.col("n_tokens"))).alias("big")).orderBy("block").collect()[:-1]
    share = tokens["big"].n / sum(r.n for r in tokens.values())
    assert all(b.n == pytest.approx(2000, rel=0.05) and b.big / b.n == pytest.approx(share, abs=0.03) for b in blocks)
    assert plan.exceptAll(mixing.mix(docs.where("source is not null"), max_repeats=3.0, block_tokens=2000)).count() == 0
    assert {2000, 2001} <= {r.doc_id for r in mixing.mix(docs).collect()}
    assert mixing.mix(docs.where("false")).count() == 0


def test_exponent_meets_the_entropy(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "name string, tokens long")
    power = mixing.exponent(sources, None, 0.9)
    weights = np.array([900.0, 90, 10]) ** power
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9, abs=1e-4)
    assert mixing.exponent(sources, None, 5.0) == 0
    assert mixing.exponent(sources, 1e9, None) == 0


def test_pipeline_keeps_columns_and_drops_copies(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.schema == docs.schema and 0 < left.count() <= docs.count()
        folder = fresh_folder(spark, "stage")
        left.write.parquet(folder)
        docs = spark.read.parquet(folder)
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert mixed.select("doc_id").distinct().count() == docs.count()


def test_document_that_holds_many_items(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(1000)]
    docs = spark.createDataFrame([(1, " ".join(t for _, t in items)), (2, items[5][1]), (2, "something else")], "doc_id long, text string")
    found = decontaminate.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, i) for i in range(1000)} | {(2, 5)} and len(found) == 1001


def test_cut_passages_leave_whole_characters(spark):
    shared = "é" + "".join(random.Random(5).choices("abcdefgh", k=60))
    # the second text shares the last byte of its first letter with the first one's; U+FFFD, NUL and letters after them are its own
    own = "\ufffd1 \0b \0a \0"
    docs = spark.createDataFrame([(1, shared, 61), (2, f"{own}\u0129{shared[1:]}", 72), (3, "\ufffd", 1), (4, None, None)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert found == {1: (shared, 61), 2: (own, len(own)), 3: ("\ufffd", 1), 4: (None, None)}
