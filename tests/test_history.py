"""Versions of samples, corrections, audiences and feature sets, over rows made up for the tests."""

import datetime
import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparsereduce.plans import audience, history, patterns, updates
from sparsereduce.plans.common import samples

VECTOR = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
CHANGES = f"update_id long, sample_id long, op string, label double, features {VECTOR}, changed_at timestamp"
BASE = f"sample_id long, split string, label double, ad_id long, user_id long, logged_at timestamp, features {VECTOR}"


def at(hour):
    return datetime.datetime(2026, 3, 2, hour)


def test_versions_of_hand_written_changes(spark):
    vector = lambda x: (0, 9, [1], [x])
    base = spark.createDataFrame([(1, "train", 0.0, 7, 8, at(5), vector(1.0)), (2, "test", None, 7, None, None, None)], BASE)
    changes = spark.createDataFrame([
        (10, 1, "upsert", 1.0, vector(2.0), at(3)), (11, 1, " Upsert", 2.0, vector(3.0), at(5)), (12, 1, "upsert", 3.0, None, at(5)),
        (12, 1, "upsert", 3.0, None, at(5)), (13, 1, "DELETE ", None, None, at(6)), (14, 1, "upsert", 4.0, vector(4.0), at(8)),
        (15, 1, "merge", 9.0, None, at(9)), (16, 3, "delete", None, None, at(1)), (17, 4, "upsert", 5.0, vector(5.0), at(2)),
    ], CHANGES)
    found = history.versions(base, changes).orderBy("sample_id", "version").collect()
    assert [(r.sample_id, r.version, r.valid_from, r.valid_to, r.shown, r.label, r.split) for r in found] == [
        (1, 1, None, at(3), False, 0.0, "train"), (1, 2, at(3), at(5), False, 1.0, "train"), (1, 3, at(5), at(6), True, 3.0, "train"),
        (1, 4, at(8), None, False, 4.0, "train"), (2, 1, None, None, False, None, "test"), (4, 1, at(2), None, False, 5.0, None),
    ]


def test_versions_at_an_instant_are_the_table_of_then(spark, odd):
    then = updates.utc_instant(updates.AS_OF)
    held = history.sample_history(spark, odd)
    valid = held.where((F.col("valid_from").isNull() | (F.col("valid_from") <= then)) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    text = lambda df: df.select(F.to_json(F.struct(*updates.SAMPLE_COLUMNS)).alias("j"))
    table = text(updates.samples_as_of(spark, odd))
    assert text(valid).exceptAll(table).count() == table.exceptAll(text(valid)).count() == 0
    assert held.groupBy("sample_id").agg(F.count(F.when(F.col("shown"), 1)).alias("n")).where("n > 1").count() == 0


def test_corrections_move_vectors_as_far_as_counted(spark, sf001):
    held = {(r.sample_id, r.version): r for r in history.sample_history(spark, sf001).collect()}
    cells = {}
    for r in spark.read.parquet(f"{sf001}/projection_cells.parquet").collect():
        cells.setdefault(r.feature, []).append((r.component, r.weight))
    entries = lambda v: dict(zip(v.indices, v["values"]))

    def projected(v):
        sums = Counter()
        for j, x in entries(v).items():
            for k, w in cells.get(j, []):
                sums[k] += x * w
        return sums

    apart = lambda a, b: math.sqrt(sum((a.get(k, 0) - b.get(k, 0)) ** 2 for k in a.keys() | b.keys()))
    found = history.correction_shift(spark, sf001).collect()
    assert len(found) > 100 and len({(r.sample_id, r.version) for r in found}) == len(found)
    for r in found[:200]:
        new, old = held[r.sample_id, r.version], held[r.sample_id, r.version - 1]
        assert old.valid_to == new.valid_from == r.changed_at
        assert r.dist == pytest.approx(apart(entries(old.features), entries(new.features)), abs=1e-9)
        assert r.proj_dist == pytest.approx(apart(projected(old.features), projected(new.features)), rel=1e-5, abs=1e-5)


def test_audience_of_every_period(spark, sf001):
    days = {}
    for r in samples(spark, sf001).select(audience.utc_day("logged_at").alias("day"), "user_id").collect():
        days.setdefault(r.day, []).append(r.user_id)
    found = {(r.first_day, r.last_day): (r.n_impressions, r.n_users_est) for r in audience.audience_any_period(spark, sf001).collect()}
    order = sorted(days)
    assert found.keys() == set(itertools.combinations_with_replacement(order, 2))
    for (first, last), (n, users) in found.items():
        rows = [u for d in order if first <= d <= last for u in days[d]]
        assert n == len(rows) and users == pytest.approx(len(set(rows) - {None}), rel=0.02)


def test_audience_without_users(spark):
    rows = spark.createDataFrame([(None, at(1)), (None, at(2))], "user_id long, logged_at timestamp")
    assert [tuple(r)[2:] for r in audience.periods(audience.daily_summaries(rows)).collect()] == [(2, 0.0)]
    assert audience.periods(audience.daily_summaries(rows.where("false"))).count() == 0


def test_feature_sets_equal_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(1000):
        held = {i for i in range(12) if rng.random() < 0.35 / (1 + i)} | ({20, 21, 22} if rng.random() < 0.02 else set())
        rows.append((rng.sample(sorted(held), len(held)), rng.random() < (0.5 if {0, 3} <= held else 0.1)))
    rows += [([30, 31], True)] * 9 + [([32, 33], True)] * 11 + [([], False)] * 80
    n, clicks = len(rows), sum(c for _, c in rows)
    counts, hits = Counter(), Counter()
    for held, click in rows:
        for k in range(2, len(held) + 1):
            for s in itertools.combinations(sorted(held), k):
                counts[s] += 1
                hits[s] += click
    expected = {(s, c, hits[s]) for s, c in counts.items() if c >= 10 and c * 100 >= n and hits[s] * n > c * clicks}
    found = patterns.raised_sets(spark.createDataFrame(rows, "held array<int>, click boolean")).collect()
    assert {(tuple(r.features), r.n_rows, r.n_clicks) for r in found} == expected and len(found) == len(expected) > 5
    assert all(r.lift == pytest.approx(r.n_clicks / r.n_rows * n / clicks) and r.lift > 1 for r in found)
    none = spark.createDataFrame([([1, 2], False)] * 20, "held array<int>, click boolean")
    assert patterns.raised_sets(none).count() == patterns.raised_sets(none.where("false")).count() == 0


def test_rare_combinations_do_not_reach_the_growth(spark, monkeypatch):
    """Every row holds item 0 and three of 40 others, which are frequent beside it and rare beside each other."""
    given, growth = [], patterns.FPGrowth

    class Watched(growth):
        def fit(self, rows):
            given.append(rows.select(self.getItemsCol()).distinct().count())
            return super().fit(rows)

    monkeypatch.setattr(patterns, "FPGrowth", Watched)
    rng = random.Random(5)
    rows = [([0, *rng.sample(range(-20, 0), 2), rng.randint(1, 20)],) for _ in range(3000)]
    found = patterns.frequent_sets(spark.createDataFrame(rows, "held array<int>"), 0.02).collect()
    counts = Counter(i for (held,) in rows for i in held if i)
    assert {(tuple(r["items"]), r.freq) for r in found} == {(tuple(sorted((0, i))), n) for i, n in counts.items()}
    assert given == [40]


def test_pairs_in_portions(monkeypatch):
    held, order = pa.array([[5, -3, 7, 1], None, [], [1, 5], [7, 9]], pa.list_(pa.int32())), pa.array([1, -3, 7, 5], pa.int32())
    for portion in (1, 4, 1000):
        monkeypatch.setattr(patterns, "PAIRS_HELD", portion)
        pairs = np.concatenate([p for _, p in patterns.beside_rarer(held, order)])
        assert sorted((p >> 32, (p & 0xFFFFFFFF ^ 1 << 31) - (1 << 31)) for p in pairs.tolist()) == [(-3, 1), (5, -3), (5, 1), (5, 1), (5, 7), (7, -3), (7, 1)]
