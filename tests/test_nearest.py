"""The search in cells against brute force."""

import os

import numpy as np
import pytest
from sparsereduce.plans import projection, similar
from sparsereduce.plans.common import DECLARED_WIDTH, clean_condition, samples

SCHEMA = "id long, indices array<int>, values array<double>"


def brute(queries, candidates, width, k=5):
    """Per query all (distance, id) up to the k-th."""
    full = lambda rows: np.array([np.bincount(i or [0], v or [0.0], width) for _, i, v in rows]).reshape(-1, width)
    ids, vectors = np.array([r[0] for r in candidates]), full(candidates)
    out = {}
    for (name, _, _), q in zip(queries, full(queries)):
        distance = np.sqrt(((vectors - q) ** 2).sum(axis=1))
        best = np.lexsort((ids, distance))[:k]
        out[name] = list(zip(ids[best].tolist(), distance[best].tolist()))
    return out


def vectors(n, seed, width=20):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        indices = sorted(rng.choice(width, rng.integers(0, 4), replace=False).tolist())
        rows.append((i, indices, rng.choice([1.0, -1.0, 0.5], len(indices)).tolist()))
    return rows


@pytest.mark.parametrize("search,least", [(similar.projected_nearest_samples, 0), (similar.projected_nearest_nonempty_samples, 1)])
def test_recall_among_samples(spark, search, least):
    """At least 90% of the true neighbours are found, and none is much further away than the fifth."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = samples(spark, folder, where=clean_condition())
    model = projection.table_model(projection.exported_matrix(spark, folder), DECLARED_WIDTH, 128)
    reduced = [(r.sample_id, r.split, r.features.indices, r.features["values"]) for r in model.transform(rows).collect()]
    by_split = lambda s: [(i, x, v) for i, split, x, v in reduced if split == s and len(x) >= least]
    exact = brute(by_split("valid"), by_split("train"), 128)
    found = {}
    for r in search(spark, folder).collect():
        found.setdefault(r.sample_id, {})[r.neighbor_id] = r.distance
    assert found.keys() == exact.keys() and all(len(f) == 5 for f in found.values())
    hits = sum(i in found[q] for q, best in exact.items() for i, _ in best)
    assert hits >= 0.9 * 5 * len(exact)
    assert all(d <= 1.5 * best[-1][1] + 1e-9 for q, best in exact.items() for d in found[q].values())
