import hashlib
import math

import numpy as np
import pytest

from sparsereduce.operators.matrix import MatrixSpec, feature_row, generate_cells, jl_min_dim, random_matrix


def test_md5_of_first_draw():
    assert hashlib.md5(b"123:0:0").hexdigest() == "5d06abb94b4bc8b5cccb24335d786481"


def test_golden_small_matrix():
    spec = MatrixSpec.create(6, 4, 0.5, 123)
    rows, comps, signs = generate_cells(spec, np.arange(6))
    got = [(int(r), int(c), 1 if s else -1) for r, c, s in zip(rows, comps, signs)]
    assert got == [
        (0, 1, -1), (1, 3, 1), (2, 2, -1), (2, 3, -1), (3, 0, 1), (3, 1, -1),
        (3, 2, 1), (3, 3, 1), (4, 0, 1), (4, 2, -1), (5, 0, -1), (5, 2, 1),
    ]
    assert spec.weight == float(np.float32(math.sqrt(0.5)))


@pytest.mark.parametrize("m,p,nnz", [(64, 32, 235), (2000, 256, 11462), (20000, 256, 36317)])
def test_golden_counts(m, p, nnz):
    spec = MatrixSpec.create(m, p, "auto", 123)
    rows, _, _ = generate_cells(spec, np.arange(m))
    assert len(rows) == nnz


def test_vectorised_rows_equal_draw_by_draw():
    spec = MatrixSpec.create(5000, 300, "auto", 7)
    rows, comps, signs = generate_cells(spec, np.arange(200))
    for j in range(200):
        c, s = feature_row(spec, j)
        assert comps[rows == j].tolist() == c
        assert signs[rows == j].tolist() == s


def test_statistics_of_a_larger_matrix():
    spec = MatrixSpec.create(50_000, 512, "auto", 123)
    rows, comps, signs = generate_cells(spec, np.arange(spec.n_features))
    mu = spec.expected_cells
    assert abs(len(rows) - mu) < 5 * math.sqrt(mu)
    pos = int(signs.sum())
    assert abs(pos - len(rows) / 2) < 5 * math.sqrt(len(rows) / 4)
    assert comps.min() >= 0 and comps.max() < 512


def test_spark_matrix_equals_python(spark):
    spec = MatrixSpec.create(2000, 256, "auto", 123)
    df = random_matrix(spark, spec).collect()
    rows, comps, signs = generate_cells(spec, np.arange(2000))
    w = spec.weight
    expect = sorted((int(r), int(c), w if s else -w) for r, c, s in zip(rows, comps, signs))
    got = sorted((r.feature, r.component, r.weight) for r in df)
    assert len(got) == len(expect)
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in expect]
    assert all(abs(x - y) < 1e-6 for (_, _, x), (_, _, y) in zip(got, expect))


@pytest.mark.parametrize(
    "n,e1,e2,e5",
    [(500, 5326, 1434, 298), (1_000_000, 11841, 3188, 663), (100_000_000, 15789, 4250, 884),
     (119_705_032, 15943, 4292, 892), (1_077_345_288, 17826, 4799, 998)],
)
def test_jl_golden(n, e1, e2, e5):
    assert (jl_min_dim(n, 0.1), jl_min_dim(n, 0.2), jl_min_dim(n, 0.5)) == (e1, e2, e5)


def test_parameter_errors():
    with pytest.raises(ValueError):
        jl_min_dim(1, 0.2)
    with pytest.raises(ValueError):
        jl_min_dim(100, 1.0)
    with pytest.raises(ValueError):
        MatrixSpec.create(10, 0)
    with pytest.raises(ValueError):
        MatrixSpec.create(10, 4, 1.5)
