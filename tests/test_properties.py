"""Property tests: the map-side kernel equals a dense product on generated sparse rows."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparsereduce.operators import project
from sparsereduce.operators.matrix import GeneratedRows, MatrixSpec, generate_cells
from sparsereduce.operators.project import _ARROW_VECTOR, project_arrays

M, P = 120, 24
SPEC = MatrixSpec.create(M, P, 0.15, 3)


def dense_matrix():
    rows, comps, signs = generate_cells(SPEC, np.arange(M))
    r = np.zeros((M, P))
    r[rows, comps] = np.where(signs, SPEC.weight, -SPEC.weight)
    return r


DENSE = dense_matrix()

entry = st.tuples(st.integers(0, M - 1), st.integers(-20, 20).map(float))
vector = st.one_of(st.none(), st.lists(entry, max_size=15, unique_by=lambda e: e[0]).map(sorted))


@settings(max_examples=60, deadline=None)
@given(st.lists(vector, min_size=1, max_size=12), st.sets(st.integers(0, 11)), st.sampled_from([5, 1 << 22]))
def test_kernel_equals_dense_product(vectors, dense, products):
    """Sparse and dense vectors, projected as a whole or in parts."""
    def stored(i, v):
        if v is None:
            return None
        if i in dense:
            return {"type": 1, "size": None, "indices": None, "values": [dict(v).get(j, 0.0) for j in range(M)]}
        return {"type": 0, "size": M, "indices": [j for j, _ in v], "values": [x for _, x in v]}

    arr = pa.array([stored(i, v) for i, v in enumerate(vectors)], _ARROW_VECTOR)
    project.MAX_PRODUCTS, before = products, project.MAX_PRODUCTS
    try:
        out = project_arrays(arr, GeneratedRows(SPEC), P, M).to_pylist()
    finally:
        project.MAX_PRODUCTS = before
    for v, y in zip(vectors, out):
        if v is None:
            assert y is None
            continue
        x = np.zeros(M)
        for i, val in v:
            x[i] = val
        expect = (x @ DENSE).astype(np.float32).astype(np.float64)
        nz = np.flatnonzero(expect)
        assert y["size"] == P
        assert y["indices"] == nz.tolist()
        assert np.allclose(y["values"], expect[nz], rtol=1e-6)
        assert 0.0 not in y["values"]
