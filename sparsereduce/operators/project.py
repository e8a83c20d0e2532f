"""Map-side projection of a vector column: ``y = x . R`` row by row, with no shuffle.

The kernel runs as an Arrow UDF over the batches Spark already has in each task. For a
batch it flattens the stored entries, looks up the matrix rows of the batch's distinct
features, multiplies, sorts the products by ``(row, component)`` and sums each run:

* each input value and weight is rounded to float32, products and sums are in double,
  and every component is rounded to float32 at the end (then widened for storage);
* components that round to zero are not stored; NaN is kept;
* a null vector gives a null vector, an empty one an empty vector of size ``p``.

Memory is bounded: a batch whose products are more than ``MAX_PRODUCTS`` is projected in parts.
Vectors don't cross the network: the worker rebuilds the matrix rows it needs or reads them from files (see
:mod:`sparsereduce.operators.matrix` and :mod:`sparsereduce.operators.stored_rows`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR_TYPE = T.StructType(
    [
        T.StructField("type", T.ByteType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

#: Products of entries and matrix cells that are held at a time, unless a single vector has more.
MAX_PRODUCTS = 1 << 22

_ARROW_VECTOR = pa.struct(
    [
        pa.field("type", pa.int8()),
        pa.field("size", pa.int32()),
        pa.field("indices", pa.list_(pa.int32())),
        pa.field("values", pa.list_(pa.float64())),
    ]
)


def project_arrays(vectors: pa.StructArray, rows_provider, p: int, n_features: int | None = None) -> pa.StructArray:
    """Project one Arrow batch of vectors; ``rows_provider.rows(sorted_features)`` gives rows.

    With ``n_features`` every non-null vector must have that width; another width is an
    error naming both. Dense vectors, which store no indices, are accepted as well.
    """
    n = len(vectors)
    kinds, sizes, indices, values = vectors.flatten()
    is_null = np.asarray(vectors.is_null(), dtype=bool)
    dense = np.asarray(kinds.fill_null(0)) == 1
    if dense.any():
        sizes = pc.if_else(pa.array(dense), pc.list_value_length(values), sizes)
    if n_features is not None and n:
        w = np.asarray(sizes.fill_null(n_features), dtype=np.int64)
        bad = (~is_null) & (w != n_features)
        if bad.any():
            raise ValueError(f"vector width {int(w[bad][0])} differs from the model's width {n_features}")
    lengths = np.asarray(pc.list_value_length(indices).fill_null(0), dtype=np.int64)
    vlengths = np.asarray(pc.list_value_length(values).fill_null(0), dtype=np.int64)
    if not np.array_equal(lengths[~dense], vlengths[~dense]):
        raise ValueError("vector layout error: indices and values differ in length")
    flat_idx = np.asarray(pc.list_flatten(indices.filter(pa.array(~dense)) if dense.any() else indices), dtype=np.int64)
    if dense.any():
        lengths = vlengths
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place[~np.repeat(dense, lengths)] = flat_idx
        flat_idx = place
    flat_val = np.asarray(pc.list_flatten(values).fill_null(np.nan), dtype=np.float64)

    if len(flat_idx):
        row_of_entry = np.repeat(np.arange(n, dtype=np.int64), lengths)
        v32 = flat_val.astype(np.float32).astype(np.float64)
        uniq, inv = np.unique(flat_idx, return_inverse=True)
        counts_u, comps_u, weights_u = rows_provider.rows(uniq)
        starts_u = np.cumsum(counts_u) - counts_u
        cnt_e = counts_u[inv]
        total = int(cnt_e.sum())
        if total > MAX_PRODUCTS and n > 1:
            halves = (vectors[: n // 2], vectors[n // 2 :])
            return pa.concat_arrays([project_arrays(half, rows_provider, p, n_features) for half in halves])
    else:
        total = 0
    if total:
        entry_of_cell = np.repeat(np.arange(len(flat_idx), dtype=np.int64), cnt_e)
        within = np.arange(total, dtype=np.int64) - np.repeat(np.cumsum(cnt_e) - cnt_e, cnt_e)
        src = starts_u[inv][entry_of_cell] + within
        comp = comps_u[src].astype(np.int64)
        contrib = v32[entry_of_cell] * weights_u[src]
        key = row_of_entry[entry_of_cell] * p + comp
        order = np.argsort(key, kind="stable")
        key_s = key[order]
        contrib_s = contrib[order]
        starts = np.flatnonzero(np.r_[True, key_s[1:] != key_s[:-1]])
        sums = np.add.reduceat(contrib_s, starts).astype(np.float32)
        ukey = key_s[starts]
        keep = sums != 0
        ukey = ukey[keep]
        out_vals = sums[keep].astype(np.float64)
        out_rows = ukey // p
        out_comp = (ukey - out_rows * p).astype(np.int32)
        out_len = np.bincount(out_rows, minlength=n)
    else:
        out_vals = np.empty(0, np.float64)
        out_comp = np.empty(0, np.int32)
        out_len = np.zeros(n, np.int64)

    offsets = pa.array(np.r_[0, np.cumsum(out_len)].astype(np.int32), pa.int32())
    mask = pa.array(is_null, pa.bool_())
    ind_arr = pa.ListArray.from_arrays(offsets, pa.array(out_comp, pa.int32()), mask=mask)
    val_arr = pa.ListArray.from_arrays(offsets, pa.array(out_vals, pa.float64()), mask=mask)
    type_arr = pa.array(np.zeros(n, np.int8))  # an ML vector's type is never null, even where the vector is
    size_arr = pa.array(np.full(n, p, np.int32), pa.int32(), mask=is_null)
    return pa.StructArray.from_arrays(
        [type_arr, size_arr, ind_arr, val_arr], fields=list(_ARROW_VECTOR), mask=mask
    )


def project_column(vector: Column | str, rows_provider, n_components: int, n_features: int | None = None, ml_vectors: bool = False) -> Column:
    """Column function: the ``n_components``-wide projection of a column of ML vectors or their stored layout.

    ``rows_provider`` gives each worker the matrix rows it needs: a
    :class:`~sparsereduce.operators.matrix.GeneratedRows` rebuilds them, a
    :class:`~sparsereduce.operators.stored_rows.StoredRows` reads them. With ``ml_vectors`` the result is a column of ML
    vectors.
    """
    from sparsereduce.session import ship_package

    ship_package()
    p = int(n_components)
    m = int(n_features) if n_features is not None else None

    @F.arrow_udf(VectorUDT() if ml_vectors else VECTOR_TYPE)
    def _project(v: pa.Array) -> pa.Array:
        return project_arrays(v, rows_provider, p, m)

    col = F.col(vector) if isinstance(vector, str) else vector
    return _project(col)
