"""Column functions over sparse vectors in the stored layout of a Spark ML vector.

A vector column is ``struct<type:tinyint, size:int, indices:array<int>, values:array<double>>``
with ``type`` 0 for sparse and 1 for dense (dense vectors store no ``size`` or ``indices``).
Every function here is a built-in expression, so it stays inside the JVM and whole-stage
code generation; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR_DDL = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def make_vector(size: Column, indices: Column, values: Column, kind: int = 0) -> Column:
    """A vector struct from its parts (``kind`` 0 = sparse)."""
    return F.struct(
        F.lit(kind).cast("tinyint").alias("type"),
        size.cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def nnz(vec: Column | str) -> Column:
    """Number of stored entries; null for a null vector."""
    v = _c(vec)
    return F.when(v.isNotNull(), F.size(v["values"]))


def to_float32(vec: Column | str) -> Column:
    """Round every stored value to the nearest float32 (half to even), widened back to double.

    NaN stays NaN and magnitudes beyond float range become infinities of the same sign.
    """
    v = _c(vec)
    vals = F.transform(v["values"], lambda x: x.cast("float").cast("double"))
    return F.when(v.isNotNull(), v.withField("values", vals))


def drop_zeros(vec: Column | str) -> Column:
    """Remove entries holding 0.0 or -0.0 together with their index; NaN is kept."""
    v = _c(vec)
    pairs = F.filter(
        F.arrays_zip(v["indices"].alias("i"), v["values"].alias("x")), lambda e: ~(e["x"] == 0.0)
    )
    return F.when(
        v.isNotNull(),
        F.struct(
            v["type"].alias("type"),
            v["size"].alias("size"),
            F.transform(pairs, lambda e: e["i"]).alias("indices"),
            F.transform(pairs, lambda e: e["x"]).alias("values"),
        ),
    )


def n_zeros(vec: Column | str) -> Column:
    """Stored entries equal to 0.0 or -0.0."""
    v = _c(vec)
    return F.size(F.filter(v["values"], lambda x: x == 0.0))


def has_nan(vec: Column | str) -> Column:
    v = _c(vec)
    return F.exists(v["values"], lambda x: F.isnan(x))


def valid_layout(vec: Column | str) -> Column:
    """Equal lengths, every index in ``[0, size)`` and indices strictly ascending.

    Null for a null vector. Dense vectors (``type`` 1) are valid when ``values`` is present.
    """
    v = _c(vec)
    idx = v["indices"]
    n = F.size(idx)
    # strictly ascending = sorted and without repeats (no per-element lookups)
    ascending = (F.size(F.array_distinct(idx)) == n) & (F.array_sort(idx) == idx)
    in_range = F.forall(idx, lambda i: (i >= 0) & (i < v["size"]))
    sparse_ok = (
        idx.isNotNull()
        & v["values"].isNotNull()
        & v["size"].isNotNull()
        & (n == F.size(v["values"]))
        & F.coalesce(in_range, F.lit(False))
        & F.coalesce(ascending, F.lit(False))
    )
    dense_ok = v["values"].isNotNull()
    return F.when(v.isNotNull(), F.when(v["type"] == 1, dense_ok).otherwise(sparse_ok))


def width_of(vec: Column | str) -> Column:
    """The vector's width: ``size`` for sparse, the value count for dense vectors."""
    v = _c(vec)
    return F.when(v["type"] == 1, F.size(v["values"])).otherwise(v["size"])


def squared_norm(vec: Column | str) -> Column:
    v = _c(vec)
    return F.aggregate(v["values"], F.lit(0.0), lambda acc, x: acc + x * x)


def l1_norm(vec: Column | str) -> Column:
    v = _c(vec)
    return F.aggregate(v["values"], F.lit(0.0), lambda acc, x: acc + F.abs(x))


def max_abs(vec: Column | str) -> Column:
    """Largest absolute stored value; NaN when any value is NaN, null when empty."""
    v = _c(vec)
    return F.when(F.size(v["values"]) > 0, F.array_max(F.transform(v["values"], lambda x: F.abs(x))))


def dense_array_to_vector(arr: Column | str, width: int) -> Column:
    """A dense numeric array as a sparse vector struct of ``width`` storing every element.

    A null array, a null element or a length other than ``width`` gives null.
    """
    a = _c(arr)
    ok = a.isNotNull() & (F.size(a) == width) & F.forall(a, lambda x: x.isNotNull())
    vec = make_vector(
        F.lit(width),
        F.sequence(F.lit(0), F.lit(width - 1)),
        F.transform(a, lambda x: x.cast("double")),
    )
    return F.when(ok, vec)


def vector_columns(df: DataFrame, vec: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Flatten a vector column into ``size, indices, values`` beside the ``keep`` columns."""
    keep = keep if keep is not None else [c for c in df.columns if c != vec]
    v = F.col(vec)
    return df.select(
        *keep,
        v["size"].alias("size"),
        v["indices"].alias("indices"),
        v["values"].alias("values"),
    )


def to_entries(df: DataFrame, id_col: str, vec: str = "features", feature: str = "feature") -> DataFrame:
    """Long form ``(id, feature, value)``: one row per stored entry; null and empty give none.

    Dense vectors enumerate their positions. The explode runs inside the scan stage.
    """
    v = F.col(vec)
    idx = F.when(v["type"] == 1, F.sequence(F.lit(0), F.size(v["values"]) - 1)).otherwise(v["indices"])
    return df.select(
        F.col(id_col), F.inline(F.arrays_zip(idx.alias(feature), v["values"].alias("value")))
    ).select(F.col(id_col), F.col(feature).cast("int").alias(feature), F.col("value").cast("double"))


def from_entries(
    entries: DataFrame,
    size: int,
    id_col: str,
    feature: str = "feature",
    value: str = "value",
    keys: DataFrame | None = None,
    out: str = "features",
) -> DataFrame:
    """One sparse vector of ``size`` per key from long-form entries.

    Repeated ``(key, feature)`` entries add into one value (a partial sum runs before the
    shuffle). Vectors are assembled by one ``groupBy`` on the key, so each key's entries
    meet in one task: a vector is at most ``size`` entries, never an unbounded group.
    With ``keys`` (a one-column table of keys), keys without entries get empty vectors.
    """
    summed = entries.groupBy(id_col, feature).agg(F.sum(value).alias(value))
    grouped = summed.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(feature).cast("int").alias("i"), F.col(value).cast("double").alias("x")))).alias("_e")
    )
    if keys is not None:
        grouped = keys.select(id_col).join(grouped, id_col, "left")
    e = F.coalesce(F.col("_e"), F.array().cast("array<struct<i:int,x:double>>"))
    return grouped.select(
        F.col(id_col),
        make_vector(F.lit(size), F.transform(e, lambda t: t["i"]), F.transform(e, lambda t: t["x"])).alias(out),
    )
