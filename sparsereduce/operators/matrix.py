"""The seeded sparse random projection matrix and the Johnson-Lindenstrauss width.

``R`` is an ``m x p`` matrix whose cells are independently ``+s`` with probability ``d/2``,
``-s`` with probability ``d/2`` and ``0`` otherwise, with ``s = sqrt(1 / (d p))`` so that
``E |xR|^2 = |x|^2`` (Achlioptas 2003; Li, Hastie and Church 2006). The default density is
``d = 1 / sqrt(m)``.

Testing each of the ``m p`` cells is not feasible at ``m`` in the tens of millions, and
``rand(seed)`` depends on partitioning. Each matrix row is instead drawn by jumping between
its non-zero cells with geometric gaps driven by a hash, so a row is a pure function of
``(seed, feature)``: any executor can rebuild any row without shipping the matrix.

For feature ``j`` start at ``pos = -1`` and for draws ``t = 0, 1, ...``:

1. ``h`` = lowercase hex MD5 of the text ``"<seed>:<j>:<t>"``;
2. ``u = (int(h[0:13], 16) + 0.5) / 2**52``;
3. ``pos += 1 + floor(ln(u) / log1p(-d))`` (always ``1`` when ``d = 1``); stop once ``pos >= p``;
4. emit ``(j, pos, +w)`` when the 14th hex digit of ``h`` is below ``8``, else ``(j, pos, -w)``,
   with ``w = float32(s)``.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MatrixSpec:
    """Parameters that fully determine a generated projection matrix."""

    n_features: int
    n_components: int
    density: float
    seed: int

    @staticmethod
    def create(n_features: int, n_components: int, density="auto", seed: int = 123) -> "MatrixSpec":
        if n_features is None or int(n_features) < 1:
            raise ValueError(f"n_features must be at least 1, got {n_features}")
        if n_components is None or int(n_components) < 1:
            raise ValueError(f"n_components must be at least 1, got {n_components}")
        d = 1.0 / math.sqrt(int(n_features)) if density in (None, "auto") else float(density)
        if not (0.0 < d <= 1.0):
            raise ValueError(f"density must lie in (0, 1], got {density}")
        return MatrixSpec(int(n_features), int(n_components), d, int(seed))

    @property
    def scale(self) -> float:
        return math.sqrt(1.0 / (self.density * self.n_components))

    @property
    def weight(self) -> float:
        """The absolute weight of every non-zero cell, rounded to float32."""
        return float(np.float32(self.scale))

    @property
    def log_q(self) -> float:
        return math.log1p(-self.density) if self.density < 1.0 else float("-inf")

    @property
    def expected_cells(self) -> float:
        return self.n_features * self.n_components * self.density

    def as_dict(self) -> dict:
        return {
            "n_features": self.n_features,
            "n_components": self.n_components,
            "density": self.density,
            "seed": self.seed,
        }


def jl_min_dim(n_samples: int, eps: float) -> int:
    """Johnson-Lindenstrauss target width: ``floor(4 ln n / (eps^2/2 - eps^3/3))``."""
    if not (0.0 < eps < 1.0):
        raise ValueError(f"eps must lie in (0, 1), got {eps}")
    if n_samples < 2:
        raise ValueError(f"the Johnson-Lindenstrauss width needs at least 2 rows, got {n_samples}")
    return int(math.floor(4.0 * math.log(n_samples) / (eps**2 / 2.0 - eps**3 / 3.0)))


def jl_min_dim_col(n: Column, eps: Column) -> Column:
    """Column form of :func:`jl_min_dim`; null when ``n < 2``."""
    width = F.floor(F.lit(4.0) * F.log(n.cast("double")) / (F.pow(eps, 2) / 2.0 - F.pow(eps, 3) / 3.0))
    return F.when(n >= 2, width)


# ---------------------------------------------------------------------------------------
# Spark form: the matrix as a distributed table
# ---------------------------------------------------------------------------------------


MATRIX_SCHEMA = "feature int, component int, weight float"


def random_matrix(spark: SparkSession, spec: MatrixSpec, features: DataFrame | None = None) -> DataFrame:
    """The matrix as a table ``(feature int, component int, weight float)``.

    Rows are generated inside the executors from ``spark.range`` partitions, so the work
    and the output are spread over the cluster and grow with ``m``. ``features`` (a single
    int column ``feature``) restricts generation to the rows a job needs.
    """
    from sparsereduce.session import ship_package

    ship_package(spark)
    if features is None:
        n_parts = max(1, min(100_000, spec.n_features // 131072 + 1))
        features = spark.range(0, spec.n_features, 1, n_parts).select(F.col("id").cast("int").alias("feature"))
    w = spec.weight
    local_spec = spec

    def gen(batches):
        for batch in batches:
            feats = np.asarray(batch.column(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            rows, comps, signs = generate_cells(local_spec, feats)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(feats[rows].astype(np.int32), pa.int32()),
                    pa.array(comps, pa.int32()),
                    pa.array(np.where(signs, w, -w).astype(np.float32), pa.float32()),
                ],
                names=["feature", "component", "weight"],
            )

    return features.select(F.col("feature").cast("int")).mapInArrow(gen, MATRIX_SCHEMA)


# ---------------------------------------------------------------------------------------
# Python form: the same rows, rebuilt on an executor for the features a batch needs
# ---------------------------------------------------------------------------------------


def feature_row(spec: MatrixSpec, feature: int) -> tuple[list[int], list[bool]]:
    """Components and signs (``True`` = positive) of one matrix row, draw by draw."""
    p = spec.n_components
    log_q = spec.log_q
    pos = -1
    comps: list[int] = []
    signs: list[bool] = []
    prefix = f"{spec.seed}:{feature}:"
    for t in count():
        h = hashlib.md5(f"{prefix}{t}".encode()).hexdigest()
        if spec.density >= 1.0:
            jump = 1
        else:
            u = (int(h[:13], 16) + 0.5) / 4503599627370496.0
            jump = 1 + math.floor(math.log(u) / log_q)
        pos += jump
        if pos >= p:
            break
        comps.append(pos)
        signs.append(h[13] < "8")
    return comps, signs


def generate_cells(spec: MatrixSpec, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of many rows at once: ``(row position in features, component, positive)``.

    Draw ``t`` is hashed only for rows still below ``p``; the hash digits are decoded and
    the gaps computed as NumPy vectors. Output is ordered by row position, then component.
    """
    features = np.asarray(features, dtype=np.int64)
    n = len(features)
    p = spec.n_components
    prefixes = [f"{spec.seed}:{j}:".encode() for j in features.tolist()]
    pos = np.full(n, -1, dtype=np.int64)
    active = np.arange(n, dtype=np.int64)
    md5 = hashlib.md5
    rows_out, comps_out, signs_out = [], [], []
    for t in count():
        if not len(active):
            break
        tb = str(t).encode()
        digest = b"".join([md5(prefixes[i] + tb).digest() for i in active.tolist()])
        d = np.frombuffer(digest, dtype=np.uint8).reshape(-1, 16)
        if spec.density >= 1.0:
            jump = np.ones(len(active), dtype=np.int64)
        else:
            head = d[:, :7].astype(np.uint64)
            bits = np.zeros(len(active), dtype=np.uint64)
            for k in range(7):
                bits = (bits << np.uint64(8)) | head[:, k]
            bits >>= np.uint64(4)  # the first 13 hex digits: 52 bits
            u = (bits.astype(np.float64) + 0.5) / 4503599627370496.0
            jump = 1 + np.floor(np.log(u) / spec.log_q).astype(np.int64)
        new_pos = pos[active] + jump
        pos[active] = new_pos
        keep = new_pos < p
        rows_out.append(active[keep])
        comps_out.append(new_pos[keep])
        signs_out.append((d[keep, 6] & 0x0F) < 8)  # the 14th hex digit
        active = active[keep]
    if not rows_out:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, bool)
    rows = np.concatenate(rows_out)
    comps = np.concatenate(comps_out)
    signs = np.concatenate(signs_out)
    order = np.lexsort((comps, rows))
    return rows[order], comps[order].astype(np.int32), signs[order]


class GeneratedRows:
    """Matrix rows for a :class:`MatrixSpec`, computed on demand and kept per process.

    Python workers are reused across tasks, so a hot feature is hashed once per worker. All kept rows share four arrays, as an
    array for each would take many times the memory of its few cells: the features in order, where the cells of each start and
    how many they are, and the cells as codes ``+(k + 1)`` / ``-(k + 1)``. Earlier rows are dropped when there would be more than
    ``max_cached``, which bounds worker memory.
    """

    _caches: dict = {}

    def __init__(self, spec: MatrixSpec, max_cached: int = 250_000):
        self.spec = spec
        self.max_cached = max_cached

    def generated(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The rows of ``features``, which are in order, in the form in which they are kept."""
        rows, comps, signs = generate_cells(self.spec, features)
        counts = np.bincount(rows, minlength=len(features))
        return features, np.cumsum(counts) - counts, counts, np.where(signs, comps + 1, -(comps + 1)).astype(np.int32)

    def rows(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For unique ``features``: cell counts, flat components, flat weights."""
        features = np.asarray(features, dtype=np.int64)
        kept = GeneratedRows._caches.get(self.spec)
        if kept is None:
            GeneratedRows._caches.clear()  # keep one matrix's rows per worker
            kept = self.generated(np.empty(0, np.int64))
        missing = np.setdiff1d(features, kept[0], assume_unique=True)
        if len(kept[0]) + len(missing) > self.max_cached:
            kept = self.generated(np.sort(features))
        elif len(missing):
            new, starts, counts, codes = self.generated(np.sort(missing))
            order = np.argsort(np.concatenate([kept[0], new]), kind="stable")
            joined = zip(kept, (new, starts + len(kept[3]), counts))
            kept = (*(np.concatenate(pair)[order] for pair in joined), np.concatenate([kept[3], codes]))
        GeneratedRows._caches[self.spec] = kept
        held, starts, counts, codes = kept
        place = np.searchsorted(held, features)
        counts = counts[place]
        codes = codes[np.repeat(starts[place] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
        w = self.spec.weight
        return counts, np.abs(codes) - 1, np.where(codes > 0, w, -w)
