"""Dimensionality reduction of very wide sparse feature tables on Spark.

The engine computes ``Y = X . R``: ``X`` is a table of sparse vectors (one row per
sample), ``R`` is a seeded sparse random ``m x p`` matrix and ``Y`` keeps one sparse
``p``-wide vector per input row. Around that product it reads and writes LibSVM and
Parquet, chooses ``p`` from the Johnson-Lindenstrauss bound, saves and reuses models,
merges change feeds into sample tables and offers general sparse x sparse products.

Vectors travel as the storage layout of a Spark ML vector:
``struct<type:tinyint, size:int, indices:array<int>, values:array<double>>``.
"""

from sparsereduce.operators.matrix import MatrixSpec, jl_min_dim, random_matrix
from sparsereduce.operators.project import project_column

__all__ = [
    "MatrixSpec",
    "jl_min_dim",
    "project_column",
    "random_matrix",
]
