"""Builders of reference SQL (DuckDB dialect) over views named like the tables.

Jobs keep their reference SQL beside their code as ``<NAME>_SQL`` constants; the tests run it
on an independent engine and compare with the Spark plans.

The projection's matrix is rebuilt in SQL from the same rule as the generator: for feature
``j`` and draw ``t``, ``h = md5('<seed>:<j>:<t>')``, a geometric gap from the first 13 hex
digits, the sign from the 14th; the running sum of gaps gives the components below ``p``.
"""

from __future__ import annotations

import math

from sparsereduce.operators.matrix import MatrixSpec


def number_literal(x: float) -> str:
    """A double literal DuckDB reads as DOUBLE (scientific notation, round-trip exact)."""
    return f"{float(x):.17e}"


DISTINCT_SAMPLES = "(SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)"


def generated_cells(spec: MatrixSpec, features_sql: str) -> str:
    """SQL of the matrix cells ``(feature, component, weight)`` for the features selected by
    ``features_sql`` (one column ``feature``)."""
    w = spec.weight
    expected = spec.n_components * spec.density
    # far more draws than any row needs to get past its last component
    draws = min(spec.n_components, math.ceil(expected + 10 * math.sqrt(expected) + 20))
    if spec.density >= 1.0:
        jump = "1"
    else:
        jump = (
            f"1 + floor(ln((('0x' || substr(h, 1, 13))::BIGINT::DOUBLE + 0.5) / 4503599627370496.0)"
            f" / {number_literal(spec.log_q)})"
        )
    return f"""(
      SELECT feature, component::INTEGER AS component, weight FROM (
        SELECT feature,
               sum(jump) OVER (PARTITION BY feature ORDER BY t ROWS UNBOUNDED PRECEDING) - 1 AS component,
               (CASE WHEN substr(h, 14, 1) < '8' THEN {number_literal(w)} ELSE {number_literal(-w)} END)::FLOAT AS weight
        FROM (
          SELECT feature, t, h, {jump} AS jump FROM (
            SELECT f.feature, r.t, md5('{spec.seed}:' || f.feature::VARCHAR || ':' || r.t::VARCHAR) AS h
            FROM (SELECT DISTINCT feature FROM ({features_sql})) f, range(0, {draws}) r(t)
          )
        )
      ) WHERE component < {spec.n_components}
    )"""


def projection_sql(rows_sql: str, key: str, cells_sql: str, p: int, extra: list[str], label: bool) -> str:
    """Projected rows of ``rows_sql`` (one row per ``key``, a ``features`` struct)."""
    keep = ", ".join(f"r.{c}" for c in extra)
    keep = (keep + ", ") if keep else ""
    lab = "r.label::FLOAT AS label, " if label else ""
    return f"""
    WITH r AS {rows_sql},
    e AS (SELECT {key} AS id, unnest(features.indices) AS feature, unnest(features.values) AS value FROM r),
    c AS {cells_sql},
    prod AS (
      SELECT id, component, (sum(value::FLOAT::DOUBLE * weight::FLOAT::DOUBLE))::FLOAT::DOUBLE AS v
      FROM e JOIN c USING (feature) GROUP BY id, component
    ),
    nz AS (
      SELECT id, list(component ORDER BY component) AS indices, list(v ORDER BY component) AS vals
      FROM prod WHERE v <> 0 OR isnan(v) GROUP BY id
    )
    SELECT r.{key} AS id, {keep}{lab}
           CASE WHEN r.features IS NOT NULL THEN {p} END::INTEGER AS size,
           CASE WHEN r.features IS NOT NULL THEN coalesce(nz.indices, []::INTEGER[]) END AS indices,
           CASE WHEN r.features IS NOT NULL THEN coalesce(nz.vals, []::DOUBLE[]) END AS "values"
    FROM r LEFT JOIN nz ON nz.id = r.{key}
    """


NUMBER_RE = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)"

LAYOUT_OK = (
    "(len(features.indices) = len(features.values)"
    " AND coalesce(list_min(features.indices) >= 0 AND list_max(features.indices) < features.size, true)"
    " AND list_sort(list_distinct(features.indices)) = features.indices)"
)
