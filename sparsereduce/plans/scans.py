"""Jobs over raw LibSVM lines and stored vector tables: parse, quarantine, profile, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.functions.vectors import make_vector
from sparsereduce.plans.common import DECLARED_WIDTH, flat, samples, spread
from sparsereduce.sources.libsvm import (
    KIND_BLANK,
    KIND_COMMENT,
    KIND_INVALID,
    KIND_VALID,
    classify_lines,
    annotate,
    keep_rows,
    parse_lines,
    read_libsvm,
    write_libsvm,
)
from sparsereduce.sources.tables import from_ml_vector, read_vectors, write_vectors

WIDE_EXPORT_WIDTH = 4_194_304  # newer exports use twice the declared width


def svm_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(S.table(spark, tables_dir, "svm_lines"))


def tag_lines(lines: DataFrame, num_features: int = DECLARED_WIDTH) -> DataFrame:
    """Valid and invalid lines of a table of lines, tagged in ``outcome``.

    Valid lines carry ``label`` and ``features``; invalid ones the stored ``line`` and the
    ``reason``. Blank and comment lines are dropped.
    """
    keep = [c for c in lines.columns if c != "line"]
    a = annotate(lines, num_features)
    a = keep_rows(a, F.col("kind").isin(KIND_VALID, KIND_INVALID))
    return a.select(
        *keep,
        F.when(F.col("kind") == KIND_INVALID, F.col("line")).alias("line"),
        "reason",
        "label",
        F.when(F.col("kind") == KIND_VALID, make_vector(F.lit(num_features), F.col("indices"), F.col("values"))).alias("features"),
        F.col("kind").alias("outcome"),
    )


def ingest_lines(lines: DataFrame, out_dir: str, num_features: int = DECLARED_WIDTH) -> tuple[str, str]:
    """Parse a table of lines once and write parsed rows and quarantined lines side by side.

    One scan feeds both outputs: rows are tagged valid or invalid and written as one Parquet
    table partitioned by that tag, so ``out_dir/outcome=valid`` holds parsed rows and
    ``out_dir/outcome=invalid`` the quarantine with reasons. Returns both folders.
    """
    write_vectors(tag_lines(lines, num_features), out_dir, partition_by=["outcome"])
    return f"{out_dir}/outcome={KIND_VALID}", f"{out_dir}/outcome={KIND_INVALID}"


def libsvm_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid data lines of ``svm_lines`` at the declared width as labelled sparse vectors."""
    parsed = parse_lines(svm_lines(spark, tables_dir), DECLARED_WIDTH, keep=["line_id", "file_name"])
    return flat(parsed, ["line_id", "file_name", "label"])


def libsvm_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines set aside by the scan, with the first rule each breaks; written beside the
    parsed rows and read back."""
    lines = svm_lines(spark, tables_dir).select("line_id", "file_name", "line_no", "line")
    _, bad = ingest_lines(lines, S.fresh_folder(spark, "ingest"))
    return spark.read.parquet(bad).select("line_id", "file_name", "line_no", "line", "reason")


def libsvm_infer_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width inferred from the largest index per split and overall, with lines above the
    declared width counted. One pass: a rollup over the split."""
    c = classify_lines(svm_lines(spark, tables_dir), None)
    agg = c.rollup("split").agg(
        F.count("max_index").alias("n_rows"),
        F.coalesce(F.max("max_index"), F.lit(0)).cast("bigint").alias("width"),
        F.count(F.when(F.col("max_index") > DECLARED_WIDTH, 1)).alias("n_over"),
        F.grouping("split").alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"), "n_rows", "width", "n_over"
    )


def svm_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file delivery report: line kinds, verbatim repeats, CR endings, vector sizes.

    Lines are first grouped by ``(file, text)`` so a repeat is counted where its copies meet;
    the second aggregate then sums per file.
    """
    c = classify_lines(svm_lines(spark, tables_dir), DECLARED_WIDTH)
    per_text = c.groupBy("file_name", "split", "line", "kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("line").endswith("\r"), 1)).alias("n_crlf"),
        F.count(F.when((F.col("kind") == KIND_VALID) & (F.col("n_tokens") == 0), 1)).alias("n_empty"),
        F.max(F.when(F.col("kind") == KIND_VALID, F.col("n_tokens"))).alias("max_f"),
    )
    k = F.col("kind")
    return per_text.groupBy("file_name", "split").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(k == KIND_BLANK, F.col("n")).otherwise(0)).alias("n_blank"),
        F.sum(F.when(k == KIND_COMMENT, F.col("n")).otherwise(0)).alias("n_comment"),
        F.sum(F.when(k == KIND_VALID, F.col("n")).otherwise(0)).alias("n_valid"),
        F.sum(F.when(k == KIND_INVALID, F.col("n")).otherwise(0)).alias("n_invalid"),
        F.sum(F.when(k != KIND_BLANK, F.col("n") - 1).otherwise(0)).alias("n_repeated"),
        F.sum("n_crlf").alias("n_crlf"),
        F.sum("n_empty").alias("n_empty_vectors"),
        F.coalesce(F.max("max_f"), F.lit(0)).cast("int").alias("max_features"),
    ).select(
        "file_name", "split",
        *[F.col(x).cast("bigint").alias(x) for x in ["n_lines", "n_blank", "n_comment", "n_valid", "n_invalid", "n_repeated", "n_crlf", "n_empty_vectors"]],
        "max_features",
    )


def libsvm_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export labelled train and valid samples as LibSVM files and read them back."""
    rows = samples(spark, tables_dir, distinct=False, where=
        F.col("split").isin("train", "valid") & F.col("label").isNotNull() & F.col("features").isNotNull()
    )
    folder = S.fresh_folder(spark, "libsvm")
    write_libsvm(rows, folder)
    back = read_libsvm(spark, folder, WIDE_EXPORT_WIDTH)
    return back.select("label", F.col("features.indices").alias("indices"), F.col("features.values").alias("values"))


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sample table twice in overwrite mode and read the single copy back."""
    rows = samples(spark, tables_dir, distinct=False)
    folder = S.fresh_folder(spark, "vectors")
    write_vectors(rows, folder)
    write_vectors(rows, folder)
    back = read_vectors(spark, folder)
    return flat(back, ["sample_id", "split", "label", "ad_id", "user_id", "logged_at"])


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the sample table with its vectors restored as ML vectors, then show their parts."""
    df = read_vectors(spark, f"{tables_dir}/samples.parquet", ml=True)
    v = from_ml_vector("features")
    return df.select(
        "sample_id",
        F.when(v.isNotNull(), v["type"] == 0).alias("is_sparse"),
        v["size"].alias("size"),
        F.when(v.isNotNull(), F.size(v["values"])).alias("nnz"),
        v["indices"].alias("indices"),
        v["values"].alias("values"),
    )


# ---- reference SQL (DuckDB dialect, over views named like the tables) --------------

LIBSVM_SCAN_SQL = r"""
WITH l AS (SELECT line_id, file_name, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s FROM svm_lines),
p AS (SELECT *, list_filter(string_split(s, ' '), lambda x: x <> '') AS pc
      FROM l WHERE s <> '' AND NOT starts_with(s, '#')),
t AS (SELECT *, pc[1] AS lab, pc[2:] AS toks FROM p),
v AS (SELECT *, list_transform(toks, lambda x: TRY_CAST(split_part(x, ':', 1) AS HUGEINT)) AS ix,
             list_transform(toks, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals FROM t),
ok AS (
  SELECT * FROM v
  WHERE NOT contains(s, chr(9))
    AND regexp_full_match(lab, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')
    AND coalesce(list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[0-9]+:([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)'))), true)
    AND coalesce(list_min(ix) >= 1 AND list_max(ix) <= 2097152, true)
    AND list_sort(list_distinct(ix)) = ix)
SELECT line_id, file_name, lab::DOUBLE AS label, 2097152::INTEGER AS size,
       list_transform(list_filter(ix, lambda x, k: vals[k] <> 0), lambda x: (x - 1)::INTEGER) AS indices,
       list_filter(vals, lambda x: x <> 0) AS "values"
FROM ok
"""

LIBSVM_QUARANTINE_SQL = r"""
WITH l AS (SELECT line_id, file_name, line_no, line,
                  regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s FROM svm_lines),
p AS (SELECT *, list_filter(string_split(s, ' '), lambda x: x <> '') AS pc
      FROM l WHERE s <> '' AND NOT starts_with(s, '#')),
t AS (SELECT *, pc[1] AS lab, pc[2:] AS toks FROM p),
v AS (SELECT *, list_transform(toks, lambda x: TRY_CAST(split_part(x, ':', 1) AS HUGEINT)) AS ix FROM t),
r AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN contains(s, chr(9)) THEN 'tab'
              WHEN NOT coalesce(regexp_full_match(lab, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)'), false) THEN 'label'
              WHEN NOT coalesce(list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[0-9]+:([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)'))), true) THEN 'token'
              WHEN NOT coalesce(list_min(ix) >= 1 AND list_max(ix) <= 2097152, true)
                   OR list_has_any(list_transform(ix, lambda x: x IS NULL), [true]) THEN 'index_range'
              WHEN list_sort(list_distinct(ix)) <> ix THEN 'order' END AS reason
  FROM v)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_LINE_KINDS_SQL = r"""
WITH l AS (SELECT *, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s FROM svm_lines),
p AS (SELECT *, list_filter(string_split(s, ' '), lambda x: x <> '') AS pc FROM l),
t AS (SELECT *, pc[1] AS lab, pc[2:] AS toks FROM p),
v AS (SELECT *, list_transform(toks, lambda x: TRY_CAST(split_part(x, ':', 1) AS HUGEINT)) AS ix,
             list_transform(toks, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals FROM t),
k AS (
  SELECT *,
         CASE WHEN s = '' THEN 'blank'
              WHEN starts_with(s, '#') THEN 'comment'
              WHEN NOT contains(s, chr(9))
                   AND coalesce(regexp_full_match(lab, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)'), false)
                   AND coalesce(list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[0-9]+:([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)'))), true)
                   AND coalesce(list_min(ix) >= 1, true)
                   AND NOT list_has_any(list_transform(ix, lambda x: x IS NULL), [true])
                   AND list_sort(list_distinct(ix)) = ix
              THEN CASE WHEN coalesce(list_max(ix) <= 2097152, true) THEN 'valid' ELSE 'over' END
              ELSE 'invalid' END AS kind,
         len(list_filter(vals, lambda x: x <> 0)) AS n_entries
  FROM v)
"""

SVM_FILE_SUMMARY_SQL = _LINE_KINDS_SQL + r"""
, rep AS (
  SELECT line_id, count(*) OVER (PARTITION BY file_name, line ORDER BY line_no ROWS UNBOUNDED PRECEDING) - 1 AS earlier FROM k
)
SELECT file_name, any_value(split) AS split, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'blank') AS n_blank,
       count(*) FILTER (WHERE kind = 'comment') AS n_comment,
       count(*) FILTER (WHERE kind = 'valid') AS n_valid,
       count(*) FILTER (WHERE kind IN ('invalid', 'over')) AS n_invalid,
       count(*) FILTER (WHERE kind <> 'blank' AND earlier > 0) AS n_repeated,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS n_crlf,
       count(*) FILTER (WHERE kind = 'valid' AND n_entries = 0) AS n_empty_vectors,
       coalesce(max(n_entries) FILTER (WHERE kind = 'valid'), 0)::INTEGER AS max_features
FROM k JOIN rep USING (line_id) GROUP BY file_name
"""

LIBSVM_INFER_WIDTH_SQL = _LINE_KINDS_SQL + r"""
SELECT coalesce(split, 'all') AS split,
       count(*) FILTER (WHERE kind IN ('valid', 'over')) AS n_rows,
       coalesce(max(list_max(ix)) FILTER (WHERE kind IN ('valid', 'over')), 0)::BIGINT AS width,
       count(*) FILTER (WHERE kind = 'over') AS n_over
FROM k GROUP BY ROLLUP (split)
"""

PARQUET_SINK_SQL = r"""
SELECT sample_id, split, label, ad_id, user_id, logged_at,
       features.size AS size, features.indices AS indices, features.values AS "values"
FROM samples
"""

PARQUET_SCAN_SQL = r"""
SELECT sample_id, features.type = 0 AS is_sparse, features.size AS size, len(features.values)::INTEGER AS nnz,
       features.indices AS indices, features.values AS "values"
FROM samples
"""

LIBSVM_SINK_SQL = r"""
SELECT label, list_filter(features.indices, lambda x, k: features.values[k] <> 0) AS indices,
       list_filter(features.values, lambda x: x <> 0) AS "values"
FROM samples
WHERE split IN ('train', 'valid') AND label IS NOT NULL AND features IS NOT NULL
"""
