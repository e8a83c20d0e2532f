"""LibSVM text: parsing with a quarantine, reading files, writing files.

A data line is ``<label> <index>:<value> ...`` with one-based, strictly ascending indices of at
most the declared width ``m``. Parsing is a chain of built-in string and array expressions, so
it runs inside the scan stage on every executor with no shuffle and no Python.

Rules, applied to each line:

* strip leading and trailing spaces, tabs and CR; an empty result is a *blank* line and a
  result starting with ``#`` a *comment*; neither is data nor an error;
* split on single spaces and drop empty pieces; the first piece is the label, a decimal
  number (optional sign, digits, optional point and exponent) or ``NaN``;
* every other piece is ``i:v`` with ``i`` a decimal integer and ``v`` such a number;
* a line fails, with the first failing check as its reason: ``tab`` (a tab inside the
  stripped line), ``label``, ``token``, ``index_range`` (``i < 1`` or ``i > m``), ``order``
  (indices not strictly ascending);
* a valid line gives the label as double and a sparse vector of width ``m`` with indices
  ``i - 1``; exact zeros are dropped with their index, NaN is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce.functions.vectors import make_vector

NUMBER = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)"
# \z is the end of the text; $ also matches before a line separator that ends it
LABEL_RE = rf"^{NUMBER}\z"
TOKEN_RE = rf"^[0-9]+:{NUMBER}\z"

KIND_BLANK = "blank"
KIND_COMMENT = "comment"
KIND_VALID = "valid"
KIND_INVALID = "invalid"


def annotate(lines: DataFrame, num_features: int | None, line_col: str = "line") -> DataFrame:
    """Every line with ``kind``, ``reason``, ``label``, ``indices``, ``values``, ``max_index``
    and ``n_tokens`` added.

    ``reason`` is null unless the line is invalid; ``label``, ``indices`` and ``values`` are
    null unless it is valid (zeros removed); ``max_index`` is the largest one-based index of a
    line that is valid apart from the upper bound. ``num_features=None`` applies no upper
    bound. Intermediate results are separate projections so each is computed once per row.
    """
    tmp = ["_s", "_p", "_t", "_ix", "_lab_ok", "_tok_ok", "_rng_ok", "_pos_ok", "_ord_ok"]
    df = lines.withColumn("_s", F.regexp_replace(F.col(line_col), r"^[ \t\r]+|[ \t\r]+\z", ""))
    df = df.withColumn("_p", F.filter(F.split("_s", " "), lambda x: x != ""))
    n = F.size("_p")
    df = df.withColumn(
        "_t", F.when(n > 1, F.slice("_p", 2, F.greatest(n - 1, F.lit(1)))).otherwise(F.array().cast("array<string>"))
    )
    # one-based indices as longs; an index too long for a long is out of range
    df = df.withColumn("_ix", F.transform("_t", lambda t: F.substring_index(t, ":", 1).try_cast("bigint")))
    k = F.size("_ix")
    ix = F.col("_ix")
    upper = (lambda i: i <= F.lit(int(num_features))) if num_features is not None else (lambda i: F.lit(True))
    df = df.select(
        "*",
        F.coalesce(F.try_element_at("_p", F.lit(1)).rlike(LABEL_RE), F.lit(False)).alias("_lab_ok"),
        F.forall("_t", lambda t: t.rlike(TOKEN_RE)).alias("_tok_ok"),
        F.forall("_ix", lambda i: i.isNotNull() & (i >= 1) & upper(i)).alias("_rng_ok"),
        F.forall("_ix", lambda i: i.isNotNull() & (i >= 1)).alias("_pos_ok"),
        # strictly ascending = sorted and without repeats (no per-element lookups)
        F.coalesce((F.size(F.array_distinct(ix)) == k) & (F.array_sort(ix) == ix), F.lit(False)).alias("_ord_ok"),
    )
    s = F.col("_s")
    blank = s == ""
    comment = s.startswith("#")
    has_tab = F.instr(s, "\t") > 0
    reason = (
        F.when(blank | comment, F.lit(None).cast("string"))
        .when(has_tab, "tab")
        .when(~F.col("_lab_ok"), "label")
        .when(~F.col("_tok_ok"), "token")
        .when(~F.col("_rng_ok"), "index_range")
        .when(~F.col("_ord_ok"), "order")
    )
    kind = F.when(blank, KIND_BLANK).when(comment, KIND_COMMENT).when(reason.isNull(), KIND_VALID).otherwise(KIND_INVALID)
    df = df.withColumn("reason", reason).withColumn("kind", kind)
    valid = F.col("kind") == KIND_VALID
    pairs = F.filter(
        F.transform(
            "_t",
            lambda t: F.struct(
                (F.substring_index(t, ":", 1).cast("bigint") - 1).cast("int").alias("i"),
                F.substring_index(t, ":", -1).cast("double").alias("x"),
            ),
        ),
        lambda e: ~(e["x"] == 0.0),
    )
    df = df.withColumn("_pairs", F.when(valid, pairs))
    unbounded_ok = ~blank & ~comment & ~has_tab & F.col("_lab_ok") & F.col("_tok_ok") & F.col("_pos_ok") & F.col("_ord_ok")
    df = df.select(
        "*",
        F.when(valid, F.try_element_at("_p", F.lit(1)).cast("double")).alias("label"),
        F.transform("_pairs", lambda e: e["i"]).alias("indices"),
        F.transform("_pairs", lambda e: e["x"]).alias("values"),
        F.when(unbounded_ok, F.coalesce(F.array_max("_ix"), F.lit(0).cast("bigint"))).alias("max_index"),
        F.size("_pairs").alias("n_tokens"),
    )
    return df.drop(*tmp, "_pairs").withColumn("n_tokens", F.when(valid, F.col("n_tokens")))


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, evaluated on the computed columns.

    A plain filter on a computed column is pushed below the projections by substituting
    the expressions, which would parse each line again inside the filter (and below a
    repartition, in the scan's own task). Emitting zero or one rows per input row with an
    ``explode`` keeps the predicate on the parsed columns, computed once.
    """
    flag = F.explode(F.when(cond, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", flag.alias("_keep")).drop("_keep")


def parse_lines(lines: DataFrame, num_features: int, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Valid data lines of a table of text lines as ``keep..., label, features``."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    a = annotate(lines.select(*keep, line_col), num_features, line_col)
    return keep_rows(a, F.col("kind") == KIND_VALID).select(
        *keep, "label", make_vector(F.lit(num_features), F.col("indices"), F.col("values")).alias("features")
    )


def quarantine_lines(lines: DataFrame, num_features: int, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Lines that are neither blank, comment nor valid data, with the first rule they break."""
    keep = keep if keep is not None else list(lines.columns)
    a = annotate(lines.select(*dict.fromkeys(keep + [line_col])), num_features, line_col)
    return keep_rows(a, F.col("reason").isNotNull()).select(*keep, "reason")


def classify_lines(lines: DataFrame, num_features: int | None, line_col: str = "line") -> DataFrame:
    """Every line with ``kind``, ``reason``, ``max_index`` and ``n_tokens`` added."""
    return annotate(lines, num_features, line_col).drop("label", "indices", "values")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of a file or folder (plain or compressed, e.g. ``.bz2``) with their file name.

    Hadoop's bzip2 codec is splittable, so one large compressed file is still read by many
    tasks; no line is cut or read twice at a block boundary.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Valid data lines of LibSVM files as ``file_name, label, features`` at a declared width.

    Declaring the width avoids a second pass to infer it. The file name drops a ``.bz2`` or
    other compression suffix.
    """
    lines = read_lines(spark, path).withColumn(
        "file_name", F.regexp_replace("file_name", r"\.(bz2|gz|deflate|zst|lz4|snappy)$", "")
    )
    return parse_lines(lines, num_features, keep=["file_name"])


def format_number(x: Column) -> Column:
    """A double as text that parses back to the same double; NaN as ``NaN``.

    Whole numbers of moderate size are written without a fraction; other values use
    the shortest round-tripping form Spark gives a double. An infinity is a number too large for a double.
    """
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(math.inf), F.lit("1e999"))
        .when(x == F.lit(-math.inf), F.lit("-1e999"))
        .when(whole, x.cast("bigint").cast("string"))
        .otherwise(x.cast("string"))
    )


def libsvm_line(label: Column, features: Column) -> Column:
    """A LibSVM text line ``label i:v ...`` with one-based indices; zeros are not written."""
    pairs = F.filter(F.arrays_zip(features["indices"].alias("i"), features["values"].alias("x")), lambda e: ~(e["x"] == 0.0))
    toks = F.transform(pairs, lambda e: F.concat((e["i"] + 1).cast("string"), F.lit(":"), format_number(e["x"])))
    return F.concat_ws(" ", format_number(label), F.array_join(toks, " "))


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features", compression: str | None = None) -> None:
    """Write a labelled vector table as LibSVM text files, replacing earlier output.

    Each partition writes its own file in parallel; ``compression`` (e.g. ``bzip2``) applies
    Hadoop's codec.
    """
    out = df.select(F.rtrim(libsvm_line(F.col(label), F.col(features))).alias("value"))
    w = out.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.text(path)
