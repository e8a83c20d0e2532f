"""Whole reduction jobs: LibSVM lines to projected Parquet, restartable and incremental.

Each job writes intermediate and final tables to shared storage, each to a fresh folder that is
published when complete (see :mod:`sparsereduce.sources.published`), so a reader never sees partial
output and a job stopped at any point can be started again with the same arguments:

1. parse at the declared width and write the parsed table (this cuts the lineage, so a lost
   executor re-reads parsed rows rather than re-parsing text);
2. count the training rows and choose ``p`` (the Johnson-Lindenstrauss bound) or take it
   fixed;
3. load the model stored for ``p`` or fit and store one (a stored model with other
   parameters is an error and stays untouched);
4. project every split with that one model in a single map-only job partitioned by split,
   then publish it.

A published step is skipped on a rerun; an unpublished one is redone from its start.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.operators.matrix import MatrixSpec, jl_min_dim
from sparsereduce.operators.model import SparseProjectionModel, load_or_fit
from sparsereduce.plans.common import DECLARED_WIDTH, PROJECTED_WIDTH, SEED, flat, samples
from sparsereduce.plans.profile import enlarge
from sparsereduce.plans.projection import default_spec
from sparsereduce.plans.scans import LIBSVM_SCAN_SQL, svm_lines
from sparsereduce.plans.sqltext import generated_cells, number_literal, projection_sql
from sparsereduce.sources.libsvm import parse_lines
from sparsereduce.sources.published import current, publish
from sparsereduce.sources.tables import read_vectors, write_vectors


class StopRequested(RuntimeError):
    """Raised by a job asked to stop after a given step (to exercise restarts)."""


def step(spark: SparkSession, write, table: str) -> str:
    """The finished output of a step: as published by an earlier run, or else written and published now."""
    return current(spark, table) or publish(spark, table, write)


def project_table(df: DataFrame, model: SparseProjectionModel) -> DataFrame:
    """``id, label float, features`` projected with ``model`` (map-side, no shuffle)."""
    out = model.transform(df)
    return out.withColumn("label", F.col("label").cast("float"))


def work_key(lines: DataFrame, **settings) -> str:
    """A short name for a table's rows together with settings: other rows or settings give another name."""
    rows = lines.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(json.dumps([*map(str, rows), settings], sort_keys=True).encode()).hexdigest()[:12]


def reduce_lines(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    model_dir: str,
    n_components: int | str = "auto",
    eps: float = 0.2,
    seed: int = SEED,
    num_features: int = DECLARED_WIDTH,
    fit_on: str = "train",
    splits: Iterable[str] | None = None,
    stop_after: str | None = None,
) -> dict:
    """Reduce a table of LibSVM lines ``(line_id, split, line, ...)`` to projected Parquet.

    Returns a report with the chosen width and the published folders. Their names follow from the lines and
    all settings, so a rerun takes up only what an earlier run with the same ones has published. ``stop_after`` names
    a step (``parse``, ``model``) after which the job stops, as a crash would.
    """
    out_dir = out_dir.rstrip("/")
    keep = ["line_id", "split"]
    if splits is not None:
        lines = lines.where(F.col("split").isin(*list(splits)))

    lines = lines.select(*keep, "line")
    key = work_key(lines, num_features=num_features)
    parsed = step(
        spark, lambda p: write_vectors(parse_lines(lines, num_features, keep=keep), p), f"{out_dir}/_parsed-{key}"
    )
    if stop_after == "parse":
        raise StopRequested("parse")
    rows = spark.read.parquet(parsed)
    if n_components == "auto":
        n = rows.where(F.col("split") == fit_on).count()
        p = jl_min_dim(n, eps)
    else:
        n, p = None, int(n_components)
    spec = MatrixSpec.create(num_features, p, "auto", seed)
    model, action = load_or_fit(spark, model_dir, spec)
    if stop_after == "model":
        raise StopRequested("model")

    table = rows.select(F.col("line_id").alias("id"), "split", "label", "features")
    projected = step(
        spark,
        lambda path: write_vectors(project_table(table, model), path, partition_by=["split"]),
        f"{out_dir}/projected-p{p}-seed{seed}-{key}",
    )
    return {"n_train": n, "n_components": p, "model": action, "parsed": parsed, "projected": projected}


def read_projected(spark: SparkSession, folder: str) -> DataFrame:
    """Published projected splits read back (the vector struct of an ML vector)."""
    df = read_vectors(spark, folder)
    return flat(df.select("split", "id", "label", "features"), ["split", "id", "label"])


def reduce_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and valid lines to projected Parquet, ``p`` from the training count."""
    work = S.fresh_folder(spark, "reduce")
    report = reduce_lines(spark, svm_lines(spark, tables_dir), f"{work}/out", f"{work}/models")
    return read_projected(spark, report["projected"])


def reduce_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-split reduction stopped after parsing, then after fitting, then run to the end.

    Each restart reuses what the earlier runs published (parsed table, model) and redoes
    only unpublished steps; the final folders hold each row once.
    """
    work = S.fresh_folder(spark, "resume")
    lines = svm_lines(spark, tables_dir)
    for stop in ("parse", "model", None):
        try:
            report = reduce_lines(spark, lines, f"{work}/out", f"{work}/models", stop_after=stop)
        except StopRequested:
            continue
    return read_projected(spark, report["projected"])


def reduce_datasets_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines projected to a fixed 4,096 components, written twice in overwrite mode.

    The model is saved before projecting, output goes to its own folder apart from the input,
    and 20 rows by id before and after projection are kept as previews beside it.
    """
    work = S.fresh_folder(spark, "reduce-fixed")
    lines = svm_lines(spark, tables_dir).where(F.col("split") == "train")
    spec = MatrixSpec.create(DECLARED_WIDTH, PROJECTED_WIDTH, "auto", SEED)
    model, _ = load_or_fit(spark, f"{work}/models", spec)
    parsed = parse_lines(lines.select("line_id", "line"), DECLARED_WIDTH, keep=["line_id"])
    table = parsed.select(F.col("line_id").alias("id"), "label", "features")
    out = f"{work}/projected"
    for _ in range(2):
        write_vectors(project_table(table, model), out, mode="overwrite")
    back = read_vectors(spark, out)
    for name, rows in (("before", table), ("after", back)):
        rows.orderBy("id").limit(20).write.parquet(f"{work}/preview-{name}")
    return flat(back.select("id", "label", "features"), ["id", "label"])


def reduce_enlarged_train(spark: SparkSession, tables_dir: str, k: int = 9, eps: float = 0.2) -> DataFrame:
    """Training samples enlarged ``k``-fold, written, then projected at the bound for the
    enlarged count and written again.

    The copies of a row lie side by side. Written without a dictionary, they are the same bytes again and again, and
    so take hardly more room in the files than the row alone.
    """
    work = S.fresh_folder(spark, "enlarged")
    train = samples(spark, tables_dir, where=
        (F.col("split") == "train") & (F.col("features").isNull() | (F.col("features.size") == DECLARED_WIDTH))
    )
    write_vectors(enlarge(train.select("sample_id", "label", "features"), k).select("id", "source_id", "copy", "label", "features"), f"{work}/table", plain=True)
    big = spark.read.parquet(f"{work}/table")
    n = big.count()
    spec = MatrixSpec.create(DECLARED_WIDTH, jl_min_dim(n, eps), "auto", SEED)
    model = SparseProjectionModel(spec)
    write_vectors(project_table(big, model), f"{work}/projected", plain=True)
    return flat(spark.read.parquet(f"{work}/projected"), ["id", "source_id", "copy", "label"])


# ---- from LibSVM files to tables for model training ----------------------------------


def reduce_files(
    spark: SparkSession,
    paths: dict[str, str],
    out_dir: str,
    num_features: int = DECLARED_WIDTH,
    eps: float = 0.2,
    seed: int = SEED,
    fit_on: str = "train",
) -> dict:
    """Read LibSVM files, choose the width on one split, and write every split projected.

    ``paths`` names a file or folder for each split. Rows get an ``id`` that is unique within their split.
    Each split is written to ``out_dir/<split>`` as (id, label, features), with features as ML vectors, and
    replaces what an earlier run has left there. The model is kept below ``out_dir/models-seed<seed>``.

    Returns a report with the row count, the width, the folders, and the first 20 rows of the loaded
    ``fit_on`` table and of each written one, as tables.
    """
    work = S.fresh_folder(spark, "files")
    for split, path in paths.items():
        # only a line feed ends a line
        lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
        rows = parse_lines(lines.select("value"), num_features, "value", keep=[])
        write_vectors(rows.select(F.monotonically_increasing_id().alias("id"), "label", "features"), f"{work}/{split}")
    loaded = spark.read.parquet(f"{work}/{fit_on}")
    n = loaded.count()
    spec = MatrixSpec.create(num_features, jl_min_dim(n, eps), "auto", seed)
    model, _ = load_or_fit(spark, f"{out_dir}/models-seed{seed}", spec)
    report = {"n_rows": n, "n_components": spec.n_components, "folders": {}, "previews": {"loaded": loaded.orderBy("id").limit(20)}}
    for split in paths:
        projected = model.projection(spark, "features", ml_vectors=True)
        rows = spark.read.parquet(f"{work}/{split}").select("id", F.col("label").cast("float"), projected.alias("features"))
        write_vectors(rows, f"{out_dir}/{split}")
        report["folders"][split] = f"{out_dir}/{split}"
        report["previews"][split] = spark.read.parquet(f"{out_dir}/{split}").orderBy("id").limit(20)
    return report


# ---- incremental batches over arriving files -----------------------------------------


def project_new_files(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    model_path: str,
    num_features: int = DECLARED_WIDTH,
) -> list[str]:
    """Project only files of ``landing`` not processed yet and append them to ``out_dir``.

    ``landing`` holds one Parquet file of lines ``(line_id, file_name, split, line_no, line)``
    per arrived LibSVM file. All new files are parsed, quarantined and projected by one job into a
    folder of its own. A small manifest, which names the folder and the files, then makes its rows
    visible and is the record that the files are done, also those without a single row. A run that was
    stopped has no manifest, so the next one takes its files again. The stored model is loaded, never
    refitted. Returns the names processed by this run.
    """
    from sparsereduce.plans.scans import tag_lines

    model = SparseProjectionModel.load(model_path)
    done = {name for run in manifests(spark, out_dir) for name in run["files"]}
    todo = [n for n in S.list_names(spark, landing) if n.endswith(".parquet") and n not in done]
    if not todo:
        return []
    # Spark reads these signs in a path as a pattern
    lines = spark.read.parquet(*[f"{landing}/" + re.sub(r"([\[\]{}*?\\])", r"\\\1", n) for n in todo])
    tagged = tag_lines(lines.select("line_id", "file_name", "split", "line_no", "line"), num_features)
    run = f"run-{S.uuid.uuid4().hex[:12]}"
    write_vectors(model.transform(tagged.withColumn("label", F.col("label").cast("float"))), f"{out_dir}/{run}")
    S.write_text_file(spark, f"{out_dir}/manifests/{run}.json", json.dumps({"folder": run, "files": todo}))
    return [n[: -len(".parquet")] for n in todo]


def manifests(spark: SparkSession, out_dir: str) -> list[dict]:
    """What each finished run over new files has written."""
    folder = f"{out_dir}/manifests"
    return [json.loads(S.read_text_file(spark, f"{folder}/{n}")) for n in S.list_names(spark, folder) if n.endswith(".json")]


def read_new_files_output(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Projected rows and quarantined lines of every finished run."""
    df = spark.read.parquet(*[f"{out_dir}/{run['folder']}" for run in manifests(spark, out_dir)])
    valid = df.where(F.col("outcome") == "valid").select("line_id", "file_name", "split", "label", "features")
    bad = df.where(F.col("outcome") == "invalid").select("line_id", "file_name", "line_no", "line", "reason")
    return valid, bad


def _parsed_lines_sql(where: str = "TRUE") -> str:
    """Valid lines as rows ``(line_id, file_name, split, label, features)`` in SQL."""
    return (
        "(SELECT p.line_id, p.file_name, l.split, p.label,"
        " struct_pack(size := p.size, indices := p.indices, \"values\" := p.\"values\") AS features"
        f" FROM ({LIBSVM_SCAN_SQL}) p JOIN svm_lines l USING (line_id) WHERE {where})"
    )


def _projected_lines_sql(where: str, extra: list[str]) -> str:
    rows = _parsed_lines_sql(where)
    feats = f"SELECT unnest(features.indices) AS feature FROM {rows}"
    return projection_sql(rows, "line_id", generated_cells(default_spec(), feats), PROJECTED_WIDTH, extra, True)


REDUCE_DATASETS_FIXED_SQL = _projected_lines_sql("l.split = 'train'", [])


def _reduce_datasets_sql() -> str:
    """Both splits projected at the width chosen from the valid training line count.

    The width ``p`` is a scalar subquery, so the draw bound and weight of the generator are
    computed in SQL from it, with the same formulas as the generator.
    """
    rows = _parsed_lines_sql("TRUE")
    d = 1.0 / math.sqrt(DECLARED_WIDTH)
    log_q = math.log1p(-d)
    p_sql = (
        f"(SELECT floor(4 * ln(count(*)) / ({number_literal(0.2)} ^ 2 / 2 - {number_literal(0.2)} ^ 3 / 3))::BIGINT"
        f" FROM {rows} WHERE split = 'train')"
    )
    draws = f"least({p_sql}, ceil({p_sql} * {number_literal(d)} + 10 * sqrt({p_sql} * {number_literal(d)}) + 20))::BIGINT"
    weight = f"sqrt(1.0 / ({number_literal(d)} * {p_sql}))::FLOAT::DOUBLE"
    cells = f"""(
      SELECT feature, component::INTEGER AS component, weight FROM (
        SELECT feature,
               sum(jump) OVER (PARTITION BY feature ORDER BY t ROWS UNBOUNDED PRECEDING) - 1 AS component,
               CASE WHEN substr(h, 14, 1) < '8' THEN {weight} ELSE -{weight} END AS weight
        FROM (
          SELECT feature, t, h,
                 1 + floor(ln((('0x' || substr(h, 1, 13))::BIGINT::DOUBLE + 0.5) / 4503599627370496.0)
                           / {number_literal(log_q)}) AS jump
          FROM (
            SELECT f.feature, r.t, md5('{SEED}:' || f.feature::VARCHAR || ':' || r.t::VARCHAR) AS h
            FROM (SELECT DISTINCT unnest(features.indices) AS feature FROM {rows}) f, range(0, {draws}) r(t)
          )
        )
      ) WHERE component < {p_sql}
    )"""
    inner = projection_sql(rows, "line_id", cells, 0, ["split"], True)
    inner = inner.replace("THEN 0 END::INTEGER AS size", f"THEN {p_sql} END::INTEGER AS size")
    return f'SELECT split, id, label, size, indices, "values" FROM ({inner})'


REDUCE_DATASETS_SQL = _reduce_datasets_sql()
REDUCE_RESUME_SQL = REDUCE_DATASETS_SQL
