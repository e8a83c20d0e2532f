"""Change feed of corrections to samples: merge, time travel, conflicts, audit, reprojection.

A change is ``(update_id, sample_id, op, label, features, changed_at, received_at)``. Repeated
deliveries share ``update_id`` and are copies, so the greatest of them is any of them. ``op`` is
normalised by trimming spaces and lower-casing. Per sample the winning change has the
greatest ``changed_at``, ties broken by the greatest ``update_id``; delivery order plays no
part, so late and out-of-order deliveries merge correctly.

The winner is a ``max`` over a struct ordered ``(changed_at, update_id, ...)``: a grouped
aggregate with a partial maximum per task, so a sample changed many times ships one row per
task. The merge is then one full outer join of the base table with the winners on the
sample key (unique on both sides, so no key is hot).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.operators.model import SparseProjectionModel
from sparsereduce.plans.common import DECLARED_WIDTH, PROJECTED_WIDTH, flat, samples, spread
from sparsereduce.plans.profile import utc_day
from sparsereduce.plans.projection import default_spec
from sparsereduce.plans.sqltext import generated_cells, projection_sql
from sparsereduce.sources.bucketed import read_bucketed, write_bucketed
from sparsereduce.sources.published import current, publish

SAMPLE_COLUMNS = ["sample_id", "split", "label", "ad_id", "user_id", "logged_at", "features"]
OPS = ("upsert", "delete")
AS_OF = "2026-03-20 00:00:00"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(S.table(spark, tables_dir, "sample_updates"))


def normalise_feed(changes: DataFrame) -> DataFrame:
    """Changes with ``op`` trimmed and lower-cased. Repeated deliveries stay, as maxima and distinct counts ignore them."""
    return changes.withColumn("op", F.lower(F.trim(F.col("op"))))


def winners(changes: DataFrame) -> DataFrame:
    """The winning change per sample among normalised changes with a known operation."""
    known = changes.where(F.col("op").isin(*OPS))
    best = known.groupBy("sample_id").agg(
        F.max(F.struct("changed_at", "update_id", "op", "label", "features")).alias("_w")
    )
    return best.select(
        "sample_id",
        F.col("_w.changed_at").alias("changed_at"),
        F.col("_w.update_id").alias("update_id"),
        F.col("_w.op").alias("op"),
        F.col("_w.label").alias("label"),
        F.col("_w.features").alias("features"),
    )


def merge_changes(base: DataFrame, win: DataFrame) -> DataFrame:
    """Apply winning changes to a base sample table (one row per sample).

    Deletes remove the sample; upserts set label and features and keep the other columns
    (null for a sample not in the base); unchanged samples stay as they are. Adds
    ``updated_at`` (the winner's ``changed_at``, null if unchanged).
    """
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in SAMPLE_COLUMNS])
    w = win.select(*[F.col(c).alias(f"w_{c}") for c in ["sample_id", "changed_at", "op", "label", "features"]])
    j = b.join(w, F.col("b_sample_id") == F.col("w_sample_id"), "full_outer")
    up = F.col("w_op") == "upsert"
    j = j.where(F.col("w_op").isNull() | up)
    return j.select(
        F.coalesce("b_sample_id", "w_sample_id").alias("sample_id"),
        F.col("b_split").alias("split"),
        F.when(up, F.col("w_label")).otherwise(F.col("b_label")).alias("label"),
        F.col("b_ad_id").alias("ad_id"),
        F.col("b_user_id").alias("user_id"),
        F.col("b_logged_at").alias("logged_at"),
        F.when(up, F.col("w_features")).otherwise(F.col("b_features")).alias("features"),
        F.col("w_changed_at").alias("updated_at"),
    )


def utc_instant(text: str) -> F.Column:
    """A ``YYYY-MM-DD HH:MM:SS`` UTC instant as a timestamp literal, whatever the session zone."""
    t = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(round(t.timestamp() * 1_000_000))))


def merged_table(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    changes = normalise_feed(feed(spark, tables_dir))
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= utc_instant(as_of))
    return merge_changes(samples(spark, tables_dir), winners(changes))


def apply_sample_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample table with the whole feed merged; written to a fresh folder and read back."""
    folder = S.fresh_folder(spark, "samples-merged")
    merged_table(spark, tables_dir).write.parquet(folder)
    return spark.read.parquet(folder)


def maintained_samples(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """The sample table kept in buckets by key and brought up to date with the feed, as a new version of itself.

    Copies of a sample are dropped once, when the table is first stored. From then on a merge shuffles only the changes:
    samples stay in their buckets, on both the reading and the writing side. Readers get the old version until
    the new one is complete. Returns the new version.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = f"{S.fresh_folder(spark, 'samples')}/table"
    publish(spark, store, lambda folder: write_bucketed(samples(spark, tables_dir), folder, "sample_id", buckets))
    merge_into(spark, store, normalise_feed(feed(spark, tables_dir)), buckets)
    return read_bucketed(spark, current(spark, store))


def merge_into(spark: SparkSession, store: str, changes: DataFrame, buckets: int) -> None:
    """Publish a new version of a bucketed sample table, with normalised changes applied to the current one."""
    merged = merge_changes(read_bucketed(spark, current(spark, store)), winners(changes))
    publish(spark, store, lambda folder: write_bucketed(merged, folder, "sample_id", buckets))


def samples_as_of(spark: SparkSession, tables_dir: str, instant: str = AS_OF) -> DataFrame:
    """The sample table as it stood at ``instant`` (UTC): only changes made by then apply."""
    changes = normalise_feed(feed(spark, tables_dir)).where(F.col("changed_at") <= utc_instant(instant))
    return merge_changes(samples(spark, tables_dir), winners(changes))


def update_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes to one sample at the same instant with different content, and the winner.

    Content is compared through its JSON text, in which null equals null and NaN equals NaN, for the few instants at which
    a sample has several changes. The report is written beside the merged table, which holds the winners, and read back.
    """
    changes = normalise_feed(feed(spark, tables_dir))
    several = changes.groupBy("sample_id", "changed_at").agg(F.min("update_id").alias("a"), F.max("update_id").alias("b")).where("a < b")
    content = F.to_json(F.struct("op", "label", "features"))
    g = changes.join(several, ["sample_id", "changed_at"], "left_semi").groupBy("sample_id", "changed_at").agg(
        F.countDistinct("update_id").alias("n_changes"),
        F.countDistinct(content).alias("n_variants"),
        F.max("update_id").alias("winner"),
        F.max_by("op", "update_id").alias("winner_op"),
    ).where(F.col("n_variants") >= 2)
    folder = S.fresh_folder(spark, "merged-samples")
    merged_table(spark, tables_dir).write.parquet(f"{folder}/samples")
    g.write.parquet(f"{folder}/conflicts")
    return spark.read.parquet(f"{folder}/conflicts")


def latest_before(rows: DataFrame) -> DataFrame:
    """``received_at, latest``: for each time of delivery, the greatest ``changed_at`` delivered strictly earlier.

    Deliveries of one time are reduced to their maximum first. The times are cut into ranges, each with a running maximum
    of its own, and the maxima of the ranges before it come from a table with a row per range.
    """
    times = rows.groupBy("received_at").agg(F.max("changed_at").alias("made")).repartitionByRange("received_at")
    times = S.written(times.withColumn("range", F.spark_partition_id()), "delivery-times")
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    before = times.groupBy("range").agg(F.max("made").alias("made")).select(
        "range", F.max("made").over(earlier(Window.orderBy("range"))).alias("before"))
    within = F.max("made").over(earlier(Window.partitionBy("range").orderBy("received_at")))
    return times.withColumn("within", within).join(before, "range").select(
        "received_at", F.greatest("before", "within").alias("latest"))


def update_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health of the feed by delivery date.

    A change is out of order when some change received strictly earlier was made later.
    Flags are reduced per ``(day, update_id)`` and counted per day.
    """
    raw = feed(spark, tables_dir)
    known = samples(spark, tables_dir).select("sample_id").distinct().withColumn("_known", F.lit(True))
    rows = raw.withColumn("day", utc_day("received_at")).join(latest_before(raw), "received_at").join(known, "sample_id", "left")
    prior = F.col("latest")
    norm = F.lower(F.trim(F.col("op")))
    late = (F.unix_micros("received_at") - F.unix_micros("changed_at")) > F.lit(3_600_000_000)

    def flag(cond):
        return F.max(F.coalesce(cond, F.lit(False)).cast("int"))

    per_change = rows.groupBy("day", "update_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        flag(late).alias("_late"),
        flag(F.col("changed_at") < prior).alias("_ooo"),
        flag(~F.col("op").isin(*OPS)).alias("_unnorm"),
        flag(~norm.isin(*OPS)).alias("_bad"),
        flag(F.col("_known").isNull()).alias("_unknown"),
    )
    return per_change.groupBy("day").agg(
        F.sum("_rows").cast("bigint").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_changes"),
        F.sum("_late").cast("bigint").alias("n_late"),
        F.sum("_ooo").cast("bigint").alias("n_out_of_order"),
        F.sum("_unnorm").cast("bigint").alias("n_unnormalised"),
        F.sum("_bad").cast("bigint").alias("n_bad_op"),
        F.sum("_unknown").cast("bigint").alias("n_unknown"),
    ).select(
        "day", "n_deliveries", (F.col("n_deliveries") - F.col("n_changes")).alias("n_repeats"),
        "n_changes", "n_late", "n_out_of_order", "n_unnormalised", "n_bad_op", "n_unknown",
    )


def projectable(df: DataFrame, width: int = DECLARED_WIDTH) -> DataFrame:
    return df.where(F.col("features").isNull() | (F.col("features.size") == width))


def project_rows(df: DataFrame, model: SparseProjectionModel) -> DataFrame:
    """``(id, label float, features)`` projected, for rows keyed by ``sample_id``."""
    return model.transform(
        df.select(F.col("sample_id").alias("id"), F.col("label").cast("float").alias("label"), "features")
    )


def reproject_changed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a stored projected table up to date by projecting only the changed samples.

    1. the stored projection of every sample (written once);
    2. the winning change per touched sample;
    3. the new version = stored rows of untouched samples (an anti join on the key)
       plus the projections of winning upserts; deleted samples are dropped.
    """
    model = SparseProjectionModel(default_spec())
    stored = S.fresh_folder(spark, "projected")
    project_rows(projectable(samples(spark, tables_dir)), model).write.parquet(stored)

    win = winners(normalise_feed(feed(spark, tables_dir)))
    # a winning upsert carries the whole new label and vector, so the old sample isn't needed
    fresh = project_rows(projectable(win.where(F.col("op") == "upsert")), model)
    current = spark.read.parquet(stored).join(win.select(F.col("sample_id").alias("id")), "id", "left_anti")
    version = S.fresh_folder(spark, "projected")
    current.unionByName(fresh).write.parquet(version)
    return flat(spark.read.parquet(version), ["id", "label"])


# ---- reference SQL (DuckDB dialect, over views named like the tables) --------------

APPLY_SAMPLE_UPDATES_SQL = r"""
WITH f AS (SELECT * EXCLUDE (op), lower(trim(op)) AS op FROM sample_updates
           QUALIFY row_number() OVER (PARTITION BY update_id) = 1),
     w AS (SELECT * FROM f WHERE op IN ('upsert', 'delete')
           QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY changed_at DESC, update_id DESC) = 1),
     b AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
SELECT coalesce(b.sample_id, w.sample_id) AS sample_id, b.split,
       CASE WHEN w.op = 'upsert' THEN w.label ELSE b.label END AS label,
       b.ad_id, b.user_id, b.logged_at,
       CASE WHEN w.op = 'upsert' THEN w.features ELSE b.features END AS features,
       w.changed_at AS updated_at
FROM b FULL OUTER JOIN w ON b.sample_id = w.sample_id
WHERE w.op IS NULL OR w.op = 'upsert'
"""

SAMPLES_AS_OF_SQL = r"""
WITH f AS (SELECT * EXCLUDE (op), lower(trim(op)) AS op FROM sample_updates
           WHERE changed_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY update_id) = 1),
     w AS (SELECT * FROM f WHERE op IN ('upsert', 'delete')
           QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY changed_at DESC, update_id DESC) = 1),
     b AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
SELECT coalesce(b.sample_id, w.sample_id) AS sample_id, b.split,
       CASE WHEN w.op = 'upsert' THEN w.label ELSE b.label END AS label,
       b.ad_id, b.user_id, b.logged_at,
       CASE WHEN w.op = 'upsert' THEN w.features ELSE b.features END AS features,
       w.changed_at AS updated_at
FROM b FULL OUTER JOIN w ON b.sample_id = w.sample_id
WHERE w.op IS NULL OR w.op = 'upsert'
"""

UPDATE_FEED_AUDIT_SQL = r"""
WITH r AS (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS day FROM sample_updates),
     p AS (SELECT r.*, (SELECT max(x.changed_at) FROM sample_updates x WHERE x.received_at < r.received_at) AS prior
           FROM r),
     d AS (SELECT DISTINCT * FROM r)
SELECT day, count(*) AS n_deliveries,
       count(*) - (SELECT count(*) FROM d WHERE d.day = p.day) AS n_repeats,
       count(DISTINCT update_id) AS n_changes,
       count(DISTINCT update_id) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late,
       count(DISTINCT update_id) FILTER (WHERE changed_at < prior) AS n_out_of_order,
       count(DISTINCT update_id) FILTER (WHERE op NOT IN ('upsert', 'delete')) AS n_unnormalised,
       count(DISTINCT update_id) FILTER (WHERE lower(trim(op)) NOT IN ('upsert', 'delete')) AS n_bad_op,
       count(DISTINCT update_id) FILTER (WHERE sample_id NOT IN (SELECT sample_id FROM samples)) AS n_unknown
FROM p GROUP BY day
"""

UPDATE_CONFLICTS_SQL = r"""
WITH f AS (SELECT * EXCLUDE (op), lower(trim(op)) AS op FROM sample_updates
           QUALIFY row_number() OVER (PARTITION BY update_id) = 1)
SELECT sample_id, changed_at, count(DISTINCT update_id) AS n_changes,
       count(DISTINCT to_json(struct_pack(op := op, label := label, features := features))) AS n_variants,
       max(update_id) AS winner, arg_max(op, update_id) AS winner_op
FROM f GROUP BY sample_id, changed_at
HAVING count(DISTINCT to_json(struct_pack(op := op, label := label, features := features))) >= 2
"""


def _reprojected_sql() -> str:
    merged = "(" + APPLY_SAMPLE_UPDATES_SQL.strip() + ")"
    rows = f"(SELECT * FROM {merged} WHERE features IS NULL OR features.size = {DECLARED_WIDTH})"
    feats = f"SELECT unnest(features.indices) AS feature FROM {rows}"
    return projection_sql(rows, "sample_id", generated_cells(default_spec(), feats), PROJECTED_WIDTH, [], True)


REPROJECT_CHANGED_SAMPLES_SQL = _reprojected_sql()
