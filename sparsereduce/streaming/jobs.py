"""Structured Streaming jobs: LibSVM ingest, daily click-through, click scores, projection of changes,
and keeping the projected table current from the change feed.

Every job writes through ``foreachBatch`` into a folder named by the micro-batch id, in
overwrite mode. A batch replayed after a stop (the checkpoint records which batches were
committed) rewrites the same folder, so each row lands exactly once whatever the batch
boundaries or restarts. Readers take the union of the batch folders.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparsereduce import session as S
from sparsereduce.functions.vectors import has_nan
from sparsereduce.operators.model import SparseProjectionModel, split_by_width
from sparsereduce.plans.common import DECLARED_WIDTH
from sparsereduce.plans.learn import click_probability
from sparsereduce.plans.profile import is_click, refusal, utc_day
from sparsereduce.plans.scans import tag_lines
from sparsereduce.plans.updates import SAMPLE_COLUMNS, OPS, merge_changes, winners
from sparsereduce.sources.tables import read_vectors, write_vectors


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within this block keep their state in RocksDB, so that it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _files(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    """A stream of the Parquet files of a folder; by default a batch takes all that have arrived."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def _batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch={batch_id}"


# ---- LibSVM files landing in a folder ------------------------------------------------


def ingest_stream(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    schema,
    num_features: int = DECLARED_WIDTH,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Parse line files as they land in ``landing``; parsed rows and quarantined lines are
    written per batch, tagged ``outcome`` = valid / invalid.

    The file source records every file it has handed out in the checkpoint, so a file seen
    before a restart is not read again.
    """
    stream = _files(spark, landing, schema, files_per_batch)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_vectors(tag_lines(df, num_features), _batch_folder(out_dir, batch_id), partition_by=["outcome"])

    return _run(stream.writeStream.foreachBatch(batch), checkpoint)


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    df = spark.read.parquet(out_dir)
    valid = df.where(F.col("outcome") == "valid").select("line_id", "file_name", "label", "features")
    bad = df.where(F.col("outcome") == "invalid").select("line_id", "file_name", "line_no", "line", "reason")
    return valid, bad


# ---- daily click-through by event time -----------------------------------------------


def daily_ctr_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, schema, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the counts of every split and UTC day current; :func:`read_daily_ctr` gives them.

    An impression, or a copy of it, may come weeks after the others of its day. So no row is ever too
    late: the stream remembers every ``sample_id`` that it has counted. Both that and the counts are state of the
    stream, kept on the executors' disks and in the checkpoint. Each micro-batch writes only the days that it has changed.
    """
    rows = _files(spark, source, schema, files_per_batch).where(F.col("label").isNotNull()).select(
        "sample_id", "split", utc_day(F.col("logged_at")).alias("day"), is_click().alias("click")
    )
    counts = rows.dropDuplicates(["sample_id"]).groupBy("split", "day").agg(
        F.count(F.lit(1)).alias("n_impressions"), F.count(F.when(F.col("click"), 1)).alias("n_clicks")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_batch_folder(out_dir, batch_id))

    with state_on_disk(spark):
        return _run(counts.writeStream.outputMode("update").foreachBatch(batch), checkpoint)


def read_daily_ctr(spark: SparkSession, out_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate per split and UTC day: what the latest batch says of each day."""
    latest = spark.read.parquet(out_dir).groupBy("split", "day").agg(
        F.max_by(F.struct("n_impressions", "n_clicks"), "batch").alias("now")
    )
    return latest.select("split", "day", "now.*", (F.col("now.n_clicks") / F.col("now.n_impressions")).alias("ctr"))


# ---- projecting the change feed as it arrives ----------------------------------------


def project_updates_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    schema,
    model: SparseProjectionModel,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Project every upserted vector of the feed with a stored model as it arrives.

    Changes count however late they are delivered. A change delivered again in a later batch is projected
    to the same row, which :func:`read_projected_updates` returns once. Vectors of another width than the model are written
    to ``out_dir/_set-aside`` with the reason.
    """
    ups = _files(spark, source, schema, files_per_batch).where(F.lower(F.trim("op")) == "upsert")

    def batch(df: DataFrame, batch_id: int) -> None:
        changes, other = split_by_width(df.dropDuplicates(["update_id"]).select(
            "update_id", "sample_id", "changed_at", F.col("label").cast("float").alias("label"), "features"
        ), model.n_features)
        write_vectors(other, _batch_folder(f"{out_dir}/_set-aside", batch_id))
        write_vectors(model.transform(changes), _batch_folder(out_dir, batch_id))

    return _run(ups.writeStream.foreachBatch(batch), checkpoint)


def read_projected_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The projected changes of all batches so far, each once."""
    return spark.read.parquet(out_dir).drop("batch").dropDuplicates(["update_id"])


# ---- keeping the projected sample table current --------------------------------------


def merge_projected_stream(
    spark: SparkSession,
    source: str,
    log_dir: str,
    checkpoint: str,
    schema,
    model: SparseProjectionModel,
    files_per_batch: int | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Append each micro-batch's winning changes, projected, to a change log.

    The target table is ``base + log`` merged on read (:func:`current_projected`): for every
    sample the latest change by ``(changed_at, update_id)`` over the whole log wins, so an
    older change arriving late never overwrites a newer one, and deletes are kept as
    tombstones. A sample whose new vector has another width than the model has no projection any
    more, so it is logged as deleted. Each batch costs work in proportion to its own size; after every
    ``compact_every`` batches the log is compacted (:func:`compact_log`).
    """
    stream = _files(spark, source, schema, files_per_batch)
    width = model.n_features

    def batch(df: DataFrame, batch_id: int) -> None:
        changes = df.dropDuplicates(["update_id"]).withColumn("op", F.lower(F.trim("op")))
        win = winners(changes)
        fits = (F.col("op") == "upsert") & (F.col("features").isNull() | (F.col("features.size") == width))
        win = win.withColumn("op", F.when(fits, "upsert").otherwise("delete"))
        win = win.withColumn("features", F.when(F.col("op") == "upsert", F.col("features")))
        out = win.select(
            "sample_id", "changed_at", "update_id", "op", F.col("label").cast("float").alias("label"), "features"
        )
        write_vectors(model.transform(out), _batch_folder(log_dir, batch_id))
        if (batch_id + 1) % compact_every == 0:
            compact_log(spark, log_dir)

    return _run(stream.writeStream.foreachBatch(batch), checkpoint)


def _log_folders(spark: SparkSession, log_dir: str) -> tuple[list[str], int]:
    """The folders that make up the log now, and its last batch: the newest compaction and what came after it."""
    found = {"batch": {}, "upto": {}}
    for name in S.list_names(spark, log_dir):
        kind, _, number = name.partition("=")
        if kind in found and S.path_exists(spark, f"{log_dir}/{name}/_SUCCESS"):
            found[kind][int(number)] = f"{log_dir}/{name}"
    done = max(found["upto"], default=-1)
    later = {n: folder for n, folder in found["batch"].items() if n > done}
    return ([found["upto"][done]] if done >= 0 else []) + list(later.values()), max(later, default=done)


def _latest_changes(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*folders).where(F.col("op").isin(*OPS)).groupBy("sample_id").agg(
        F.max(F.struct("changed_at", "update_id", "op", "label", "features")).alias("_w")
    ).select("sample_id", "_w.*")


def compact_log(spark: SparkSession, log_dir: str) -> None:
    """Write the latest change of every sample so far to one folder, which stands for all batches up to now.

    Deletes are kept, so that an older change which comes later still loses. The folders of the batches
    are no longer read; whoever looks after the store may remove them.
    """
    folders, last = _log_folders(spark, log_dir)
    if len(folders) > 1:
        write_vectors(_latest_changes(spark, folders), f"{log_dir}/upto={last}")


def current_projected(spark: SparkSession, base: DataFrame, log_dir: str) -> DataFrame:
    """The projected table now: the base projection with the latest logged change per sample."""
    win = _latest_changes(spark, _log_folders(spark, log_dir)[0])
    cols = [c for c in SAMPLE_COLUMNS if c not in ("label", "features")]
    b = base.select(F.col("id").alias("sample_id"), *[F.lit(None).alias(c) for c in cols[1:]], "label", "features")
    merged = merge_changes(b.select(*SAMPLE_COLUMNS), win)
    return merged.select(F.col("sample_id").alias("id"), F.col("label").cast("float").alias("label"), "features")


# ---- click scores of new impressions --------------------------------------------------


def click_score_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, schema, model_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Score the impressions of split ``test`` as they arrive, with the projection and classifier in ``model_dir``.

    An impression whose vector can't be scored gets a reason instead. Nothing is refitted, so a score
    depends on the vector alone. :func:`read_click_scores` returns each impression once.
    """
    model = SparseProjectionModel.load(f"{model_dir}/projection")
    classifier = LogisticRegressionModel.load(f"{model_dir}/classifier")
    stream = _files(spark, source, schema, files_per_batch).where(F.col("split") == "test")
    kept = ["sample_id", "ad_id", "user_id", "logged_at"]
    reason = F.coalesce(refusal(model.n_features), F.when(has_nan("features"), "nan"))

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.dropDuplicates(["sample_id"]).select(*kept, "features", reason.alias("reason"))
        rows = rows.withColumn("features", F.when(F.col("reason").isNull(), F.col("features")))
        folder = S.fresh_folder(spark, "impressions")
        write_vectors(model.transform(rows).withColumnRenamed("features", "x"), folder)
        rows = read_vectors(spark, folder, "x", ml=True)
        scored = classifier.transform(rows.where("reason is null")).select(*kept, click_probability(), "reason")
        refused = rows.where("reason is not null").select(*kept, F.lit(None).cast("double").alias("score"), "reason")
        scored.union(refused).write.mode("overwrite").parquet(_batch_folder(out_dir, batch_id))

    return _run(stream.writeStream.foreachBatch(batch), checkpoint)


def read_click_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The scored impressions of all batches so far, each once."""
    return spark.read.parquet(out_dir).drop("batch").dropDuplicates(["sample_id"])
