"""The click model in production: refitted every Monday on what was known by then."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.plans.common import clean_condition, samples
from sparsereduce.plans.learn import click_probability, click_unit, quality
from sparsereduce.plans.profile import is_click, utc_day
from sparsereduce.plans.updates import samples_as_of, utc_instant

SCORED = "sample_id bigint, week date, label double, score double, train_rows bigint, train_clicks bigint"


def mondays(rows: DataFrame) -> list[datetime]:
    """The start of every week from the first logged row to the last."""
    first, last = rows.agg(F.min(utc_day("logged_at")), F.max(utc_day("logged_at"))).first()
    if first is None:
        return []
    start = first - timedelta(days=first.weekday())
    return [datetime(start.year, start.month, start.day) + timedelta(weeks=i) for i in range((last - start).days // 7 + 1)]


def weekly_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample scored by the model of the week in which it was logged.

    A week's model is fitted on the samples logged before the week, as they stood at its start. It is stored, and a report
    has its AUC and log loss on the week's labelled samples. A week before which there were no clicks, or nothing
    else, has no model and no scores.
    """
    work = S.fresh_folder(spark, "weekly")
    rows = S.written(samples(spark, tables_dir, where=clean_condition()), "usable-samples")
    report = []
    for start in mondays(rows):
        begin, week = utc_instant(f"{start}"), start.date()
        known = samples_as_of(spark, tables_dir, f"{start}").where(
            (F.col("logged_at") < begin) & F.col("label").isNotNull() & clean_condition())
        known = S.written(known.select("features", is_click().cast("double").alias("y")), "known-samples")
        n, clicks = known.agg(F.count("*"), F.sum("y").cast("long")).first()
        if not clicks or clicks == n:
            continue
        unit = click_unit().fit(known)
        unit.save(f"{work}/models/week={week}")
        new = rows.where((F.col("logged_at") >= begin) & (F.col("logged_at") < utc_instant(f"{start + timedelta(weeks=1)}")))
        scored = unit.transform(new.select("sample_id", "label", "features")).select(
            "sample_id", F.lit(week).alias("week"), "label", click_probability(), F.lit(n).alias("train_rows"), F.lit(clicks).alias("train_clicks"))
        scored.write.parquet(f"{work}/scores/{week}")
        labelled = spark.read.parquet(f"{work}/scores/{week}").where("label is not null").withColumn("y", is_click().cast("double"))
        if not labelled.isEmpty():
            report.append((week, *quality(labelled)))
    spark.createDataFrame(report, "week date, auc double, log_loss double").write.parquet(f"{work}/report")
    folders = S.list_names(spark, f"{work}/scores")
    return spark.read.parquet(*(f"{work}/scores/{f}" for f in folders)) if folders else spark.createDataFrame([], SCORED)
