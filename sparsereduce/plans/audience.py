"""Audience sizes of any period from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.plans.common import samples
from sparsereduce.plans.profile import utc_day

#: A sketch has 2**PRECISION registers of a byte; its standard error is about 1.04 / sqrt(2**PRECISION), here 0.3%.
PRECISION = 17


def daily_summaries(impressions: DataFrame) -> DataFrame:
    """``day, n, users``: per UTC day the impressions and a mergeable sketch of the users. A new day needs only its own rows."""
    return impressions.groupBy(utc_day("logged_at").alias("day")).agg(
        F.count("*").alias("n"), F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("users")
    )


def periods(summaries: DataFrame) -> DataFrame:
    """Every period between two days that have a summary, with its impressions and an estimate of its users.

    The periods that start on one day are taken together: each adds one sketch to the one before.
    """
    days = sorted(r.day for r in summaries.select("day").collect())  # as many as the calendar has
    starts = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda d: d <= F.col("day"))
    growing = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.select(F.explode(starts).alias("first_day"), "day", "n", "users").select(
        "first_day", F.col("day").alias("last_day"), F.sum("n").over(growing).alias("n_impressions"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(growing)).cast("double").alias("n_users_est"),
    )


def audience_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and users of every period of days, from stored daily summaries instead of the samples."""
    return periods(S.written(daily_summaries(samples(spark, tables_dir)), "daily-audience"))
