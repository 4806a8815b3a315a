"""Jobs over the version history rebuilt from the change-file dumps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.config import DEFAULT_AS_OF
from oalake.functions import times
from oalake.functions.publishers import corpus_publisher
from oalake.operators import history as hist
from oalake.plans.common import append_new_times, append_series, history, start, table, upsert_series

DEFAULT_AT = "2024-01-15 00:00:00"


def build_work_history(spark: SparkSession, root: str) -> DataFrame:
    """One typed version per (doi, updated) from the overlapping daily change dumps."""
    start(spark)
    return history(spark, root)


def works_as_of(spark: SparkSession, root: str, at=DEFAULT_AT) -> DataFrame:
    """Each DOI's open-access state as it stood at ``at``."""
    start(spark)
    return hist.works_as_of(history(spark, root, ["doi", "updated", "oa_status", "is_oa", "journal_issn_l", "best_oa_location"]), at)


def version_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each version, the tracked fields that differ from the previous version of its DOI."""
    start(spark)
    return hist.version_field_changes(history(spark, root, ["doi", "updated", *hist.TRACKED_COLUMNS]))


def weekly_change_stats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Fifteen counters comparing each DOI's latest version in the trailing week with the one before."""
    start(spark)
    return append_series(hist.weekly_change_stats(history(spark, root, ["doi", "updated", "is_oa", *hist.TRACKED_COLUMNS]), as_of), warehouse, "weekly_changes")


def became_oa_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Works whose open-access flag turned true between consecutive versions, per week."""
    start(spark)
    return hist.became_oa_by_week(history(spark, root, ["doi", "updated", "is_oa"]))


def oa_status_periods(spark: SparkSession, root: str) -> DataFrame:
    """The periods during which each work kept one open-access status, from the stored history."""
    start(spark)
    return hist.oa_status_periods(table(spark, root, "api_history"))


def backfill_corpus_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 31, warehouse: str | None = None) -> DataFrame:
    """The daily status, publisher, version and licence figures of missed runs, from the stored version history.

    Returns all figures as ``time``, ``series``, ``oa_status``, ``detail`` and ``value``.
    With a warehouse they also go to the four series; a time that a series holds already
    keeps its rows.
    """
    start(spark)
    groups = hist.daily_work_groups(table(spark, root, "api_history"), as_of, days)
    n, status = F.sum("n").alias("num_articles"), F.coalesce("oa_status", F.lit("null"))
    runs = spark.range(days).select((times.ts(times.minus(as_of, days=days - 1)) + F.make_dt_interval(F.col("id").cast("int"))).alias("time"))
    by_publisher = groups.where("oa_status IS NOT NULL AND publisher IS NOT NULL").groupBy("time", "publisher", "oa_status").agg(F.sum("n").alias("n"))
    licensed = groups.groupBy("time").agg((F.sum(F.when(F.col("licensed"), F.col("n")).otherwise(0)) / F.sum("n")).alias("license_rate"))
    series = {
        "log_oa_rates": ("oa_rates", ["status", "time"], groups.groupBy("time", status.alias("status")).agg(n)),
        "log_oa_rates_by_publisher": ("oa_rates_by_publisher", ["publisher", "time", "oa_status"],
                                      by_publisher.withColumn("publisher", corpus_publisher(F.col("publisher"))).where("publisher IS NOT NULL")
                                      .groupBy("time", "publisher", "oa_status").agg(n)),
        "log_version_rates": ("version_rates", None, groups.groupBy(
            "time", status.alias("oa_status"), F.coalesce("version", F.lit("null")).alias("version")).agg(n)),
        "log_license_rate": ("license_rate", None, runs.join(licensed, "time", "left")),
    }
    found = []
    for name, (stored, keys, rows) in series.items():
        if warehouse and keys:
            upsert_series(rows, warehouse, stored, keys)
        elif warehouse:
            append_new_times(rows, warehouse, stored)
        columns = {c: F.col(c) for c in rows.columns}
        none = F.lit(None).cast("string")
        found.append(rows.select("time", F.lit(name).alias("series"), columns.get("oa_status", columns.get("status", none)).alias("oa_status"),
                                 columns.get("publisher", columns.get("version", none)).alias("detail"),
                                 columns.get("num_articles", columns.get("license_rate")).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, found)
