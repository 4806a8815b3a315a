"""Analyses of the work version history.

Versions are typed works, one per (doi, updated).  Some DOIs have very many
versions, so nothing here partitions by DOI alone: latest-version lookups are
``max_by`` aggregates, and the previous version of each version is found with
``with_previous``, which partitions by (doi, time bucket) and stitches bucket
edges together with one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oalake.functions import times

# Fields compared between versions, in report order: (name, expression on the version).
TRACKED_FIELDS = [
    ("oa_status", "oa_status"), ("best_url", "best_oa_location.url"), ("oa_locations", "oa_locations"),
    ("title", "title"), ("genre", "genre"), ("publisher", "publisher"), ("journal_name", "journal_name"),
    ("authors", "z_authors"), ("journal_issns", "journal_issns"), ("journal_issn_l", "journal_issn_l"),
    ("published_date", "published_date"),
]


# The columns of a version that hold these fields.
TRACKED_COLUMNS = [expr.split(".")[0] for _, expr in TRACKED_FIELDS]


def _tracked(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}{expr}").alias(name) for name, expr in TRACKED_FIELDS]


def with_previous(df: DataFrame, key: str, order: str, payload: list[str],
                  bucket: str = "day") -> DataFrame:
    """Add ``prev``: a struct of ``order`` and ``payload`` of the previous row per key.

    Rows are ordered by ``order`` (non-NULL, unique per key).  Within a
    (key, time bucket) a window ``lag`` finds the previous row; the first row of
    a bucket takes the last row of the key's nearest earlier bucket, found by a
    ``max_by`` per bucket and a window over buckets (one row per bucket).  So a
    key with a huge number of rows spreads over as many tasks as it has buckets.
    """
    b = F.date_trunc(bucket, F.col(order))
    rows = df.withColumn("_b", b)
    packed = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in payload])
    in_bucket = Window.partitionBy(key, "_b").orderBy(order)
    rows = rows.withColumn("_prev", F.lag(packed).over(in_bucket))
    last = rows.groupBy(key, "_b").agg(F.max_by(packed, F.col(order)).alias("_last"))
    over_buckets = Window.partitionBy(key).orderBy("_b")
    carry = last.select(key, "_b", F.lag("_last").over(over_buckets).alias("_carry"))
    joined = rows.join(carry, [key, "_b"], "left")
    return joined.withColumn("prev", F.coalesce("_prev", "_carry")).drop("_b", "_prev", "_carry")


def works_as_of(history: DataFrame, at) -> DataFrame:
    """Each DOI's state in its latest version at or before ``at``."""
    packed = F.struct("updated", "oa_status", "is_oa", "journal_issn_l",
                      F.col("best_oa_location.url").alias("best_url"))
    latest = history.where(F.col("updated") <= times.ts(at)).groupBy("doi").agg(
        F.max_by(packed, F.col("updated")).alias("v"))
    return latest.select("doi", "v.updated", "v.oa_status", "v.is_oa", "v.journal_issn_l", "v.best_url")


def version_field_changes(history: DataFrame, bucket: str = "day") -> DataFrame:
    """For each version with an earlier one, the tracked fields that differ from it (null-safe)."""
    versions = history.select("doi", "updated", *_tracked())
    names = [n for n, _ in TRACKED_FIELDS]
    linked = with_previous(versions, "doi", "updated", names, bucket).where(F.col("prev").isNotNull())
    flags = [F.when(~F.col(n).eqNullSafe(F.col(f"prev.{n}")), F.lit(n)) for n in names]
    return linked.select("doi", "updated", F.col("prev.updated").alias("previous_updated"),
                         F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed_fields"))


def became_oa_by_week(history: DataFrame, bucket: str = "day") -> DataFrame:
    """Transitions of ``is_oa`` to true from a false or NULL previous version, per ISO week."""
    versions = history.select("doi", "updated", "is_oa")
    linked = with_previous(versions, "doi", "updated", ["is_oa"], bucket).where(F.col("prev").isNotNull())
    turned = linked.where(F.col("is_oa") & ~F.coalesce(F.col("prev.is_oa"), F.lit(False)))
    return turned.groupBy(F.date_trunc("week", F.col("updated")).cast("timestamp_ntz").alias("week_start")).agg(
        F.count(F.lit(1)).alias("became_oa"), F.countDistinct("doi").alias("dois"))


def _status_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge neighbours of equal status within ``keys``; ``versions`` add up and ``run`` numbers the result."""
    ordered = Window.partitionBy(*keys).orderBy("valid_from", "oa_status")
    before = F.lag(F.struct("oa_status")).over(ordered)
    starts = before.isNull() | ~F.col("oa_status").eqNullSafe(before["oa_status"])
    return (rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(ordered))
            .groupBy(*keys, "run", "oa_status").agg(F.min("valid_from").alias("valid_from"), F.sum("versions").alias("versions")))


def oa_status_periods(history: DataFrame) -> DataFrame:
    """The periods in which each DOI kept one status, NULL being a status of its own.

    Versions are merged within each day first, so that a DOI with very many
    versions reaches the window over its whole life as few rows.
    """
    versions = history.select("doi", F.to_date("updated").alias("day"), F.col("updated").alias("valid_from"),
                              F.col("record.oa_status").alias("oa_status"), F.lit(1).cast("long").alias("versions"))
    periods = _status_runs(_status_runs(versions, ["doi", "day"]).drop("run"), ["doi"])
    following = F.lead("valid_from").over(Window.partitionBy("doi").orderBy("run"))
    return periods.select("doi", "oa_status", "valid_from", following.alias("valid_to"), "versions")


def weekly_change_stats(history: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Fifteen counters comparing each DOI's latest version in the trailing week with its latest before.

    One aggregate per DOI takes both latest versions at once (``max_by`` over a
    conditional ordering, which skips rows outside each side), then one global
    aggregate counts.
    """
    start = times.minus(as_of, days=days)
    upd = F.col("updated")
    in_week = (upd > times.ts(start)) & (upd <= times.ts(as_of))
    before = upd <= times.ts(start)
    packed = F.struct(F.col("is_oa"), *_tracked())
    per_doi = history.groupBy("doi").agg(
        F.max_by(packed, F.when(in_week, upd)).alias("new"),
        F.max_by(packed, F.when(before, upd)).alias("old"),
        F.max(F.when(in_week, F.lit(1))).alias("has_new"),
        F.max(F.when(before, F.lit(1))).alias("has_old"))
    changed = per_doi.where(F.col("has_new") == 1)
    with_old = F.col("has_old") == 1
    counters = [
        F.count(F.lit(1)).alias("num_changed"),
        F.count(F.when(~with_old | F.col("has_old").isNull(), 1)).alias("num_new_dois"),
        F.count(F.when(with_old & ~F.coalesce(F.col("old.is_oa"), F.lit(False))
                       & F.coalesce(F.col("new.is_oa"), F.lit(False)), 1)).alias("num_became_oa"),
        F.count(F.when(with_old & F.coalesce(F.col("old.is_oa"), F.lit(False))
                       & ~F.coalesce(F.col("new.is_oa"), F.lit(False)), 1)).alias("num_became_closed"),
    ] + [F.count(F.when(with_old & ~F.col(f"old.{n}").eqNullSafe(F.col(f"new.{n}")), 1)).alias(f"num_changed_{n}")
         for n, _ in TRACKED_FIELDS]
    return changed.agg(*counters).select(times.ts(as_of).alias("time"), "*")


def work_versions(live: DataFrame, history: DataFrame) -> DataFrame:
    """The rows of the live table and the version history side by side; ``target`` names the table."""
    fields = ["is_oa", "oa_status", "json_data"]
    return live.select(F.lit("live").alias("target"), "doi", "updated", *fields).unionByName(
        history.select(F.lit("history").alias("target"), "doi", "updated", *[F.col(f"record.{name}") for name in fields]))


def works_at(history: DataFrame, at) -> DataFrame:
    """The stored record of every DOI's latest version up to a time: ``doi`` and the record's columns."""
    past = history.where(F.col("updated") <= times.ts(at))
    return past.groupBy("doi").agg(F.max_by("record", "updated").alias("record")).select("doi", "record")


def daily_work_groups(history: DataFrame, as_of, days: int) -> DataFrame:
    """Works on each of the last ``days`` runs up to ``as_of``, one a day, counted by what the corpus metrics read.

    A version counts from the first run after it until that of the DOI's next one, so the
    history is read once for all runs: only the newest version per DOI and run is kept,
    at most ``days`` per DOI.  Columns: ``time``, ``oa_status``, ``publisher``,
    ``version``, ``licensed`` and ``n``.
    """
    first = times.minus(as_of, days=days - 1)
    seconds = F.unix_micros(F.col("updated").cast("timestamp")) - F.unix_micros(times.ts(first).cast("timestamp"))
    run = F.greatest(F.lit(0), F.ceil(seconds / 86_400_000_000)).cast("int")
    record = F.struct(F.col("record.oa_status").alias("oa_status"), F.col("record.publisher").alias("publisher"),
                      F.col("record.best_oa_location.version").alias("version"),
                      F.col("record.best_oa_location.license").isNotNull().alias("licensed"))
    newest = (history.where(F.col("updated") <= times.ts(as_of)).groupBy("doi", run.alias("run")).agg(F.max_by(record, "updated").alias("r")))
    following = F.lead("run", 1, days).over(Window.partitionBy("doi").orderBy("run"))
    groups = ["oa_status", "publisher", "version", "licensed"]
    spans = newest.withColumn("until", following).groupBy("run", "until", *[F.col("r")[c].alias(c) for c in groups]).agg(F.count("*").alias("n"))
    each = spans.withColumn("day", F.explode(F.expr("sequence(run, until - 1)")))
    return each.groupBy("day", *groups).agg(F.sum("n").alias("n")).select((times.ts(first) + F.make_dt_interval("day")).alias("time"), *groups, "n")
