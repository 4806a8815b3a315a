"""Selections behind the snapshot and change feeds, and the export marks.

Feeds pass payloads through byte for byte.  Time bounds are inclusive
``BETWEEN`` on feeds; every feed also requires ``updated`` above the floor,
which drops sentinel dates and NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oalake.config import UPDATED_FLOOR
from oalake.functions import records, times
from oalake.sources.feeds import feed_of


def above_floor(col="updated"):
    return F.col(col) > times.ts(UPDATED_FLOOR)


def snapshot_feed(pub: DataFrame) -> DataFrame:
    """Payloads that are single JSON objects with a present, non-null top-level ``oa_status``."""
    present = records.with_payload_fields(pub.where(F.col("response_jsonb").isNotNull()).select("response_jsonb"))
    return present.where(F.col("payload.oa_status").isNotNull()).select(F.col("response_jsonb").alias("data"))


def raw_metadata_feed(pub: DataFrame) -> DataFrame:
    """Every stored raw registration metadata document, valid JSON or not."""
    return pub.where(F.col("crossref_api_raw_new").isNotNull()) \
        .select(F.col("crossref_api_raw_new").alias("data"))


def weekly_change_feed(pub: DataFrame, as_of, days: int = 9) -> DataFrame:
    """Payloads whose last change lies in the ``days`` up to ``as_of`` (ends included)."""
    return pub.where(F.col("response_jsonb").isNotNull()
                     & times.between(F.col("last_changed_date"), times.minus(as_of, days=days), as_of)
                     & above_floor()).select(F.col("response_jsonb").alias("data"))


def recent_updates(pub: DataFrame, as_of, days: int = 2) -> DataFrame:
    """Payloads refreshed in the last ``days``: the input batch of the live-table ingest."""
    return pub.where(F.col("response_jsonb").isNotNull()
                     & times.between(F.col("updated"), times.minus(as_of, days=days), as_of)
                     & above_floor()).select("id", "updated", F.col("response_jsonb").alias("data"))


def live_table_gaps(pub: DataFrame, live: DataFrame, accepted: DataFrame, as_of) -> DataFrame:
    """Works that the live table lacks, holds in another version, or holds without a stored work.

    ``accepted`` has the ``id`` of every work that the next ingest writes; gaps of
    these are ``mended``.  Stored works without a payload or refresh time are not due.
    """
    due = F.col("response_jsonb").isNotNull() & above_floor() & (F.col("updated") <= times.ts(as_of))
    stored = pub.select("id", F.col("updated").alias("pub_updated"), F.coalesce(due, F.lit(False)).alias("due"))
    served = live.select("doi", F.col("updated").alias("live_updated"), F.lit(True).alias("live"))
    gap = (F.when(F.col("due") & F.col("live").isNull(), "missing")
           .when(F.col("due") & (F.col("live_updated").isNull() | (F.col("live_updated") < F.col("pub_updated"))), "stale")
           .when(F.col("due") & (F.col("live_updated") > F.col("pub_updated")), "ahead")
           .when(F.col("due").isNull(), "orphan"))
    gaps = (stored.join(served, F.col("id") == F.col("doi"), "full").withColumn("gap", gap).where("gap IS NOT NULL")
            .select(F.coalesce("id", "doi").alias("doi"), "gap", "pub_updated", "live_updated"))
    mended = accepted.select(F.col("id").alias("doi"), F.lit(True).alias("accepted")).distinct()
    return gaps.join(mended, "doi", "left").select("doi", "gap", "pub_updated", "live_updated",
                                                   F.coalesce("accepted", F.lit(False)).alias("mended"))


def staged_daily_changes(pub: DataFrame, marks: DataFrame, as_of, days: int = 2) -> DataFrame:
    """Rows changed in the last ``days`` whose mark is missing, NULL or older than the change.

    NULL payloads are staged too: their marks advance although nothing is written.
    """
    recent = pub.where(times.between(F.col("last_changed_date"), times.minus(as_of, days=days), as_of)
                       & above_floor()).select("id", "updated", "last_changed_date", "response_jsonb")
    m = marks.select("id", "last_exported_update")
    joined = recent.join(m, "id", "left")
    pending = F.col("last_exported_update").isNull() | (F.col("last_exported_update") < F.col("last_changed_date"))
    return joined.where(pending).drop("last_exported_update")


def daily_change_feed(staged: DataFrame) -> DataFrame:
    """The rows of a staged set that are written: those with a payload."""
    return staged.where(F.col("response_jsonb").isNotNull()).select(
        "id", "updated", "last_changed_date", F.col("response_jsonb").alias("data"))


def advance_export_marks(marks: DataFrame, staged: DataFrame) -> DataFrame:
    """Set each staged id's mark to its ``last_changed_date``; every other mark stays."""
    new = staged.select("id", F.col("last_changed_date").alias("last_exported_update"))
    kept = marks.select("id", "last_exported_update").join(new.select("id"), "id", "left_anti")
    return kept.unionByName(new)


def next_feed_size(pub: DataFrame, as_of, days: int = 9) -> DataFrame:
    """Rows that the next weekly feed would hold if it ran now (NULL payloads count)."""
    slot = times.next_weekly_export(as_of)
    n = pub.where(times.between(F.col("last_changed_date"), times.minus(slot, days=days), slot)
                  & above_floor()).agg(F.count(F.lit(1)).alias("num_dois"))
    return n.select(times.ts(as_of).alias("time"), times.ts(slot).alias("next_export"), "num_dois")


def expired_snapshots(names: DataFrame, keep: int = 2, name_col: str = "name") -> DataFrame:
    """Names beyond the newest ``keep`` per feed (ordered as text).  Lists; never deletes.

    The cut-off name of each feed is found with ``keep`` rounds of ``max``, so no
    feed's names are gathered into one task.
    """
    distinct = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct() \
        .withColumn("feed", feed_of(F.col("name")))
    cut = distinct.groupBy("feed").agg(F.max("name").alias("cut"))
    for _ in range(keep - 1):
        below = distinct.join(cut, "feed").where(F.col("name") < F.col("cut"))
        cut = below.groupBy("feed").agg(F.max("name").alias("cut"))
    if keep <= 0:
        return distinct.select("feed", "name")
    return distinct.join(cut, "feed").where(F.col("name") < F.col("cut")).select("feed", "name")
