"""Snapshot and change-feed exports, the export marks, and the live/history ingest.

Every export returns the rows it publishes.  Given a ``feed_root`` it also
writes them as gzip JSON Lines under their time-stamped name and appends the
manifest row to ``<feed_root>/_manifest``.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.config import DEFAULT_AS_OF
from oalake.functions import times
from oalake.operators import feeds, history, merge
from oalake.operators.works import parse_work_records, work_payload_rejects
from oalake.plans.common import append_series, series_path, start, table
from oalake.session import work_folder
from oalake.sources import changes
from oalake.sources import feeds as feed_io
from oalake.sources import warehouse as wh

SNAPSHOT_PREFIX = "works"
RAW_METADATA_PREFIX = "raw_metadata"


def _manifest_path(feed_root: str) -> str:
    return f"{feed_root.rstrip('/')}/_manifest"


def _publish(rows: DataFrame, feed_root: str, name: str, as_of, feed: str) -> None:
    """Write the rows under ``name`` and list them in the manifest; a published name stays as it is."""
    spark = rows.sparkSession
    claimed = feed_io.claim_feed_name(spark, feed_root, name)
    if claimed:
        row = feed_io.write_jsonl_feed(rows, feed_root, claimed, as_of, feed=feed)
        wh.append(feed_io.manifest_frame(spark, [row]), _manifest_path(feed_root))


def read_manifest(spark: SparkSession, feed_root: str) -> DataFrame:
    return spark.read.parquet(_manifest_path(feed_root))


def export_weekly_changefile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, feed_root: str | None = None,
                             days: int = 9) -> DataFrame:
    """Payloads of works whose last change falls in the nine days up to the run time."""
    start(spark)
    rows = feeds.weekly_change_feed(table(spark, root, "pub"), as_of, days)
    if feed_root:
        _publish(rows, feed_root, feed_io.weekly_feed_name(as_of, days), as_of, feed_io.WEEKLY_PREFIX)
    return rows


def changefile_manifest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 9) -> DataFrame:
    """Name, line count, uncompressed size and time of the weekly change file."""
    start(spark)
    rows = feeds.weekly_change_feed(table(spark, root, "pub"), as_of, days)
    return feed_io.feed_manifest(rows, feed_io.weekly_feed_name(as_of, days), as_of)


def _marks(spark: SparkSession, root: str, marks_table: str | None) -> DataFrame:
    if marks_table:
        current = wh.read_current(spark, marks_table)
        if current is not None:
            return current
    return table(spark, root, "export_marks")


# Markers in the frozen rows of a daily run: the file they go to, and that their marks are stored.
FEED_MARKER, MARKED = "_FEED-", "_MARKED"


def _advance_stored_marks(spark: SparkSession, root: str, marks_table: str, frozen: str) -> None:
    marks = feeds.advance_export_marks(_marks(spark, root, marks_table), spark.read.parquet(frozen))
    wh.replace_table(marks, marks_table)
    wh.claim(spark, f"{frozen}/{MARKED}")


def finish_daily_exports(spark: SparkSession, root: str, feed_root: str, marks_table: str) -> int:
    """Store the marks of runs that wrote their file but died before their marks; how many there were."""
    base, finished = feed_root.rstrip("/"), 0
    listed = None
    for folder in sorted(wh.names(spark, f"{base}/_staging")):
        files = wh.names(spark, f"{base}/_staging/{folder}")
        name = next((f[len(FEED_MARKER):] for f in files if f.startswith(FEED_MARKER)), None)
        if name is None or MARKED in files or not feed_io.is_complete(spark, feed_root, name):
            continue
        if listed is None:
            listed = {r.name for r in read_manifest(spark, feed_root).select("name").collect()} if wh.exists(spark, _manifest_path(feed_root)) else set()
        if name not in listed:
            row = feed_io.feed_manifest(feed_io.read_feed(spark, feed_root, name), name, feed_io.feed_time(name))
            wh.append(row.select(F.lit(feed_io.WEEKLY_PREFIX).alias("feed"), "*"), _manifest_path(feed_root))
        _advance_stored_marks(spark, root, marks_table, f"{base}/_staging/{folder}")
        finished += 1
    return finished


def export_daily_changefile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, feed_root: str | None = None,
                            marks_table: str | None = None, days: int = 2) -> DataFrame:
    """Recently changed works not yet exported at their current change time.

    With a ``feed_root`` the run freezes the staged set by writing it, writes a feed
    file from the frozen copy, lists it in the manifest and only then advances the
    marks (``marks_table``, by default ``_marks`` beside the feeds; it starts from
    ``export_marks``).  A published file is never touched again: a second run at the
    same ``as_of`` writes only what arrived late, to a file of its own, or nothing.  A
    run that died before its marks were stored is finished first, so its lines are not
    repeated.
    """
    start(spark)
    if not feed_root:
        return feeds.daily_change_feed(feeds.staged_daily_changes(table(spark, root, "pub"), _marks(spark, root, marks_table), as_of, days))
    marks_table = marks_table or f"{feed_root.rstrip('/')}/_marks"
    finish_daily_exports(spark, root, feed_root, marks_table)
    folder = f"{feed_root.rstrip('/')}/_staging/{times.stamp(as_of)}-{uuid.uuid4().hex}"
    frozen = wh.stage(feeds.staged_daily_changes(table(spark, root, "pub"), _marks(spark, root, marks_table), as_of, days), folder)
    rows = feeds.daily_change_feed(frozen)
    if not frozen.isEmpty():
        name = feed_io.claim_feed_name(spark, feed_root, feed_io.daily_feed_name(as_of), more=True)
        wh.claim(spark, f"{folder}/{FEED_MARKER}{name}")
        row = feed_io.write_jsonl_feed(rows, feed_root, name, as_of, feed=feed_io.WEEKLY_PREFIX)
        wh.append(feed_io.manifest_frame(spark, [row]), _manifest_path(feed_root))
        _advance_stored_marks(spark, root, marks_table, folder)
    return rows


def catch_up_daily_feeds(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7,
                         feed_root: str | None = None) -> DataFrame:
    """The lines published by one daily export at the time of ``as_of`` on each of the last ``days`` days.

    Each run starts from the export marks that the one before it stored next to the
    feeds, so a work is published once, and a repeated catch-up publishes nothing.
    Without a feed root the feeds go to the session's shared work folder.
    """
    feed_root = feed_root or work_folder(start(spark), "daily-feeds")
    published = []
    for age in reversed(range(days)):
        run = times.minus(as_of, days=age)
        lines = export_daily_changefile(spark, root, run, feed_root)
        published.append(lines.select(times.ts(run).alias("run_time"), "id", "last_changed_date", "data"))
    return reduce(DataFrame.unionByName, published)


def advance_export_marks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 2) -> DataFrame:
    """The export marks after one daily export run."""
    start(spark)
    marks = table(spark, root, "export_marks")
    staged = feeds.staged_daily_changes(table(spark, root, "pub"), marks, as_of, days)
    return feeds.advance_export_marks(marks, staged)


def export_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, feed_root: str | None = None,
                    prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Every work payload that carries an open-access status, byte for byte."""
    start(spark)
    rows = feeds.snapshot_feed(table(spark, root, "pub"))
    if feed_root:
        _publish(rows, feed_root, feed_io.snapshot_name(prefix, as_of), as_of, f"{prefix}_snapshot")
    return rows


def export_daily_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, feed_root: str | None = None,
                          prefix: str = SNAPSHOT_PREFIX, keep: int = 2) -> DataFrame:
    """The snapshot rows; with a feed root, also the write and the list of snapshots past retention.

    Expired snapshot names are appended to ``<feed_root>/_expired``; nothing is deleted.
    """
    rows = export_snapshot(spark, root, as_of, feed_root, prefix)
    if feed_root:
        names = read_manifest(spark, feed_root).where(F.col("feed") == f"{prefix}_snapshot").select("name")
        expired = feeds.expired_snapshots(names, keep).withColumn("listed", times.ts(as_of))
        wh.append(expired, f"{feed_root.rstrip('/')}/_expired")
    return rows


def rotate_daily_snapshots(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7, keep: int = 2,
                           feed_root: str | None = None, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """A snapshot of the works as they stood on each of the last ``days`` days, of which the newest ``keep`` stay.

    The works come from the stored version history.  An old snapshot is deleted once the
    new one is complete, if this run wrote it; snapshots of earlier runs past retention are
    only listed in ``<feed_root>/_expired``.  Days already past retention are left out and a
    published snapshot is never written again, so a repeated run changes nothing.  Returns
    the works in the snapshots of these days that are still stored.  Without a feed root
    they go to the session's shared work folder.
    """
    feed_root = (feed_root or work_folder(start(spark), "daily-snapshots")).rstrip("/")
    stored_history, written = table(spark, root, "api_history"), set()

    def complete() -> list[str]:
        names = [n for n in wh.names(spark, feed_root) if n.startswith(f"{prefix}_snapshot_")]
        return sorted(n for n in names if feed_io.is_complete(spark, feed_root, n))

    works = {}
    for age in reversed(range(days)):
        run = times.minus(as_of, days=age)
        name = feed_io.snapshot_name(prefix, run)
        rows = history.works_at(stored_history, run).where("record.oa_status IS NOT NULL AND record.json_data IS NOT NULL").select(
            times.ts(run).alias("run_time"), "doi", F.col("record.json_data").alias("data"))
        works[name] = rows
        there = complete()
        if name in there or len([n for n in there if n > name]) >= keep:
            continue
        _publish(rows.select("data"), feed_root, name, run, f"{prefix}_snapshot")
        written.add(name)
        for old in complete()[:-keep]:
            if old in written:
                wh.remove(spark, f"{feed_root}/{old}")
    stored = complete()
    listed = [(f"{prefix}_snapshot", n, times.as_datetime(as_of)) for n in stored[:-keep]]
    if listed:
        wh.append(spark.createDataFrame(listed, "feed string, name string, listed timestamp_ntz"), f"{feed_root}/_expired")
    return reduce(DataFrame.unionByName, [rows if name in stored else rows.limit(0) for name, rows in works.items()])


def export_raw_metadata_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, feed_root: str | None = None,
                                 prefix: str = RAW_METADATA_PREFIX) -> DataFrame:
    """Every stored raw registration metadata document, byte for byte."""
    start(spark)
    rows = feeds.raw_metadata_feed(table(spark, root, "pub"))
    if feed_root:
        _publish(rows, feed_root, feed_io.snapshot_name(prefix, as_of), as_of, f"{prefix}_snapshot")
    return rows


def expired_change_files(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Change files beyond the newest ``keep`` of their feed."""
    start(spark)
    return feeds.expired_snapshots(table(spark, root, "api_changes").select(F.col("file_name").alias("name")), keep)


def next_changefile_size(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Forecast line count of the next weekly change file, appended to the feed-size series."""
    start(spark)
    return append_series(feeds.next_feed_size(table(spark, root, "pub"), as_of), warehouse, "changefile_size")


def recent_work_updates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 2) -> DataFrame:
    """Payloads refreshed in the last two days: the input of the live and history ingest."""
    start(spark)
    return feeds.recent_updates(table(spark, root, "pub"), as_of, days)


def live_table_gaps(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Missing, outdated and orphaned works of the live table, and whether the next ingest mends them."""
    accepted = parse_work_records(recent_work_updates(spark, root, as_of), "data", ["id"]).select("id")
    return feeds.live_table_gaps(table(spark, root, "pub"), table(spark, root, "api_live"), accepted, as_of)


REPLACE_WORKS = partial(merge.replace_by_latest_change, keys=["doi"])


def live_works(spark: SparkSession, warehouse: str) -> DataFrame:
    """The live table as the last ingest left it."""
    return changes.read_merged(spark, f"{warehouse.rstrip('/')}/tables/works_live", REPLACE_WORKS)


def apply_work_updates(spark: SparkSession, root: str, warehouse: str, as_of=DEFAULT_AS_OF,
                       days: int = 2) -> dict[str, DataFrame]:
    """Apply the last days' updates to the live and history tables, then log the weekly statistics.

    The tables are those that the last run stored in the warehouse; the first run
    starts from ``api_live`` and ``api_history``.  The batch is typed once and
    staged; payloads that do not type go to ``rejected_updates``.  The live table
    stores the batch as a change that replaces rows by DOI when the table is read
    (``live_works``).  The history table is
    partitioned by the day of ``updated`` and only the days the batch touches are
    rewritten, rows replaced by (doi, updated), so a replay changes nothing.  The cost
    of both follows the batch, not the tables' size.  After a failure, rerun the job.
    """
    start(spark)
    base = warehouse.rstrip("/")
    batch = recent_work_updates(spark, root, as_of, days)
    live_folder, history_folder = f"{base}/tables/works_live", f"{base}/tables/works_history"

    def merge_days(rows: DataFrame) -> DataFrame:
        return wh.replace_partitions(rows, history_folder, merge.HISTORY_PARTITION, merge.merge_history_days,
                                     f"{base}/staging")

    with wh.staged(parse_work_records(batch, "data"), warehouse, "ingest") as typed:
        wh.replace_table(work_payload_rejects(batch, "data", ["id", "data"]), f"{base}/tables/rejected_updates")
        changes.start_table(table(spark, root, "api_live"), live_folder)
        changes.add_change(typed, live_folder)
        changes.fold(spark, live_folder, REPLACE_WORKS)
        if not wh.exists(spark, history_folder):
            merge_days(table(spark, root, "api_history").withColumn(merge.HISTORY_PARTITION, F.to_date("updated")))
        new_hist = merge_days(merge.history_rows_by_day(typed))
    # One row of counters.
    counters = history.weekly_change_stats(new_hist.select("record.*"), as_of)
    stats = spark.createDataFrame(counters.collect(), counters.schema)
    wh.append(stats, series_path(warehouse, "weekly_changes"))
    return {"live": live_works(spark, warehouse), "history": new_hist, "weekly_stats": stats}


def ingest_work_updates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """All rows of the live and history tables after the last two days' updates.

    See ``apply_work_updates``.  Without a warehouse the tables go to the session's
    shared work folder.
    """
    tables = apply_work_updates(spark, root, warehouse or work_folder(start(spark), "work-updates"), as_of)
    return history.work_versions(tables["live"], tables["history"])
