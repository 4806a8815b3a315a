"""Structured Streaming forms of the polling jobs.

Each ``start_*`` function starts a query over a landing folder and returns the
``StreamingQuery``; each ``*_result`` function reads what the query has
published so far as a batch DataFrame.  Checkpoints make restarts resume
where they stopped: the file source never hands a committed file out again,
and outputs are stored by batch id (``streaming.sinks``, ``sources.changes``), so a
replayed batch leaves a finished output as it is.  Running totals and keyed state are
tables of small changes that are folded together as they grow; none is held in memory.
A stream's tables belong to its checkpoint: start them anew together.  Event-time inputs are zone-less; they are read as UTC
instants for the watermark and turned back into zone-less times on output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oalake.config import DEFAULT_CLIENT_EMAIL, UPDATED_FLOOR
from oalake.functions import times
from oalake.operators import merge, scrapes, usage
from oalake.operators.history import work_versions
from oalake.operators.works import OK, type_work_records
from oalake.session import prepare
from oalake.sources import changes
from oalake.sources import warehouse as wh
from oalake.sources.dumps import clean_text_dump
from oalake.streaming import sinks


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# How much a batch takes of the files that wait.  Each batch has a fixed cost, so a backlog
# of small files is taken together, while a batch of large ones stays bounded.
BATCH_BYTES = 1 << 30
# The same for change dumps, which unpack to more than ten times their size.
DUMP_BYTES = 1 << 29


def _pace(max_files: int | None, max_bytes: int) -> tuple[str, int]:
    """The option that limits a batch: by ``max_files`` if given, otherwise by size."""
    return ("maxBytesPerTrigger", max_bytes) if max_files is None else ("maxFilesPerTrigger", max_files)


def _parquet_rows(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    return spark.readStream.schema(schema).option(*_pace(max_files, BATCH_BYTES)).parquet(source)


# How far event times are expected to lag; see ``_add_counts``.
LATENESS = "8 hours"

# ---------------------------------------------------------------- change feed

def _micros(col: str):
    return F.unix_micros(F.col(col).cast("timestamp"))


def _newest_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("id").agg(F.max("mark").alias("mark"))


def start_change_feed(spark: SparkSession, source: str, source_schema, initial_marks: DataFrame, out: str,
                      checkpoint: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Emit each work change once, only if newer than the last change exported for the work.

    Rows of ``pub`` arrive as Parquet files under ``source``.  The last exported change
    per id is a table of marks that starts from ``initial_marks``.  A batch looks up
    the marks of its ids in one join, writes the pending changes to ``out/feed`` under
    its batch id and then stores the new marks as one change.  A batch whose marks are
    stored is finished, so its replay does nothing; an unfinished one sees the same
    marks again and rewrites only its own output.
    """
    prepare(spark)
    feed, marks_table = f"{out.rstrip('/')}/feed", f"{out.rstrip('/')}/marks"
    changes.start_table(_newest_marks(initial_marks.select("id", _micros("last_exported_update").alias("mark"))), marks_table)

    def merged(base: DataFrame, later: DataFrame) -> DataFrame:
        return _newest_marks(base.unionByName(later.drop(changes.CHANGE)))

    def process(batch: DataFrame, batch_id: int) -> None:
        if changes.has_change(spark, marks_table, batch_id + 1):
            return
        newest = merge.newest_per_key(batch, ["id"], "lcd")
        base, later = changes.load_parts(spark, marks_table)
        held = base.unionByName(later.drop(changes.CHANGE)).join(newest.select("id"), "id", "left_semi")
        pending = newest.join(_newest_marks(held), "id", "left").where("mark IS NULL OR mark < lcd").drop("mark").persist()
        sinks.write_batch(pending.where("data IS NOT NULL"), feed, batch_id)
        changes.add_change(pending.select("id", F.col("lcd").alias("mark")), marks_table, batch_id + 1)
        pending.unpersist()
        changes.fold(spark, marks_table, merged)

    stream = _parquet_rows(spark, source, source_schema, max_files)
    rows = stream.where(F.col("id").isNotNull() & F.col("last_changed_date").isNotNull() & (F.col("updated") > times.ts(UPDATED_FLOOR))) \
        .select("id", _micros("last_changed_date").alias("lcd"), F.col("response_jsonb").alias("data"))
    return _trigger(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), available_now).start()


def change_feed_result(spark: SparkSession, out: str) -> DataFrame:
    rows = sinks.read_batches(spark, f"{out.rstrip('/')}/feed", "id string, lcd long, data string, batch_id long")
    return rows.select("id", F.timestamp_micros("lcd").cast("timestamp_ntz").alias("last_changed_date"), "data")


# ---------------------------------------------------------------- live and history ingest

# Where a version came from; rows that were there before the stream have none and give way.
SOURCE = "struct<file_name: string, block: long, line_no: long>"


def _newer(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` with the rows of ``new`` that are later than all old rows of their key in their place."""
    fresh, held = new.alias("new"), old.select(*keys, "updated" if "updated" not in keys else F.lit(None).alias("_"), "source").alias("held")
    later = F.col("held.source") >= F.col("new.source")
    if "updated" not in keys:
        later = (F.col("held.updated") > F.col("new.updated")) | ((F.col("held.updated") == F.col("new.updated")) & later)
    same = [F.col(f"held.{k}") == F.col(f"new.{k}") for k in keys]
    return merge.replace_by_key(old, fresh.join(held, reduce(Column.__and__, [*same, later]), "left_anti"), keys).select(*new.columns)


def _merge_live(base: DataFrame, later: DataFrame) -> DataFrame:
    """Per DOI the latest version; of equally late ones, that from the last line."""
    return _newer(base, merge.newest_per_key(later.drop(changes.CHANGE), ["doi"], F.struct("updated", "source")), ["doi"])


def _merge_history(base: DataFrame, later: DataFrame) -> DataFrame:
    return _newer(base, merge.newest_per_key(later.drop(changes.CHANGE), ["doi", "updated"], "source"), ["doi", "updated"])


def seed_ingest_tables(live: DataFrame, history: DataFrame, tables: str) -> None:
    """Store the live rows (the latest per DOI) and the version history that a new ingest starts from."""
    none = F.lit(None).cast(SOURCE)
    newest = merge.newest_per_key(live.where("doi IS NOT NULL"), ["doi"], F.coalesce("updated", F.lit(UPDATED_FLOOR).cast("timestamp_ntz")))
    changes.start_table(newest.unionByName(live.where("doi IS NULL")).withColumn("source", none), f"{tables}/live")
    changes.start_table(history.withColumn("source", none), f"{tables}/history")


def start_work_ingest(spark: SparkSession, source: str, tables: str, checkpoint: str, max_files: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Apply arriving change-dump files to the tables ``live`` and ``history`` in the folder ``tables``.

    Of several lines for one DOI and ``updated``, that in the last file (by name),
    then the last line, counts.  The history takes each version; the live table
    holds the latest per DOI.  Both keep where a row came from, so the order of
    files, the size of batches and replays make no difference.  Lines that are no
    versions go to ``rejected_lines``.

    A batch writes only its own rows; ``live_table`` and ``version_history`` merge them.
    Dumps overlap, so a backlog taken in one batch stores a repeated version once.
    """
    prepare(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = clean_text_dump(batch.withColumn("line_no", F.monotonically_increasing_id()))
        typed = type_work_records(lines.withColumn("source", F.struct("file_name", "block", "line_no")), "data", ["source"]).persist()
        version = F.col(OK) & F.col("doi").isNotNull() & F.col("updated").isNotNull()
        sinks.write_batch(typed.where(~version).select("source", "json_data"), f"{tables}/rejected_lines", batch_id)
        versions = merge.newest_per_key(typed.where(version).drop(OK), ["doi", "updated"], "source").persist()
        past = merge.history_rows(versions, ["source"])
        seed_ingest_tables(versions.drop("source").limit(0), past.drop("source").limit(0), tables)
        for name, rows in (("live", versions), ("history", past)):
            changes.add_change(rows, f"{tables}/{name}", batch_id + 1)
        versions.unpersist()
        typed.unpersist()
        # No batch reads the tables, so they are rewritten only once the changes have outgrown them.
        for name, merged in (("live", _merge_live), ("history", _merge_history)):
            changes.fold(spark, f"{tables}/{name}", merged, share=1.0)

    files = spark.readStream.option(*_pace(max_files, DUMP_BYTES)).option("lineSep", "\n").text(source)
    stream = files.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                          F.col("value").alias("data"))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now).start()


def live_table(spark: SparkSession, tables: str) -> DataFrame:
    return changes.read_merged(spark, f"{tables}/live", _merge_live)


def version_history(spark: SparkSession, tables: str) -> DataFrame:
    return changes.read_merged(spark, f"{tables}/history", _merge_history)


def ingested_works(spark: SparkSession, tables: str) -> DataFrame:
    """All rows of both tables, with the status fields and the payload of each."""
    return work_versions(live_table(spark, tables), version_history(spark, tables))


# ---------------------------------------------------------------- counts by time window

def _total(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys])


def _add_counts(events: DataFrame, lateness: str, count, keys: list[str], table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Count every batch by itself with ``count`` and add the result to the totals in ``table``.

    Nothing is kept between batches, so late events of any age still count.  The
    watermark only reports progress (``eventTime`` in the query's progress): windows
    that end before it are complete but for events later than ``lateness``.
    """
    def merged(base: DataFrame, later: DataFrame) -> DataFrame:
        return _total(base.unionByName(later.drop(changes.CHANGE)), keys)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, count(batch)
        changes.start_table(counts.limit(0), table)
        changes.add_change(counts, table, batch_id + 1)
        changes.fold(spark, table, merged)

    stream = events.withWatermark("ts", lateness)
    return _trigger(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), available_now).start()


def _read_counts(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The totals so far; an empty table of ``schema`` before the first batch."""
    if not wh.exists(spark, table):
        return spark.createDataFrame([], schema)
    base, later = changes.load_parts(spark, table)
    return _total(base.unionByName(later.drop(changes.CHANGE)), keys)


def start_scrape_rates(spark: SparkSession, source: str, source_schema, out: str, checkpoint: str,
                       lateness: str = LATENESS, window: str = "8 hours", slide: str = "1 hour",
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Sliding-window repository scrape counts by ``scrape_updated``; every row counts, however late."""
    prepare(spark)
    stream = _parquet_rows(spark, source, source_schema, max_files)
    events = stream.where(F.col("scrape_updated").isNotNull()).select(
        F.col("scrape_updated").cast("timestamp").alias("ts"), "error")

    def count(batch: DataFrame) -> DataFrame:
        # Hours are counted first, so that the overlapping windows are built from few rows.
        hours = batch.groupBy(F.window("ts", slide).alias("h")).agg(
            F.count(F.lit(1)).alias("pages"), F.count(F.when(scrapes.counted_error(), 1)).alias("errors"))
        return hours.groupBy(F.window(F.col("h.start"), window, slide).alias("w")).agg(
            F.sum("pages").alias("pages"), F.sum("errors").alias("errors")).select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"), F.col("w.end").cast("timestamp_ntz").alias("window_end"), "pages", "errors")

    return _add_counts(events, lateness, count, ["window_start", "window_end"], f"{out.rstrip('/')}/windows", checkpoint, available_now)


def scrape_rates_result(spark: SparkSession, out: str, hours: int = 8) -> DataFrame:
    rows = _read_counts(spark, f"{out.rstrip('/')}/windows", ["window_start", "window_end"],
                        "window_start timestamp_ntz, window_end timestamp_ntz, pages long, errors long")
    return rows.select("window_start", "window_end", "pages", "errors",
                       ((F.col("errors") / hours) / F.greatest(F.col("pages") / hours, F.lit(1.0)))
                       .cast("double").alias("error_rate"))


# ---------------------------------------------------------------- request logs

def _log_lines(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    raw = (spark.readStream.format("text").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.tsv.gz").option("maxFilesPerTrigger", max_files).load(source))
    name = F.regexp_extract(F.col("_metadata.file_path"), r"((dt=[0-9-]+/)?[^/]+)$", 1)
    return raw.select(name.alias("file_name"), F.col("value").alias("line"))


def start_request_log(spark: SparkSession, source: str, out: str, checkpoint: str,
                      client_email: str = DEFAULT_CLIENT_EMAIL, max_files: int = 24,
                      available_now: bool = True) -> StreamingQuery:
    """Load hourly log files as they land, each file once; a late file lands in its own day.

    The source lists both layouts (flat and ``dt=``).  Parsed requests go to
    ``out/requests`` partitioned by ``day``; lines that qualify but do not
    parse go to ``out/quarantine``.
    """
    prepare(spark)
    lines = _log_lines(spark, source, max_files)
    req_dir, bad_dir = f"{out.rstrip('/')}/requests", f"{out.rstrip('/')}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = usage.tag_request_lines(batch, client_email).persist()
        sinks.write_batch(tagged.where(F.col("ok")).select("day", "time", "doi"), req_dir, batch_id, ["day"])
        sinks.write_batch(tagged.where(~F.col("ok")).select("file_name", "line"), bad_dir, batch_id)
        tagged.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now).start()


def request_log_result(spark: SparkSession, out: str) -> DataFrame:
    rows = sinks.read_batches(spark, f"{out.rstrip('/')}/requests",
                              "time timestamp_ntz, doi string, day date, batch_id long")
    return rows.select("day", "time", "doi")


def start_request_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         client_email: str = DEFAULT_CLIENT_EMAIL, lateness: str = LATENESS,
                         max_files: int = 24, available_now: bool = True) -> StreamingQuery:
    """Hourly request counts and exact distinct DOIs by the parsed time.

    Requests are kept per hour and lower-cased DOI, so the distinct DOIs of an hour
    stay exact whatever arrives late.
    """
    prepare(spark)
    parsed = usage.tag_request_lines(_log_lines(spark, source, max_files), client_email).where(F.col("ok"))
    events = parsed.select(F.col("time").cast("timestamp").alias("ts"), F.lower("doi").alias("ldoi"))

    def count(batch: DataFrame) -> DataFrame:
        hour = F.date_trunc("hour", "ts").cast("timestamp_ntz")
        return batch.groupBy(hour.alias("window_start"), "ldoi").agg(F.count(F.lit(1)).alias("n"))

    return _add_counts(events, lateness, count, ["window_start", "ldoi"], f"{out.rstrip('/')}/hour_doi", checkpoint, available_now)


def request_counts_result(spark: SparkSession, out: str) -> DataFrame:
    rows = _read_counts(spark, f"{out.rstrip('/')}/hour_doi", ["window_start", "ldoi"], "window_start timestamp_ntz, ldoi string, n long")
    return rows.groupBy("window_start").agg(F.sum("n").cast("long").alias("requests"), F.count(F.lit(1)).alias("distinct_dois"))
