"""Work-queue jobs: claim maintenance and the periodic operational metrics run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.config import DEFAULT_AS_OF
from oalake.functions import times
from oalake.operators import queues
from oalake.plans.common import append_series, current_or_input, replace_whole, start, table, upsert_series
from oalake.session import work_folder


def status_transitions_trailing_8h(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                   warehouse: str | None = None) -> DataFrame:
    """Refreshed works per (status before, status after) over the last eight hours."""
    start(spark)
    rows = queues.status_transitions(table(spark, root, "refresh_results"), as_of)
    return append_series(rows, warehouse, "status_transitions")


def queue_volatility(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Queued works refreshed, and those that changed, in the last 48 and 2 hours."""
    start(spark)
    rows = queues.queue_volatility(table(spark, root, "pub"), table(spark, root, "work_queue"), as_of)
    return append_series(rows, warehouse, "queue_volatility")


def refresh_priority_histogram(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Refresh-queue rows per priority rounded up to one decimal; replaces the stored histogram."""
    start(spark)
    return replace_whole(queues.refresh_priority_histogram(table(spark, root, "work_queue")), warehouse,
                         "refresh_priority_histogram")


def overdue_refresh_fraction(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                             warehouse: str | None = None) -> DataFrame:
    """Share of the refresh queue whose rounded priority exceeds one."""
    start(spark)
    hist = queues.refresh_priority_histogram(table(spark, root, "work_queue"))
    return append_series(queues.overdue_fraction(hist, as_of), warehouse, "overdue_fraction")


def pdf_validity_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Six counters over checked and unchecked PDF links."""
    start(spark)
    return append_series(queues.pdf_validity(table(spark, root, "pdf_checks"), as_of), warehouse, "pdf_validity")


def queue_throughput(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Rows finished per hour over the last eight hours for the four main queues."""
    start(spark)
    return append_series(queues.queue_throughput(table(spark, root, "work_queue"), as_of), warehouse,
                         "queue_throughput")


def expire_queue_claims(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """The work queues with claims older than eight hours released; written back when a warehouse is given."""
    start(spark)
    return replace_whole(queues.expire_claims(current_or_input(spark, root, "work_queue", warehouse), as_of), warehouse, "work_queue")


def release_queue_claims(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every claim on the maintained queues and every endpoint harvest claim cleared."""
    start(spark)
    released = queues.release_claims(current_or_input(spark, root, "work_queue", warehouse))
    if warehouse:
        endpoints = queues.release_claims(current_or_input(spark, root, "repo_endpoints", warehouse), "last_harvest_started", None)
        replace_whole(endpoints, warehouse, "repo_endpoints")
        released = replace_whole(released, warehouse, "work_queue")
    return released


def maintain_queues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """The nightly maintenance: all claims on the maintained queues and stale ones on the record queues cleared.

    With a warehouse every endpoint's harvest claim is cleared as well.
    """
    released = release_queue_claims(spark, root, warehouse)
    return replace_whole(queues.expire_claims(released, as_of, queues=queues.RECORD_QUEUES), warehouse, "work_queue")


def queue_upkeep_cycle(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """The queue table after the nightly maintenance and the release of stale claims an hour later.

    Each run starts from the table that the one before it stored, so a released
    claim never comes back.  Without a warehouse the tables go to the session's
    shared work folder.
    """
    warehouse = warehouse or work_folder(start(spark), "queue-upkeep")
    maintain_queues(spark, root, as_of, warehouse)
    return expire_queue_claims(spark, root, times.minus(as_of, hours=-1), warehouse)


def queue_finished_per_hour(tables: dict[str, DataFrame], as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Rows finished per hour over the last eight hours in each queue table; replaces the stored rates."""
    return upsert_series(queues.queue_finished_per_hour(tables, as_of), warehouse, "queue_finished_per_hour", ["queue"])


def stale_claims_by_queue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per queue: rows, held claims, stale claims and the oldest claim."""
    start(spark)
    return queues.stale_claims_by_queue(table(spark, root, "work_queue"), as_of)


def oa_status_markov_steady_state(spark: SparkSession, root: str) -> DataFrame:
    """Long-run share of each status implied by the observed refresh transitions."""
    start(spark)
    return queues.markov_steady_state(table(spark, root, "refresh_results"))


def _long(df: DataFrame, as_of, series: str, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Metric rows in one long shape: (time, series, key, metric, value)."""
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in key_cols]) \
        if key_cols else F.lit(None).cast("string")
    pairs = F.array(*[F.struct(F.lit(v).alias("metric"), F.col(v).cast("double").alias("value"))
                      for v in value_cols])
    return df.select(key.alias("key"), F.explode(pairs).alias("p")).select(
        times.ts(as_of).alias("time"), F.lit(series).alias("series"), "key", "p.metric", "p.value")


def refresh_operational_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                warehouse: str | None = None) -> DataFrame:
    """The periodic metrics run at one run time.

    Refreshes the priority histogram and appends throughput, overdue share,
    status transitions, queue volatility and PDF validity.  Returns every
    appended figure in one long table (time, series, key, metric, value).
    """
    start(spark)
    wq = table(spark, root, "work_queue")
    hist = replace_whole(queues.refresh_priority_histogram(wq), warehouse, "refresh_priority_histogram")
    parts = [
        ("queue_throughput", queues.queue_throughput(wq, as_of), ["queue"], ["finished_per_hour"]),
        ("refresh_priority_histogram", hist, ["priority"], ["count"]),
        ("overdue_fraction", queues.overdue_fraction(hist, as_of), [], ["overdue_fraction"]),
        ("status_transitions", queues.status_transitions(table(spark, root, "refresh_results"), as_of),
         ["oa_status_before", "oa_status_after"], ["num_dois"]),
        ("queue_volatility", queues.queue_volatility(table(spark, root, "pub"), wq, as_of),
         ["window_hours"], ["updated", "changed"]),
        ("pdf_validity", queues.pdf_validity(table(spark, root, "pdf_checks"), as_of), [],
         ["num_urls", "num_valid_pdfs", "num_responses", "num_200", "num_unchecked_pdfs", "num_invalid_pdfs"]),
    ]
    out = None
    for series, df, keys, values in parts:
        if warehouse and series != "refresh_priority_histogram":
            df = append_series(df, warehouse, series)
        long = _long(df, as_of, series, keys, values)
        out = long if out is None else out.unionByName(long)
    return out
