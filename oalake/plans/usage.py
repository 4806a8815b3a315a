"""Request-log jobs: loading one client's requests and the monthly usage rollups."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.config import DEFAULT_CLIENT_EMAIL, DEFAULT_LOG_AS_OF, DEFAULT_LOG_START
from oalake.functions import times
from oalake.operators import merge, usage
from oalake.plans.common import pub_works, start, sync_serving, table, table_folder
from oalake.sources import warehouse as wh
from oalake.sources.request_logs import read_hourly_logs

REQUEST_COLUMNS = ["day", "time", "doi"]
REQUESTS = "day date, time timestamp_ntz, doi string"
QUARANTINE = "file_name string, line string"


def _now(as_of, began: float) -> dt.datetime:
    """The run time plus what has passed since the run ``began`` on the monotonic clock."""
    return times.as_datetime(as_of) + dt.timedelta(seconds=time.monotonic() - began)


def request_rows(spark: SparkSession, root: str, client_email: str = DEFAULT_CLIENT_EMAIL) -> DataFrame:
    """The client's parsed requests (day, time, doi) from the raw request-log lines."""
    return usage.request_rows(table(spark, root, "request_log"), client_email)


def load_request_logs(spark: SparkSession, root: str, client_email: str = DEFAULT_CLIENT_EMAIL,
                      warehouse: str | None = None, as_of=DEFAULT_LOG_AS_OF) -> DataFrame:
    """One client's DOI requests from the hourly log lines, one row per qualifying line.

    With a warehouse the run appends only days that have no rows yet
    (partitioned by ``day``), sets aside lines that do not parse, and records
    start and finish events of each accepted day in the run ledger; refused
    days are returned in ``<warehouse>/reports/refused_days``.
    """
    start(spark)
    requests, quarantine = usage.parse_request_log(table(spark, root, "request_log"), client_email)
    if not warehouse:
        return requests
    began = time.monotonic()
    base = warehouse.rstrip("/")
    req_path = f"{base}/tables/requests"
    run = uuid.uuid4().hex
    staged = wh.stage(requests, f"{base}/staging/requests-{run}")
    existing = _read_or_empty(spark, req_path, REQUESTS)
    accepted, refused = merge.load_day_once(existing, staged)
    days = wh.stage(accepted.select("day").distinct(), f"{base}/staging/request-days-{run}")
    wh.append(usage.run_events_for_days(days, as_of), f"{base}/series/load_events")
    wh.append(accepted, req_path, partition_by=["day"])
    seen = _read_or_empty(spark, f"{base}/quarantine/request_log", QUARANTINE).select("file_name").distinct()
    wh.append(wh.stage(quarantine.join(seen, "file_name", "left_anti"), f"{base}/staging/quarantine-{run}"),
              f"{base}/quarantine/request_log")
    wh.append(usage.run_events_for_days(days, as_of, _now(as_of, began)).where(F.col("event") == "finished"),
              f"{base}/series/load_events")
    wh.append(refused.withColumn("run", F.lit(run)), f"{base}/reports/refused_days")
    return spark.read.parquet(req_path)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if wh.exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def earliest_missing_log_day(spark: SparkSession, root: str, as_of=DEFAULT_LOG_AS_OF, start_day=DEFAULT_LOG_START,
                             client_email: str = DEFAULT_CLIENT_EMAIL) -> DataFrame:
    """The earliest day from ``start_day`` to two days before ``as_of`` with no loaded requests."""
    start(spark)
    return usage.earliest_missing_day(request_rows(spark, root, client_email), as_of, start_day)


def sync_journal_requests_by_month(spark: SparkSession, root: str, client_email: str = DEFAULT_CLIENT_EMAIL,
                                   warehouse: str | None = None, min_rows: int = 0) -> DataFrame:
    """The client's requests per (month, journal), synced into the serving table."""
    start(spark)
    batch = usage.journal_requests_by_month(request_rows(spark, root, client_email), pub_works(spark, root))
    return sync_serving(batch, warehouse, "journal_requests_by_month", ["month", "issn_l"], min_rows)


def top_requested_dois_by_month(spark: SparkSession, root: str, client_email: str = DEFAULT_CLIENT_EMAIL,
                                k: int = 10) -> DataFrame:
    """The ``k`` most requested DOIs of each month (ties by DOI)."""
    start(spark)
    return usage.top_requested_dois_by_month(request_rows(spark, root, client_email), k)


def approx_top_requested_dois(spark: SparkSession, root: str, client_email: str = DEFAULT_CLIENT_EMAIL,
                              share: float = 0.01) -> DataFrame:
    """DOIs drawing at least one percent of all requests."""
    start(spark)
    return usage.heavy_hitters(request_rows(spark, root, client_email), share)


def approx_distinct_dois_requested_by_month(spark: SparkSession, root: str,
                                            client_email: str = DEFAULT_CLIENT_EMAIL) -> DataFrame:
    """Approximate distinct DOIs requested each month (HyperLogLog++)."""
    start(spark)
    return usage.approx_distinct_dois_by_month(request_rows(spark, root, client_email))


def requests_by_oa_status_month(spark: SparkSession, root: str, client_email: str = DEFAULT_CLIENT_EMAIL) -> DataFrame:
    """The client's requests per month split by the open-access status of the requested work."""
    start(spark)
    return usage.requests_by_oa_status_month(request_rows(spark, root, client_email), pub_works(spark, root))


def update_run_ledger(spark: SparkSession, root: str, as_of=DEFAULT_LOG_AS_OF,
                      warehouse: str | None = None) -> DataFrame:
    """One ledger row per started log day, from the start and finish events of the daily loads.

    With a warehouse the events are folded into the ledger that the last run stored there.
    """
    start(spark)
    folder = warehouse and table_folder(warehouse, "run_ledger")
    stored = wh.read_current(spark, folder, merge.RUN_LEDGER) if folder else spark.createDataFrame([], merge.RUN_LEDGER)
    ledger = merge.update_run_ledger(stored, table(spark, root, "run_events"), as_of)
    return wh.replace_table(ledger, folder) if folder else ledger


def load_missing_log_days(spark: SparkSession, log_root: str, warehouse: str, as_of=DEFAULT_LOG_AS_OF,
                          start_day=DEFAULT_LOG_START, client_email: str = DEFAULT_CLIENT_EMAIL) -> DataFrame:
    """Load every day up to two days before ``as_of`` that has no requests yet from its hourly files.

    Returns a row per day: ``outcome`` is ``in progress`` for days that another run
    is loading, ``stored`` for days that the request table held before, else
    ``loaded`` or ``empty``; ``requests`` is what the table holds afterwards and
    ``quarantined`` counts the client's lines that did not parse.
    """
    start(spark)
    began = time.monotonic()
    base = warehouse.rstrip("/")
    requests, events, bad = f"{base}/tables/requests", f"{base}/series/load_events", f"{base}/quarantine/request_log"
    run = uuid.uuid4().hex
    ledger = merge.update_run_ledger(spark.createDataFrame([], merge.RUN_LEDGER),
                                     _read_or_empty(spark, events, "log_date date, event string, time timestamp_ntz"), as_of)
    held = _read_or_empty(spark, requests, REQUESTS).select("day").distinct().withColumn("held", F.lit(True))
    days = wh.stage(usage.calendar(spark, start_day, times.minus(as_of, days=2)).join(held, "day", "left")
                    .join(ledger.where("in_progress").select(F.col("log_date").alias("day"), "in_progress"), "day", "left")
                    .select("day", F.when(F.col("in_progress"), "in progress").when(F.col("held"), "stored").alias("outcome")),
                    f"{base}/staging/log-days-{run}")
    missing = days.where("outcome IS NULL").select("day")
    wh.append(usage.run_events_for_days(missing, as_of), events)
    lines = read_hourly_logs(spark, log_root, [row.day for row in missing.collect()])
    tagged = wh.stage(usage.tag_request_lines(lines, client_email), f"{base}/staging/log-lines-{run}")
    wh.append(tagged.where("NOT ok").join(_read_or_empty(spark, bad, QUARANTINE).select("file_name").distinct(), "file_name", "left_anti")
              .select("file_name", "line"), bad)
    wh.append(tagged.where("ok").select(*REQUEST_COLUMNS), requests, partition_by=["day"])
    wh.append(usage.run_events_for_days(missing, as_of, _now(as_of, began)).where(F.col("event") == "finished"), events)

    counts = _read_or_empty(spark, requests, REQUESTS).groupBy("day").agg(F.count("*").alias("requests"))
    rejected = tagged.where("NOT ok").groupBy("day").agg(F.count("*").alias("quarantined"))
    found = F.when(F.col("requests") > 0, "loaded").otherwise("empty")
    return days.join(counts, "day", "left").join(rejected, "day", "left").select(
        "day", F.coalesce("outcome", found).alias("outcome"), F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"))
