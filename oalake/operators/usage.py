"""One client's DOI requests, from raw request-log lines to monthly rollups.

Requests are pre-aggregated per (month, lower-cased DOI) before any join with
works: a DOI that draws a tenth of all requests becomes one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oalake.functions import times
from oalake.sources.request_logs import file_day

LOG_MARKER = "logthis:"
TIME_PATTERN = r"[0-9]+\s+([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"
DOI_PATTERN = r'.*"doi": "([^"]*)"'


def client_marker(client_email: str) -> str:
    return f'"email": "{client_email}"'


def tag_request_lines(lines: DataFrame, client_email: str) -> DataFrame:
    """Qualifying lines with ``day``, ``time``, ``doi`` and an ``ok`` flag.

    A line qualifies when it holds the log marker and the client's exact email
    pair.  ``day`` is the file's day, not the stamp's.  ``time`` is the first
    stamp after digits and white space; ``doi`` is the last ``"doi": "..."``
    value, unchanged.  Lines missing either are not ``ok`` (quarantine).
    """
    line = F.col("line")
    qualifying = lines.where(line.contains(LOG_MARKER) & line.contains(client_marker(client_email)))
    stamp = F.regexp_extract(line, TIME_PATTERN, 1)
    has_doi = line.rlike(DOI_PATTERN)
    doi = F.when(has_doi, F.regexp_extract(line, DOI_PATTERN, 1))
    tagged = qualifying.select("file_name", "line", file_day(F.col("file_name")).alias("day"),
                               F.when(stamp != "", stamp).try_cast("timestamp_ntz").alias("time"),
                               doi.alias("doi"))
    return tagged.withColumn("ok", F.col("time").isNotNull() & F.col("doi").isNotNull() & F.col("day").isNotNull())


def parse_request_log(lines: DataFrame, client_email: str) -> tuple[DataFrame, DataFrame]:
    """(requests, quarantine): requests are (``day``, ``time``, ``doi``); quarantine keeps the raw line."""
    tagged = tag_request_lines(lines, client_email)
    good = tagged.where(F.col("ok")).select("day", "time", "doi")
    bad = tagged.where(~F.col("ok")).select("file_name", "line")
    return good, bad


def request_rows(lines: DataFrame, client_email: str) -> DataFrame:
    return parse_request_log(lines, client_email)[0]


def calendar(spark, start, end) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive; empty when start is after end."""
    s, e = times.as_date(start), times.as_date(end)
    n = (e - s).days + 1
    if n <= 0:
        return spark.createDataFrame([], "day date")
    return spark.range(n).select(F.date_add(times.day(s), F.col("id").cast("int")).alias("day"))


def earliest_missing_day(requests: DataFrame, as_of, start) -> DataFrame:
    """The earliest calendar day, from ``start`` to two days before ``as_of``, with no request rows."""
    spark = requests.sparkSession
    end = times.as_date(times.minus(as_of, days=2))
    cal = calendar(spark, start, end)
    loaded = requests.select("day").distinct()
    missing = cal.join(loaded, "day", "left_anti")
    return missing.agg(F.min("day").alias("day"))


def month_of(day_col="day"):
    return F.trunc(F.col(day_col), "month")


def requests_per_month_doi(requests: DataFrame) -> DataFrame:
    """Requests per (month, lower-cased DOI)."""
    return requests.groupBy(month_of().alias("month"), F.lower("doi").alias("ldoi")) \
        .agg(F.count(F.lit(1)).alias("n"))


def journal_requests_by_month(requests: DataFrame, works: DataFrame) -> DataFrame:
    """Matched (request, work) pairs per (month, issn_l); a request matches works with the same lower-cased DOI."""
    per = requests_per_month_doi(requests)
    w = works.where(F.col("journal_issn_l").isNotNull()).select(
        F.lower("doi").alias("ldoi"), F.col("journal_issn_l").alias("issn_l"))
    j = per.join(w, "ldoi")
    return j.groupBy("month", "issn_l").agg(F.sum("n").cast("long").alias("requests"))


def requests_by_oa_status_month(requests: DataFrame, works: DataFrame) -> DataFrame:
    """Requests per (month, status of the requested work); unmatched requests under ``unmatched``."""
    per = requests_per_month_doi(requests)
    w = works.select(F.lower("doi").alias("ldoi"), F.coalesce("oa_status", F.lit("null")).alias("oa_status"))
    j = per.join(w, "ldoi", "left")
    return j.groupBy("month", F.coalesce("oa_status", F.lit("unmatched")).alias("oa_status")) \
        .agg(F.sum("n").cast("long").alias("requests"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, salt_buckets: int = 64,
                    salt_col: str | None = None) -> DataFrame:
    """Exact top-``k`` rows per group under a total order, with a ``rank`` column.

    Rows are first ranked within (group, salt) sub-groups, where the salt is a
    hash of ``salt_col``; only each sub-group's top ``k`` go on to the final
    ranking, so a very large group is ranked by many tasks and the last window
    sees at most ``k * salt_buckets`` rows per group.
    """
    salt = F.abs(F.xxhash64(F.col(salt_col))) % salt_buckets if salt_col else F.lit(0)
    staged = df.withColumn("_salt", salt)
    first = staged.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))) \
        .where(F.col("_r") <= k).drop("_r", "_salt")
    return first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))) \
        .where(F.col("rank") <= k)


def top_requested_dois_by_month(requests: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    per = requests_per_month_doi(requests)
    top = top_k_per_group(per, ["month"], [F.col("n").desc(), F.col("ldoi").asc()], k, salt_buckets, "ldoi")
    return top.select("month", F.col("rank").cast("int").alias("rank"), F.col("ldoi").alias("doi"),
                      F.col("n").alias("requests"))


def heavy_hitters(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """DOIs drawing at least ``share`` of all requests, with their exact counts."""
    per = requests.groupBy(F.lower("doi").alias("doi")).agg(F.count(F.lit(1)).alias("est_requests"))
    total = requests.select(F.count(F.lit(1))).scalar()
    return per.where(F.col("est_requests") >= total * share).select("doi", "est_requests")


def approx_distinct_dois_by_month(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    return requests.groupBy(month_of().alias("month")).agg(
        F.approx_count_distinct(F.lower("doi"), rsd).cast("long").alias("approx_dois"))


def run_events_for_days(days: DataFrame, started_at, finished_at=None) -> DataFrame:
    """Ledger events for a load run: a start for every day, and a finish if the run completed."""
    start = days.select(F.col("day").alias("log_date"), F.lit("started").alias("event"),
                        times.ts(started_at).alias("time"))
    if finished_at is None:
        return start
    finish = days.select(F.col("day").alias("log_date"), F.lit("finished").alias("event"),
                         times.ts(finished_at).alias("time"))
    return start.unionByName(finish)
