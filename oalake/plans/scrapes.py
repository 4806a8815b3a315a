"""Repository and publisher-page scrape metrics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.config import DEFAULT_AS_OF
from oalake.operators import scrapes
from oalake.plans.common import append_series, start, table


def green_scrape_rates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Repository pages scraped and errors per hour over the last eight hours."""
    start(spark)
    return append_series(scrapes.repo_scrape_rates(table(spark, root, "repo_scrapes"), as_of), warehouse,
                         "green_scrape_rates")


def green_scrape_rates_by_endpoint(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                   warehouse: str | None = None) -> DataFrame:
    """Per repository endpoint with errors: pages and errors per hour over the last eight hours."""
    start(spark)
    return append_series(scrapes.repo_scrape_rates_by_endpoint(table(spark, root, "repo_scrapes"), as_of),
                         warehouse, "green_scrape_rates_by_endpoint")


def green_scrape_breakdowns(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            warehouse: str | None = None) -> DataFrame:
    """Recent repository scrapes by version, licence, PDF and metadata link, for 2 and 8 hours."""
    start(spark)
    return append_series(scrapes.repo_scrape_breakdowns(table(spark, root, "repo_scrapes"), as_of), warehouse,
                         "green_scrape_breakdowns")


def hybrid_scrape_breakdowns(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                             warehouse: str | None = None) -> DataFrame:
    """Recent publisher-page scrapes by evidence, licence, PDF, metadata link and status."""
    start(spark)
    return append_series(scrapes.publisher_scrape_breakdowns(table(spark, root, "pub"), as_of), warehouse,
                         "hybrid_scrape_breakdowns")


def publisher_status_by_window(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                               warehouse: str | None = None) -> DataFrame:
    """Recent publisher-page scrapes per major publisher and status for 1, 3, 7 and 14 days, zeros kept."""
    start(spark)
    return append_series(scrapes.publisher_status_by_window(table(spark, root, "pub"), as_of), warehouse,
                         "publisher_status_by_window")


def endpoint_scrape_health(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per repository endpoint: scrape volume, errors, PDF yield and last scrape time."""
    start(spark)
    return scrapes.endpoint_scrape_health(table(spark, root, "repo_endpoints"), table(spark, root, "repo_scrapes"),
                                          as_of)


def proxy_request_rate(spark: SparkSession, stats: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 12,
                       warehouse: str | None = None) -> DataFrame:
    """Clean proxy requests per hour from landed statistics documents (column ``doc``)."""
    start(spark)
    return append_series(scrapes.proxy_request_rate(stats, as_of, hours), warehouse, "proxy_request_rate")


def _as_long(df: DataFrame, kind: str, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in key_cols]) \
        if key_cols else F.lit(None).cast("string")
    pairs = F.array(*[F.struct(F.lit(v).alias("metric"), F.col(v).cast("double").alias("value"))
                      for v in value_cols])
    return df.select("time", F.lit(kind).alias("series"), key.alias("key"), F.explode(pairs).alias("p")) \
        .select("time", "series", "key", "p.metric", "p.value")


def closed_works_with_repository_pdf(spark: SparkSession, root: str) -> DataFrame:
    """Closed works whose PDF a scraped repository page offers: the candidates for green open access."""
    start(spark)
    return scrapes.closed_works_with_pdf(table(spark, root, "pub"), table(spark, root, "repo_scrapes"))


def log_green_scrape_stats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                           warehouse: str | None = None) -> DataFrame:
    """The repository scrape logging run: overall and per-endpoint rates and the breakdowns.

    Each part is appended to its series; the figures come back as one long table
    (time, series, key, metric, value).
    """
    start(spark)
    pages = table(spark, root, "repo_scrapes")
    parts = [
        ("green_scrape_rates", scrapes.repo_scrape_rates(pages, as_of), [],
         ["pages_scraped_per_hour", "errors_per_hour", "error_rate"]),
        ("green_scrape_rates_by_endpoint", scrapes.repo_scrape_rates_by_endpoint(pages, as_of), ["endpoint_id"],
         ["pages_scraped_per_hour", "errors_per_hour", "error_rate"]),
        ("green_scrape_breakdowns", scrapes.repo_scrape_breakdowns(pages, as_of),
         ["window_hours", "dimension", "value"], ["count"]),
    ]
    return _run_parts(parts, warehouse)


def log_hybrid_scrape_stats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            warehouse: str | None = None) -> DataFrame:
    """The publisher scrape logging run: five breakdowns for two windows and per-publisher status counts."""
    start(spark)
    pub = table(spark, root, "pub")
    parts = [
        ("hybrid_scrape_breakdowns", scrapes.publisher_scrape_breakdowns(pub, as_of),
         ["window_hours", "dimension", "value"], ["count"]),
        ("publisher_status_by_window", scrapes.publisher_status_by_window(pub, as_of),
         ["window_days", "publisher", "oa_status"], ["num_articles"]),
    ]
    return _run_parts(parts, warehouse)


def _run_parts(parts, warehouse):
    out = None
    for series, df, keys, values in parts:
        df = append_series(df, warehouse, series)
        long = _as_long(df, series, keys, values)
        out = long if out is None else out.unionByName(long)
    return out
