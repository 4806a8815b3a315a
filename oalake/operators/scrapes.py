"""Repository (green) and publisher-page (hybrid) scrape metrics.

Windows are trailing, ``as_of - w < t <= as_of``.  Breakdowns for several
windows and dimensions are one pass: rows are cut to the widest window, each
row is tagged with the windows it falls in and unpivoted into
(dimension, value) pairs, and one aggregate counts every combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oalake.functions import records, times
from oalake.functions.publishers import scrape_publisher

FORBIDDEN = "status_code=403"


def has_error(col: Column | None = None) -> Column:
    """Non-NULL, non-empty error text."""
    col = F.col("error") if col is None else col
    return col.isNotNull() & (F.length(col) > 0)


def counted_error(col: Column | None = None) -> Column:
    """An error for the overall rate: non-empty text that is not a 403 response."""
    col = F.col("error") if col is None else col
    return has_error(col) & ~col.contains(FORBIDDEN)


def _rates(pages: Column, errors: Column, hours: int) -> list[Column]:
    pph = (pages / hours).cast("double")
    eph = (errors / hours).cast("double")
    return [pph.alias("pages_scraped_per_hour"), eph.alias("errors_per_hour"),
            (eph / F.greatest(pph, F.lit(1.0))).alias("error_rate")]


def repo_scrape_rates(pages: DataFrame, as_of, hours: int = 8) -> DataFrame:
    """Overall pages and non-403 errors per hour, and the error rate; errors NULL on an empty window."""
    recent = pages.where(times.within(F.col("scrape_updated"), times.minus(as_of, hours=hours), as_of))
    agg = recent.agg(F.count(F.lit(1)).alias("_p"),
                     F.sum(F.when(counted_error(), 1).otherwise(0)).alias("_e"))
    return agg.select(times.ts(as_of).alias("time"), *_rates(F.col("_p"), F.col("_e"), hours))


def repo_scrape_rates_by_endpoint(pages: DataFrame, as_of, hours: int = 8) -> DataFrame:
    """Per endpoint (NULL its own group) with errors, 403s included."""
    recent = pages.where(times.within(F.col("scrape_updated"), times.minus(as_of, hours=hours), as_of))
    agg = recent.groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("_p"),
                                            F.count(F.when(has_error(), 1)).alias("_e"))
    return agg.where(F.col("_e") > 0).select(times.ts(as_of).alias("time"), "endpoint_id",
                                             *_rates(F.col("_p"), F.col("_e"), hours))


def _flag(col: str) -> Column:
    return F.when(F.col(col).isNotNull(), F.lit("true")).otherwise(F.lit("false"))


def breakdowns(rows: DataFrame, as_of, dimensions: list[tuple[str, Column]], windows=(2, 8),
               time_col: str = "scrape_updated") -> DataFrame:
    """Counts per (window_hours, dimension, value); NULL is its own value; empty groups give no row."""
    widest = max(windows)
    t = F.col(time_col)
    recent = rows.where(times.within(t, times.minus(as_of, hours=widest), as_of))
    tagged = recent.select(
        F.filter(F.array(*[F.when(t > times.ts(times.minus(as_of, hours=w)), F.lit(w)) for w in windows]),
                 lambda x: x.isNotNull()).alias("ws"),
        F.array(*[F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value"))
                  for name, value in dimensions]).alias("dims"))
    long = tagged.select(F.explode("ws").alias("window_hours"), "dims") \
        .select("window_hours", F.explode("dims").alias("d"))
    return long.groupBy("window_hours", F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")) \
        .agg(F.count(F.lit(1)).alias("count")) \
        .select(times.ts(as_of).alias("time"), F.col("window_hours").cast("int").alias("window_hours"),
                "dimension", "value", "count")


def repo_scrape_breakdowns(pages: DataFrame, as_of, windows=(2, 8)) -> DataFrame:
    dims = [("scrape_version", F.col("scrape_version")), ("scrape_license", F.col("scrape_license")),
            ("has_pdf", _flag("scrape_pdf_url")), ("has_metadata_url", _flag("scrape_metadata_url"))]
    return breakdowns(pages, as_of, dims, windows)


def publisher_scrape_breakdowns(pub: DataFrame, as_of, windows=(2, 8)) -> DataFrame:
    recent = pub.where(times.within(F.col("scrape_updated"), times.minus(as_of, hours=max(windows)), as_of))
    parsed = records.with_payload_fields(recent)
    dims = [("scrape_evidence", F.col("scrape_evidence")), ("scrape_license", F.col("scrape_license")),
            ("has_pdf", _flag("scrape_pdf_url")), ("has_metadata_url", _flag("scrape_metadata_url")),
            ("oa_status", F.col("payload.oa_status"))]
    return breakdowns(parsed, as_of, dims, windows)


def publisher_status_by_window(pub: DataFrame, as_of, window_days=(1, 3, 7, 14)) -> DataFrame:
    """Recent scrapes per (scrape publisher, status) for each window, zero counts kept.

    The widest window selects the rows; each narrower window is a conditional
    count in the same aggregate, and the counts are then stacked into rows, so
    every group gets a row for every window.  Rows are counted per raw
    publisher text before the publisher rules run.
    """
    widest = max(window_days)
    t = F.col("scrape_updated")
    window = pub.where(times.within(t, times.minus(as_of, days=widest), as_of)).select("scrape_updated",
                                                                                       "response_jsonb")
    recent = records.with_payload_fields(window).select(
        t.alias("t"), F.col("payload.publisher").alias("raw_publisher"), F.col("payload.oa_status").alias("oa_status"))
    # Count per raw publisher text first, so the rules run once per (text, status) group.
    raw = recent.where(F.col("oa_status").isNotNull() & F.col("raw_publisher").isNotNull()) \
        .groupBy("raw_publisher", "oa_status").agg(*[
            F.count(F.when(F.col("t") > times.ts(times.minus(as_of, days=d)), 1)).alias(f"d{d}") for d in window_days])
    named = raw.withColumn("publisher", scrape_publisher(F.col("raw_publisher")))
    kept = named.where(F.col("publisher") != "other")
    agg = kept.groupBy("publisher", "oa_status").agg(*[
        F.sum(f"d{d}").cast("long").alias(f"d{d}") for d in window_days])
    rows = agg.select("publisher", "oa_status", F.explode(F.array(*[
        F.struct(F.lit(d).alias("window_days"), F.col(f"d{d}").alias("num_articles")) for d in window_days]))
        .alias("r"))
    return rows.select(times.ts(as_of).alias("time"), F.col("r.window_days").cast("int").alias("window_days"),
                       "publisher", "oa_status", "r.num_articles")


def endpoint_scrape_health(endpoints: DataFrame, pages: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Per repository: recent pages, errors, PDF share, and the latest scrape up to ``as_of``.

    Scrapes are aggregated per endpoint before meeting the (bounded) endpoint list.
    """
    t = F.col("scrape_updated")
    recent = times.within(t, times.minus(as_of, days=days), as_of)
    agg = pages.where(F.col("endpoint_id").isNotNull() & (t <= times.ts(as_of))).groupBy("endpoint_id").agg(
        F.count(F.when(recent, 1)).alias("pages_14d"),
        F.count(F.when(recent & has_error(), 1)).alias("errors_14d"),
        F.count(F.when(recent & F.col("scrape_pdf_url").isNotNull(), 1)).alias("_pdf"),
        F.max(t).alias("last_scrape"))
    base = endpoints.select(F.col("id").alias("endpoint_id"), "repo_name")
    j = base.join(agg, "endpoint_id", "left")
    pages_n = F.coalesce("pages_14d", F.lit(0))
    return j.select("endpoint_id", "repo_name", pages_n.cast("long").alias("pages_14d"),
                    F.coalesce("errors_14d", F.lit(0)).cast("long").alias("errors_14d"),
                    F.try_divide(F.col("_pdf").cast("double"), pages_n.cast("double")).alias("pdf_share"),
                    "last_scrape")


def proxy_request_rate(stats: DataFrame, as_of, hours: int = 12, doc_col: str = "doc") -> DataFrame:
    """Clean proxy requests per hour from landed statistics documents ``{"results": [{"clean": N}]}``."""
    clean = F.get_json_object(F.col(doc_col), "$.results[0].clean").try_cast("long")
    return stats.select(times.ts(times.minus(as_of, hours=hours)).alias("window_start"),
                        times.ts(as_of).alias("window_end"),
                        F.floor(clean / hours).cast("long").alias("requests_per_hour"))


def closed_works_with_pdf(pub: DataFrame, pages: DataFrame) -> DataFrame:
    """Works recorded as closed of which a repository page, scraped without an error, offers a PDF.

    DOIs match in any case.  Pages are first counted per DOI and repository, so a DOI
    with very many pages meets the works as one row.
    """
    offered = pages.where(F.col("doi").isNotNull() & F.col("scrape_pdf_url").isNotNull() & ~F.coalesce(has_error(), F.lit(False)))
    published = F.coalesce(F.col("scrape_version") == "publishedVersion", F.lit(False))
    per_endpoint = offered.groupBy(F.lower("doi").alias("ldoi"), "endpoint_id").agg(F.count("*").alias("pages"), F.max(published).alias("published"))
    per_doi = per_endpoint.groupBy("ldoi").agg(F.sum("pages").alias("pages"), F.count("endpoint_id").alias("endpoints"), F.max("published").alias("published"))
    closed = records.with_payload_fields(pub.where(F.col("response_jsonb").isNotNull()).select("id", "response_jsonb")).where("payload.oa_status = 'closed'")
    return closed.select("id", F.lower("id").alias("ldoi")).join(per_doi, "ldoi").select("id", "pages", "endpoints", "published")
