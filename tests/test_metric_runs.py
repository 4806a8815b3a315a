"""The combined metric runs report exactly what their parts compute, and series writes are repeatable."""

import os

from pyspark.sql import functions as F

import frames
from oalake.plans import corpus, queues, scrapes
from oalake.sources import warehouse as wh


def figures(long_df, series):
    rows = long_df.where(F.col("series") == series).collect()
    return sorted((r.key, r.metric, None if r.value is None else round(r.value, 9)) for r in rows)


def expected(df, keys, values):
    out = []
    for r in df.collect():
        key = "|".join("null" if r[k] is None else str(r[k]) for k in keys) if keys else None
        for v in values:
            out.append((key, v, None if r[v] is None else round(float(r[v]), 9)))
    return sorted(out)


def test_green_scrape_run_equals_parts(spark):
    folder = frames.data_dir("sf0.01")
    run = scrapes.log_green_scrape_stats(spark, folder)
    rates = ["pages_scraped_per_hour", "errors_per_hour", "error_rate"]
    assert figures(run, "green_scrape_rates") == expected(scrapes.green_scrape_rates(spark, folder), [], rates)
    assert figures(run, "green_scrape_rates_by_endpoint") == expected(
        scrapes.green_scrape_rates_by_endpoint(spark, folder), ["endpoint_id"], rates)
    assert figures(run, "green_scrape_breakdowns") == expected(
        scrapes.green_scrape_breakdowns(spark, folder), ["window_hours", "dimension", "value"], ["count"])


def test_hybrid_scrape_run_equals_parts(spark):
    folder = frames.data_dir("sf0.01")
    run = scrapes.log_hybrid_scrape_stats(spark, folder)
    assert figures(run, "publisher_status_by_window") == expected(
        scrapes.publisher_status_by_window(spark, folder), ["window_days", "publisher", "oa_status"],
        ["num_articles"])
    assert figures(run, "hybrid_scrape_breakdowns") == expected(
        scrapes.hybrid_scrape_breakdowns(spark, folder), ["window_hours", "dimension", "value"], ["count"])


def test_operational_run_equals_parts(spark, scratch):
    folder = frames.data_dir("sf0.01")
    run = queues.refresh_operational_metrics(spark, folder, warehouse=scratch)
    assert figures(run, "queue_throughput") == expected(queues.queue_throughput(spark, folder), ["queue"],
                                                        ["finished_per_hour"])
    assert figures(run, "overdue_fraction") == expected(queues.overdue_refresh_fraction(spark, folder), [],
                                                        ["overdue_fraction"])
    assert figures(run, "queue_volatility") == expected(queues.queue_volatility(spark, folder), ["window_hours"],
                                                        ["updated", "changed"])
    assert figures(run, "pdf_validity") == expected(
        queues.pdf_validity_counts(spark, folder), [],
        ["num_urls", "num_valid_pdfs", "num_responses", "num_200", "num_unchecked_pdfs", "num_invalid_pdfs"])
    stored = wh.read_current(spark, os.path.join(scratch, "tables", "refresh_priority_histogram"))
    assert stored.count() == queues.refresh_priority_histogram(spark, folder).count()
    assert spark.read.parquet(os.path.join(scratch, "series", "status_transitions")).count() > 0


def test_status_series_upsert_is_repeatable(spark, scratch):
    folder = frames.data_dir("sf0.01")
    first = sorted(map(tuple, corpus.log_oa_rates(spark, folder, warehouse=scratch).collect()))
    corpus.log_oa_rates(spark, folder, warehouse=scratch)
    corpus.log_oa_rates(spark, folder, as_of="2024-02-01 00:00:00", warehouse=scratch)
    stored = wh.read_current(spark, os.path.join(scratch, "tables", "oa_rates"))
    at_first = stored.where(F.col("time") == F.lit("2024-01-31 00:00:00").cast("timestamp_ntz"))
    assert sorted(map(tuple, at_first.select("time", "status", "num_articles").collect())) == first
    assert stored.count() == 2 * len(first)
