"""Work-queue state: claims, throughput, priority histogram, refresh outcomes.

The queues are analysed, never dispatched from.  Windows are trailing:
``as_of - w < t <= as_of`` unless stated.  Multi-window metrics read the rows
once for the widest window and count each narrower window conditionally.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oalake.functions import times

MAINTAINED_QUEUES = ["pub_queue", "pub_refresh_queue", "pub_refresh_queue_aux",
                     "page_green_scrape_queue", "pdf_url_check_queue"]
RECORD_QUEUES = ["doi_record_queue", "pubmed_record_queue", "pmh_record_queue"]
THROUGHPUT_QUEUES = ["pub_refresh_queue", "pub_queue", "page_green_scrape_queue", "pdf_url_check_queue"]
REFRESH_QUEUE = "pub_refresh_queue"
VOLATILITY_QUEUE = "pub_queue"


def expire_claims(queue: DataFrame, as_of, hours: int = 8, queues: list[str] | None = None) -> DataFrame:
    """Clear ``started`` where it is strictly older than ``hours``, on the named queues or on all.

    A claim exactly that old stays.
    """
    cutoff = times.ts(times.minus(as_of, hours=hours))
    stale = F.col("started") < cutoff
    if queues is not None:
        stale = stale & F.col("queue").isin(queues)
    return queue.withColumn("started", F.when(stale, F.lit(None).cast("timestamp_ntz"))
                            .otherwise(F.col("started")))


def release_claims(queue: DataFrame, column: str = "started", queues: list[str] | None = MAINTAINED_QUEUES,
                   queue_col: str = "queue") -> DataFrame:
    """Clear every claim, whatever its age, on the named queues (all rows if ``queues`` is None)."""
    null = F.lit(None).cast("timestamp_ntz")
    if queues is None:
        return queue.withColumn(column, null)
    return queue.withColumn(column, F.when(F.col(queue_col).isin(queues), null).otherwise(F.col(column)))


def stale_claims_by_queue(queue: DataFrame, as_of, hours: int = 8) -> DataFrame:
    cutoff = times.ts(times.minus(as_of, hours=hours))
    return queue.groupBy("queue").agg(
        F.count(F.lit(1)).alias("rows"), F.count("started").alias("claimed"),
        F.count(F.when(F.col("started") < cutoff, 1)).alias("stale"),
        F.min("started").alias("oldest_started"))


def queue_throughput(queue: DataFrame, as_of, hours: int = 8, queues: list[str] = THROUGHPUT_QUEUES) -> DataFrame:
    """Rows finished per hour in the window, one row per named queue even when empty."""
    recent = times.within(F.col("finished"), times.minus(as_of, hours=hours), as_of)
    one = queue.where(F.col("queue").isin(queues) & recent).agg(
        *[F.count(F.when(F.col("queue") == q, 1)).alias(f"q{i}") for i, q in enumerate(queues)])
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("queue"), (F.col(f"q{i}") / hours).cast("double").alias("finished_per_hour"))
        for i, q in enumerate(queues)])).alias("r"))
    return stacked.select(times.ts(as_of).alias("time"), "r.queue", "r.finished_per_hour")


def refresh_priority_histogram(queue: DataFrame, refresh_queue: str = REFRESH_QUEUE) -> DataFrame:
    """Row count per priority rounded up to one decimal; NULL priorities form their own bucket."""
    bucket = (F.ceil(F.col("priority") * 10) / 10).cast("double")
    return queue.where(F.col("queue") == refresh_queue).groupBy(bucket.alias("priority")) \
        .agg(F.count(F.lit(1)).alias("count"))


def overdue_fraction(histogram: DataFrame, as_of) -> DataFrame:
    """Share of rows in buckets above priority 1; NULL (not 0) when none is overdue or empty."""
    return histogram.agg(F.try_divide(F.sum(F.when(F.col("priority") > 1, F.col("count"))).cast("double"),
                                      F.sum("count").cast("double")).alias("overdue_fraction")) \
        .select(times.ts(as_of).alias("time"), "overdue_fraction")


def queue_volatility(pub: DataFrame, queue: DataFrame, as_of, windows=(48, 2),
                     volatility_queue: str = VOLATILITY_QUEUE) -> DataFrame:
    """Per window: unclaimed queue rows finished in it, and joined works also changed in it.

    Both sides are cut to the widest window before the join on ``id``.
    """
    widest = max(windows)
    q = queue.where((F.col("queue") == volatility_queue)
                    & times.within(F.col("finished"), times.minus(as_of, hours=widest), as_of)) \
        .select("id", "started", "finished")
    def stacked(df: DataFrame, column: str, cond) -> DataFrame:
        counts = df.agg(*[F.count(F.when(cond(w), 1)).alias(f"n{w}") for w in windows])
        return counts.select(F.explode(F.array(*[
            F.struct(F.lit(w).alias("window_hours"), F.col(f"n{w}").alias(column)) for w in windows])).alias("r")) \
            .select("r.window_hours", "r." + column)

    def since(col: str, w: int):
        return F.col(col) > times.ts(times.minus(as_of, hours=w))

    upd = stacked(q, "updated", lambda w: F.col("started").isNull() & since("finished", w))
    p = pub.where(times.within(F.col("last_changed_date"), times.minus(as_of, hours=widest), as_of)) \
        .select("id", "last_changed_date")
    chg = stacked(p.join(q, "id"), "changed", lambda w: since("finished", w) & since("last_changed_date", w))
    both = upd.select("window_hours", "updated", F.lit(0).cast("long").alias("changed")).unionByName(
        chg.select("window_hours", F.lit(0).cast("long").alias("updated"), "changed"))
    rows = both.groupBy("window_hours").agg(F.sum("updated").cast("long").alias("updated"),
                                            F.sum("changed").cast("long").alias("changed"))
    return rows.select(times.ts(as_of).alias("time"), "window_hours", "updated", "changed")


def queue_finished_per_hour(queues: dict[str, DataFrame], as_of, hours: int = 8) -> DataFrame:
    """Rows finished per hour over the window, one row per queue table, 0 for an empty one."""
    recent = times.within(F.col("finished"), times.minus(as_of, hours=hours), as_of)
    rates = [df.agg((F.count(F.when(recent, 1)) / hours).cast("double").alias("finished_per_hour"))
             .select(times.ts(as_of).alias("time"), F.lit(name).alias("queue"), "finished_per_hour")
             for name, df in queues.items()]
    return reduce(DataFrame.unionByName, rates)


def status_transitions(results: DataFrame, as_of, hours: int = 8) -> DataFrame:
    """Distinct refreshed ids per (status before, status after) in ``as_of - hours <= t <= as_of``."""
    kept = results.where(times.between(F.col("refresh_time"), times.minus(as_of, hours=hours), as_of)
                         & F.col("oa_status_before").isNotNull() & F.col("oa_status_after").isNotNull())
    return kept.groupBy("oa_status_before", "oa_status_after").agg(F.countDistinct("id").alias("num_dois")) \
        .select(times.ts(as_of).alias("time"), "oa_status_before", "oa_status_after", "num_dois")


def transition_counts(results: DataFrame) -> DataFrame:
    """Rows per (from, to) status pair, both non-NULL (repeated rows count)."""
    return results.where(F.col("oa_status_before").isNotNull() & F.col("oa_status_after").isNotNull()) \
        .groupBy(F.col("oa_status_before").alias("a"), F.col("oa_status_after").alias("b")) \
        .agg(F.count(F.lit(1)).alias("n"))


STEADY_SCHEMA = T.StructType([T.StructField("oa_status", T.StringType()), T.StructField("share", T.DoubleType())])


def _steady_state(pdf: pd.DataFrame) -> pd.DataFrame:
    states = sorted(set(pdf["a"]).union(pdf["b"]))
    index = {s: i for i, s in enumerate(states)}
    k = len(states)
    counts = np.zeros((k, k))
    for a, b, n in zip(pdf["a"], pdf["b"], pdf["n"]):
        counts[index[a], index[b]] += n
    out = counts.sum(axis=1)
    P = np.where(out[:, None] > 0, counts / np.where(out[:, None] > 0, out[:, None], 1), 0.0)
    P[out == 0, :] = 0.0
    P[out == 0, np.where(out == 0)[0]] = 1.0
    # Cesaro mean of P^t by doubling: A_2n = (A_n + P^n A_n) / 2, with P^n squared each step.
    A, Q = np.eye(k), P.copy()
    for _ in range(60):
        A = (A + Q @ A) / 2
        Q = Q @ Q
        # Rounding errors would double with every squaring.
        Q /= Q.sum(axis=1, keepdims=True)
    share = np.full(k, 1.0 / k) @ A
    share = share / share.sum()
    return pd.DataFrame({"oa_status": states, "share": share})


def markov_steady_state(results: DataFrame) -> DataFrame:
    """Long-run share of each status implied by observed transitions.

    The transition counts are a distributed aggregate; the resulting matrix has
    one row per status, so the limit (a Cesaro mean, which also covers periodic
    chains) is solved in one small grouped task.
    """
    counts = transition_counts(results)
    return counts.groupBy(F.lit(0).alias("_g")).applyInPandas(
        lambda pdf: _steady_state(pdf), STEADY_SCHEMA)


def pdf_validity(pdf_urls: DataFrame, as_of) -> DataFrame:
    """Six counters over checked and unchecked PDF links; unchecked rows count as valid, answered and 200."""
    unchecked = F.col("is_pdf").isNull()
    return pdf_urls.agg(
        F.count(F.lit(1)).alias("num_urls"),
        F.count(F.when(unchecked | F.col("is_pdf"), 1)).alias("num_valid_pdfs"),
        F.count(F.when(unchecked | F.col("http_status").isNotNull(), 1)).alias("num_responses"),
        F.count(F.when(unchecked | (F.col("http_status") == 200), 1)).alias("num_200"),
        F.count(F.when(unchecked, 1)).alias("num_unchecked_pdfs"),
        F.count(F.when(F.col("is_pdf") == F.lit(False), 1)).alias("num_invalid_pdfs"),
    ).select(times.ts(as_of).alias("time"), "*")
