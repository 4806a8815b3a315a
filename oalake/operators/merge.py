"""Merges: pure functions from (target, batch) to the new target.

None of them writes; ``sources.warehouse`` persists the result.  Joins are
plain equi-joins on the keys, so Spark shuffles both sides on the keys (or
broadcasts the batch when adaptive execution sees it is small).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oalake.functions import records, times



def newest_per_key(batch: DataFrame, keys: list[str], order_by: str | Column) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key (an aggregate, not a window)."""
    cols = batch.columns
    packed = F.struct(*[F.col(c) for c in cols])
    best = batch.groupBy(*keys).agg(F.max_by(packed, F.col(order_by) if isinstance(order_by, str) else order_by).alias("_row"))
    return best.select(*[F.col("_row")[c].alias(c) for c in cols])


def replace_by_key(live: DataFrame, batch: DataFrame, keys: list[str],
                   order_by: str | None = None) -> DataFrame:
    """Delete live rows whose key is in the batch, then insert the whole batch.

    There is no recency check: a batch row replaces a newer live row.  NULL keys
    never match, so rows with a NULL key accumulate.  ``order_by`` first keeps
    only the newest batch row per key (a micro-batch may span several files).
    """
    if order_by is not None:
        batch = newest_per_key(batch, keys, order_by)
    batch_keys = batch.select(*keys).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    kept = live.join(batch_keys.distinct(), on=keys, how="left_anti")
    return kept.unionByName(batch.select(*live.columns))


def replace_by_latest_change(base: DataFrame, changes: DataFrame, keys: list[str], number: str = "change_no") -> DataFrame:
    """``replace_by_key`` with every change in the order of its number: a key has the rows of the last one that holds it.

    Rows with a NULL key come from all changes.
    """
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    last = changes.where(known).groupBy(*keys).agg(F.max(number).alias(number))
    return replace_by_key(base, changes.join(last, [*keys, number], "left_semi").unionByName(changes.where(~known)), keys)


def history_rows(batch: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Typed works packed as history rows: ``doi``, ``updated``, ``record`` and the carried columns."""
    record = F.struct(*[F.col(c) for c in records.HISTORY_RECORD_COLUMNS])
    return batch.select("doi", "updated", record.alias("record"), *carry)


HISTORY_PARTITION = "updated_date"


def history_rows_by_day(batch: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """History rows with the day of ``updated`` as the partition column."""
    rows = history_rows(batch, carry)
    return rows.withColumn(HISTORY_PARTITION, F.to_date("updated"))


def merge_history_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge of one set of history days: rows replaced by (doi, updated), replays add nothing."""
    return replace_by_key(old, new, ["doi", "updated"]).select(*new.columns)


def _check_unique(batch: DataFrame, keys: list[str]) -> None:
    dupes = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"batch holds repeated keys {keys}")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], set_cols: list[str] | None = None,
           check_unique: bool = True) -> DataFrame:
    """Insert new keys; on existing keys overwrite ``set_cols`` (NULLs included) and keep the rest.

    Repeated keys within the batch are an error.
    """
    if check_unique:
        _check_unique(batch, keys)
    set_cols = set_cols or [c for c in batch.columns if c not in keys]
    b = batch.select(*keys, *set_cols).withColumn("_in_batch", F.lit(True))
    t = target.alias("t")
    joined = t.join(b.alias("b"), on=keys, how="full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in set_cols:
            out.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def sync_table(target: DataFrame, batch: DataFrame, keys: list[str], set_cols: list[str] | None = None,
               check_unique: bool = True) -> DataFrame:
    """Upsert, then delete target keys absent from the batch: the result has exactly the batch's keys."""
    if check_unique:
        _check_unique(batch, keys)
    set_cols = set_cols or [c for c in batch.columns if c not in keys]
    kept = [c for c in target.columns if c not in keys and c not in set_cols]
    out = batch.select(*keys, *set_cols)
    if kept:
        out = out.join(target.select(*keys, *kept), on=keys, how="left")
    return out.select(*target.columns)


def require_min_rows(df: DataFrame, minimum: int, what: str = "batch") -> int:
    """Refuse to publish an undersized batch; returns the row count."""
    n = df.count()
    if n < minimum:
        raise ValueError(f"{what} has {n} rows, fewer than the floor of {minimum}; not published")
    return n



def load_day_once(requests: DataFrame, batch: DataFrame, day_col: str = "day"):
    """Rows of the batch whose day has no rows yet, and the refused days.

    Returns ``(accepted_rows, refused_days)``; refused days already had rows.
    """
    loaded = requests.select(day_col).distinct()
    accepted = batch.join(loaded, on=day_col, how="left_anti")
    refused = batch.select(day_col).distinct().join(loaded, on=day_col, how="left_semi")
    return accepted, refused


RUN_LEDGER = "log_date date, started timestamp_ntz, finished timestamp_ntz"


def update_run_ledger(ledger: DataFrame, run_events: DataFrame, as_of,
                      stale_after_hours: int = 1) -> DataFrame:
    """Fold start and finish events into one row per started ``log_date``.

    ``run_events`` has ``log_date``, ``event`` (``started`` or ``finished``) and
    ``time``; other events, and those after ``as_of``, are ignored.  ``started`` is
    the latest start.  ``finished`` is the latest finish that does not precede every
    start, so a restart leaves it as it was.  ``in_progress`` is true when a day has
    never finished and started less than ``stale_after_hours`` before ``as_of``.  It
    is a report, not a lock.
    """
    started, finished = (F.when(F.col("event") == event, F.col("time")) for event in ("started", "finished"))
    folded = run_events.where(F.col("time") <= times.ts(as_of)).groupBy("log_date").agg(
        F.min(started).alias("first"), F.max(started).alias("last"), F.max(finished).alias("end"))
    merged = (ledger.select("log_date", "started", "finished").join(folded, "log_date", "full")
              .withColumn("end", F.when(F.col("end") >= F.least("first", "started"), F.col("end")))
              .select("log_date", F.greatest("started", "last").alias("started"), F.greatest("finished", "end").alias("finished")))
    recent = F.col("started") > times.ts(times.minus(as_of, hours=stale_after_hours))
    return merged.where(F.col("started").isNotNull()).select(
        "*", (F.col("finished").isNull() & recent).alias("in_progress"))


def with_row_index(df: DataFrame, order_cols: list[str], name: str = "row_index") -> DataFrame:
    """A dense 0-based index in ``order_cols`` order without funnelling rows into one task.

    The data is range-sorted; each partition counts its rows (one small row per
    partition), a prefix sum over those counts gives every partition its offset.
    """
    sorted_df = df.orderBy(*order_cols).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", "_m0", F.coalesce("_off", F.lit(0)).alias("_off"))
    joined = sorted_df.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, F.col("_off") + F.col("_mid") - F.col("_m0")).drop("_pid", "_mid", "_m0", "_off")
