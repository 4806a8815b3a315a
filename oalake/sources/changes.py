"""Tables kept as a base with small changes, merged when they are read.

A table folder holds ``base-<n>-*``, complete contents up to change number ``n``, and
``change-<n>-*``, the rows of one later batch.  A batch so writes about its own size.
``fold`` writes a new base once the changes have grown to a share of the old one, which
keeps reading cheap and the cost of rewriting in proportion to what changed.

Parts count only once their commit marker exists.  A number is stored once: adding it
again, as a replayed batch does, changes nothing.  One job at a time may write a table;
readers need not wait for it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.sources import warehouse as wh

CHANGE = "change_no"
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def _parts(spark: SparkSession, table: str) -> tuple[int, str | None, dict[int, str]]:
    """The number and path of the newest base, and the later changes by number."""
    names = sorted(wh.names(spark, table), reverse=True)
    number, base = -1, None
    for name in names:
        if name.startswith("base-") and wh.exists(spark, f"{table}/{name}/{wh.COMMITTED}"):
            number, base = int(name.split("-")[1]), f"{table}/{name}"
            break
    later = [(int(name.split("-")[1]), f"{table}/{name}") for name in names if name.startswith("change-")]
    return number, base, {n: path for n, path in later if n > number and wh.exists(spark, f"{path}/{wh.COMMITTED}")}


def _store(df: DataFrame, table: str, kind: str, number: int) -> None:
    path = f"{table}/{kind}-{number:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    wh.commit(df.sparkSession, path)


def start_table(df: DataFrame, table: str) -> None:
    """Store the first contents, unless the table has some."""
    if _parts(df.sparkSession, table)[1] is None:
        _store(df, table, "base", 0)


def has_change(spark: SparkSession, table: str, number: int) -> bool:
    last, _, later = _parts(spark, table)
    return number <= last or number in later


def add_change(df: DataFrame, table: str, number: int | None = None) -> None:
    """Store one batch of rows under its number (from 1), by default the next one."""
    last, _, later = _parts(df.sparkSession, table)
    number = max([last, *later]) + 1 if number is None else number
    if number > last and number not in later:
        _store(df.withColumn(CHANGE, F.lit(number).cast("long")), table, "change", number)


def load_parts(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """The base, and the rows of all later changes with their number in ``change_no``."""
    _, path, later = _parts(spark, table)
    base = spark.read.parquet(path)
    if later:
        return base, spark.read.parquet(*later.values())
    return base, base.limit(0).withColumn(CHANGE, F.lit(None).cast("long"))


def read_merged(spark: SparkSession, table: str, merge: Merge) -> DataFrame:
    """The current contents: ``merge`` applied to the base and the later changes."""
    return merge(*load_parts(spark, table))


def fold(spark: SparkSession, table: str, merge: Merge, share: float = 0.25) -> bool:
    """Write a new base if the changes have at least ``share`` times its rows; whether it did."""
    _, _, later = _parts(spark, table)
    if not later:
        return False
    base, changes = load_parts(spark, table)
    if changes.count() < share * base.count():
        return False
    _store(merge(base, changes), table, "base", max(later))
    return True
