"""Intermediate tables in the cluster's shared folder, and global row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oalake.session import work_folder


def partitions(spark: SparkSession) -> int:
    """The session's shuffle width, which also sets how finely hot groups are salted."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later steps read files that every executor can reach,
    so a lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """Mark a stored table of a few columns for a broadcast join if it has at most ``most_rows`` (about 100 MB).

    The other side then needs no shuffle.  A larger table is joined by shuffling both.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def numbered(df: DataFrame, order: list[str], size: Column | None = None) -> DataFrame:
    """Add ``position``: how many rows (or how much ``size``) come before each row in ``order``.

    Rows are range-partitioned and sorted, so no task holds more than its range.
    Only one total per partition meets in one place.  ``order`` should end in a
    column that tells rows of one hot value apart; otherwise they share a task.
    """
    spread = (df.repartitionByRange(partitions(df.sparkSession), *order).sortWithinPartitions(*order)
              .withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_row", 33)))
    if size is None:
        rows = stored(spread, "numbered").withColumn("_before", F.col("_row").bitwiseAND((1 << 33) - 1))
        total = F.count("*")
    else:
        rows = stored(spread.withColumn("_size", size), "numbered")
        within = Window.partitionBy("_part").orderBy("_row")
        total = F.sum("_size")
        rows = rows.withColumn("_before", F.sum("_size").over(within) - F.col("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_part").agg(total.alias("_total"))
              .select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    return (rows.join(starts, "_part").withColumn("position", F.col("_start") + F.col("_before"))
            .drop("_row", "_part", "_before", "_start", "_size"))
