"""Idempotent micro-batch outputs.

``foreachBatch`` runs at least once per batch id.  Outputs are therefore
written under a ``batch_id`` partition with dynamic partition overwrite: a
replayed batch rewrites exactly its own partitions and nothing else, and a
finished batch can be recognised and kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | tuple = ()) -> None:
    """Write one micro-batch's rows under ``batch_id`` (replacing only that batch's partitions)."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, BATCH).parquet(folder))


def read_batches(spark: SparkSession, folder: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All written batches (optionally only those before a batch id), or None if nothing was written."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema) if schema else None
    df = spark.read.option("basePath", folder).parquet(folder)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df
