"""Publishing results to stored tables.

Parquet has no transactions, so a table is a folder of complete versions.  A
version is named by its write time (zero-padded, so names sort in time order)
and becomes live when a ``_COMMITTED`` marker is created inside it, a single
atomic file create on HDFS and object stores alike.  The live version is the
newest committed one.  ``replace_table`` writes a new version in full, checks
it, and only then commits it, so a failure at any step leaves the previous
version live; uncommitted versions are never read.  Versions are kept;
``expired_versions`` lists those past retention, and nothing is deleted.  Series
tables are appended to.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.operators.merge import require_min_rows

COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def _touch(spark: SparkSession, path: str) -> None:
    fs, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path), False).close()


def commit(spark: SparkSession, path: str) -> None:
    """Make a completely written folder count."""
    _touch(spark, f"{path}/{COMMITTED}")


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, so that only one run gets it."""
    fs, jvm = _fs(spark, path)
    return bool(fs.createNewFile(jvm.org.apache.hadoop.fs.Path(path)))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder.  Only for what the calling run wrote itself."""
    fs, jvm = _fs(spark, path)
    fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)


def rename(spark: SparkSession, path: str, target: str) -> None:
    fs, jvm = _fs(spark, path)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"{path} could not be renamed to {target}")


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    if not exists(spark, folder):
        return []
    fs, jvm = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))]


def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed version of a table, or None."""
    base = table.rstrip("/")
    if not exists(spark, base):
        return None
    fs, jvm = _fs(spark, base)
    names = sorted((st.getPath().getName() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(base))
                    if st.isDirectory() and st.getPath().getName().startswith("v-")), reverse=True)
    for name in names:
        if exists(spark, f"{base}/{name}/{COMMITTED}"):
            return f"{base}/{name}"
    return None


def expired_versions(spark: SparkSession, table: str, keep: int = 2) -> list[str]:
    """Version folders past retention: committed ones beyond the newest ``keep``, and
    uncommitted ones older than the live version (abandoned writes).  Lists; never deletes."""
    base = table.rstrip("/")
    if not exists(spark, base):
        return []
    fs, jvm = _fs(spark, base)
    names = sorted((st.getPath().getName() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(base))
                    if st.isDirectory() and st.getPath().getName().startswith("v-")), reverse=True)
    committed = [n for n in names if exists(spark, f"{base}/{n}/{COMMITTED}")]
    if not committed:
        return []
    live = committed[0]
    stale = committed[keep:] + [n for n in names if n not in committed and n < live]
    return sorted(f"{base}/{n}" for n in stale)


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The live version of a table, or None (or an empty frame of ``schema``) if never published."""
    version = current_version(spark, table)
    if version is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(version)


def replace_table(df: DataFrame, table: str, min_rows: int = 0,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Swap a table's whole content, all or nothing, and return the new version.

    The batch is written to a fresh version folder first, so it is evaluated
    once and later reads see exactly what was published.  The guard counts the
    written rows; below ``min_rows`` the version is never committed.
    """
    spark = df.sparkSession
    name = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = spark.read.parquet(path)
    require_min_rows(written, min_rows, what=table)
    _touch(spark, f"{path}/{COMMITTED}")
    return written


def append(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a series table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)



def stage(df: DataFrame, folder: str) -> DataFrame:
    """Freeze a lazily defined set by writing it, and read the written copy back.

    Later steps then see the same rows even if the inputs change meanwhile, and
    the lineage is cut (a lost executor recomputes from the written copy).
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


@contextmanager
def staged(df: DataFrame, warehouse: str, purpose: str):
    """``stage`` in the warehouse for the length of a block; the copy is deleted after it."""
    folder = f"{warehouse.rstrip('/')}/staging/{purpose}-{uuid.uuid4().hex}"
    try:
        yield stage(df, folder)
    finally:
        remove(df.sparkSession, folder)


READY = "_READY"
APPLIED = "_APPLIED"


def _apply_stage(spark: SparkSession, table: str, stage_path: str, partition_col: str, schema=None) -> None:
    # An explicit schema keeps the partition column's type even when the stage
    # holds only the partition of NULL values (which alone would infer as void).
    reader = spark.read if schema is None else spark.read.schema(schema)
    staged = reader.parquet(stage_path)
    (staged.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table))
    _touch(spark, f"{stage_path}/{APPLIED}")


def recover_partitions(spark: SparkSession, table: str, staging: str, partition_col: str) -> int:
    """Re-apply staged partition rewrites that were fully staged but not applied; returns how many."""
    if not exists(spark, staging):
        return 0
    fs, jvm = _fs(spark, staging)
    prefix = f"{table.rstrip('/').rsplit('/', 1)[-1]}-"
    pending = sorted(st.getPath().getName() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
                     if st.isDirectory() and st.getPath().getName().startswith(prefix))
    applied = 0
    schema = spark.read.parquet(table).schema if exists(spark, table) else None
    for name in pending:
        path = f"{staging.rstrip('/')}/{name}"
        if exists(spark, f"{path}/{READY}") and not exists(spark, f"{path}/{APPLIED}"):
            _apply_stage(spark, table, path, partition_col, schema)
            applied += 1
    return applied


def replace_partitions(new_rows: DataFrame, table: str, partition_col: str, merge, staging: str) -> DataFrame:
    """Rewrite only the partitions of ``table`` that ``new_rows`` touch.

    Each touched partition becomes ``merge(old_rows_of_those_partitions,
    new_rows)``; untouched partitions are not read or written.  The merged
    partitions are first staged in full (marked ``_READY``), then swapped in with
    dynamic partition overwrite and marked ``_APPLIED``.  A run that dies during
    the swap leaves a ready, unapplied stage, which ``recover_partitions`` (called
    here first) applies again, so no partition is lost.
    """
    spark = new_rows.sparkSession
    recover_partitions(spark, table, staging, partition_col)
    touched = new_rows.select(F.col(partition_col).alias("_touched")).distinct()
    if exists(spark, table):
        stored = spark.read.parquet(table)
        # Null-safe, so the partition of NULL values keeps its earlier rows too.
        old = stored.join(touched, stored[partition_col].eqNullSafe(touched["_touched"]), "left_semi")
        merged = merge(old, new_rows)
    else:
        merged = new_rows
    name = table.rstrip("/").rsplit("/", 1)[-1]
    stage_path = f"{staging.rstrip('/')}/{name}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    merged.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(stage_path)
    _touch(spark, f"{stage_path}/{READY}")
    _apply_stage(spark, table, stage_path, partition_col, merged.schema)
    remove(spark, stage_path)
    return spark.read.parquet(table)
