"""Reading stored tables.

Tables live as Parquet under a root folder, one dataset per name
(``<root>/<name>.parquet``).  Reads are lazy; Catalyst prunes columns and
pushes filters into the scan, so callers select and filter freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, source: str, columns: list[str] | None = None,
               predicate: Column | str | None = None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Bulk-read chosen columns and rows of a stored table.

    ``source`` is a path for file formats, or a table name for ``fmt="jdbc"``
    (then ``options`` carries ``url`` and, for parallel reads,
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``).
    The predicate is applied before the projection so both reach the scan.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.option("dbtable", source).load() if fmt == "jdbc" else reader.load(source)
    if predicate is not None:
        df = df.where(predicate)
    if columns:
        df = df.select(*columns)
    return df
