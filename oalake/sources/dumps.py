"""Database text dumps of JSON documents.

A row-store text dump escapes every backslash by doubling it.  ``clean_text_dump``
undoes that and drops blank lines.  It is not idempotent: apply it only to dump
lines, never to JSON that Spark wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK_LINE = r"^\s*$"


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """One document per line into a single string column, ``data``."""
    return spark.read.text(path).withColumnRenamed("value", "data")


def undo_dump_escaping(line: Column) -> Column:
    """Halve doubled backslashes."""
    return F.replace(line, F.lit("\\\\"), F.lit("\\"))


def clean_text_dump(lines: DataFrame, column: str = "data") -> DataFrame:
    """Drop blank and white-space lines, then halve doubled backslashes."""
    col = F.col(column)
    return (lines.where(col.isNotNull() & ~col.rlike(BLANK_LINE))
            .withColumn(column, undo_dump_escaping(col)))
