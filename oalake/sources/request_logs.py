"""Hourly request-log files.

Each day has 24 gzip files named ``YYYY-MM-DD-HH.tsv.gz``.  Before the layout
change day they sit flat in the log root; from then on under ``dt=YYYY-MM-DD/``.
Reading the root plainly would treat ``dt=`` as a partition column and skip the
flat files, so paths are listed per day and only existing ones are read.  Gzip
files do not split, so callers repartition after reading large days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.functions import times

LAYOUT_CHANGE_DAY = dt.date(2019, 8, 17)
FILE_DAY = r"([0-9]{4}-[0-9]{2}-[0-9]{2})-[0-9]{2}\.tsv\.gz$"


def hour_file(day: dt.date, hour: int) -> str:
    """Relative path of one hour's file under the log root."""
    name = f"{day.isoformat()}-{hour:02d}.tsv.gz"
    return name if day < LAYOUT_CHANGE_DAY else f"dt={day.isoformat()}/{name}"


def hour_files(days) -> list[str]:
    return [hour_file(times.as_date(d), h) for d in days for h in range(24)]


def _existing(spark: SparkSession, root: str, relative: list[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)

    def names(folder) -> set[str]:
        return {status.getPath().getName() for status in fs.listStatus(folder)} if fs.exists(folder) else set()

    top = names(base)
    found = top | {f"{day}/{name}" for day in {rel.split("/")[0] for rel in relative if "/" in rel} & top
                   for name in names(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{day}"))}
    return [f"{root.rstrip('/')}/{rel}" for rel in relative if rel in found]


def read_hourly_logs(spark: SparkSession, root: str, days) -> DataFrame:
    """Lines of the given days' hourly files as (``file_name``, ``line``); missing hours are skipped."""
    paths = _existing(spark, root, hour_files(days))
    if not paths:
        return spark.createDataFrame([], "file_name string, line string")
    raw = spark.read.text(paths).withColumnRenamed("value", "line")
    named = raw.select(F.regexp_extract(F.col("_metadata.file_path"), r"((dt=[0-9-]+/)?[^/]+)$", 1)
                       .alias("file_name"), "line")
    return named


def read_log_root(spark: SparkSession, root: str) -> DataFrame:
    """Every log file under the root, both layouts, as (``file_name``, ``line``)."""
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.tsv.gz")
           .text(root).withColumnRenamed("value", "line"))
    return raw.select(F.regexp_extract(F.col("_metadata.file_path"), r"((dt=[0-9-]+/)?[^/]+)$", 1)
                      .alias("file_name"), "line")


def file_day(file_name_col):
    """The day in a log file name, as a date."""
    text = F.regexp_extract(file_name_col, FILE_DAY, 1)
    return F.when(text != "", text).try_cast("date")
