"""Gzip JSON Lines feeds and their manifest rows.

A feed is a directory of gzip text parts, one payload per line, written
unchanged; the concatenation of the parts is itself a valid gzip file.  The
manifest row (name, lines, uncompressed bytes, time) is gathered with
``observe`` while the feed is written, so the payloads are scanned once.
"""

from __future__ import annotations

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oalake.functions import times
from oalake.sources import warehouse as wh

WEEKLY_PREFIX = "changed_dois_with_versions"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("bytes", T.LongType()),
    T.StructField("updated", T.TimestampNTZType()),
])


def weekly_feed_name(as_of, days: int = 9) -> str:
    start = times.minus(as_of, days=days)
    return f"{WEEKLY_PREFIX}_{times.stamp(start)}_to_{times.stamp(as_of)}.jsonl"


def daily_feed_name(as_of) -> str:
    return f"{WEEKLY_PREFIX}_{times.stamp(as_of)}.jsonl"


def feed_time(name: str) -> datetime:
    """The run time in a feed's name."""
    return datetime.strptime(name.rsplit("_", 1)[1].split(".")[0], "%Y-%m-%dT%H%M%S")


def snapshot_name(prefix: str, as_of) -> str:
    return f"{prefix}_snapshot_{times.stamp(as_of)}.jsonl"


def feed_of(name_col):
    """The feed a time-stamped name belongs to: the text before its last underscore."""
    return F.regexp_extract(name_col, r"^(.*)_[^_]*$", 1)


def manifest_columns(data_col: str = "data"):
    """Aggregates giving a feed's line count and uncompressed size (newlines included)."""
    return [F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.octet_length(F.col(data_col)) + 1), F.lit(0)).cast("long").alias("bytes")]


def feed_manifest(df: DataFrame, name: str, as_of, data_col: str = "data") -> DataFrame:
    """One row: the feed's name, lines, bytes and time."""
    return df.agg(*manifest_columns(data_col)).select(
        F.lit(name).alias("name"), "lines", "bytes", times.ts(as_of).alias("updated"))


def is_complete(spark: SparkSession, root: str, name: str) -> bool:
    return wh.exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS")


def claim_feed_name(spark: SparkSession, root: str, name: str, more: bool = False) -> str | None:
    """Reserve a name that no other run has written or will write.

    A published name is never written again.  With ``more`` later lines get a file of
    their own (``.part2``, ``.part3`` ... before the ending); otherwise the result is
    None.  A name that a failed run left incomplete is passed over.
    """
    stem, dot, ending = name.rpartition(".")
    for k in count(1):
        part = name if k == 1 else f"{stem}.part{k}{dot}{ending}"
        if is_complete(spark, root, part):
            if not more:
                return None
        elif not wh.exists(spark, f"{root.rstrip('/')}/{part}") and wh.claim(spark, f"{root.rstrip('/')}/_claims/{part}"):
            return part


def write_jsonl_feed(df: DataFrame, root: str, name: str, as_of, data_col: str = "data",
                     feed: str | None = None) -> dict:
    """Write payloads as gzip JSON Lines under ``root/name`` and return the manifest row.

    The name must be new (see ``claim_feed_name``); what is published is never
    overwritten.  The gzip level is the cluster's codec setting
    (``zlib.compress.level`` in the Hadoop configuration).
    """
    obs = Observation(f"feed_{abs(hash((root, name))) % 10**9}")
    observed = df.select(F.col(data_col).alias("value")).observe(
        obs, F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0)).cast("long").alias("bytes"))
    observed.write.mode("errorifexists").option("compression", "gzip").text(f"{root.rstrip('/')}/{name}")
    metrics = obs.get
    return {"feed": feed if feed is not None else name.rsplit("_", 1)[0], "name": name,
            "lines": int(metrics.get("lines", 0)), "bytes": int(metrics.get("bytes", 0) or 0),
            "updated": times.as_datetime(as_of)}


def manifest_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in MANIFEST_SCHEMA.fields) for r in rows],
                                 MANIFEST_SCHEMA)


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a written feed back as ``data`` lines."""
    return spark.read.text(f"{root.rstrip('/')}/{name}").withColumnRenamed("value", "data")
