"""Shared pieces of the jobs: table access, typed works, publishing helpers."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake import session
from oalake.functions import records
from oalake.operators import merge, works
from oalake.sources import changes
from oalake.sources import warehouse as wh
from oalake.sources.tables import read_table


def start(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on (UTC, adaptive execution)."""
    return session.prepare(spark)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Session setting naming a published typed-works table (see ``materialize_works``).
WORKS_TABLE_CONF = "spark.oalake.worksTable"
_LATEST_BY_ID = partial(merge.replace_by_latest_change, keys=["id"])


def pub_works(spark: SparkSession, root: str, carry=()) -> DataFrame:
    """Typed works of ``pub`` (quarantined and NULL payloads left out).

    When the session names a typed-works table under ``spark.oalake.worksTable``
    (written by ``materialize_works`` from the same ``pub``), its columns are read
    instead of parsing every payload again, so each rollup scans only the typed
    columns it uses.
    """
    stored = spark.conf.get(WORKS_TABLE_CONF, None)
    if stored and wh.exists(spark, stored):
        return stored_works(spark, stored).select(*carry, *records.WORK_COLUMNS)
    return works.pub_works(table(spark, root, "pub"), carry)


def stored_works(spark: SparkSession, folder: str) -> DataFrame:
    """The typed works (with ``id``) that ``materialize_works`` keeps under ``folder``."""
    return changes.read_merged(spark, folder, _LATEST_BY_ID).where(works.OK).drop(works.OK, "digest")


def materialize_works(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Keep the typed works of ``pub`` in a table under ``folder``, parsing only new and changed payloads.

    Every payload's digest is stored beside its typed columns, also when the payload was
    rejected.  A refresh parses the rows whose digest is not stored, marks those that
    lost their payload, and writes both as one small change.
    """
    start(spark)
    payloads = table(spark, root, "pub").select("id", "response_jsonb", F.sha2("response_jsonb", 256).alias("digest")).where("digest IS NOT NULL")

    def typed(rows: DataFrame) -> DataFrame:
        return works.type_work_records(rows, "response_jsonb", ["id", "digest"])

    if not wh.exists(spark, folder):
        changes.start_table(typed(payloads), folder)
        return stored_works(spark, folder)
    held = changes.read_merged(spark, folder, _LATEST_BY_ID).select("id", "digest").where("digest IS NOT NULL")
    new = typed(payloads.join(held, ["id", "digest"], "left_anti"))
    gone = held.join(payloads, "id", "left_anti").select("id", F.lit(False).alias(works.OK))
    changes.add_change(new.unionByName(gone, allowMissingColumns=True), folder)
    changes.fold(spark, folder, _LATEST_BY_ID)
    return stored_works(spark, folder)


@contextmanager
def parsed_once(spark: SparkSession, root: str, folder: str):
    """Let all jobs in the block read one typed-works table, refreshed under ``folder`` unless the session names one."""
    if spark.conf.get(WORKS_TABLE_CONF, None):
        yield
        return
    materialize_works(spark, root, folder)
    spark.conf.set(WORKS_TABLE_CONF, folder)
    try:
        yield
    finally:
        spark.conf.unset(WORKS_TABLE_CONF)


def history(spark: SparkSession, root: str, columns: list[str] = records.WORK_COLUMNS) -> DataFrame:
    """The version history built from the change-file dumps in ``api_changes``."""
    return works.build_work_history(table(spark, root, "api_changes"), columns=columns)


def series_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/series/{name}"


def table_folder(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/tables/{name}"


def current_or_input(spark: SparkSession, root: str, name: str, warehouse: str | None) -> DataFrame:
    """The table as the last run stored it in the warehouse; before any run, the input table."""
    stored = wh.read_current(spark, table_folder(warehouse, name)) if warehouse else None
    return table(spark, root, name) if stored is None else stored


def append_series(df: DataFrame, warehouse: str | None, name: str) -> DataFrame:
    """Append metric rows to a time series when a warehouse is given; returns the rows."""
    if warehouse:
        staged = wh.stage(df, f"{warehouse.rstrip('/')}/staging/{name}-{uuid.uuid4().hex}")
        wh.append(staged, series_path(warehouse, name))
        return staged
    return df


def upsert_series(df: DataFrame, warehouse: str | None, name: str, keys: list[str]) -> DataFrame:
    """Upsert metric rows into a keyed series (rewritten as a new version)."""
    if not warehouse:
        return df
    folder = table_folder(warehouse, name)
    spark = df.sparkSession
    staged = wh.stage(df, f"{warehouse.rstrip('/')}/staging/{name}-{uuid.uuid4().hex}")
    current = wh.read_current(spark, folder)
    new = staged if current is None else merge.upsert(current, staged, keys)
    wh.replace_table(new, folder)
    return staged


def sync_serving(df: DataFrame, warehouse: str | None, name: str, keys: list[str], min_rows: int = 0) -> DataFrame:
    """Sync a serving table to exactly the batch's keys, all or nothing, behind a row floor."""
    if not warehouse:
        return df
    spark = df.sparkSession
    folder = table_folder(warehouse, name)
    with wh.staged(df, warehouse, name) as batch:
        merge.require_min_rows(batch, min_rows, name)
        current = wh.read_current(spark, folder)
        return wh.replace_table(batch if current is None else merge.sync_table(current, batch, keys), folder, min_rows=min_rows)


def append_new_times(df: DataFrame, warehouse: str, name: str) -> None:
    """Append the metric rows whose ``time`` the series does not hold yet."""
    held = f"{series_path(warehouse, name)}"
    spark = df.sparkSession
    with wh.staged(df, warehouse, name) as batch:
        if wh.exists(spark, held):
            batch = batch.join(spark.read.parquet(held).select("time").distinct(), "time", "left_anti").select(batch.columns)
        wh.append(batch, held)


def replace_whole(df: DataFrame, warehouse: str | None, name: str, min_rows: int = 0) -> DataFrame:
    """Replace a stored table whole, behind a row floor; returns the published rows."""
    if not warehouse:
        return df
    return wh.replace_table(df, table_folder(warehouse, name), min_rows=min_rows)
