"""Typed work records, rejects, and the version history of works.

``type_work_records`` parses each payload once and keeps a ``record_ok`` flag;
``parse_work_records`` and ``work_payload_rejects`` are its two sides, so
together they cover every non-NULL payload exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oalake.config import MAX_ITEMS, UPDATED_FLOOR
from oalake.functions import records, times
from oalake.sources.dumps import clean_text_dump

OK = "record_ok"


def type_work_records(raw: DataFrame, data_col: str = "data", carry: list[str] | tuple = (),
                      max_items: int | None = MAX_ITEMS) -> DataFrame:
    """Carried columns, the 21 typed work columns and ``record_ok``; NULL payloads are dropped.

    The parse sits behind a one-element ``explode``: its result is then a
    materialised column, so filters on ``record_ok`` or on typed fields are not
    rewritten into the scan with the parse repeated once per referenced field.
    """
    data = F.col(data_col)
    parsed = raw.where(data.isNotNull()).select(*carry, data.alias("_data"),
                                                F.explode(F.array(records.parse_records(data))).alias("_arr"))
    single = parsed.select(*carry, "_data", F.explode(F.array(
        records.with_mixed_lists(records.single_record(F.col("_arr"), F.col("_data")), F.col("_data")))).alias("_raw"))
    d, r = F.col("_data"), F.col("_raw")
    return single.select(*carry, *records.work_columns(d, r, max_items),
                         records.record_is_valid(r, max_items).alias(OK))


def parse_work_records(raw: DataFrame, data_col: str = "data", carry: list[str] | tuple = (),
                       max_items: int | None = MAX_ITEMS, on_error: str = "quarantine") -> DataFrame:
    """JSON work records to the typed 21-column work table.

    Records that do not type (see ``functions.records``) are left out; read them
    with ``work_payload_rejects``.  With ``on_error="fail"`` an invalid record
    raises instead, which costs an extra pass over the input.
    """
    typed = type_work_records(raw, data_col, carry, max_items)
    if on_error == "fail":
        bad = typed.where(~F.col(OK)).limit(1).count()
        if bad:
            raise ValueError("work records that do not type were found")
    return typed.where(F.col(OK)).drop(OK)


def work_payload_rejects(raw: DataFrame, data_col: str = "data", carry: list[str] | tuple = ("id",),
                         max_items: int | None = MAX_ITEMS) -> DataFrame:
    """Rows whose non-NULL payload does not type as a work record (carried columns only)."""
    typed = type_work_records(raw, data_col, carry, max_items)
    return typed.where(~F.col(OK)).select(*carry)


def pub_works(pub: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Typed works of the ``pub`` row store's payloads."""
    payloads = pub.select(*carry, "response_jsonb")
    return parse_work_records(payloads, "response_jsonb", carry)


def change_lines(api_changes: DataFrame) -> DataFrame:
    """Dump lines of change files, repaired: blank lines dropped, backslashes halved."""
    lines = api_changes.select("file_name", "line_no", F.col("line").alias("data"))
    return clean_text_dump(lines, "data")


def build_work_history(api_changes: DataFrame, max_items: int | None = MAX_ITEMS,
                       columns: list[str] = records.WORK_COLUMNS) -> DataFrame:
    """One typed version per (``doi``, ``updated``) from overlapping change-file dumps.

    Consecutive files overlap, so most versions arrive more than once.  Lines that
    do not type, or lack a DOI or ``updated``, are not versions.  Of several lines
    for one (doi, updated) the one from the latest file (then the highest line
    number) wins.  The choice is an aggregate, not a window, so a DOI with very
    many versions does not funnel into one task.  Only ``columns`` are shuffled.
    """
    typed = parse_work_records(change_lines(api_changes), "data", ["file_name", "line_no"], max_items)
    typed = typed.where(F.col("doi").isNotNull() & F.col("updated").isNotNull())
    payload = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col("file_name"), F.col("line_no"))
    best = (typed.groupBy("doi", "updated")
            .agg(F.max_by(payload, order).alias("v")))
    return best.select(*[F.col("v")[c].alias(c) for c in columns])


def payload_quality_counts(pub: DataFrame, as_of, floor: str = UPDATED_FLOOR) -> DataFrame:
    """One row of data-quality counters over the ``pub`` row store, in one pass.

    ``rows`` all rows; ``null_payloads`` rows without a payload;
    ``rejected_payloads`` payloads that do not type as a work record;
    ``sentinel_updated`` rows whose ``updated`` is NULL or not after the floor;
    ``changed_after_run`` rows whose ``last_changed_date`` is after ``as_of``;
    ``missing_status`` typed works without ``oa_status``; ``future_years`` typed
    works whose year reads as an integer after the run's year.
    """
    data = F.col("response_jsonb")
    parsed = pub.select("updated", "last_changed_date", "response_jsonb").select(
        "updated", "last_changed_date", data.alias("_data"),
        F.explode(F.array(records.parse_records(data))).alias("_arr"))
    parsed = parsed.withColumn("_raw", F.explode(F.array(
        records.with_mixed_lists(records.single_record(F.col("_arr"), F.col("_data")), F.col("_data")))))
    raw = F.col("_raw")
    typed = parsed.select("updated", "last_changed_date", F.col("_data").isNull().alias("_null"),
                          records.record_is_valid(raw).alias("_ok"), raw["oa_status"].alias("_status"),
                          raw["year"].try_cast("int").alias("_year"))
    ok = F.col("_ok") & ~F.col("_null")
    max_year = times.as_datetime(as_of).year
    return typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_null"), 1)).alias("null_payloads"),
        F.count(F.when(~F.col("_null") & ~F.col("_ok"), 1)).alias("rejected_payloads"),
        F.count(F.when(~F.coalesce(F.col("updated") > times.ts(floor), F.lit(False)), 1)).alias("sentinel_updated"),
        F.count(F.when(F.col("last_changed_date") > times.ts(as_of), 1)).alias("changed_after_run"),
        F.count(F.when(ok & F.col("_status").isNull(), 1)).alias("missing_status"),
        F.count(F.when(ok & (F.col("_year") > max_year), 1)).alias("future_years"),
    ).select(times.ts(as_of).alias("time"), "*")
