"""Comparing Spark results with DuckDB reference results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["api_live", "api_history", "pub", "api_changes", "export_marks", "work_queue", "repo_scrapes", "repo_endpoints", "refresh_results",
          "pdf_checks", "doaj_journals", "doaj_csv", "request_log", "run_events", "pmc_id_map"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    recs = [tuple(_norm(v) for v in r) for r in df.collect()]
    return cols, sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> str | None:
    """None when both sides hold the same bag of rows, else a short description."""
    cols, got = spark_rows(spark_df)
    ref = duckdb_frame(sql, folder)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return f"reference lacks columns {missing}"
    want = rows_of(ref, cols)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    return (f"rows spark={len(got)} reference={len(want)}; only in spark: {sorted(gs - ws, key=str)[:limit]}; "
            f"only in reference: {sorted(ws - gs, key=str)[:limit]}")
