"""Journal rollups synced into serving tables, and the journal-directory reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.config import DEFAULT_AS_OF
from oalake.functions import times
from oalake.operators import directory, merge, rollups
from oalake.plans.common import (append_series, current_or_input, pub_works, replace_whole, series_path, start,
                                 sync_serving, table, table_folder)
from oalake.plans.feeds import apply_work_updates
from oalake.session import work_folder
from oalake.sources import csv as csv_io
from oalake.sources import warehouse as wh

CHANGE_LOG = "doaj_directory_changes"


def sync_articles_by_journal_repo(spark: SparkSession, root: str, warehouse: str | None = None,
                                  min_rows: int = 0) -> DataFrame:
    """Exact distinct articles per (journal, repository endpoint), synced into the serving table.

    With a warehouse, the batch is staged, checked against ``min_rows``, and the
    serving table becomes exactly the batch's keys in one swap.
    """
    start(spark)
    batch = rollups.articles_by_journal_repo(pub_works(spark, root))
    return sync_serving(batch, warehouse, "articles_by_journal_repo", ["issn_l", "endpoint_id"], min_rows)


def sync_oa_rates_by_journal_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None,
                                  min_rows: int = 0) -> DataFrame:
    """Works per (journal, year, status), replacing the serving table together with the rates that follow from it."""
    start(spark)
    batch = rollups.dois_by_journal_year_status(pub_works(spark, root), as_of)
    return publish_oa_rates(batch, warehouse, min_rows) if warehouse else batch


def publish_oa_rates(counts: DataFrame, warehouse: str, min_rows: int = 0) -> DataFrame:
    """Publish counts and the rates computed from them as one table version, so readers never see them apart.

    The version's ``part`` column is ``counts`` or ``rates``; see ``published_oa_rates``.
    """
    folder = table_folder(warehouse, "oa_rates_by_journal_year")
    with wh.staged(counts, warehouse, "oa_rates") as batch:
        merge.require_min_rows(batch, min_rows, folder)
        rates = rollups.oa_rates_by_journal_year(batch).withColumn("part", F.lit("rates"))
        wh.replace_table(batch.withColumn("part", F.lit("counts")).unionByName(rates, allowMissingColumns=True), folder, partition_by=["part"])
    return published_oa_rates(counts.sparkSession, warehouse, "counts").select(counts.columns)


def published_oa_rates(spark: SparkSession, warehouse: str, part: str) -> DataFrame:
    """The live ``counts`` or ``rates`` by journal and year."""
    rows = wh.read_current(spark, table_folder(warehouse, "oa_rates_by_journal_year")).where(F.col("part") == part)
    return rows.drop("part", "oa_status") if part == "rates" else rows.select("issn_l", "year", "oa_status", "num_dois")


def refresh_rates_after_ingest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Apply the last two days' work updates, then bring the published journal rates in line with the live table.

    Returns every (journal, year, status) whose number the refresh changed, with the old
    and the new one.  On a new warehouse the rates start from ``api_live``; without a
    warehouse the tables go to the session's shared work folder.
    """
    warehouse = warehouse or work_folder(start(spark), "rates-after-ingest")
    if wh.current_version(spark, table_folder(warehouse, "oa_rates_by_journal_year")) is None:
        publish_oa_rates(rollups.dois_by_journal_year_status(table(spark, root, "api_live"), as_of), warehouse)
    keys = ["issn_l", "year", "oa_status"]
    old = published_oa_rates(spark, warehouse, "counts").withColumnRenamed("num_dois", "old_num_dois")
    live = apply_work_updates(spark, root, warehouse, as_of)["live"]
    new = publish_oa_rates(rollups.dois_by_journal_year_status(live, as_of), warehouse).withColumnRenamed("num_dois", "new_num_dois")
    return old.join(new, keys, "full").where(~F.col("old_num_dois").eqNullSafe(F.col("new_num_dois"))).select(*keys, "old_num_dois", "new_num_dois")


def oa_rates_by_journal_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per journal and year: works, works per status, and the share not closed."""
    start(spark)
    return rollups.oa_rates_by_journal_year(rollups.dois_by_journal_year_status(pub_works(spark, root), as_of))


def replace_oa_journal_years(spark: SparkSession, root: str, warehouse: str | None = None,
                             min_rows: int = 0) -> DataFrame:
    """Journal-years in which the journal is open access, replacing the stored table whole."""
    start(spark)
    return replace_whole(rollups.oa_journal_years(pub_works(spark, root)), warehouse, "oa_journal_years", min_rows)


def replace_doaj_journal_years(spark: SparkSession, root: str, warehouse: str | None = None,
                               min_rows: int = 0) -> DataFrame:
    """Journal-years in which the journal is in the OA directory, replacing the stored table whole."""
    start(spark)
    return replace_whole(rollups.doaj_journal_years(pub_works(spark, root)), warehouse, "doaj_journal_years",
                         min_rows)


def start_years_from_works(works: DataFrame, as_of) -> DataFrame:
    return rollups.journal_oa_start_year_from_works(works, as_of)


def journal_oa_start_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First year of each journal's final unbroken run of OA publishing years."""
    start(spark)
    return start_years_from_works(pub_works(spark, root), as_of)


def log_start_year_changes(spark: SparkSession, root: str, old_start_years: DataFrame | None = None,
                           as_of=DEFAULT_AS_OF, warehouse: str | None = None, works: DataFrame | None = None) -> DataFrame:
    """Journals whose OA start year changed since the stored run, with a heartbeat row.

    ``old_start_years`` (issn_l, oa_year) is the previous run's table; by default
    the stored table in the warehouse.  ``works`` are the typed works, by default those
    of ``pub``.  With a warehouse the change log is appended and the stored start years are replaced by the new ones.
    """
    start(spark)
    new = start_years_from_works(pub_works(spark, root) if works is None else works, as_of)
    if old_start_years is None:
        stored = wh.read_current(spark, f"{warehouse.rstrip('/')}/tables/start_years") if warehouse else None
        old_start_years = stored if stored is not None else spark.createDataFrame([], "issn_l string, oa_year int")
    log = rollups.start_year_change_log(old_start_years, new, as_of)
    if warehouse:
        log = append_series(log, warehouse, "start_year_changes")
        replace_whole(new, warehouse, "start_years")
    return log


def typed_directory_download(spark: SparkSession, root: str, download_path: str | None = None) -> DataFrame:
    """The new directory download in the stored directory's shape.

    By default the landed ``doaj_csv`` table; with ``download_path`` the
    downloaded CSV file itself, read by header names (plain or gzip).
    """
    if download_path:
        rows = csv_io.read_csv_columns(spark, download_path, csv_io.DOAJ_HEADERS, csv_io.DOAJ_TYPES)
        return directory.keepable(rows)
    return directory.typed_download(table(spark, root, "doaj_csv"))


def match_doaj_journals(spark: SparkSession, root: str, download_path: str | None = None) -> DataFrame:
    """Pairs of stored and newly downloaded directory rows that denote the same journal."""
    start(spark)
    pairs = directory.match_journals(table(spark, root, "doaj_journals"),
                                     typed_directory_download(spark, root, download_path))
    return pairs.drop("_rank")


def update_directory(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None,
                     min_rows: int = 0, download_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The directory after reconciling with the download, and the start-year changes this makes.

    With a warehouse the run starts from the directory that the last one stored,
    replaces it in one swap (``min_rows`` guards against an empty or truncated
    download) and appends the changes to the change log.
    """
    start(spark)
    old = current_or_input(spark, root, "doaj_journals", warehouse)
    new = directory.reconcile_journals(old, typed_directory_download(spark, root, download_path))
    new = replace_whole(new, warehouse, "doaj_journals", min_rows)
    return new, append_series(directory.directory_change_log(old, new, as_of), warehouse, CHANGE_LOG)


def reconcile_doaj_journals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None,
                            min_rows: int = 0, download_path: str | None = None) -> DataFrame:
    """The directory after reconciling with the download; see ``update_directory``."""
    return update_directory(spark, root, as_of, warehouse, min_rows, download_path)[0]


def log_doaj_directory_changes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None,
                               min_rows: int = 0, download_path: str | None = None) -> DataFrame:
    """Start-year changes between the stored and the reconciled directory, by print and electronic ISSN."""
    return update_directory(spark, root, as_of, warehouse, min_rows, download_path)[1]


def directory_start_year_conflicts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Journals that the directory lists as fully open since a year but that still have closed works from then on."""
    start(spark)
    return directory.start_year_conflicts(table(spark, root, "doaj_journals"), pub_works(spark, root), as_of)


def directory_update_cycle(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                           warehouse: str | None = None) -> DataFrame:
    """The change log after two daily updates with the same download.

    The second update starts from the directory that the first one stored, so it
    logs no change again.  Without a warehouse the tables go to the session's
    shared work folder.
    """
    warehouse = warehouse or work_folder(start(spark), "directory-updates")
    for run in (as_of, times.minus(as_of, days=-1)):
        update_directory(spark, root, run, warehouse)
    return spark.read.parquet(series_path(warehouse, CHANGE_LOG))
