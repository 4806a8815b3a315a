"""The production refresh of all serving and lookup tables, and their CSV export."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.config import DEFAULT_AS_OF, PRODUCTION_FLOORS
from oalake.plans import identifiers, journals, usage
from oalake.plans.common import parsed_once, start, table_folder
from oalake.session import work_folder
from oalake.sources import warehouse as wh


def serving_tables(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> dict[str, tuple[str, DataFrame]]:
    """The tables over works and requests: their name and content, by the job that makes them."""
    return {
        "sync_articles_by_journal_repo": ("articles_by_journal_repo", journals.sync_articles_by_journal_repo(spark, root)),
        "sync_oa_rates_by_journal_year": ("oa_rates_by_journal_year", journals.sync_oa_rates_by_journal_year(spark, root, as_of)),
        "sync_journal_requests_by_month": ("journal_requests_by_month", usage.sync_journal_requests_by_month(spark, root)),
        "replace_oa_journal_years": ("oa_journal_years", journals.replace_oa_journal_years(spark, root)),
        "replace_doaj_journal_years": ("doaj_journal_years", journals.replace_doaj_journal_years(spark, root)),
    }


def publish_serving_tables(spark: SparkSession, root: str, pages: DataFrame, warehouse: str, as_of=DEFAULT_AS_OF,
                           floors: dict[str, int] = PRODUCTION_FLOORS) -> DataFrame:
    """Replace every serving table whose new content reaches its floor, and report on all of them.

    ``pages`` are the landed id-search pages.  Content under its floor is dropped: the
    table keeps what it held, and the other tables go on.  Payloads are parsed once.
    """
    start(spark)
    report = []
    with parsed_once(spark, root, f"{warehouse.rstrip('/')}/tables/typed_works"):
        contents = serving_tables(spark, root, as_of) | {
            "load_pmc_lookup": ("pmc_lookup", identifiers.load_pmc_lookup(spark, root)),
            "load_pmc_published_versions": ("pmc_published_versions", identifiers.load_pmc_published_versions(spark, pages))}
        for target, (name, rows) in contents.items():
            with wh.staged(rows, warehouse, name) as batch:
                count, floor = batch.count(), floors[name]
                if count >= floor and name == "oa_rates_by_journal_year":
                    journals.publish_oa_rates(batch, warehouse)
                elif count >= floor:
                    wh.replace_table(batch, table_folder(warehouse, name))
            report.append((target, count, floor, count >= floor))
    return spark.createDataFrame(report, "target string, new_rows long, floor long, published boolean")


def csv_text(column: str, kind: str) -> Column:
    """A field of a CSV record: text that would be misread stands in quotes; NULL is nothing at all."""
    text = F.col(column).cast("string")
    if kind == "string":
        text = F.when((text == "") | text.rlike('[,"\\n\\r]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
    return F.coalesce(text, F.lit(""))


def csv_records(rows: DataFrame) -> DataFrame:
    """The header (``place`` 0) and every row (1) as the ``record`` of a CSV file."""
    header = rows.sparkSession.createDataFrame([(0, ",".join(rows.columns))], "place int, record string")
    return header.unionByName(rows.select(F.lit(1).alias("place"), F.concat_ws(",", *[csv_text(c, kind) for c, kind in rows.dtypes]).alias("record")))


def export_serving_tables_csv(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Write every serving table of works and requests as ``<folder>/<table>.csv``, one file with a header each.

    Returns the records of all files with the job that makes their table.  The rows are
    computed in parallel; only the finished ones, bounded by journals and years, pass
    through the one task that writes a file.  An earlier file of the same name is an
    error.  Without a folder the files go to the session's shared work folder.
    """
    folder = (folder or work_folder(start(spark), "serving-csv")).rstrip("/")
    written = []
    with parsed_once(spark, root, work_folder(spark, "typed-works")):
        for target, (name, rows) in serving_tables(spark, root, as_of).items():
            records = wh.stage(csv_records(rows), work_folder(spark, f"csv-{name}"))
            parts = f"{folder}/_{name}-{uuid.uuid4().hex}"
            records.repartition(1).sortWithinPartitions("place").select("record").write.text(parts)
            part = next(f for f in wh.names(spark, parts) if f.startswith("part-"))
            if wh.exists(spark, f"{folder}/{name}.csv"):
                raise FileExistsError(f"{folder}/{name}.csv")
            wh.rename(spark, f"{parts}/{part}", f"{folder}/{name}.csv")
            wh.remove(spark, parts)
            written.append(records.select(F.lit(target).alias("target"), "record"))
    return reduce(DataFrame.unionByName, written)
