"""PubMed Central id jobs: the DOI lookup, published versions and publication dates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.config import DEFAULT_PMC_ENDPOINT_NAME, DEFAULT_PMC_PMH_PREFIX
from oalake.operators import identifiers
from oalake.plans.common import replace_whole, start, table, table_folder
from oalake.sources import warehouse as wh


def load_pmc_lookup(spark: SparkSession, root: str, warehouse: str | None = None, min_rows: int = 0) -> DataFrame:
    """The DOI to PubMed Central id lookup from the landed id file, both ids lower-cased.

    With a warehouse the stored lookup is replaced whole, and only if the file
    holds at least ``min_rows`` rows.
    """
    start(spark)
    return replace_whole(identifiers.normalize_pmc_ids(table(spark, root, "pmc_id_map")), warehouse,
                         "pmc_lookup", min_rows)


def load_pmc_published_versions(spark: SparkSession, pages: DataFrame, warehouse: str | None = None,
                                min_rows: int = 0) -> DataFrame:
    """PubMed Central ids with a published version, flattened from landed id-search pages (column ``page``)."""
    start(spark)
    return replace_whole(identifiers.flatten_id_pages(pages), warehouse, "pmc_published_versions", min_rows)


def pmc_published_dates(spark: SparkSession, root: str, endpoint_name: str = DEFAULT_PMC_ENDPOINT_NAME,
                        prefix: str = DEFAULT_PMC_PMH_PREFIX, known: DataFrame | None = None,
                        warehouse: str | None = None) -> DataFrame:
    """Publication dates of live PubMed Central ids from the archive repository's records.

    With a warehouse, only ids that its table does not have yet are returned and added.
    """
    start(spark)
    lookup = identifiers.normalize_pmc_ids(table(spark, root, "pmc_id_map"))
    endpoints = table(spark, root, "repo_endpoints").where(F.col("repo_name") == endpoint_name).select("id")
    found = identifiers.pmc_published_dates(lookup, table(spark, root, "repo_scrapes"), endpoints, prefix, known)
    folder = warehouse and table_folder(warehouse, "pmc_published_dates")
    stored = wh.read_current(spark, folder) if folder else None
    if stored is not None:
        found = found.join(stored.select("pmcid"), "pmcid", "left_anti").select(found.columns)
    if folder:
        found = wh.stage(found, f"{warehouse.rstrip('/')}/staging/pmc_published_dates-{uuid.uuid4().hex}")
        wh.replace_table(found if stored is None else stored.unionByName(found), folder)
    return found
