"""PubMed Central id registries: DOI lookup, published versions, publication dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIVE = "live"

ID_PAGE_SCHEMA = T.StructType([T.StructField("esearchresult", T.StructType([
    T.StructField("count", T.StringType()), T.StructField("retmax", T.StringType()),
    T.StructField("retstart", T.StringType()), T.StructField("idlist", T.ArrayType(T.StringType()))]))])


def normalize_pmc_ids(df: DataFrame) -> DataFrame:
    """Lower-case ``doi`` and ``pmcid``; keep ``release_date``, NULL DOIs and repeats."""
    return df.select(F.lower("doi").alias("doi"), F.lower("pmcid").alias("pmcid"), "release_date")


def flatten_id_pages(pages: DataFrame, page_col: str = "page") -> DataFrame:
    """One ``pmcid`` (``pmc`` + id) per entry of each search page's id list; no dedup across pages."""
    parsed = pages.select(F.from_json(F.col(page_col), ID_PAGE_SCHEMA).alias("p"))
    ids = parsed.select(F.explode(F.col("p.esearchresult.idlist")).alias("id"))
    return ids.select(F.concat(F.lit("pmc"), F.col("id")).alias("pmcid"))


def pmc_published_dates(lookup: DataFrame, records: DataFrame, endpoint_ids: DataFrame, prefix: str,
                        known: DataFrame | None = None) -> DataFrame:
    """Publication dates of live PubMed Central ids from the archive's repository records.

    A lookup row (release ``live``) pairs with a record of the archive endpoint
    whose ``pmh_id`` is ``prefix`` + the pmcid without ``pmc``.  The expression
    key is computed on the lookup side so the join is an equi-join.  Ids in
    ``known`` are skipped (an anti join, so NULLs in ``known`` skip nothing).
    """
    live = lookup.where(F.col("release_date") == LIVE).select(
        "pmcid", F.concat(F.lit(prefix), F.replace(F.col("pmcid"), F.lit("pmc"), F.lit(""))).alias("pmh_id"))
    recs = records.where(F.col("record_timestamp").isNotNull() & F.col("pmh_id").isNotNull()) \
        .join(endpoint_ids.select(F.col("id").alias("endpoint_id")).distinct(), "endpoint_id", "left_semi") \
        .select("pmh_id", "record_timestamp")
    found = live.join(recs, "pmh_id").select("pmcid", F.col("record_timestamp").alias("published_date"))
    if known is not None:
        found = found.join(known.select("pmcid").where(F.col("pmcid").isNotNull()).distinct(), "pmcid", "left_anti")
    return found


def pmc_ids_without_works(pmc: DataFrame, pub: DataFrame) -> DataFrame:
    """Id rows with a DOI that matches no stored work (case-insensitively); repeats stay."""
    ids = pub.select(F.lower("id").alias("_ldoi")).distinct()
    rows = pmc.where(F.col("doi").isNotNull()).select("pmcid", "doi", F.lower("doi").alias("_ldoi"))
    return rows.join(ids, "_ldoi", "left_anti").select("pmcid", "doi")
