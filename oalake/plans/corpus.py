"""Jobs over the whole corpus of typed works: status, publisher and licence metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oalake.config import DEFAULT_AS_OF
from oalake.operators import graph, identifiers, rollups, works
from oalake.plans.common import append_series, pub_works, start, table, upsert_series


def parse_work_records(spark: SparkSession, root: str) -> DataFrame:
    """The typed work table of every ``pub`` payload that types cleanly (``id`` carried)."""
    start(spark)
    return pub_works(spark, root, ["id"])


def log_oa_rates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Works per open-access status at the run time, upserted into the status series by (status, time)."""
    start(spark)
    rows = rollups.status_counts(pub_works(spark, root), as_of)
    return upsert_series(rows, warehouse, "oa_rates", ["status", "time"])


def classify_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct publisher text with its canonical corpus and scrape names."""
    start(spark)
    return rollups.classify_publishers(pub_works(spark, root))


def log_oa_rates_by_publisher(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              warehouse: str | None = None) -> DataFrame:
    """Works per canonical publisher and status, upserted by (publisher, time, oa_status)."""
    start(spark)
    rows = rollups.status_counts_by_publisher(pub_works(spark, root), as_of)
    return upsert_series(rows, warehouse, "oa_rates_by_publisher", ["publisher", "time", "oa_status"])


def log_version_rates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Works per status and best-copy version, appended to the version series."""
    start(spark)
    return append_series(rollups.status_version_counts(pub_works(spark, root), as_of), warehouse, "version_rates")


def log_license_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Share of all works whose best open copy has a licence, appended to the licence series."""
    start(spark)
    return append_series(rollups.license_share(pub_works(spark, root), as_of), warehouse, "license_rate")


def oa_rates_by_publisher_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """OA share per canonical publisher and publication year."""
    start(spark)
    return rollups.oa_rates_by_publisher_year(pub_works(spark, root), as_of)


def license_share_by_journal(spark: SparkSession, root: str) -> DataFrame:
    """Per journal: works, works with a licensed best copy, and works under a CC BY family licence."""
    start(spark)
    return rollups.license_share_by_journal(pub_works(spark, root))


def approx_oa_delay_quantiles_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of days from publication to first open copy, per publisher."""
    start(spark)
    return rollups.oa_delay_quantiles_by_publisher(pub_works(spark, root))


def approx_articles_by_journal_repo(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct articles per journal and repository endpoint (one partial aggregate)."""
    start(spark)
    return rollups.approx_articles_by_journal_repo(pub_works(spark, root))


def green_oa_coverage_by_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: works it hosts, serves as best copy, and has scraped pages for."""
    start(spark)
    return rollups.green_oa_coverage_by_endpoint(table(spark, root, "repo_endpoints"), pub_works(spark, root),
                                                 table(spark, root, "repo_scrapes"))


def work_payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Ids of stored works whose non-NULL payload does not type as a work record."""
    start(spark)
    return works.work_payload_rejects(table(spark, root, "pub"), "response_jsonb", ["id"])


def issn_clusters(spark: SparkSession, root: str) -> DataFrame:
    """ISSNs grouped into journals by following work and directory links (connected components)."""
    start(spark)
    return graph.issn_clusters(pub_works(spark, root), table(spark, root, "doaj_journals"))


def pmc_coverage_by_journal_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each journal-year's works that have a PubMed Central id."""
    start(spark)
    return rollups.pmc_coverage_by_journal_year(pub_works(spark, root), table(spark, root, "pmc_id_map"), as_of)


def pmc_ids_without_works(spark: SparkSession, root: str) -> DataFrame:
    """PubMed Central id rows whose DOI matches no stored work."""
    start(spark)
    return identifiers.pmc_ids_without_works(table(spark, root, "pmc_id_map"), table(spark, root, "pub"))


def payload_quality_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                           warehouse: str | None = None) -> DataFrame:
    """Data-quality counters over the stored works, appended to the quality series."""
    start(spark)
    return append_series(works.payload_quality_counts(table(spark, root, "pub"), as_of), warehouse,
                         "payload_quality")
