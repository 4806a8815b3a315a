"""Rollups of typed works by status, publisher, journal, year and repository.

All are partial-plus-final aggregates: each task pre-aggregates its rows before
the shuffle, so a mega journal or a dominant publisher adds rows to a few
groups without funnelling raw rows into one task.  Exact distinct counts
aggregate on (group, doi) first, which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oalake.functions import times
from oalake.functions.publishers import corpus_publisher, scrape_publisher

STATUSES = ["gold", "green", "hybrid", "bronze", "closed"]
HEARTBEAT_KEY = "XXXX-XXXX"


def _year_int():
    return F.col("year").try_cast("int")


def classify_publishers(works: DataFrame) -> DataFrame:
    """Each distinct non-NULL publisher text with its corpus and scrape names."""
    names = works.select("publisher").where(F.col("publisher").isNotNull()).distinct()
    p = F.col("publisher")
    return names.select("publisher", corpus_publisher(p).alias("corpus"), scrape_publisher(p).alias("scrape"))


def status_counts(works: DataFrame, as_of) -> DataFrame:
    """Works per ``oa_status``; NULL becomes the text ``null``."""
    return (works.groupBy(F.coalesce("oa_status", F.lit("null")).alias("status"))
            .agg(F.count(F.lit(1)).alias("num_articles"))
            .select(times.ts(as_of).alias("time"), "status", "num_articles"))


def status_counts_by_publisher(works: DataFrame, as_of) -> DataFrame:
    """Works per (canonical corpus publisher, ``oa_status``); unclassified and NULL status dropped.

    Works are first counted per raw publisher text, so the rule regexes run once
    per (text, status) group rather than once per work.
    """
    raw = (works.where(F.col("oa_status").isNotNull() & F.col("publisher").isNotNull())
           .groupBy("publisher", "oa_status").agg(F.count(F.lit(1)).alias("n")))
    named = raw.select(corpus_publisher(F.col("publisher")).alias("publisher"), "oa_status", "n")
    return (named.where(F.col("publisher").isNotNull()).groupBy("publisher", "oa_status")
            .agg(F.sum("n").cast("long").alias("num_articles"))
            .select(times.ts(as_of).alias("time"), "publisher", "oa_status", "num_articles"))


def status_version_counts(works: DataFrame, as_of) -> DataFrame:
    """Works per (``oa_status``, best location's ``version``); each NULL becomes ``null``."""
    return (works.groupBy(F.coalesce("oa_status", F.lit("null")).alias("oa_status"),
                          F.coalesce(F.col("best_oa_location.version"), F.lit("null")).alias("version"))
            .agg(F.count(F.lit(1)).alias("num_articles"))
            .select(times.ts(as_of).alias("time"), "oa_status", "version", "num_articles"))


def license_share(works: DataFrame, as_of) -> DataFrame:
    """Works whose best location has a licence over all works; NULL with no works."""
    return works.agg(F.try_divide(F.count(F.col("best_oa_location.license")).cast("double"),
                                  F.count(F.lit(1)).cast("double")).alias("license_rate")) \
        .select(times.ts(as_of).alias("time"), "license_rate")


def oa_rates_by_publisher_year(works: DataFrame, as_of) -> DataFrame:
    """OA share per (corpus publisher, publication year up to the run year)."""
    max_year = times.as_datetime(as_of).year
    raw = (works.where(F.col("oa_status").isNotNull() & F.col("publisher").isNotNull())
           .select("publisher", _year_int().alias("year"), (F.col("oa_status") != "closed").alias("is_oa"))
           .where(F.col("year") <= max_year)
           .groupBy("publisher", "year", "is_oa").agg(F.count(F.lit(1)).alias("n")))
    named = raw.select(corpus_publisher(F.col("publisher")).alias("publisher"), "year", "is_oa", "n") \
        .where(F.col("publisher").isNotNull())
    agg = named.groupBy("publisher", "year").agg(
        F.sum("n").cast("long").alias("num_dois"),
        F.coalesce(F.sum(F.when(F.col("is_oa"), F.col("n"))), F.lit(0)).cast("long").alias("num_oa"))
    return agg.withColumn("oa_rate", (F.col("num_oa") / F.col("num_dois")).cast("double"))


def license_share_by_journal(works: DataFrame) -> DataFrame:
    lic = F.col("best_oa_location.license")
    return (works.where(F.col("journal_issn_l").isNotNull())
            .groupBy(F.col("journal_issn_l").alias("issn_l"))
            .agg(F.count(F.lit(1)).alias("num_dois"), F.count(lic).alias("num_licensed"),
                 F.count(F.when(lic.startswith("cc-by"), 1)).alias("num_cc_by"))
            .withColumn("license_share", (F.col("num_licensed") / F.col("num_dois")).cast("double")))


def oa_delay_quantiles_by_publisher(works: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from publication to first open copy.

    ``percentile_approx`` keeps a mergeable sketch per group, so the rank error
    is at most ``n / accuracy`` and a dominant publisher costs one sketch.  The
    publisher rules run only on works that have both dates.
    """
    delay = F.datediff(F.col("first_oa_location.oa_date"), F.col("published_date"))
    kept = works.select("publisher", delay.alias("delay")).where(
        F.col("publisher").isNotNull() & F.col("delay").isNotNull())
    named = kept.select(corpus_publisher(F.col("publisher")).alias("publisher"), "delay") \
        .where(F.col("publisher").isNotNull())
    return named.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("delay", 0.9, accuracy).cast("int").alias("p90"))


def journal_repo_pairs(works: DataFrame) -> DataFrame:
    """(issn_l, endpoint_id, doi) for every parsed location, both keys non-NULL."""
    loc = works.where(F.col("journal_issn_l").isNotNull()).select(
        F.col("journal_issn_l").alias("issn_l"), "doi", F.explode("oa_locations").alias("loc"))
    return loc.select("issn_l", F.col("loc.endpoint_id").alias("endpoint_id"), "doi") \
        .where(F.col("endpoint_id").isNotNull())


def articles_by_journal_repo(works: DataFrame) -> DataFrame:
    """Exact distinct DOIs per (issn_l, endpoint_id)."""
    pairs = journal_repo_pairs(works).distinct()
    return pairs.groupBy("issn_l", "endpoint_id").agg(F.count("doi").alias("num_articles"))


def approx_articles_by_journal_repo(works: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct DOIs per (issn_l, endpoint_id): one partial aggregate."""
    return journal_repo_pairs(works).groupBy("issn_l", "endpoint_id").agg(
        F.approx_count_distinct("doi", rsd).cast("double").alias("approx_articles"))


def dois_by_journal_year_status(works: DataFrame, as_of) -> DataFrame:
    """Works per (issn_l, year, oa_status), all non-NULL, years after the run year excluded."""
    max_year = times.as_datetime(as_of).year
    kept = works.where(F.col("journal_issn_l").isNotNull() & F.col("year").isNotNull()
                       & F.col("oa_status").isNotNull()).select(
        F.col("journal_issn_l").alias("issn_l"), _year_int().alias("year"), "oa_status")
    return (kept.where(F.col("year") <= max_year).groupBy("issn_l", "year", "oa_status")
            .agg(F.count(F.lit(1)).alias("num_dois")))


def oa_rates_by_journal_year(counts: DataFrame) -> DataFrame:
    """Per (issn_l, year): total, count per known status, and the share not ``closed``."""
    per_status = [F.coalesce(F.sum(F.when(F.col("oa_status") == s, F.col("num_dois"))), F.lit(0))
                  .cast("long").alias(f"num_{s}") for s in STATUSES]
    agg = counts.groupBy("issn_l", "year").agg(F.sum("num_dois").cast("long").alias("num_dois"), *per_status)
    return agg.withColumn("oa_rate", ((F.col("num_dois") - F.col("num_closed")) / F.col("num_dois"))
                          .cast("double"))


def _journal_years(works: DataFrame, flag: str) -> DataFrame:
    return (works.where(F.col(flag) & F.col("journal_issn_l").isNotNull() & F.col("year").isNotNull())
            .select(F.col("journal_issn_l").alias("issn_l"), "year").distinct())


def oa_journal_years(works: DataFrame) -> DataFrame:
    """Distinct (issn_l, year) where the journal is open access; future years kept, year as text."""
    return _journal_years(works, "journal_is_oa")


def doaj_journal_years(works: DataFrame) -> DataFrame:
    """Distinct (issn_l, year) where the journal is listed in the OA journal directory."""
    return _journal_years(works, "journal_is_in_doaj")


def journal_oa_start_year(counts: DataFrame, oa_years: DataFrame) -> DataFrame:
    """First year of each journal's final unbroken run of OA publishing years.

    Publishing years come from ``counts`` (issn_l, year int), OA years from
    ``oa_years`` (issn_l, year text).  A journal whose latest publishing year is
    not OA gets no row.  Years without works do not break a run.  Input rows are
    distinct (journal, year) pairs, so the per-journal window holds at most one
    row per year.
    """
    pub_years = counts.select("issn_l", "year").distinct()
    oa = oa_years.select("issn_l", F.col("year").try_cast("int").alias("year"),
                         F.lit(True).alias("is_oa_year")).where(F.col("year").isNotNull()).distinct()
    flagged = pub_years.join(oa, ["issn_l", "year"], "left").withColumn(
        "is_oa_year", F.coalesce("is_oa_year", F.lit(False)))
    per_journal = flagged.groupBy("issn_l").agg(
        F.max("year").alias("last_year"),
        F.max_by("is_oa_year", "year").alias("last_is_oa"),
        F.max(F.when(~F.col("is_oa_year"), F.col("year"))).alias("last_closed_year"))
    run = flagged.join(per_journal.where(F.col("last_is_oa")), "issn_l") \
        .where(F.col("last_closed_year").isNull() | (F.col("year") > F.col("last_closed_year")))
    return run.groupBy("issn_l").agg(F.min("year").cast("int").alias("oa_year"))


def journal_oa_start_year_from_works(works: DataFrame, as_of) -> DataFrame:
    """``journal_oa_start_year`` in one pass over the works.

    Publishing years (as counted by ``dois_by_journal_year_status``) and OA years
    (as listed by ``oa_journal_years``, read as integers) are flagged in a single
    aggregate per (journal, year), so the works are scanned and parsed once.
    """
    max_year = times.as_datetime(as_of).year
    year = _year_int()
    published = (F.col("year").isNotNull() & F.col("oa_status").isNotNull() & (year <= max_year))
    oa = F.coalesce(F.col("journal_is_oa"), F.lit(False)) & F.col("year").isNotNull()
    flags = (works.where(F.col("journal_issn_l").isNotNull() & year.isNotNull())
             .groupBy(F.col("journal_issn_l").alias("issn_l"), year.alias("year"))
             .agg(F.max(published).alias("is_pub_year"), F.max(oa).alias("is_oa_year")))
    years = flags.where(F.col("is_pub_year")).select("issn_l", "year", "is_oa_year")
    per_journal = years.groupBy("issn_l").agg(
        F.max_by("is_oa_year", "year").alias("last_is_oa"),
        F.max(F.when(~F.col("is_oa_year"), F.col("year"))).alias("last_closed_year"))
    run = years.join(per_journal.where(F.col("last_is_oa")), "issn_l") \
        .where(F.col("last_closed_year").isNull() | (F.col("year") > F.col("last_closed_year")))
    return run.groupBy("issn_l").agg(F.min("year").cast("int").alias("oa_year"))


def start_year_change_log(old: DataFrame, new: DataFrame, as_of) -> DataFrame:
    """Heartbeat row plus every journal whose start year differs null-safely between runs."""
    o = old.select("issn_l", F.col("oa_year").alias("old_oa_year"))
    n = new.select("issn_l", F.col("oa_year").alias("new_oa_year"))
    diff = o.join(n, "issn_l", "full").where(~F.col("old_oa_year").eqNullSafe(F.col("new_oa_year")))
    changes = diff.select(times.ts(as_of).alias("update_time"), "issn_l",
                          F.col("old_oa_year").cast("int").alias("old_oa_year"),
                          F.col("new_oa_year").cast("int").alias("new_oa_year"))
    heartbeat = old.sparkSession.range(1).select(
        times.ts(as_of).alias("update_time"), F.lit(HEARTBEAT_KEY).alias("issn_l"),
        F.lit(None).cast("int").alias("old_oa_year"), F.lit(None).cast("int").alias("new_oa_year"))
    return heartbeat.unionByName(changes)


def green_oa_coverage_by_endpoint(endpoints: DataFrame, works: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Per repository: DOIs it hosts, serves as best copy, and has scraped pages for.

    One pass over the works emits (endpoint, kind, doi) for every parsed location
    and for the best location; distinct triples are counted per endpoint.  Each
    side is reduced to per-endpoint counts before it meets the endpoint list,
    which is bounded, so the final joins are small.
    """
    tagged = works.where(F.col("doi").isNotNull()).select("doi", F.explode(F.concat(
        F.transform("oa_locations", lambda loc: F.struct(loc["endpoint_id"].alias("endpoint_id"),
                                                          F.lit("located").alias("kind"))),
        F.array(F.struct(F.col("best_oa_location.endpoint_id").alias("endpoint_id"), F.lit("best").alias("kind")))))
        .alias("t"))
    per_works = (tagged.select(F.col("t.endpoint_id").alias("endpoint_id"), F.col("t.kind").alias("kind"), "doi")
                 .where(F.col("endpoint_id").isNotNull()).distinct()
                 .groupBy("endpoint_id").agg(F.count(F.when(F.col("kind") == "located", 1)).alias("dois_located"),
                                             F.count(F.when(F.col("kind") == "best", 1)).alias("dois_best")))
    scraped = (scrapes.select("endpoint_id", F.lower("doi").alias("doi"))
               .where(F.col("endpoint_id").isNotNull() & F.col("doi").isNotNull()).distinct()
               .groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("dois_scraped")))
    base = endpoints.select(F.col("id").alias("endpoint_id"), "repo_name")
    out = base.join(per_works, "endpoint_id", "left").join(scraped, "endpoint_id", "left")
    return out.select("endpoint_id", "repo_name",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["dois_located", "dois_best", "dois_scraped"]])


def pmc_coverage_by_journal_year(works: DataFrame, pmc: DataFrame, as_of) -> DataFrame:
    """Share of each journal-year's works whose DOI has a PubMed Central id."""
    max_year = times.as_datetime(as_of).year
    known = pmc.where(F.col("doi").isNotNull()).select(F.lower("doi").alias("ldoi")).distinct() \
        .withColumn("in_pmc", F.lit(1))
    kept = works.where(F.col("journal_issn_l").isNotNull()).select(
        F.col("journal_issn_l").alias("issn_l"), _year_int().alias("year"), F.lower("doi").alias("ldoi")) \
        .where(F.col("year") <= max_year)
    flagged = kept.join(known, "ldoi", "left")
    return flagged.groupBy("issn_l", "year").agg(
        F.count(F.lit(1)).alias("num_dois"), F.count("in_pmc").alias("num_in_pmc")) \
        .withColumn("pmc_share", (F.col("num_in_pmc") / F.col("num_dois")).cast("double"))
