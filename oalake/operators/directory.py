"""Reconciling the stored OA journal directory with a new download.

A stored row and a downloaded row match on the same print ISSN, or the same
electronic ISSN, or the same title when both ISSNs are NULL-safe equal.  That
OR condition would make Spark fall back to a nested-loop join, so it is split
into three equi-joins whose conditions exclude each other; their bag union is
the match, with each pair once even when several conditions hold.  NULL keys
are filtered before each join, so they neither match nor skew a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oalake.functions import times

JOURNAL_COLUMNS = ["title", "alt_title", "issn", "e_issn", "year", "license"]
SRC_COLUMNS = [f"src_{c}" for c in JOURNAL_COLUMNS]
HEARTBEAT_KEY = "XXXX-XXXX"

# Downloaded directory fields (as landed text) -> stored directory columns.
DOWNLOAD_FIELDS = {"journal_title": "title", "alternative_title": "alt_title", "issn_print": "issn",
                   "eissn_online": "e_issn", "oa_start_year": "year", "journal_license": "license"}


def typed_download(download: DataFrame, fields: dict[str, str] = DOWNLOAD_FIELDS) -> DataFrame:
    """The download in the stored directory's shape: empty text is NULL, year an int.

    Rows with no title and no ISSN are dropped (they could never be kept).
    """
    cols = []
    for src, dst in fields.items():
        value = F.when(F.length(F.col(src)) > 0, F.col(src))
        if dst == "year":
            value = F.trim(value).try_cast("int")
        cols.append(value.alias(dst))
    return keepable(download.select(*cols))


def keepable(typed: DataFrame) -> DataFrame:
    """Directory rows that have a title or an ISSN (others could never be kept)."""
    return typed.where(F.col("title").isNotNull() | F.col("issn").isNotNull() | F.col("e_issn").isNotNull())


def match_journals(target: DataFrame, source: DataFrame) -> DataFrame:
    """Bag of (target row, source row) pairs that match; source columns prefixed ``src_``."""
    t = target.select(*JOURNAL_COLUMNS)
    s = source.select(*[F.col(c).alias(f"src_{c}") for c in JOURNAL_COLUMNS])
    issn_eq = F.coalesce(F.col("issn") == F.col("src_issn"), F.lit(False))
    e_eq = F.coalesce(F.col("e_issn") == F.col("src_e_issn"), F.lit(False))
    by_issn = t.where(F.col("issn").isNotNull()).join(
        s.where(F.col("src_issn").isNotNull()), F.col("issn") == F.col("src_issn"))
    by_e = t.where(F.col("e_issn").isNotNull()).join(
        s.where(F.col("src_e_issn").isNotNull()), F.col("e_issn") == F.col("src_e_issn")).where(~issn_eq)
    # Equal titles with NULL-safe equal ISSNs and neither ISSN equal means all four ISSNs are NULL.
    no_ids_t = t.where(F.col("title").isNotNull() & F.col("issn").isNull() & F.col("e_issn").isNull())
    no_ids_s = s.where(F.col("src_title").isNotNull() & F.col("src_issn").isNull() & F.col("src_e_issn").isNull())
    by_title = no_ids_t.join(no_ids_s, F.col("title") == F.col("src_title"))
    cols = JOURNAL_COLUMNS + SRC_COLUMNS
    return by_issn.select(*cols).unionByName(by_e.select(*cols)).unionByName(by_title.select(*cols)) \
        .withColumn("_rank", F.when(issn_eq, 1).when(e_eq, 2).otherwise(3))


def _nulls_last_key(prefix: str = "src_"):
    parts = []
    for c in JOURNAL_COLUMNS:
        parts += [F.col(f"{prefix}{c}").isNull(), F.col(f"{prefix}{c}")]
    return parts


def _counted(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows with their multiplicity ``_n`` (identical rows behave identically)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def _repeat(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i")).drop("_i")


def reconcile_journals(target: DataFrame, source: DataFrame) -> DataFrame:
    """The directory after reconciliation, as a bag.

    Matched stored rows keep their ISSNs and take title, alt_title, year and
    licence from the winning downloaded row (ISSN match first, then electronic
    ISSN, then title; ties by the downloaded row's columns ascending, NULLs
    last).  Unmatched stored rows are deleted.  Downloaded rows matching nothing
    are inserted, repeats included.  Identical rows are matched once and
    re-expanded by their count, so the match is computed over distinct rows.
    """
    t = _counted(target.select(*JOURNAL_COLUMNS), JOURNAL_COLUMNS)
    s = _counted(source.select(*JOURNAL_COLUMNS), JOURNAL_COLUMNS)
    pairs = match_journals(t, s)
    order = F.struct(F.col("_rank"), *_nulls_last_key())
    winner = F.struct(*[F.col(c) for c in SRC_COLUMNS])
    best = pairs.groupBy(*JOURNAL_COLUMNS).agg(F.min_by(winner, order).alias("w"))
    updated = _join_null_safe(best, t, JOURNAL_COLUMNS)
    kept = updated.select(F.col("w.src_title").alias("title"), F.col("w.src_alt_title").alias("alt_title"),
                          "issn", "e_issn", F.col("w.src_year").alias("year"),
                          F.col("w.src_license").alias("license"), "_n")
    matched_src = pairs.select(*[F.col(c).alias(c[4:]) for c in SRC_COLUMNS]).distinct()
    inserted = _anti_null_safe(s, matched_src, JOURNAL_COLUMNS)
    return _repeat(kept, JOURNAL_COLUMNS).unionByName(_repeat(inserted, JOURNAL_COLUMNS))


def _join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], "_n")
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return left.join(r, cond).drop(*[f"_r_{c}" for c in cols])


def _anti_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return left.join(r, cond, "left_anti")


def directory_change_log(old: DataFrame, new: DataFrame, as_of) -> DataFrame:
    """Heartbeat plus start-year changes, once keyed by ``issn`` and once by ``e_issn``.

    Each side is a full outer join on the key with NULL keys left out; a journal
    with both ISSNs may appear twice, and repeated keys multiply.
    """
    def side(key: str) -> DataFrame:
        o = old.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col("year").alias("old_year"))
        n = new.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col("year").alias("new_year"))
        j = o.join(n, "k", "full").where(~F.col("old_year").eqNullSafe(F.col("new_year")))
        return j.select(times.ts(as_of).alias("update_time"), F.col("k").alias("issn"),
                        F.col("old_year").cast("int").alias("old_year"),
                        F.col("new_year").cast("int").alias("new_year"))
    heartbeat = old.sparkSession.range(1).select(
        times.ts(as_of).alias("update_time"), F.lit(HEARTBEAT_KEY).alias("issn"),
        F.lit(None).cast("int").alias("old_year"), F.lit(None).cast("int").alias("new_year"))
    return heartbeat.unionByName(side("issn")).unionByName(side("e_issn"))


def _plain_issn(text: Column) -> Column:
    """Trimmed and in capitals; NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(text, r"^\s+|\s+$", "")), F.lit(""))


def start_year_conflicts(stored: DataFrame, works: DataFrame, as_of) -> DataFrame:
    """Per ISSN with closed works since the year from which the directory lists it as fully open.

    Works count for each ISSN they name, once.  They are first counted per combination
    of ISSN texts, year and status, so a large journal is a few rows when the ISSNs are
    taken apart.
    """
    listed = (stored.select(F.explode(F.array("issn", "e_issn")).alias("issn"), "year").select(_plain_issn(F.col("issn")).alias("issn"), "year")
              .where("issn IS NOT NULL AND year IS NOT NULL").groupBy("issn").agg(F.min("year").cast("int").alias("oa_year")))
    year = F.col("year").try_cast("int")
    counted = works.where(year <= times.as_datetime(as_of).year).groupBy(
        "journal_issn_l", "journal_issns", year.alias("year"), (F.coalesce("oa_status", F.lit("")) == "closed").alias("closed")).agg(F.count("*").alias("n"))
    named = F.concat(F.array("journal_issn_l"), F.coalesce(F.split("journal_issns", ","), F.array().cast("array<string>")))
    per_issn = counted.select(F.explode(F.array_distinct(F.transform(named, _plain_issn))).alias("issn"), "year", "closed", "n")
    since = per_issn.join(listed, "issn").where("year >= oa_year")
    return (since.groupBy("issn", "oa_year").agg(F.sum("n").alias("num_dois"), F.sum(F.when(F.col("closed"), F.col("n")).otherwise(0)).alias("num_closed"))
            .where("num_closed > 0"))
