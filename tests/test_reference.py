"""Each job against its DuckDB reference statement over the small and the odd tables."""

import pytest

import frames
from oalake.plans import corpus, feeds, history, identifiers, journals, queues, scrapes, serving, usage
from oalake.plans.reference_sql import QUERIES

MODULES = [corpus, feeds, history, identifiers, journals, queues, scrapes, serving, usage]
ESTIMATES = {"approx_articles_by_journal_repo", "approx_distinct_dois_requested_by_month"}
# Jobs that take a landed input (statistics documents, search pages) rather than the table folder.
LANDED_INPUT = {"proxy_request_rate", "load_pmc_published_versions"}


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


EXACT = sorted(n for n in QUERIES if n not in ESTIMATES | LANDED_INPUT and job(n) is not None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_job_matches_reference(spark, name, scale):
    folder = frames.data_dir(scale)
    problem = frames.diff(job(name)(spark, folder), QUERIES[name], folder)
    assert problem is None, problem


@pytest.mark.parametrize("name,key,value,tolerance", [
    ("approx_articles_by_journal_repo", ["issn_l", "endpoint_id"], "approx_articles", 0.15),
    ("approx_distinct_dois_requested_by_month", ["month"], "approx_dois", 0.05),
])
def test_estimates_within_bounds(spark, name, key, value, tolerance):
    folder = frames.data_dir("sf0.01")
    got = job(name)(spark, folder).toPandas()
    want = frames.duckdb_frame(QUERIES[name], folder)
    for frame in (got, want):
        for k in key:
            frame[k] = frame[k].astype(str)
    merged = got.merge(want, on=key, suffixes=("_got", "_want"), how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    rel = (merged[f"{value}_got"] - merged[f"{value}_want"]).abs() / merged[f"{value}_want"]
    assert (rel <= tolerance).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_versions_match_reference(spark, scale):
    from oalake.plans.reference_sql import BUILD_WORK_HISTORY_KEYS
    folder = frames.data_dir(scale)
    versions = history.build_work_history(spark, folder).select("doi", "updated", "oa_status", "is_oa", "title")
    problem = frames.diff(versions, BUILD_WORK_HISTORY_KEYS, folder)
    assert problem is None, problem
