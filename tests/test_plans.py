"""Physical-plan properties the jobs rely on to scale."""

import pytest

import frames
from oalake.plans import corpus, feeds, history, identifiers, journals, queues, scrapes, usage

MODULES = [corpus, feeds, history, identifiers, journals, queues, scrapes, usage]
# Jobs that take a landed input rather than the table folder, or a warehouse folder.
SKIP = {"proxy_request_rate", "load_pmc_published_versions", "apply_work_updates", "request_rows",
        "start_years_from_works", "typed_directory_download", "read_manifest",
        "update_directory", "queue_finished_per_hour", "load_missing_log_days", "publish_oa_rates",
        "published_oa_rates", "finish_daily_exports", "live_works"}


def jobs():
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and name not in SKIP:
                found[name] = fn
    return found


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(jobs()))
def test_no_nested_loops_or_row_python(spark, name):
    plan = plan_of(jobs()[name](spark, frames.data_dir("sf0.001")))
    for bad in ["NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan, f"{name} plans {bad}"
    if "FlatMapGroupsInPandas" in plan:
        assert name == "oa_status_markov_steady_state"
    assert plan.count("from_json") <= 2, f"{name} parses payloads {plan.count('from_json')} times"


@pytest.mark.parametrize("job,schema", [
    (journals.sync_articles_by_journal_repo, "struct<response_jsonb:string>"),
    (corpus.log_license_rate, "struct<response_jsonb:string>"),
    (scrapes.green_scrape_rates, "struct<scrape_updated:timestamp_ntz,error:string>"),
    (queues.pdf_validity_counts, "struct<is_pdf:boolean,http_status:int>"),
])
def test_scans_read_only_needed_columns(spark, job, schema):
    plan = plan_of(job(spark, frames.data_dir("sf0.001")))
    assert f"ReadSchema: {schema}" in plan


def test_time_windows_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(scrapes.green_scrape_breakdowns(spark, frames.data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(scrape_updated" in plan and "LessThanOrEqual(scrape_updated" in plan


def test_history_shuffles_only_the_columns_it_needs(spark):
    plan = plan_of(history.became_oa_by_week(spark, frames.data_dir("sf0.001")))
    assert "json_data" not in plan and "z_authors" not in plan.split("Exchange")[1]
