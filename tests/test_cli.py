"""The command-line entry point runs jobs by name."""

import os

import frames
from oalake.__main__ import find_job, job_names, main


def test_lists_and_finds_jobs(capsys):
    names = job_names()
    assert "log_oa_rates" in names and "export_daily_changefile" in names
    assert find_job("log_oa_rates") is not None and find_job("no_such_job") is None
    assert main(["list"]) == 0
    assert "sync_articles_by_journal_repo" in capsys.readouterr().out


def test_runs_a_job_to_parquet(spark, scratch):
    out = os.path.join(scratch, "rates")
    assert main(["green_scrape_rates", frames.data_dir("sf0.001"), "--as-of", "2024-01-31 00:00:00",
                 "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["time", "pages_scraped_per_hour", "errors_per_hour", "error_rate"]
