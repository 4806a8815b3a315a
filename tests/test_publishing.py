"""Publishing steps: feeds, table swaps, series, serving-table syncs, CSV and log readers."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

import frames
from oalake.operators import merge
from oalake.plans import feeds as feed_jobs
from oalake.plans import identifiers, journals, queues, usage
from oalake.sources import csv as csv_io
from oalake.sources import feeds as feed_io
from oalake.sources import request_logs
from oalake.sources import warehouse as wh

AS_OF = "2024-01-31 00:00:00"


def test_feed_round_trip_and_manifest(spark, scratch):
    # Payload texts made up for the test: quotes, backslashes, newlines escaped in JSON, non-ASCII.
    texts = [json.dumps({"t": 'a "quoted" \\ back\nslash', "n": i, "u": "Øño"}) for i in range(50)]
    df = spark.createDataFrame([(t,) for t in texts], "data string").repartition(3)
    row = feed_io.write_jsonl_feed(df, scratch, "f_snapshot_2024-01-31T000000.jsonl", AS_OF)
    back = sorted(r.data for r in feed_io.read_feed(spark, scratch, row["name"]).collect())
    assert back == sorted(texts)
    assert row["lines"] == 50 and row["bytes"] == sum(len(t.encode()) + 1 for t in texts)
    folder = os.path.join(scratch, row["name"])
    joined = b"".join(open(os.path.join(folder, p), "rb").read() for p in sorted(os.listdir(folder))
                      if p.endswith(".gz"))
    assert sorted(gzip.decompress(joined).decode().splitlines()) == sorted(texts)


def test_replace_table_keeps_old_version_on_failed_guard(spark, scratch):
    table = os.path.join(scratch, "t")
    first = wh.replace_table(spark.range(5), table)
    assert first.count() == 5
    with pytest.raises(ValueError):
        wh.replace_table(spark.range(2), table, min_rows=3)
    assert wh.read_current(spark, table).count() == 5
    wh.replace_table(spark.range(7), table, min_rows=3)
    assert wh.read_current(spark, table).count() == 7


def test_sync_serving_table_is_all_or_nothing(spark, scratch):
    folder = frames.data_dir("sf0.001")
    first = journals.sync_articles_by_journal_repo(spark, folder, warehouse=scratch)
    n = first.count()
    again = journals.sync_articles_by_journal_repo(spark, folder, warehouse=scratch)
    assert again.count() == n
    with pytest.raises(ValueError):
        journals.sync_articles_by_journal_repo(spark, folder, warehouse=scratch, min_rows=n + 1)
    stored = wh.read_current(spark, os.path.join(scratch, "tables", "articles_by_journal_repo"))
    assert stored.count() == n


def test_daily_export_then_second_run_is_empty(spark, scratch):
    folder = frames.data_dir("sf0.01")
    marks = os.path.join(scratch, "marks")
    feeds_root = os.path.join(scratch, "feeds")
    first = feed_jobs.export_daily_changefile(spark, folder, AS_OF, feeds_root, marks)
    assert first.count() > 0
    written = feed_io.read_feed(spark, feeds_root, feed_io.daily_feed_name(AS_OF))
    assert sorted(r.data for r in written.collect()) == sorted(r.data for r in first.collect())
    second = feed_jobs.export_daily_changefile(spark, folder, AS_OF, feeds_root, marks)
    assert second.count() == 0
    assert feed_io.read_feed(spark, feeds_root, feed_io.daily_feed_name(AS_OF)).count() == first.count()
    assert feed_jobs.read_manifest(spark, feeds_root).count() == 1
    advanced = feed_jobs.advance_export_marks(spark, folder, AS_OF)
    stored = wh.read_current(spark, marks)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, advanced.collect()), key=str)


def test_snapshot_retention_lists_oldest(spark, scratch):
    folder = frames.data_dir("sf0.001")
    for day in range(1, 5):
        feed_jobs.export_daily_snapshot(spark, folder, f"2024-01-0{day} 00:00:00", scratch)
    expired = spark.read.parquet(os.path.join(scratch, "_expired"))
    latest = expired.where(F.col("listed") == F.lit("2024-01-04 00:00:00").cast("timestamp_ntz"))
    assert sorted(r.name for r in latest.collect()) == ["works_snapshot_2024-01-01T000000.jsonl",
                                                         "works_snapshot_2024-01-02T000000.jsonl"]
    assert os.path.isdir(os.path.join(scratch, "works_snapshot_2024-01-01T000000.jsonl"))


def test_request_logs_load_each_day_once(spark, scratch):
    folder = frames.data_dir("sf0.01")
    first = usage.load_request_logs(spark, folder, warehouse=scratch)
    n = first.count()
    assert n == usage.request_rows(spark, folder).count()
    again = usage.load_request_logs(spark, folder, warehouse=scratch)
    assert again.count() == n
    bad = spark.read.parquet(os.path.join(scratch, "quarantine", "request_log"))
    assert bad.count() == usage.usage.parse_request_log(usage.table(spark, folder, "request_log"), usage.DEFAULT_CLIENT_EMAIL)[1].count()
    refused = spark.read.parquet(os.path.join(scratch, "reports", "refused_days"))
    assert refused.select("run").distinct().count() == 1
    events = spark.read.parquet(os.path.join(scratch, "series", "load_events"))
    ledger = merge.update_run_ledger(spark.createDataFrame([], "log_date date, started timestamp_ntz, "
                                                               "finished timestamp_ntz"), events, AS_OF)
    assert ledger.where("in_progress").count() == 0


def test_run_ledger_flags_recent_unfinished_runs(spark):
    events = spark.createDataFrame([
        (dt.date(2024, 1, 1), "started", dt.datetime(2024, 1, 30, 23, 30)),
        (dt.date(2024, 1, 2), "started", dt.datetime(2024, 1, 30, 20)),
        (dt.date(2024, 1, 3), "started", dt.datetime(2024, 1, 30, 23, 40)),
        (dt.date(2024, 1, 3), "finished", dt.datetime(2024, 1, 30, 23, 50)),
        (dt.date(2024, 1, 4), "started", dt.datetime(2024, 1, 30, 23, 1)),
        (dt.date(2024, 1, 4), "finished", dt.datetime(2024, 1, 30, 22)),
        (dt.date(2024, 1, 5), "finished", dt.datetime(2024, 1, 30, 22)),
        (dt.date(2024, 1, 6), "started", dt.datetime(2024, 1, 30, 23)),
        (dt.date(2024, 1, 6), "finished", dt.datetime(2024, 2, 1)),
    ], "log_date date, event string, time timestamp_ntz")
    ledger = spark.createDataFrame([(dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 1))],
                                   "log_date date, started timestamp_ntz, finished timestamp_ntz")
    got = {r.log_date.day: (r.finished, r.in_progress) for r in merge.update_run_ledger(ledger, events, AS_OF).collect()}
    # A restart keeps the earlier finish; a finish before any start has no effect.
    assert got[1] == (dt.datetime(2024, 1, 2, 1), False)
    assert got[4] == (None, True) and 5 not in got and got[6] == (None, False)
    assert got[2] == (None, False)
    assert got[3] == (dt.datetime(2024, 1, 30, 23, 50), False)


def test_csv_by_header_and_by_schema(spark, scratch):
    path = os.path.join(scratch, "doaj.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Journal title,Alternative title,Journal ISSN (print version),Journal EISSN (online version),'
                 '"When did the journal start to publish all content using an open license?",Journal license,'
                 'Country\n')
        fh.write('"A ""quoted"" title",,1234-5678,"",2010,CC BY,X\n')
        fh.write('"Line\nbreak",Alt,,8765-4321,x,,Y\n')
    df = csv_io.read_csv_columns(spark, path, csv_io.DOAJ_HEADERS, csv_io.DOAJ_TYPES)
    rows = sorted(map(tuple, df.collect()), key=str)
    assert ('A "quoted" title', None, "1234-5678", None, 2010, "CC BY") in rows
    assert ("Line\nbreak", "Alt", None, "8765-4321", None, None) in rows
    out = os.path.join(scratch, "out")
    csv_io.write_csv(df, out)
    back = csv_io.read_typed_csv(spark, out, "title string, alt_title string, issn string, e_issn string, "
                                            "year int, license string", header=True, multi_line=True)
    assert back.count() == 2


def test_hourly_logs_in_both_layouts(spark, scratch):
    # Log lines made up for the test.
    for rel, line in [("2019-08-16-05.tsv.gz", "1\t2019-08-16 05:00:00\tflat"),
                      ("dt=2019-08-17/2019-08-17-00.tsv.gz", "2\t2019-08-17 00:00:01\tnested")]:
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt") as fh:
            fh.write(line + "\n")
    got = request_logs.read_hourly_logs(spark, scratch, ["2019-08-16", "2019-08-17", "2019-08-18"])
    assert sorted((r.file_name, r.line.split("\t")[2]) for r in got.collect()) == [
        ("2019-08-16-05.tsv.gz", "flat"), ("dt=2019-08-17/2019-08-17-00.tsv.gz", "nested")]
    everything = request_logs.read_log_root(spark, scratch)
    assert everything.count() == 2
    assert [str(r.d) for r in everything.select(request_logs.file_day(F.col("file_name")).alias("d"))
            .orderBy("d").collect()] == ["2019-08-16", "2019-08-17"]


def test_rollups_read_a_published_works_table(spark, scratch):
    from oalake.plans import common, corpus
    folder = frames.data_dir("sf0.01")
    parsed = bag_of(corpus.log_oa_rates(spark, folder))
    table = os.path.join(scratch, "works")
    common.materialize_works(spark, folder, table)
    spark.conf.set(common.WORKS_TABLE_CONF, table)
    try:
        stored = corpus.log_oa_rates(spark, folder)
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert "from_json" not in plan
        assert bag_of(stored) == parsed
        assert bag_of(journals.sync_articles_by_journal_repo(spark, folder)) == bag_of(
            journals.sync_articles_by_journal_repo(spark, folder))
    finally:
        spark.conf.unset(common.WORKS_TABLE_CONF)


def bag_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_updates_live_and_history_replay_safe(spark, scratch):
    folder = frames.data_dir("sf0.01")
    out = feed_jobs.apply_work_updates(spark, folder, scratch, AS_OF)
    history_rows = out["history"].count()
    live_keys = bag_of(out["live"].select("doi", "updated"))
    again = feed_jobs.apply_work_updates(spark, folder, scratch, AS_OF)
    assert bag_of(again["live"].select("doi", "updated")) == live_keys
    assert again["history"].count() == history_rows
    assert again["weekly_stats"].count() == 1
    assert spark.read.parquet(os.path.join(scratch, "series", "weekly_changes")).count() == 2


def test_finished_per_hour_for_separate_queue_tables(spark):
    from oalake.operators import queues
    t = dt.datetime(2024, 1, 31)
    frames_ = {name: spark.createDataFrame([(t - dt.timedelta(hours=h),) for h in hours], "finished timestamp_ntz")
               for name, hours in {"refresh": [1, 2, 9], "pdf": [0, 8, 7.5], "empty": []}.items()}
    got = {r.queue: r.finished_per_hour for r in queues.queue_finished_per_hour(frames_, t).collect()}
    assert got == {"refresh": 0.25, "pdf": 0.25, "empty": 0}


def test_reconcile_reads_the_download_by_header(spark, scratch):
    folder = frames.data_dir("sf0.01")
    landed = spark.read.parquet(os.path.join(folder, "doaj_csv.parquet"))
    headers = {"journal_title": "Journal title", "alternative_title": "Alternative title",
               "issn_print": "Journal ISSN (print version)", "eissn_online": "Journal EISSN (online version)",
               "oa_start_year": "When did the journal start to publish all content using an open license?",
               "journal_license": "Journal license", "publisher": "Publisher", "country": "Country"}
    path = os.path.join(scratch, "download")
    # Column order shuffled on purpose: the reader must go by header names.
    landed.select(*[F.col(c).alias(headers[c]) for c in reversed(landed.columns)]).coalesce(1) \
        .write.option("header", True).option("escape", '"').option("compression", "gzip").csv(path)
    from_file = journals.reconcile_doaj_journals(spark, folder, download_path=path)
    from_table = journals.reconcile_doaj_journals(spark, folder)
    assert bag_of(from_file) == bag_of(from_table)


def test_scan_table_pushes_predicate_and_prunes(spark):
    from oalake.sources.tables import scan_table, table_path
    folder = frames.data_dir("sf0.01")
    df = scan_table(spark, table_path(folder, "repo_scrapes"), ["page_id", "endpoint_id"],
                    F.col("scrape_updated") > F.lit("2024-01-30 00:00:00").cast("timestamp_ntz"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(scrape_updated" in plan
    assert "ReadSchema: struct<page_id:bigint,endpoint_id:string,scrape_updated:timestamp_ntz>" in plan
    assert df.columns == ["page_id", "endpoint_id"] and df.count() > 0


def test_partition_rewrite_touches_only_batch_days_and_recovers(spark, scratch):
    table = os.path.join(scratch, "hist")
    staging = os.path.join(scratch, "staging")
    rows = spark.createDataFrame([(dt.date(2024, 1, d), d, f"v{d}") for d in (1, 2, 3)], "day date, k int, v string")

    def merge_fn(old, new):
        return merge.replace_by_key(old, new.select(*old.columns), ["k"])
    wh.replace_partitions(rows, table, "day", merge_fn, staging)
    untouched = sorted(os.listdir(os.path.join(table, "day=2024-01-01")))
    update = spark.createDataFrame([(dt.date(2024, 1, 3), 3, "new"), (dt.date(2024, 1, 4), 4, "v4")],
                                   "day date, k int, v string")
    out = wh.replace_partitions(update, table, "day", merge_fn, staging)
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "v1"), (2, "v2"), (3, "new"), (4, "v4")]
    assert sorted(os.listdir(os.path.join(table, "day=2024-01-01"))) == untouched
    # A run that staged its merge but died before applying it is finished by the next run.
    stage = os.path.join(staging, "hist-99999999999999999999-deadbeef")
    spark.createDataFrame([(dt.date(2024, 1, 2), 2, "recovered")], "day date, k int, v string") \
        .write.partitionBy("day").parquet(stage)
    open(os.path.join(stage, "_READY"), "w").close()
    assert wh.recover_partitions(spark, table, staging, "day") == 1
    assert sorted((r.k, r.v) for r in spark.read.parquet(table).collect())[1] == (2, "recovered")
    assert wh.recover_partitions(spark, table, staging, "day") == 0


def test_partition_rewrite_keeps_null_partition_rows(spark, scratch):
    table = os.path.join(scratch, "hist")
    staging = os.path.join(scratch, "staging")

    def merge_fn(old, new):
        return old.unionByName(new.select(*old.columns))
    first = spark.createDataFrame([(None, 1), (dt.date(2024, 1, 1), 2)], "day date, k int")
    wh.replace_partitions(first, table, "day", merge_fn, staging)
    wh.replace_partitions(spark.createDataFrame([(None, 3)], "day date, k int"), table, "day", merge_fn, staging)
    assert sorted(r.k for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_expired_versions_are_listed_not_deleted(spark, scratch):
    table = os.path.join(scratch, "t")
    for n in (3, 4, 5):
        wh.replace_table(spark.range(n), table)
    with pytest.raises(ValueError):
        wh.replace_table(spark.range(1), table, min_rows=2)
    wh.replace_table(spark.range(6), table)
    versions = sorted(p for p in os.listdir(table) if p.startswith("v-"))
    expired = wh.expired_versions(spark, table, keep=2)
    assert [os.path.basename(p) for p in expired] == [versions[0], versions[1], versions[3]]
    assert sorted(p for p in os.listdir(table) if p.startswith("v-")) == versions
    assert wh.read_current(spark, table).count() == 6


def test_queue_jobs_start_from_the_stored_table(spark, scratch):
    folder = frames.data_dir("sf0.01")
    released = queues.release_queue_claims(spark, folder, scratch)
    held = released.where("started IS NOT NULL").count()
    assert queues.expire_queue_claims(spark, folder, AS_OF, scratch).where("started IS NOT NULL").count() <= held


def test_publication_dates_are_stored_once(spark, scratch):
    folder = frames.data_dir("sf0.01")
    first = identifiers.pmc_published_dates(spark, folder, warehouse=scratch).count()
    assert first > 0 and identifiers.pmc_published_dates(spark, folder, warehouse=scratch).count() == 0
    assert wh.read_current(spark, os.path.join(scratch, "tables", "pmc_published_dates")).count() == first


def test_an_isolated_status_keeps_its_share(spark):
    from oalake.operators.queues import markov_steady_state
    moves = [("a", "b", 3), ("a", "a", 7), ("b", "c", 1), ("b", "a", 2), ("c", "a", 5), ("c", "c", 2), ("alone", "alone", 1)]
    rows = [(x, y) for x, y, n in moves for _ in range(n)]
    shares = {r.oa_status: r.share for r in markov_steady_state(spark.createDataFrame(rows, "oa_status_before string, oa_status_after string")).collect()}
    assert shares["alone"] == pytest.approx(0.25)


def test_an_unchanged_download_logs_directory_changes_once(spark, scratch):
    folder = frames.data_dir("sf0.01")
    first = bag_of(journals.log_doaj_directory_changes(spark, folder).select("issn", "old_year", "new_year"))
    log = journals.directory_update_cycle(spark, folder, warehouse=scratch)
    runs = {t: bag_of(log.where(F.col("update_time") == t).select("issn", "old_year", "new_year"))
            for (t,) in log.select("update_time").distinct().collect()}
    assert runs[min(runs)] == first and len(first) > 1
    stored = wh.read_current(spark, os.path.join(scratch, "tables", "doaj_journals"))
    repeated = {r[0] for c in ("issn", "e_issn") for r in stored.groupBy(c).count().where("count > 1").collect()}
    assert len(runs) == 2 and all(row[1:] == (None, None) or row[0] in repeated for row in runs[max(runs)])


def test_serving_tables_are_published_only_at_their_floors(spark, scratch):
    from oalake.config import PRODUCTION_FLOORS
    from oalake.plans import serving
    folder = frames.data_dir("sf0.001")
    pages = spark.createDataFrame([('{"esearchresult": {"idlist": ["1", "2"]}}',)], "page string")
    floors = PRODUCTION_FLOORS | {"oa_rates_by_journal_year": 1, "pmc_published_versions": 2}
    report = {r.target: r.published for r in serving.publish_serving_tables(spark, folder, pages, scratch, floors=floors).collect()}
    assert len(report) == 7
    assert {t for t, published in report.items() if published} == {"sync_oa_rates_by_journal_year", "load_pmc_published_versions"}
    assert wh.read_current(spark, os.path.join(scratch, "tables", "pmc_lookup")) is None
    counts, rates = (journals.published_oa_rates(spark, scratch, part) for part in ("counts", "rates"))
    assert frames.spark_rows(counts) == frames.spark_rows(journals.sync_oa_rates_by_journal_year(spark, folder))
    want = journals.oa_rates_by_journal_year(spark, folder)
    assert frames.spark_rows(rates.select(want.columns)) == frames.spark_rows(want)
