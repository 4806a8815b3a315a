"""Streams equal their batch forms, and restarts from the checkpoint neither lose nor repeat rows."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from oalake.operators import usage
from oalake.streaming import jobs

EMAIL = "client@example.org"


def write_log(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        for line in lines:
            fh.write(line + "\n")


def log_line(n, stamp, doi, email=EMAIL):
    # Request-log lines made up for the test.
    return f'{n}\t{stamp}\tweb logthis: {{"email": "{email}", "doi": "{doi}"}}'


def landed_logs(root):
    files = {
        "2019-08-15-10.tsv.gz": [log_line(1, "2019-08-15 10:01:00", "10.1/A"), log_line(2, "2019-08-15 10:02:00", "10.1/a"),
                                 log_line(3, "2019-08-15 10:03:00", "10.1/B", "other@example.org")],
        "2019-08-16-00.tsv.gz": [log_line(4, "2019-08-15 23:59:00", "10.1/C"), "5\tno stamp logthis: "
                                 '{"email": "client@example.org"}'],
        "dt=2019-08-17/2019-08-17-03.tsv.gz": [log_line(6, "2019-08-17 03:30:00", "10.1/A")] * 2,
        "dt=2019-08-18/2019-08-18-12.tsv.gz": [log_line(7, "2019-08-18 12:00:00", "10.1/D")],
    }
    for rel, lines in files.items():
        write_log(root, rel, lines)
    return files


def batch_rows(spark, files):
    rows = [(rel, line) for rel, lines in files.items() for line in lines]
    df = spark.createDataFrame(rows, "file_name string, line string")
    return usage.parse_request_log(df, EMAIL)[0]


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_request_log_stream_restarts_without_repeats(spark, scratch):
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    files = landed_logs(land)
    jobs.start_request_log(spark, land, out, ck, EMAIL, max_files=2).awaitTermination()
    assert bag(jobs.request_log_result(spark, out)) == bag(batch_rows(spark, files))
    late = {"2019-08-14-05.tsv.gz": [log_line(8, "2019-08-14 05:00:00", "10.1/E")]}
    write_log(land, "2019-08-14-05.tsv.gz", late["2019-08-14-05.tsv.gz"])
    jobs.start_request_log(spark, land, out, ck, EMAIL, max_files=2).awaitTermination()
    result = jobs.request_log_result(spark, out)
    assert bag(result) == bag(batch_rows(spark, {**files, **late}))
    assert [str(r.day) for r in result.where(F.col("doi") == "10.1/E").collect()] == ["2019-08-14"]
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == 1


def test_request_counts_stream_equals_batch(spark, scratch):
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    files = landed_logs(land)
    jobs.start_request_counts(spark, land, out, ck, EMAIL, max_files=1).awaitTermination()
    got = bag(jobs.request_counts_result(spark, out))
    rows = batch_rows(spark, files)
    want = bag(rows.groupBy(F.date_trunc("hour", "time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct(F.lower("doi")).alias("distinct_dois")))
    assert got == want


def test_scrape_rate_stream_equals_brute_force(spark, scratch):
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    base = dt.datetime(2024, 1, 30)
    rows = [(i, base + dt.timedelta(minutes=427 * i), ["", None, "timeout", "x status_code=403"][i % 4])
            for i in range(60)] + [(99, None, "lost")]
    schema = "page_id long, scrape_updated timestamp_ntz, error string"
    df = spark.createDataFrame(rows, schema)
    # Land newer rows first, so that later files carry event times up to 17 days older.
    for k, part in enumerate([df.where("page_id >= 30"), df.where("page_id < 30")]):
        part.coalesce(1).write.parquet(os.path.join(land, f"part{k}"))
    jobs.start_scrape_rates(spark, os.path.join(land, "*"), df.schema, out, ck).awaitTermination()
    got = {r.window_start: (r.pages, r.errors) for r in jobs.scrape_rates_result(spark, out).collect()}
    want = {}
    for _, t, err in rows:
        if t is None:
            continue
        hour = t.replace(minute=0, second=0, microsecond=0)
        for k in range(8):
            start = hour - dt.timedelta(hours=k)
            pages, errors = want.get(start, (0, 0))
            bad = err is not None and err != "" and "status_code=403" not in err
            want[start] = (pages + 1, errors + int(bad))
    assert got == want


def test_change_feed_stream_emits_each_change_once(spark, scratch):
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    schema = "id string, updated timestamp_ntz, last_changed_date timestamp_ntz, response_jsonb string"
    t = dt.datetime(2024, 1, 20)
    first = spark.createDataFrame([("a", t, t, '{"v": 1}'), ("b", t, t, '{"v": 2}'), ("c", t, t, None),
                                   ("d", dt.datetime(1000, 1, 1), t, '{"v": 3}'), ("e", t, None, '{"v": 4}')], schema)
    marks = spark.createDataFrame([("b", t), ("a", t - dt.timedelta(days=1))], "id string, last_exported_update timestamp_ntz")
    first.coalesce(1).write.parquet(os.path.join(land, "f1"))
    jobs.start_change_feed(spark, os.path.join(land, "*"), first.schema, marks, out, ck).awaitTermination()
    assert sorted(r.id for r in jobs.change_feed_result(spark, out).collect()) == ["a"]
    later = t + dt.timedelta(days=2)
    second = spark.createDataFrame([("a", later, t, '{"v": 1}'), ("b", later, later, '{"v": 22}'),
                                    ("c", later, later, '{"v": 5}')], schema)
    second.coalesce(1).write.parquet(os.path.join(land, "f2"))
    jobs.start_change_feed(spark, os.path.join(land, "*"), first.schema, marks, out, ck).awaitTermination()
    got = sorted((r.id, r.batch_id, r.data) for r in spark.read.parquet(os.path.join(out, "feed")).collect())
    assert got == [("a", 0, '{"v": 1}'), ("b", 1, '{"v": 22}'), ("c", 1, '{"v": 5}')]


def test_a_backlog_of_small_files_is_one_batch(spark, scratch, monkeypatch):
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    t = dt.datetime(2024, 1, 20)
    works = spark.createDataFrame([(f"w{i}", t, t, "{}") for i in range(40)],
                                  "id string, updated timestamp_ntz, last_changed_date timestamp_ntz, response_jsonb string")
    works.repartition(12).write.parquet(land)
    marks = spark.createDataFrame([("w0", t)], "id string, last_exported_update timestamp_ntz")
    query = jobs.start_change_feed(spark, land, works.schema, marks, out, ck)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    assert sorted(r.id for r in jobs.change_feed_result(spark, out).collect()) == sorted(f"w{i}" for i in range(1, 40))
    pages = spark.createDataFrame([(i, t, None) for i in range(40)], "page_id long, scrape_updated timestamp_ntz, error string")
    pages.repartition(12).write.parquet(f"{land}-pages")
    query = jobs.start_scrape_rates(spark, f"{land}-pages", pages.schema, f"{out}-rates", f"{ck}-rates")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    assert {r.pages for r in jobs.scrape_rates_result(spark, f"{out}-rates").collect()} == {40}
    # Files over the limit are taken one by one.
    pages.repartition(2).write.parquet(f"{land}-large")
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    query = jobs.start_scrape_rates(spark, f"{land}-large", pages.schema, f"{out}-large", f"{ck}-large")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1
    assert {r.pages for r in jobs.scrape_rates_result(spark, f"{out}-large").collect()} == {40}


def test_work_ingest_stream_is_replay_safe(spark, scratch):
    land, ck = os.path.join(scratch, "land"), os.path.join(scratch, "ck")
    tables = os.path.join(scratch, "tables")
    os.makedirs(land)

    def version(doi, day, status):
        text = json.dumps({"doi": doi, "updated": f"2024-01-{day:02d}T00:00:00", "oa_status": status,
                           "title": "a \\ b"})
        return text.replace("\\", "\\\\")

    with open(os.path.join(land, "api_changes_2024-01-03T020000.jsonl"), "w") as fh:
        fh.write("\n".join([version("x", 1, "closed"), version("x", 2, "green"), "  ", version("y", 2, "gold")]) + "\n")
    jobs.start_work_ingest(spark, land, tables, ck).awaitTermination()
    with open(os.path.join(land, "api_changes_2024-01-04T020000.jsonl"), "w") as fh:
        fh.write("\n".join([version("x", 2, "green"), version("x", 3, "bronze")]) + "\n")
    jobs.start_work_ingest(spark, land, tables, ck).awaitTermination()
    # A late file with an older version adds to the history and leaves the live row alone.
    with open(os.path.join(land, "api_changes_2024-01-02T020000.jsonl"), "w") as fh:
        fh.write(version("y", 1, "closed") + "\n")
    jobs.start_work_ingest(spark, land, tables, ck).awaitTermination()
    got = {r.doi: (r.oa_status, r.title) for r in jobs.live_table(spark, tables).collect()}
    assert got == {"x": ("bronze", "a \\ b"), "y": ("gold", "a \\ b")}
    versions = jobs.version_history(spark, tables)
    assert versions.count() == 5
    assert versions.select("record.first_oa_location").columns == ["first_oa_location"]


@pytest.mark.parametrize("max_files, changes, bases", [(None, [3], 1), (1, [3, 3, 3, 3], 2)])
def test_work_ingest_writes_in_proportion_to_new_versions(spark, scratch, max_files, changes, bases):
    land, tables = os.path.join(scratch, "land"), os.path.join(scratch, "tables")
    os.makedirs(land)

    def dump(name, works, day):
        with open(os.path.join(land, name), "w") as fh:
            fh.writelines(json.dumps({"doi": w, "updated": f"2024-01-{day:02d}T00:00:00", "oa_status": name[:1]}) + "\n" for w in works)

    dump("a.jsonl", [f"w{i}" for i in range(10)], 1)
    first = os.path.join(scratch, "first")
    jobs.start_work_ingest(spark, land, first, os.path.join(scratch, "ck1")).awaitTermination()
    jobs.seed_ingest_tables(jobs.live_table(spark, first).drop("source"), jobs.version_history(spark, first).drop("source"), tables)
    land = os.path.join(scratch, "overlapping")
    os.makedirs(land)
    for name in "bcde":
        dump(f"{name}.jsonl", ["w0", "w1", "w2"], 2)
    jobs.start_work_ingest(spark, land, tables, os.path.join(scratch, "ck2"), max_files=max_files).awaitTermination()
    for table in ("live", "history"):
        parts = sorted(os.listdir(os.path.join(tables, table)))
        assert [spark.read.parquet(os.path.join(tables, table, p)).count() for p in parts if p.startswith("change")] == changes
        assert len([p for p in parts if p.startswith("base")]) == bases
    assert {r.doi: r.oa_status for r in jobs.live_table(spark, tables).collect()} == {f"w{i}": "e" if i < 3 else "a" for i in range(10)}
    assert jobs.version_history(spark, tables).count() == 13
