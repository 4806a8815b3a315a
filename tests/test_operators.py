"""Edge cases of the operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oalake.functions import publishers, times
from oalake.operators import directory, feeds, merge, queues, rollups, scrapes, usage

AS_OF = dt.datetime(2024, 1, 31)
PUB = ("id string, updated timestamp_ntz, last_changed_date timestamp_ntz, response_jsonb string, "
       "crossref_api_raw_new string, scrape_updated timestamp_ntz, scrape_evidence string, scrape_license string, "
       "scrape_pdf_url string, scrape_metadata_url string")


def pub_rows(spark, rows):
    full = [tuple(list(r) + [None] * (10 - len(r))) for r in rows]
    return spark.createDataFrame(full, PUB)


def h(hours):
    return AS_OF - dt.timedelta(hours=hours)


def test_publisher_rules(spark):
    names = ["Taylor & Francis", "mdpi", "MDPI AG", "Informatics Press", "Wiley Elsevier", "SAGE Publications Inc",
             "Informa UK Limited", "taylor and francis group", None, "Ieee Press", "Elsevierish"]
    df = spark.createDataFrame([(n,) for n in names], "publisher string")
    got = {r.publisher: (r.c, r.s) for r in df.select(
        "publisher", publishers.corpus_publisher(F.col("publisher")).alias("c"),
        publishers.scrape_publisher(F.col("publisher")).alias("s")).collect()}
    assert got["Taylor & Francis"] == ("Taylor & Francis", "other")
    assert got["mdpi"] == (None, "other")
    assert got["MDPI AG"][0] == "MDPI AG"
    assert got["Informatics Press"] == (None, "other")
    assert got["Wiley Elsevier"] == ("Elsevier", "Elsevier")
    assert got["SAGE Publications Inc"] == ("SAGE", "SAGE")
    assert got["Informa UK Limited"] == ("Taylor & Francis", "Taylor & Francis")
    assert got["taylor and francis group"] == ("Taylor & Francis", "Taylor & Francis")
    assert got[None] == (None, None)
    assert got["Ieee Press"][0] == "IEEE"
    assert got["Elsevierish"] == (None, "other")


def test_weekly_feed_bounds(spark):
    edge = AS_OF - dt.timedelta(days=9)
    pub = pub_rows(spark, [("a", h(1), edge, "{}"), ("b", None, edge, "{}"), ("c", dt.datetime(1000, 1, 1), h(1), "{}"),
                           ("d", h(1), edge - dt.timedelta(microseconds=1), "{}"), ("e", h(1), h(2), None)])
    assert feeds.weekly_change_feed(pub, AS_OF).count() == 1


def test_daily_feed_marks_and_second_run(spark):
    pub = pub_rows(spark, [("same", h(1), h(5), "{}"), ("nullpayload", h(1), h(5), None),
                           ("older_mark", h(1), h(5), '{"a": 1}'), ("no_mark", h(1), h(3), '{"b": 2}')])
    marks = spark.createDataFrame([("same", h(5)), ("older_mark", h(6)), ("gone", h(100))],
                                  "id string, last_exported_update timestamp_ntz")
    staged = feeds.staged_daily_changes(pub, marks, AS_OF)
    assert {r.id for r in staged.collect()} == {"nullpayload", "older_mark", "no_mark"}
    assert {r.id for r in feeds.daily_change_feed(staged).collect()} == {"older_mark", "no_mark"}
    advanced = feeds.advance_export_marks(marks, staged)
    assert advanced.count() == 5
    assert feeds.staged_daily_changes(pub, advanced, AS_OF).count() == 0


def test_next_export_slot():
    assert times.next_weekly_export(dt.datetime(2024, 2, 1, 7, 59)) == dt.datetime(2024, 2, 1, 8)
    assert times.next_weekly_export(dt.datetime(2024, 2, 1, 8)) == dt.datetime(2024, 2, 8, 8)
    assert times.next_weekly_export(AS_OF) == dt.datetime(2024, 2, 1, 8)


def test_expired_snapshots(spark):
    four = [f"works_snapshot_2024-01-0{d}T000000.jsonl" for d in range(1, 5)]
    two = [f"raw_snapshot_2024-01-0{d}T000000.jsonl" for d in range(1, 3)]
    names = spark.createDataFrame([(n,) for n in four + two + four[:1]], "name string")
    out = sorted(r.name for r in feeds.expired_snapshots(names).collect())
    assert out == four[:2]


def test_expire_claims_keeps_exactly_eight_hours(spark):
    q = spark.createDataFrame([("a", "pub_queue", h(8), None, None), ("b", "pub_queue", h(8.001), None, None),
                               ("c", "doi_record_queue", None, None, None)],
                              "id string, queue string, started timestamp_ntz, finished timestamp_ntz, priority double")
    got = {r.id: r.started for r in queues.expire_claims(q, AS_OF).collect()}
    assert got == {"a": h(8), "b": None, "c": None}
    released = {r.id: r.started for r in queues.release_claims(q).collect()}
    assert released["a"] is None and released["c"] is None


def test_scrape_rates_examples(spark):
    schema = "endpoint_id string, scrape_updated timestamp_ntz, error string"
    pages = spark.createDataFrame([("e", h(1), "timeout"), ("e", h(2), "Error status_code=403"), ("e", h(3), None),
                                   ("e", h(4), ""), ("e", h(9), "old")], schema)
    (overall,) = scrapes.repo_scrape_rates(pages, AS_OF).collect()
    assert (overall.pages_scraped_per_hour, overall.errors_per_hour, overall.error_rate) == (0.5, 0.125, 0.125)
    (per,) = scrapes.repo_scrape_rates_by_endpoint(pages, AS_OF).collect()
    assert (per.pages_scraped_per_hour, per.errors_per_hour, per.error_rate) == (0.5, 0.25, 0.25)
    (empty,) = scrapes.repo_scrape_rates(pages.where("false"), AS_OF).collect()
    assert (empty.pages_scraped_per_hour, empty.errors_per_hour, empty.error_rate) == (0.0, None, None)


def test_publisher_windows_keep_zeros(spark):
    payload = '{"publisher": "Elsevier BV", "oa_status": "gold"}'
    pub = pub_rows(spark, [("a", h(1), h(1), payload, None, AS_OF - dt.timedelta(days=5))])
    got = {r.window_days: r.num_articles for r in scrapes.publisher_status_by_window(pub, AS_OF).collect()}
    assert got == {1: 0, 3: 0, 7: 1, 14: 1}


def test_pdf_counters(spark):
    df = spark.createDataFrame([(None, None), (True, 200), (False, 404), (False, None)],
                               "is_pdf boolean, http_status int")
    (r,) = queues.pdf_validity(df, AS_OF).collect()
    assert (r.num_urls, r.num_valid_pdfs, r.num_responses, r.num_200, r.num_unchecked_pdfs, r.num_invalid_pdfs) == \
        (4, 2, 3, 2, 1, 2)
    (z,) = queues.pdf_validity(df.where("false"), AS_OF).collect()
    assert z.num_urls == 0 and z.num_invalid_pdfs == 0


def test_proxy_rate(spark):
    stats = spark.createDataFrame([('{"results": [{"clean": 25}]}',)], "doc string")
    (r,) = scrapes.proxy_request_rate(stats, AS_OF).collect()
    assert r.requests_per_hour == 2 and r.window_start == h(12)


def test_replace_by_key_and_upsert(spark):
    live = spark.createDataFrame([("a", 2, "new"), (None, 1, "x")], "k string, v int, t string")
    batch = spark.createDataFrame([("a", 1, "old"), (None, 1, "y")], "k string, v int, t string")
    out = sorted(merge.replace_by_key(live, batch, ["k"]).collect(), key=str)
    assert ("a", 1, "old") in [tuple(r) for r in out] and len(out) == 3
    target = spark.createDataFrame([("a", 1, "keep")], "k string, v int, t string")
    inc = spark.createDataFrame([("a", None), ("b", 5)], "k string, v int")
    got = {r.k: (r.v, r.t) for r in merge.upsert(target, inc, ["k"]).collect()}
    assert got == {"a": (None, "keep"), "b": (5, None)}
    with pytest.raises(ValueError):
        merge.upsert(target, inc.unionByName(inc), ["k"])
    synced = merge.sync_table(target, inc, ["k"])
    assert sorted(r.k for r in synced.collect()) == ["a", "b"]
    again = merge.sync_table(synced, inc, ["k"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, synced.collect()), key=str)


def test_start_year_log_heartbeat_only(spark):
    years = spark.createDataFrame([("1234-5678", 2001)], "issn_l string, oa_year int")
    rows = rollups.start_year_change_log(years, years, AS_OF).collect()
    assert [(r.issn_l, r.old_oa_year, r.new_oa_year) for r in rows] == [("XXXX-XXXX", None, None)]


def test_journal_oa_start_year_runs(spark):
    counts = spark.createDataFrame([("j1", y, "gold", 1) for y in (2000, 2001, 2003, 2005)]
                                   + [("j2", 2010, "gold", 1), ("j2", 2011, "gold", 1)],
                                   "issn_l string, year int, oa_status string, num_dois long")
    oa = spark.createDataFrame([("j1", "2003"), ("j1", "2005"), ("j1", "2000"), ("j2", "2010")],
                               "issn_l string, year string")
    got = {r.issn_l: r.oa_year for r in rollups.journal_oa_start_year(counts, oa).collect()}
    assert got == {"j1": 2003}


def test_directory_match_and_reconcile(spark):
    cols = "title string, alt_title string, issn string, e_issn string, year int, license string"
    target = spark.createDataFrame([("Old", None, "1111-1111", "2222-2222", 2000, "cc-by"),
                                    ("NoIds", None, None, None, 1999, None),
                                    ("Gone", None, "9999-9999", None, 2001, None),
                                    ("Old", None, "1111-1111", "2222-2222", 2000, "cc-by")], cols)
    source = spark.createDataFrame([("New", "Alt", "3333-3333", "2222-2222", 2005, "cc0"),
                                    ("NoIds", None, None, None, 2002, "cc-by"),
                                    ("Fresh", None, "4444-4444", None, 2010, None),
                                    ("Fresh", None, "4444-4444", None, 2010, None)], cols)
    pairs = directory.match_journals(target, source)
    brute = target.crossJoin(source.select(*[F.col(c).alias(f"src_{c}") for c in directory.JOURNAL_COLUMNS])).where(
        (F.col("issn") == F.col("src_issn")) | (F.col("e_issn") == F.col("src_e_issn"))
        | ((F.col("title") == F.col("src_title")) & F.col("issn").eqNullSafe(F.col("src_issn"))
           & F.col("e_issn").eqNullSafe(F.col("src_e_issn"))))
    assert sorted(map(tuple, pairs.drop("_rank").collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)
    out = sorted(map(tuple, directory.reconcile_journals(target, source).collect()), key=str)
    assert out.count(("New", "Alt", "1111-1111", "2222-2222", 2005, "cc0")) == 2
    assert ("NoIds", None, None, None, 2002, "cc-by") in out
    assert out.count(("Fresh", None, "4444-4444", None, 2010, None)) == 2
    assert not any(r[0] == "Gone" for r in out)
    assert len(out) == 5


def test_request_line_parsing(spark):
    email = "client@example.org"
    # Log lines made up for the test.
    lines = [
        ("dt=2024-01-30/2024-01-30-10.tsv.gz",
         '17\t2024-01-30 09:59:59\tweb logthis: {"email": "client@example.org", "doi": "10.1/A", '
         '"x": {"doi": "10.1/B"}}'),
        ("2019-08-01-00.tsv.gz", '18\t2019-07-31 23:00:00\tweb logthis: {"email": "client@example.org"}'),
        ("2019-08-01-00.tsv.gz", '19\t2019-07-31 23:00:00\tweb logthis: {"email": "Client@example.org", "doi": "q"}'),
        ("2019-08-01-00.tsv.gz", '20\t2019-07-31 23:00:00\tweb GET /10.1/C status=200'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line string")
    good, bad = usage.parse_request_log(df, email)
    (g,) = good.collect()
    assert (str(g.day), str(g.time), g.doi) == ("2024-01-30", "2024-01-30 09:59:59", "10.1/B")
    assert bad.count() == 1


def test_top_k_matches_plain_ranking(spark):
    rows = [(m, f"d{i:03d}", (i * 7919) % 13) for m in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "month string, ldoi string, n long")
    order = [F.col("n").desc(), F.col("ldoi").asc()]
    got = usage.top_k_per_group(df, ["month"], order, 10, salt_buckets=7, salt_col="ldoi")
    from pyspark.sql import Window
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order))).where("rank <= 10")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_calendar_guard(spark):
    req = spark.createDataFrame([(dt.date(2024, 1, 1),)], "day date")
    (r,) = usage.earliest_missing_day(req, dt.datetime(2024, 1, 3), "2024-01-01").collect()
    assert r.day is None
    (r,) = usage.earliest_missing_day(req, dt.datetime(2023, 1, 3), "2024-01-01").collect()
    assert r.day is None
    (r,) = usage.earliest_missing_day(req, dt.datetime(2024, 1, 5), "2024-01-01").collect()
    assert r.day == dt.date(2024, 1, 2)


def test_history_append_is_replay_safe(spark):
    import json
    from oalake.operators import works
    # Work records made up for the test.
    texts = [json.dumps({"doi": d, "updated": u, "oa_status": s})
             for d, u, s in [("x", "2024-01-01T00:00:00", "closed"), ("x", "2024-01-02T00:00:00", "green")]]
    batch = works.parse_work_records(spark.createDataFrame([(t,) for t in texts], "data string"))
    first = merge.history_rows_by_day(batch)
    again = merge.merge_history_days(first, first)
    assert first.count() == 2 and again.count() == 2
    assert again.columns == ["doi", "updated", "record", merge.HISTORY_PARTITION]
    assert again.select("record.*").columns[-1] == "first_oa_location"


def test_read_json_lines(spark, scratch):
    import os
    path = os.path.join(scratch, "lines.jsonl")
    with open(path, "w") as fh:
        fh.write('{"a": 1}\n{"b": "x\\\\y"}\n')
    from oalake.sources.dumps import read_json_lines
    assert [r.data for r in read_json_lines(spark, path).collect()] == ['{"a": 1}', '{"b": "x\\\\y"}']
