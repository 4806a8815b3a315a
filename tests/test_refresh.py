"""Jobs that build on what earlier runs stored: typed works, metric series, snapshots, CSV files and rates."""

import os

import pytest
from pyspark.sql import functions as F

import frames
from oalake.plans import common, feeds, history, journals, serving
from oalake.sources import feeds as feed_io

PUB = "id string, response_jsonb string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def changes_in(spark, table):
    return [spark.read.parquet(os.path.join(table, p)).count() for p in sorted(os.listdir(table)) if p.startswith("change")]


def test_a_refresh_parses_only_changed_payloads(spark, scratch):
    # Work records made up for the test.
    first = {f"d{k}": f'{{"doi":"d{k}","year":{k}}}' for k in range(20)} | {"bad": "{", "none": None}
    second = first | {"d1": '{"doi":"d1","year":99}', "new": '{"doi":"new"}', "bad": '{"doi":"bad"}', "d2": None, "d3": "{"}
    del second["d4"]
    table = os.path.join(scratch, "works")
    for k, works in enumerate([first, second, second]):
        root = os.path.join(scratch, f"in{k}")
        spark.createDataFrame(list(works.items()), PUB).write.parquet(os.path.join(root, "pub.parquet"))
        found = common.materialize_works(spark, root, table)
    assert changes_in(spark, table) in ([6, 0], [0])
    want = [(i, str(99 if i == "d1" else int(i[1:]))) for i in (f"d{k}" for k in range(20) if k not in (2, 3, 4))] + [("bad", None), ("new", None)]
    assert rows(found.select("id", "year")) == sorted(want, key=str)


def test_a_repeated_backfill_adds_nothing(spark, scratch):
    folder = frames.data_dir("sf0.001")
    wanted = history.backfill_corpus_metrics(spark, folder, days=3, warehouse=scratch)
    series = common.series_path(scratch, "version_rates")
    once = rows(spark.read.parquet(series))
    history.backfill_corpus_metrics(spark, folder, days=4, warehouse=scratch)
    stored = spark.read.parquet(series)
    assert rows(stored.where(F.col("time") > "2024-01-28")) == once
    assert len(once) == wanted.where("series = 'log_version_rates'").count() < stored.count()


def test_rotation_keeps_the_newest_snapshots(spark, scratch):
    folder = frames.data_dir("sf0.001")
    first = rows(feeds.rotate_daily_snapshots(spark, folder, feed_root=scratch, days=4))
    names = [feed_io.snapshot_name("works", f"2024-01-{d} 00:00:00") for d in (30, 31)]

    def stored():
        return {n: sorted(os.listdir(os.path.join(scratch, n))) for n in os.listdir(scratch) if n.startswith("works_")}
    before = stored()
    assert sorted(before) == names
    assert rows(feeds.rotate_daily_snapshots(spark, folder, feed_root=scratch, days=4)) == first
    assert stored() == before
    lines = [line.data for n in names for line in feed_io.read_feed(spark, scratch, n).collect()]
    assert sorted(lines) == sorted(r[2] for r in first)


def test_csv_files_read_back_as_their_tables(spark, scratch):
    folder = frames.data_dir("sf0.001")
    serving.export_serving_tables_csv(spark, folder, folder=scratch)
    assert sorted(n for n in os.listdir(scratch) if not n.startswith(".")) == [
        "articles_by_journal_repo.csv", "doaj_journal_years.csv", "journal_requests_by_month.csv", "oa_journal_years.csv", "oa_rates_by_journal_year.csv"]
    for _, (name, table) in serving.serving_tables(spark, folder).items():
        back = spark.read.schema(table.schema).option("header", True).option("escape", '"').csv(os.path.join(scratch, f"{name}.csv"))
        assert rows(back) == rows(table)


def test_csv_records_quote_what_would_be_misread(spark):
    data = spark.createDataFrame([("", 1), (None, 2), ('a "b"', 3), ("x,y", None), ("l\nm", 5), (" plain ", 6)], "t string, n int")
    assert [r.record for r in serving.csv_records(data).orderBy("place", "record").collect()] == [
        "t,n", " plain ,6", '"",1', '"a ""b""",3', '"l\nm",5', '"x,y",', ",2"]


def test_a_second_refresh_changes_no_rates(spark, scratch):
    folder = frames.data_dir("sf0.001")
    assert journals.refresh_rates_after_ingest(spark, folder, warehouse=scratch).count() > 0
    assert journals.refresh_rates_after_ingest(spark, folder, warehouse=scratch).count() == 0
    assert [n for n in os.listdir(os.path.join(scratch, "staging")) if not n.startswith(".")] == []


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    from types import SimpleNamespace

    from oalake import session
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *_: None)))
