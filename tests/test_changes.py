"""Tables kept as a base with small changes, and feeds whose files are written once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import frames
from oalake.operators import merge
from oalake.plans import feeds as feed_jobs
from oalake.sources import changes
from oalake.sources import feeds as feed_io
from oalake.sources import warehouse as wh


def by_key(base, later):
    return merge.replace_by_latest_change(base, later, ["k"])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def folder_rows(spark, table, kind):
    return [spark.read.parquet(os.path.join(table, p)).count() for p in sorted(os.listdir(table)) if p.startswith(kind)]


def test_changes_merge_on_read_and_fold(spark, scratch):
    table = os.path.join(scratch, "t")
    schema = "k int, v string"
    changes.start_table(spark.createDataFrame([(k, "old") for k in range(20)] + [(None, "n")], schema), table)
    changes.start_table(spark.createDataFrame([(99, "ignored")], schema), table)
    changes.add_change(spark.createDataFrame([(1, "a"), (1, "b"), (30, "c"), (None, "n")], schema), table)
    changes.add_change(spark.createDataFrame([(1, "d")], schema), table)
    want = sorted([(k, "old") for k in range(20) if k != 1] + [(1, "d"), (30, "c"), (None, "n"), (None, "n")], key=str)
    assert rows(changes.read_merged(spark, table, by_key)) == want
    assert folder_rows(spark, table, "change") == [4, 1]
    assert not changes.fold(spark, table, by_key, share=0.5)
    assert changes.fold(spark, table, by_key, share=0.2)
    assert rows(changes.read_merged(spark, table, by_key)) == want
    # A replayed batch is known by its number, also after it was folded into the base.
    assert changes.has_change(spark, table, 2) and not changes.has_change(spark, table, 3)
    changes.add_change(spark.createDataFrame([(5, "late")], schema), table, number=2)
    assert rows(changes.read_merged(spark, table, by_key)) == want


def test_an_unfinished_change_does_not_count(spark, scratch):
    table = os.path.join(scratch, "t")
    changes.start_table(spark.createDataFrame([(1, "old")], "k int, v string"), table)
    spark.createDataFrame([(1, "lost", 1)], "k int, v string, change_no long").write.parquet(os.path.join(table, "change-000000000001-dead"))
    assert rows(changes.read_merged(spark, table, by_key)) == [(1, "old")]
    changes.add_change(spark.createDataFrame([(1, "new")], "k int, v string"), table, number=1)
    assert rows(changes.read_merged(spark, table, by_key)) == [(1, "new")]


T = dt.datetime(2024, 1, 14, 12)


def store(spark, folder, works, marks=()):
    spark.createDataFrame(works, "id string, updated timestamp_ntz, last_changed_date timestamp_ntz, response_jsonb string") \
        .write.parquet(os.path.join(folder, "pub.parquet"))
    spark.createDataFrame(list(marks), "id string, last_exported_update timestamp_ntz").write.parquet(os.path.join(folder, "export_marks.parquet"))
    return folder


def published(spark, root):
    return {r.name: sorted(line.data for line in feed_io.read_feed(spark, root, r.name).collect()) for r in feed_jobs.read_manifest(spark, root).collect()}


def test_late_changes_leave_published_lines_in_place(spark, scratch):
    as_of, feeds_root = "2024-01-15 00:00:00", os.path.join(scratch, "feeds")
    early = store(spark, os.path.join(scratch, "early"), [("a", T, T, "A1"), ("b", T, T, "B1"), ("n", T, T, None)])
    full = store(spark, os.path.join(scratch, "full"), [("a", T, T, "A1"), ("b", T, T + dt.timedelta(hours=1), "B2"), ("n", T, T, None), ("c", T, T, "C1")])
    name = feed_io.daily_feed_name(as_of)
    feed_jobs.export_daily_changefile(spark, early, as_of, feeds_root)
    before = {p: open(os.path.join(feeds_root, name, p), "rb").read() for p in os.listdir(os.path.join(feeds_root, name))}
    assert published(spark, feeds_root) == {name: ["A1", "B1"]}
    feed_jobs.export_daily_changefile(spark, full, as_of, feeds_root)
    second = name.replace(".jsonl", ".part2.jsonl")
    assert published(spark, feeds_root) == {name: ["A1", "B1"], second: ["B2", "C1"]}
    assert before == {p: open(os.path.join(feeds_root, name, p), "rb").read() for p in os.listdir(os.path.join(feeds_root, name))}
    assert feed_jobs.export_daily_changefile(spark, full, as_of, feeds_root).count() == 0
    assert len(published(spark, feeds_root)) == 2


@pytest.mark.parametrize("step", ["append", "_advance_stored_marks"])
def test_a_run_that_dies_after_its_file_repeats_no_line(spark, scratch, monkeypatch, step):
    as_of, feeds_root = "2024-01-15 00:00:00", os.path.join(scratch, "feeds")
    folder = store(spark, os.path.join(scratch, "in"), [("a", T, T, "A1"), ("b", T, T, "B1")])

    def die(*_):
        raise RuntimeError("lost")
    with monkeypatch.context() as m:
        m.setattr(wh if step == "append" else feed_jobs, step, die)
        with pytest.raises(RuntimeError):
            feed_jobs.export_daily_changefile(spark, folder, as_of, feeds_root)
    assert feed_jobs.export_daily_changefile(spark, folder, as_of, feeds_root).count() == 0
    assert published(spark, feeds_root) == {feed_io.daily_feed_name(as_of): ["A1", "B1"]}
    (row,) = feed_jobs.read_manifest(spark, feeds_root).collect()
    assert (row.lines, row.bytes, row.updated) == (2, 6, dt.datetime(2024, 1, 15))


def test_a_snapshot_name_is_written_once(spark, scratch):
    folder = frames.data_dir("sf0.001")
    n = feed_jobs.export_snapshot(spark, folder, feed_root=scratch).count()
    feed_jobs.export_snapshot(spark, folder, feed_root=scratch)
    (row,) = feed_jobs.read_manifest(spark, scratch).collect()
    assert row.lines == n


def test_ingest_writes_about_the_size_of_its_batch(spark, scratch):
    folder = frames.data_dir("sf0.01")
    live = os.path.join(scratch, "tables", "works_live")
    changes.start_table(spark.read.parquet(f"{folder}/api_live.parquet"), live)
    feed_jobs.apply_work_updates(spark, folder, scratch, "2024-01-05 00:00:00", days=1)
    batch = feed_jobs.recent_work_updates(spark, folder, "2024-01-05 00:00:00", 1).count()
    assert len(folder_rows(spark, live, "base")) == 1
    assert sum(folder_rows(spark, live, "change")) <= batch < 0.25 * feed_jobs.live_works(spark, scratch).where(F.col("doi").isNotNull()).count()
