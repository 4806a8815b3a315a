"""Typing of JSON work records and repair of dump lines."""

import json

from pyspark.sql import functions as F

from oalake.operators.works import parse_work_records
from oalake.operators import works
from oalake.sources.dumps import clean_text_dump


def loc(i, **extra):
    base = {"url": f"https://example.org/{i}", "endpoint_id": f"ep{i}", "is_best": i == 0,
            "oa_date": "2020-01-02", "updated": "2023-05-01T10:00:00.123456"}
    base.update(extra)
    return base


def payload(**fields):
    base = {"doi": "10.5555/1", "is_oa": True, "oa_status": "green", "year": 1999, "journal_issn_l": "0000-0001",
            "publisher": "Elsevier BV", "published_date": "1999-03-01", "updated": "2024-01-30T10:00:00.123456",
            "best_oa_location": loc(0), "first_oa_location": None, "oa_locations": [loc(0)],
            "z_authors": [{"family": "Example", "authenticated-orcid": False}]}
    base.update(fields)
    return json.dumps(base)


def typed(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, data string")
    return works.type_work_records(df, "data", ["id"]).orderBy(F.col("id").cast("int")).collect()


def test_cap_applies_before_nulls_are_dropped(spark):
    locations = [loc(0), None] + [loc(i) for i in range(2, 12)]
    (row,) = typed(spark, [payload(oa_locations=locations)])
    assert row.record_ok
    assert [x.endpoint_id for x in row.oa_locations] == ["ep0"] + [f"ep{i}" for i in range(2, 10)]


def test_missing_and_null_parts(spark):
    text = json.dumps({"doi": "10.5555/2", "best_oa_location": None, "year": 1999})
    (row,) = typed(spark, [text])
    assert row.record_ok
    assert row.best_oa_location is None
    assert row.oa_locations == [] and row.z_authors == []
    assert row.year == "1999"
    assert row.doi_url == "https://doi.org/10.5555/2"


def test_quoted_values_type_like_bare_ones(spark):
    (row,) = typed(spark, [payload(is_oa="true", journal_is_oa="false", data_standard="2", year="2016",
                                   z_authors=[{"family": "A", "authenticated-orcid": "true"}])])
    assert row.record_ok
    assert row.is_oa is True and row.journal_is_oa is False and row.data_standard == 2 and row.year == "2016"
    assert row.z_authors[0].authenticated_orcid is True


def test_impossible_dates_reject_only_within_the_cap(spark):
    inside = [loc(i) for i in range(4)] + [loc(4, oa_date="2020-02-30")]
    beyond = [loc(i) for i in range(11)] + [loc(11, oa_date="2020-02-30")]
    best_bad = payload(best_oa_location=loc(0, oa_date="2021-02-30"))
    rows = typed(spark, [payload(oa_locations=inside), payload(oa_locations=beyond), best_bad])
    assert [r.record_ok for r in rows] == [False, True, False]


def test_texts_that_are_not_one_object_are_rejected(spark):
    good = payload()
    rows = typed(spark, [good[:-40], good.replace('"doi": ', '"doi": :', 1), "[1, 2]", '"text"', good + " {}",
                         payload(is_oa="yes")])
    assert [r.record_ok for r in rows] == [False] * 6


def test_rejects_and_works_cover_every_payload_once(spark):
    texts = [payload(), payload(is_oa="maybe"), None, "{broken"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, data string")
    kept = {r.id for r in works.parse_work_records(df, "data", ["id"]).collect()}
    rejected = {r.id for r in works.work_payload_rejects(df, "data", ["id"]).collect()}
    assert kept == {"0"} and rejected == {"1", "3"}


def test_dump_repair(spark):
    lines = spark.createDataFrame([("a\\\\\\\\b",), ("   ",), ("\t",), ("x",)], "data string")
    out = [r.data for r in clean_text_dump(lines).collect()]
    assert out == ["a\\\\b", "x"]


def test_history_keeps_one_version_per_doi_and_time(spark):
    v1 = payload(updated="2024-01-01T00:00:00", title="first")
    v2 = payload(updated="2024-01-02T00:00:00", title="second")
    dumped = [(f"api_changes_2024-01-0{d}T020000.jsonl", n, t.replace("\\", "\\\\"))
              for d, n, t in [(2, 1, v1), (3, 1, v1), (3, 2, v2), (4, 5, "   "), (4, 6, "{bad")]]
    changes = spark.createDataFrame(dumped, "file_name string, line_no long, line string")
    hist = works.build_work_history(changes).orderBy("updated").collect()
    assert [(h.title, str(h.updated)) for h in hist] == [("first", "2024-01-01 00:00:00"),
                                                         ("second", "2024-01-02 00:00:00")]


def test_only_single_objects_are_records(spark):
    # Damaged payloads made up for the test.
    texts = ['{"doi":"a"}', ' {"doi":"b"} ', '{"doi":"c"}] trailing', '{"doi":"d"}]', "{'doi':'e'}", '{"doi":"f"},{"doi":"g"}', "[]", "{"]
    typed = parse_work_records(spark.createDataFrame([(t,) for t in texts], "data string"))
    assert sorted(r.doi for r in typed.collect()) == ["a", "b"]


def test_lists_keep_their_objects_beside_other_values(spark):
    text = '{"doi":"a","oa_locations":["x",null,{"url":"u","is_best":true},[2]],"z_authors":[1,{"given":"g"}]}'
    row = parse_work_records(spark.createDataFrame([(text,)], "data string")).first()
    assert [(x.url, x.is_best) for x in row.oa_locations] == [("u", True)] and [a.given for a in row.z_authors] == ["g"]


def test_only_texts_that_are_one_strict_object_are_records(spark):
    good = ['{"doi":"a"}', ' {"doi":"a","z":[1,{"b":"]"}]}\n']
    bad = ['{"doi":"a","x":NaN}', '{"doi":"a","x":-Infinity}', '{"doi":"a"},null] x', '{"doi":"a"},{"_end_of_text":"x"}]', '{"doi":"a"} {"doi":"b"}',
           '{"doi":"a"},{"doi":"b"}', '[{"doi":"a"}]', '"a"', "null", "", "{'doi':'a'}", '{"doi":"a"']
    assert [r.record_ok for r in typed(spark, good + bad)] == [True] * len(good) + [False] * len(bad)
