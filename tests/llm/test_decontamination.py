import random

import pytest

from oalake.llm import decontamination
from oalake.llm.decontamination import decontaminated


@pytest.fixture
def cases(spark, documents):
    """Documents with whole, partial, retyped and reworded items, and the items they should be found with."""
    draw = random.Random(4)

    def prose(n):
        return [f"word{draw.randrange(3000)}" for _ in range(n)]
    items = [prose(draw.choice([13, 25, 50])) for _ in range(30)]
    rows, expected = [], {}
    for i in range(200):
        text, k = prose(150), draw.randrange(30)
        passage, found = list(items[k]), True
        kind = i % 5
        if kind == 1:
            passage = [w.upper() + "," for w in passage]
        elif kind == 2:
            for at in range(5, len(passage), 7):
                passage[at] = "changed"
        elif kind == 3:
            passage = passage[:6]
            found = False
        elif kind == 4:
            passage, found = [], False
        text[70:70] = passage
        rows.append((i, " ".join(text)))
        expected[i] = [k] if found else []
    benchmark = spark.createDataFrame([(k, " ".join(w), 0) for k, w in enumerate(items)] + [(90, None, 0), (91, "", 0), (92, "too short", 0)],
                                      "item_id long, text string, doc_id long")
    return documents(rows), benchmark, expected


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_passages_are_found_and_clean_documents_kept(cases, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast)
    docs, benchmark, expected = cases
    result = decontaminated(docs, benchmark).collect()
    assert {r.doc_id: r["items"] for r in result} == expected and len(result) == len(expected)
    assert all(r.kept != r.contaminated and r.contaminated == bool(r["items"]) and (r.words > 0) == r.contaminated for r in result)


def test_every_dense_stretch_of_an_item_counts(documents, spark):
    def words(name, n):
        return [f"{name}{i}" for i in range(n)]
    item, long, short = words("a", 50), words("b", 120), words("c", 7)
    rows = [item[:12] + words("x", 30) + item[42:], long[:30] + words("x", 60) + long[90:], words("x", 9) + short + words("y", 9),
            short[:6] + ["x"], item[:6] + words("x", 30) + item[36:42], words("x", 3) + ["d0", "D1!"], ["d0", "x", "d1"]]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate([item, long, short, words("d", 2)])], "item_id long, text string")
    result = decontaminated(documents([(i, " ".join(w)) for i, w in enumerate(rows)]), benchmark).collect()
    assert {r.doc_id: (r["items"], r.words) for r in result} == {
        0: ([0], 12), 1: ([1], 30), 2: ([2], 7), 3: ([], 0), 4: ([], 0), 5: ([3], 2), 6: ([], 0)}


@pytest.mark.parametrize("length, changed, least", [(25, 0.1, 0.95), (25, 0.2, 0.9), (50, 0.2, 0.95)])
def test_changed_passages_are_recalled(documents, spark, length, changed, least):
    draw = random.Random(length)
    items = [[f"i{k}w{j}" for j in range(length)] for k in range(300)]
    rows = [(k, " ".join(["before"] * 40 + [f"x{draw.randrange(10**9)}" if draw.random() < changed else w for w in words] + ["after"] * 40)) for k, words in enumerate(items)]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = [r["items"] == [r.doc_id] for r in decontaminated(documents(rows), benchmark).collect()]
    assert sum(found) >= least * len(items)


def test_a_very_short_item_marks_nothing(documents, spark):
    benchmark = spark.createDataFrame([(1, "yes"), (2, "one two three four five six")], "item_id long, text string")
    result = {r.doc_id: (r["items"], r.contaminated) for r in decontaminated(documents([(1, "well yes indeed"), (2, "so one two three four five six")]), benchmark).collect()}
    assert result == {1: ([1], False), 2: ([2], True)}


def test_equal_items_are_searched_once_and_all_listed(documents, spark):
    words = [f"w{k}" for k in range(20)]
    benchmark = spark.createDataFrame([(k, (", " if k % 2 else " ").join(words)) for k in range(40)] + [(50, "one two three"), (51, "One two, three!")],
                                      "item_id long, text string")
    docs = documents([(1, " ".join(["x", *words])), (2, " ".join([*words, "one two three"])), (3, "x y")])
    passages = decontamination.distinct_passages(benchmark)
    assert passages.count() == 2 and decontamination.benchmark_passages(docs, passages).count() == 3
    assert {r.doc_id: r["items"] for r in decontaminated(docs, benchmark).collect()} == {1: [*range(40)], 2: [*range(40), 50, 51], 3: []}


def test_odd_rows(odd_documents, spark):
    benchmark = spark.createDataFrame([(1, "word " * 14), (1, "word " * 14), (2, None), (None, "é ü 漢字 " * 5)], "item_id long, text string")
    result = decontaminated(odd_documents, benchmark).collect()
    assert len(result) == odd_documents.count()
    assert {r.doc_id for r in result if r.contaminated} == {10, 11, 12}


def test_empty_tables(documents, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminated(documents([]), none).collect() == []
    assert [r.kept for r in decontaminated(documents([(1, "a b c")]), none).collect()] == [True]
