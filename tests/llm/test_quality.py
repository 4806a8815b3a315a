import os
import random

import numpy as np

from oalake.llm.quality import BUCKETS, fit_quality, quality_scores
from oalake.llm.queries import document_quality


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, root).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    for label in (0, 1):
        right = [r.predicted == label for r in rows if r.quality == label]
        assert len(right) > 5 and sum(right) / len(right) >= 0.95


def test_learns_from_made_up_noise(documents, spark):
    draw = random.Random(1)
    rows = [(i, " ".join(("%%" if i % 2 else "") + draw.choice(["red", "green", "blue", "grey"]) for _ in range(30))) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200)] + [(500, 1), (None, 0), (7, None)], "doc_id long, quality long")
    docs = documents(rows)
    scores = {r.doc_id: r.score for r in quality_scores(docs, fit_quality(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300))


def test_odd_rows_and_missing_labels(odd_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality long")
    assert fit_quality(odd_documents, labels)[1] == 0
    model = np.random.default_rng(1).normal(size=BUCKETS).astype(np.float32), 0.3, 0.9
    result = quality_scores(odd_documents, model).collect()
    assert sorted(str(r.doc_id) for r in result) == sorted(str(r.doc_id) for r in odd_documents.collect())
    assert all(0 <= r.score <= 1 for r in result) and {r.score for r in result if not r.text} == {0.9}


def test_empty_table(documents):
    assert quality_scores(documents([]), (np.zeros(BUCKETS, np.float32), 0.0, 0.5)).collect() == []
