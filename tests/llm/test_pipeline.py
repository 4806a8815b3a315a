import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[3] > 0.6 * counts[0]


def test_the_result_has_even_shards(spark):
    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).groupBy("shard").count().collect()
    counts = [r["count"] for r in rows]
    assert len(counts) == 16 and max(counts) - min(counts) <= 1


def test_stages_take_odd_documents(spark, odd_documents, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    # Names that the stages use themselves.
    docs = odd_documents.selectExpr("*", "'c' AS copy", "'m' AS mixed_id", "'q' AS _quality", "'s' AS shard", "'t' AS taken")
    ids = [r.doc_id for r in docs.collect()]
    copies = {5, 6, 8, 9, 12}
    expected = {"quality": ids, "near duplicates": [i for i in ids if i not in copies], "decontamination": ids}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        if name in expected:
            assert sorted(map(str, expected[name])) == sorted(str(r.doc_id) for r in found.collect())
        if name != "sharding":
            assert found.columns == docs.columns
            assert {(r["copy"], r.mixed_id, r._quality, r.shard, r.taken) for r in found.collect()} == {tuple("cmqst")}
        else:
            assert found.count() == len(ids)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
