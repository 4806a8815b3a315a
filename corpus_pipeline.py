"""The corpus pipeline: documents pass quality, duplicate and leak filters, are mixed and dealt into shards.

Each stage takes the documents that the one before it kept and returns documents;
the last returns their shards.  Columns stay as they are in the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.llm.decontamination import decontaminated
from oalake.llm.mixing import mix_sources
from oalake.llm.near_duplicates import near_duplicates
from oalake.llm.quality import fit_quality, quality_scores
from oalake.llm.sharding import balanced_shards
from oalake.llm.tables import broadcast_if_small, stored
from oalake.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``; rows without an id stay."""
    dropped = broadcast_if_small(stored(dropped.select("doc_id").distinct(), "dropped"))
    return docs.alias("docs").join(dropped.alias("dropped"), F.col("docs.doc_id") == F.col("dropped.doc_id"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier takes for bad ones.

    NULL and empty texts score the share of good labels.  Without labels of both kinds every document stays.
    """
    model = fit_quality(docs, read_table(spark, root, "labels"))
    score = "_quality" + "_" * max(map(len, docs.columns))  # longer than any name in use
    return quality_scores(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Texts without words are no duplicates of each other; rows that repeat an id stay or go together.
    """
    return without(docs, near_duplicates(docs).where("NOT kept"))


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with passages of the benchmark.

    NULL and empty texts hold none; an empty benchmark drops nothing.
    """
    return without(docs, decontaminated(docs, read_table(spark, root, "benchmark")).where("contaminated"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights.

    The mix takes parts of some documents.  Here a document is repeated as a whole:
    a fraction of a repeat becomes a whole one or none by hash, so that a source's
    words still come near its target.  Documents without words stay once.
    """
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    draw = F.pmod(F.xxhash64("mixed_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.floor(F.col("taken") / F.col("size") + draw).cast("int"))
    repeats = taken.select("mixed_id", F.explode(F.array_repeat(F.lit(1), copies)).alias("copy"))
    return docs.alias("docs").join(repeats.alias("repeats"), F.col("docs.doc_id").eqNullSafe(F.col("repeats.mixed_id"))).select("docs.*")


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The shard and slot of every document of the mix; a NULL text counts as empty, and an empty mix has no shards."""
    return balanced_shards(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", distinct_documents),
    ("decontamination", unseen_by_benchmark),
    ("mixing", mixed_documents),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each written to the shared folder and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
