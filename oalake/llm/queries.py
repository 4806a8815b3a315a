"""The corpus jobs: each applies one operator to a whole table under ``root``."""

from __future__ import annotations

import os
from hashlib import blake2b
from secrets import token_bytes

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oalake.llm.centroids import clustered
from oalake.llm.collocations import collocations
from oalake.llm.decontamination import decontaminated
from oalake.llm.exact_duplicates import exact_duplicates
from oalake.llm.mixing import mix_sources
from oalake.llm.near_duplicates import near_duplicates
from oalake.llm.quality import fit_quality, quality_scores
from oalake.llm.repeated_spans import without_repeats
from oalake.llm.sharding import balanced_shards
from oalake.llm.simhash import similar_fingerprints
from oalake.llm.surrogates import pseudonymised
from oalake.llm.token_files import tokenized_documents
from oalake.llm.warc import archived_pages
from oalake.sources.tables import read_table


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mix_sources(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document."""
    return balanced_shards(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the group of near-duplicates that it belongs to."""
    return near_duplicates(read_table(spark, root, "documents"))


def held_out() -> Column:
    """Whether a document's labels are kept from learning and serve to measure it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = quality_scores(docs.select("doc_id", "text"), fit_quality(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """For every document, whether it holds passages of the benchmark."""
    return decontaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it is read back from web archives."""
    return archived_pages(read_table(spark, root, "pages"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids as they are read back from compressed files."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenized_documents(read_table(spark, root, "documents"), path)


def repeated_span_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the long strings that the corpus repeats."""
    left = without_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pseudonymised_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data.

    Who knows the key can undo the surrogates.  It comes from the caller or the session
    setting ``spark.oalake.surrogateKey``; without one, a random key serves this run alone.
    """
    key = key or spark.conf.get("spark.oalake.surrogateKey", None)
    return pseudonymised(read_table(spark, root, "documents"), blake2b(key.encode()).digest()[:32] if key else token_bytes(32))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its fingerprint and the group that nearly equal fingerprints connect."""
    return similar_fingerprints(read_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding vector."""
    return clustered(read_table(spark, root, "embeddings"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations(read_table(spark, root, "documents"))
