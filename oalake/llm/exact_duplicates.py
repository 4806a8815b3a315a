"""Exact deduplication by sorting whole normalised texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oalake.llm.tables import partitions, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Splitters are sampled to the driver, so they hold the first characters and a
# digest of the text rather than the text itself.
SPLITTER_CHARS = 16


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after runs of white space become one space.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.

    Sampled splitters deal the texts into ranges, each range is sorted, and equal
    texts become neighbours that are compared in full.  The range key ends in a
    salt, so copies of one very common text spread over all tasks; the salted
    parts of a group then meet as one small row each.

    A NULL text equals an empty one.  A NULL id is never the smallest beside other
    ids; a group without any id keeps all its rows.  Rows that repeat the smallest
    id all count as kept.  An empty table gives an empty result.
    """
    salts = partitions(docs.sparkSession)
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("content"))
    keyed = texts.select("doc_id", "content", F.substring("content", 1, SPLITTER_CHARS).alias("head"),
                         F.sha2("content", 256).alias("text_sha256"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))
    ranges = keyed.repartitionByRange(salts, "head", "text_sha256", "salt")
    neighbours = Window.partitionBy("head", "text_sha256", "salt", "content")
    compared = stored(ranges.select("doc_id", "text_sha256", "salt",
                                    F.min("doc_id").over(neighbours).alias("first_id"),
                                    F.count("*").over(neighbours).alias("n")), "exact-duplicates")
    group = Window.partitionBy("text_sha256")
    groups = (compared.groupBy("text_sha256", "salt").agg(F.min("first_id").alias("first_id"), F.max("n").alias("n"))
              .select("text_sha256", "salt", F.min("first_id").over(group).alias("keep_id"),
                      F.sum("n").over(group).alias("group_size")))
    return (compared.join(groups, ["text_sha256", "salt"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
