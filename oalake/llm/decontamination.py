"""Finding benchmark passages in documents with spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oalake.llm.tables import broadcast_if_small, stored

NOT_A_WORD = r"[^\p{L}\p{N}]+"

# A 1 is a word that must agree, a 0 one that may differ.
MASKS = ("1110111", "11011011")

# A passage counts when this many words agree on one alignment, or this share of a shorter item and LEAST_WORDS.
MIN_WORDS, SHORT_ITEM_SHARE, LEAST_WORDS = 12, 0.7, 8

# A passage is a stretch of an alignment in which agreeing words make up at least this share.
MIN_DENSITY = 0.6

# Seeds of the benchmark are broadcast up to this many, about 100 MB; beyond it both sides are shuffled.
BROADCAST_SEEDS = 2_000_000
# The same for places where documents and items meet; each comes with the item's words.
BROADCAST_ALIGNMENTS = 100_000

# Shorter matches are reported, but do not make a document a leak by themselves.
TELLING_WORDS = 5


def hashed_words(table: DataFrame, *keep: str) -> DataFrame:
    words = F.array_remove(F.split(F.lower("text"), NOT_A_WORD), "")
    return table.where("text IS NOT NULL").select(*keep, F.transform(words, lambda word: F.xxhash64(word)).alias("words"))


def distinct_passages(benchmark: DataFrame) -> DataFrame:
    """``passage``, ``words`` and the sorted ``items`` of every distinct word sequence, so that repeated items are searched once."""
    return stored(hashed_words(benchmark, "item_id").where(F.size("words") > 0).groupBy("words")
                  .agg(F.sort_array(F.collect_set("item_id")).alias("items")).withColumn("passage", F.xxhash64("words")), "benchmark-passages")


def seeds(hashed: DataFrame, *keep: str) -> DataFrame:
    """``seed``, ``mask`` and word position ``at`` for every place of every mask in ``words``."""
    def masked(number: int, mask: str) -> Column:
        cared = [k for k, digit in enumerate(mask) if digit == "1"]
        places = F.sequence(F.lit(0), F.size("words") - len(mask))
        hashes = F.transform(places, lambda i: F.xxhash64(F.lit(number), *[F.get(F.col("words"), i + k) for k in cared]))
        return F.when(F.size("words") >= len(mask), hashes).otherwise(F.array().cast("array<bigint>"))

    found = hashed.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(n).alias("mask"), masked(n, mask).alias("seeds")) for n, mask in enumerate(MASKS)])).alias("of"))
    return found.select(*keep, "of.mask", F.posexplode("of.seeds").alias("at", "seed"))


def most_dense(places: str) -> Column:
    """The most words of any dense stretch, given the column of sorted places of agreeing words.

    A stretch from the i-th to the j-th word is dense if the score of j, plus a constant, reaches that of i.
    The longest such pair is found in one walk over the lowest scores so far and the highest still to come.
    """
    def running(values: Column, pick) -> Column:
        return F.aggregate(values, F.array().cast("array<double>"), lambda done, x: F.concat(
            done, F.array(pick(x, F.coalesce(F.get(done, F.size(done) - 1), x)))))

    score = F.transform(places, lambda place, i: i - place * F.lit(MIN_DENSITY))
    bounds = F.struct(running(score, F.least).alias("low"), F.reverse(running(F.reverse(score), F.greatest)).alias("high"))

    def walk(bound: Column) -> Column:
        def step(at: Column, _: Column) -> Column:
            dense = F.get(bound["high"], at["j"]) + (1 - MIN_DENSITY + 1e-6) >= F.get(bound["low"], at["i"])
            longer = F.struct(at["i"].alias("i"), (at["j"] + 1).alias("j"), F.greatest(at["most"], at["j"] - at["i"] + 1).alias("most"))
            later = F.struct((at["i"] + 1).alias("i"), at["j"].alias("j"), at["most"].alias("most"))
            return F.when(dense, longer).when(~dense, later).otherwise(at)
        start = F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(0).alias("most"))
        return F.aggregate(F.sequence(F.lit(1), 2 * F.size(places)), start, step, lambda at: at["most"])

    return F.get(F.transform(F.array(bounds), walk), 0)


def short_passages(docs: DataFrame, passages: DataFrame) -> DataFrame | None:
    """Passages of fewer than ``LEAST_WORDS`` words that documents hold word for word, or None without such passages."""
    short = stored(passages.where(F.size("words") < LEAST_WORDS).select("passage", F.size("words").alias("words")), "short-passages")
    lengths = [row["words"] for row in short.select("words").distinct().collect()]
    if not lengths:
        return None

    def runs(n: int) -> Column:
        found = F.transform(F.sequence(F.lit(0), F.size("words") - n), lambda i: F.xxhash64(F.slice("words", i + 1, n)))
        return F.when(F.size("words") >= n, found).otherwise(F.array().cast("array<bigint>"))

    held = hashed_words(docs, "doc_id").select("doc_id", F.explode(F.array_distinct(F.flatten(F.array(*map(runs, sorted(lengths)))))).alias("passage"))
    return held.join(broadcast_if_small(short, BROADCAST_SEEDS), "passage").select("doc_id", "passage", "words")


def benchmark_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Which of the distinct ``passages`` documents hold: ``doc_id``, ``passage`` and the most words that agree.

    Documents and passages meet where all words under a mask agree.  All words of the
    passage are then compared with those beside them in the document; some may have been
    replaced.  An alignment counts if any stretch of it has enough agreeing
    words, close enough together.  Passages too short for that must be there word for word.
    """
    places = seeds(passages, "passage").select("passage", "seed", F.col("at").alias("passage_at"))
    places = broadcast_if_small(stored(places, "benchmark-seeds"), BROADCAST_SEEDS)
    hits = (seeds(hashed_words(docs, "doc_id"), "doc_id").select("doc_id", "seed", "at").join(places, "seed")
            .select("doc_id", "passage", (F.col("at") - F.col("passage_at")).alias("offset")).distinct())
    aligned = stored(hits.join(passages.select("passage", F.col("words").alias("passage_words")), "passage")
                     .select(F.col("doc_id").alias("near_id"), "passage", "offset", "passage_words"), "benchmark-alignments")
    # Words of the document beside those of the passage; outside the document there are none.
    beside = F.transform(F.sequence(F.lit(0), F.size("passage_words") - 1), lambda i: F.when(
        F.get(F.col("words"), i + F.col("offset")) == F.get(F.col("passage_words"), i), i))
    enough = F.least(F.lit(MIN_WORDS), F.greatest(F.lit(LEAST_WORDS), F.ceil(F.size("passage_words") * SHORT_ITEM_SHARE)))
    found = (hashed_words(docs, "doc_id").join(broadcast_if_small(aligned, BROADCAST_ALIGNMENTS), F.col("doc_id").eqNullSafe(F.col("near_id")))
             .select("doc_id", "passage", enough.alias("enough"), F.array_compact(beside).alias("places"))
             .where(F.size("places") >= F.col("enough"))
             .select("doc_id", "passage", "enough", most_dense("places").alias("words")).where("words >= enough")
             .select("doc_id", "passage", "words"))
    short = short_passages(docs, passages)
    return (found if short is None else found.unionByName(short)).groupBy("doc_id", "passage").agg(F.max("words").alias("words"))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the documents that hold passages of a benchmark.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored.  Returns one row per input row:
    ``doc_id``, ``contaminated``, ``kept`` (its opposite), ``items`` (the ids of the
    items found, sorted) and ``words`` (most words that agree with one item, else 0).

    Case, punctuation and white space do not matter.  Items of fewer than
    ``LEAST_WORDS`` words, even of one, are found word for word; matches of fewer than
    ``TELLING_WORDS`` are listed but mark nothing.  NULL and empty texts hold nothing.  Rows that
    share an id, NULL included, share its verdict.  An empty table gives an empty
    result, an empty benchmark marks nothing.
    """
    passages = distinct_passages(benchmark)
    found = (benchmark_passages(docs, passages).join(passages.select("passage", "items"), "passage").groupBy(F.col("doc_id").alias("found_id"))
             .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.max("words").alias("words")))
    bad = F.coalesce(F.col("words") >= TELLING_WORDS, F.lit(False))
    return (docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", bad.alias("contaminated"), (~bad).alias("kept"),
                    F.coalesce("items", F.array().cast("array<bigint>")).alias("items"), F.coalesce("words", F.lit(0)).alias("words")))
