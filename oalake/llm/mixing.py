"""Mixing sources to target weights with fixed-length blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oalake.llm.tables import numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
OUTPUT_SHARDS = 16

# Weights by the rank of a source's name, repeated over all sources.
WEIGHTS = (5, 2, 1)

# Multipliers of the index permutation.  At least one has no factor in common with any block count below their product.
PRIMES = (1_000_003, 1_500_007)

SLOTS_PER_ROW = 4096


def source_targets(sizes: DataFrame, budget: float, most: int) -> DataFrame:
    """Words to take from each source: its weight's share of ``budget`` times all words.

    ``sizes`` has ``source`` and ``source_size``.  A source gives at most ``most``
    times its size; what it cannot give is shared among the others by weight.  The
    sources that reach their limit are those with the least size per weight, so
    running sums in that order find the share at which the rest settle.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = (sizes.withColumn("source_no", F.row_number().over(by_name))
              .withColumn("weight", F.get(weights, (F.col("source_no") - 1) % len(WEIGHTS)))
              .withColumn("limit", (F.col("source_size") * most).cast("double")))
    order = [F.col("limit") / F.col("weight"), F.col("source_no")]
    full = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("limit").over(full), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = ranked.withColumn("level", level).withColumn("capped", F.col("limit") <= F.col("level") * F.col("weight"))
    settled = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return levels.select("source", "source_no", "source_size",
                         F.when(F.col("capped"), F.col("limit")).otherwise(settled * F.col("weight")).alias("target"))


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0..n-1 in integer arithmetic: multiply and shift, modulo ``n``."""
    factor = F.when(n % PRIMES[0] != 0, F.lit(PRIMES[0])).otherwise(F.lit(PRIMES[1]))
    return F.pmod(F.pmod(index * factor, n) + F.pmod(seed, n), n)


def planned_slots(targets: DataFrame, seed: int) -> DataFrame:
    """One row per block that the mix takes: ``source_no``, ``pass``, ``slot``, ``shard``, ``block`` and the ``words`` taken of it.

    A source's blocks are passed through in permuted order, as often as its target
    asks for; the last slot takes only the words still missing.  Every slot draws
    its output shard, so a source's counts over the shards are a multinomial draw
    that adds up to its target.  The short last block comes last in each pass.
    """
    goal = F.round("target").cast("long")
    size = F.col("source_size")
    per_pass = F.ceil(size / BLOCK_WORDS)
    passes = (targets.where("source_size > 0").withColumn("goal", goal).withColumn("blocks", per_pass)
              .withColumn("pass", F.explode(F.expr("sequence(0L, goal div source_size)")))
              .withColumn("quota", F.least(size, F.col("goal") - F.col("pass") * size)).where("quota > 0")
              .withColumn("chunk", F.explode(F.expr(f"sequence(0L, (quota - 1) div {BLOCK_WORDS * SLOTS_PER_ROW})"))))
    slots = (passes.repartition("source_no", "pass", "chunk")
             .withColumn("slot", F.explode(F.expr(
                 f"sequence(chunk * {SLOTS_PER_ROW}, least((chunk + 1) * {SLOTS_PER_ROW}, (quota + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}) - 1)"))))
    whole = F.expr(f"source_size div {BLOCK_WORDS}")
    turned = permuted(F.col("slot"), whole, F.xxhash64("source_no", "pass", F.lit(seed)))
    return slots.select(
        "source_no", "pass", "slot", F.pmod(F.xxhash64("source_no", "pass", "slot", F.lit(seed)), F.lit(OUTPUT_SHARDS)).cast("int").alias("shard"),
        F.when(F.col("slot") < whole, turned).otherwise(F.col("slot")).alias("block"),
        F.least(F.lit(BLOCK_WORDS), F.col("quota") - F.col("slot") * BLOCK_WORDS).alias("words"))


def laid_documents(docs: DataFrame, budget: float, most: int, seed: int, *keep: str) -> tuple[DataFrame, DataFrame]:
    """Documents with the word at which they ``start`` in their source, and the sources' targets.

    Each source's documents lie end to end in a fixed random order.
    """
    words = docs.select("doc_id", F.col("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("mixed"), *keep)
    laid = stored(numbered(words, ["source", "mixed", "doc_id", "size"], F.col("size")), "mix-documents")
    sources = laid.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("source_start"))
    targets = source_targets(sources, budget, most)
    targets = stored(targets.alias("t").join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
                     .select("t.*", "s.source_start"), "mix-targets")
    placed = (laid.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("doc_id", "size", "d.source", "source_no", "source_size", "target",
                      (F.col("position") - F.col("source_start")).alias("start"), *keep))
    return placed, targets


def joined_blocks(placed: DataFrame, targets: DataFrame, seed: int, how: str, *keep: Column) -> DataFrame:
    """Documents' parts of the blocks that the mix takes, with the ``shard`` that each taken block goes to.

    A part has the words ``first`` to ``last`` (exclusive) of its block, of which the mix takes ``used``.
    """
    parts = F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")
    begin = F.col("start")

    def part(block: Column) -> Column:
        first = F.greatest(F.lit(0), begin - block * BLOCK_WORDS).alias("first")
        last = F.least(F.lit(BLOCK_WORDS), begin + F.col("size") - block * BLOCK_WORDS).alias("last")
        return F.struct(block.alias("block"), first, last, *[make(block) for make in keep])

    pieces = (placed.where("size > 0").withColumn("part", F.explode(F.transform(parts, part)))
              .select("doc_id", "source", "source_no", "start", "size", "source_size", "target", "part.*"))
    # Slots grow with the data, but Spark sizes them by the few targets they come from and would broadcast them.
    slots = planned_slots(targets, seed).hint("merge")
    used = F.greatest(F.lit(0), F.least(F.col("last"), F.coalesce("words", F.lit(0))) - F.col("first"))
    return pieces.join(slots, ["source_no", "block"], how).withColumn("used", used)


def mixed_blocks(docs: DataFrame, budget: float = 1.5, most: int = 2, seed: int = 7) -> DataFrame:
    """The mix itself: blocks of up to ``BLOCK_WORDS`` words, dealt to output shards.

    Reads the same columns as ``mix_sources``, which counts the words taken here.  Returns
    ``shard``, ``source``, ``n_words``, ``doc_ids`` (in the order of their words) and
    ``text``, the block's words joined by spaces.  A source's blocks differ in length only
    where it ends or reaches its target.  Texts without words and empty tables give no blocks.
    """
    placed, targets = laid_documents(docs, budget, most, seed, "text")
    # Each text is split once; its parts carry their own words.
    placed = placed.withColumn("all_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))

    def own_words(block: Column) -> Column:
        skipped = F.greatest(F.lit(0), block * BLOCK_WORDS - F.col("start"))
        held = F.least(F.lit(BLOCK_WORDS), F.col("start") + F.col("size") - block * BLOCK_WORDS) - F.greatest(F.lit(0), F.col("start") - block * BLOCK_WORDS)
        return F.slice("all_words", (skipped + 1).cast("int"), held.cast("int")).alias("own_words")

    taken = joined_blocks(placed, targets, seed, "inner", own_words).where("used > 0")
    piece = F.struct("first", "doc_id", F.slice("own_words", F.lit(1), F.col("used").cast("int")).alias("taken"))
    return (taken.groupBy("shard", "source", "pass", "slot").agg(F.sort_array(F.collect_list(piece)).alias("pieces"), F.sum("used").alias("n_words"))
            .select("shard", "source", "n_words", F.col("pieces.doc_id").alias("doc_ids"), F.array_join(F.flatten("pieces.taken"), " ").alias("text")))


def mix_sources(docs: DataFrame, budget: float = 1.5, most: int = 2, seed: int = 7) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (words the mix wants of the source), ``taken`` (words it takes of the
    document, repeats counted; never over ``most`` times its size) and ``shards``
    (sorted output shards that these words go to).

    Each source's documents are laid end to end in a fixed random order and cut
    into blocks.  Planned slots pick blocks by permuted index, and documents meet
    the slots by block index.  The same rows and seed always give the same mix;
    ``mixed_blocks`` returns its text.

    NULL is a source of its own.  Documents without words take part with size 0.
    Rows that repeat a ``doc_id`` are mixed one by one.  An empty table gives an
    empty result.
    """
    placed, targets = laid_documents(docs, budget, most, seed)
    mixed = (joined_blocks(placed, targets, seed, "left")
             .groupBy("doc_id", "source_no", "start", "size", "source_size", "target")
             .agg(F.sum("used").alias("taken"), F.sort_array(F.collect_set(F.when(F.col("used") > 0, F.col("shard")))).alias("shards")))
    columns = ["doc_id", "size", "source_size", "target", "taken", "shards"]
    none = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long")).withColumn("shards", F.array().cast("array<int>"))
    return mixed.select(*columns).unionByName(none.select(*columns))
