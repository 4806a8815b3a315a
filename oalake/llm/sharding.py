"""Even shards that keep linked documents together: balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oalake.llm.tables import numbered, stored


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from each document to the smallest id among documents of equal text.

    Documents without a text or an id are linked with nothing.
    """
    keys = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("key"))
    first = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return keys.join(first, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def propagate(links: DataFrame, shards: int, rounds: int) -> DataFrame:
    """Labels (``doc_id``, ``hub``, ``shard``) of the linked documents after ``rounds`` of moves.

    In a round, documents join the shard where most of their neighbours are.  Documents
    that others link to (hubs) take turns with the rest; else two linked ones could
    swap for ever.  Room plays no part yet.
    """
    both = (links.select("a", "b", F.lit(False).alias("target"))
            .unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), F.lit(True).alias("target"))))
    hub = F.min(F.when(F.col("target"), F.col("a")).otherwise(F.col("b")))
    labels = stored(both.groupBy(F.col("a").alias("doc_id")).agg(F.max("target").alias("target"), hub.alias("hub"))
                    .withColumn("shard", start_shard(shards)), "shard-labels")
    for turn in range(rounds):
        votes = (both.select("a", "b").join(labels.select(F.col("doc_id").alias("b"), "shard"), "b")
                 .groupBy("a", "shard").count()
                 .groupBy("a").agg(F.max(F.struct("count", (-F.col("shard")).alias("low"))).alias("best"))
                 .select(F.col("a").alias("doc_id"), (-F.col("best.low")).alias("wanted")))
        moving = F.col("target") == (turn % 2 == 0)
        labels = stored(labels.join(votes, "doc_id").select(
            "doc_id", "target", "hub", F.when(moving, F.col("wanted")).otherwise(F.col("shard")).alias("shard")), "shard-labels")
    return labels.select("doc_id", "hub", "shard")


def settled_groups(linked: DataFrame, even: list[int], rounds: int = 12) -> DataFrame:
    """Where each group goes as a whole (``hub``, ``shard``); groups that found no room keep a shard too small for them.

    Every shard admits groups up to its ``even`` share, large ones first.  The others are laid
    along the shards' remaining room and enter where they fit into one shard's part of it;
    those that lie across an end try again.  Only one count per shard reaches the driver.
    """
    groups = linked.groupBy("hub").agg(F.min("shard").alias("shard"), F.count("*").alias("n")).withColumn("big", -F.col("n"))
    ordered = numbered(groups, ["shard", "big", "hub"], F.col("n"))
    starts = {row["shard"]: row["start"] for row in ordered.groupBy("shard").agg(F.min("position").alias("start")).collect()}
    end = F.col("position") + F.col("n") - at_shard("shard", [starts.get(s, 0) for s in range(len(even))])
    groups = stored(ordered.select("hub", "n", "big", "shard", (end <= at_shard("shard", even)).alias("settled")), "shard-groups")
    settled, waiting = groups.where("settled").select("hub", "shard", "n"), groups.where("NOT settled").drop("settled")
    for _ in range(rounds):
        loads = {row["shard"]: row["n"] for row in settled.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = sorted(((even[s] - loads.get(s, 0), s) for s in range(len(even))), reverse=True)
        least = waiting.agg(F.min("n")).first()[0]
        if least is None or least > room[0][0]:
            break
        # Groups beyond the largest room can only be cut; they take no place in the line.
        line = numbered(waiting.where(F.col("n") <= room[0][0]), ["big", "hub"], F.col("n"))
        target, at = F.lit(None).cast("int"), 0
        for free, s in room:
            target = F.coalesce(target, F.when((F.col("position") >= at) & (F.col("position") + F.col("n") <= at + free), F.lit(s)))
            at += free
        moved = stored(line.select("hub", "n", target.alias("shard")).where("shard IS NOT NULL"), "moved-groups")
        settled = stored(settled.unionByName(moved), "settled-groups")
        waiting = stored(waiting.join(moved.select("hub"), "hub", "left_anti"), "waiting-groups")
    return settled.select("hub", "shard", F.lit(True).alias("whole")).unionByName(waiting.select("hub", "shard", F.lit(False).alias("whole")))


def fitted(linked: DataFrame, even: list[int]) -> DataFrame:
    """Where the linked rows go (``row``, ``shard``) so that no shard has more of them than its ``even`` share.

    Groups go as a whole where a shard has room for them (``settled_groups``).  What is left
    goes on in blocks, group by group, to the shards with the most room.
    """
    linked = stored(linked.drop("shard").join(settled_groups(linked, even), "hub"), "settled-rows")
    loads = [0] * len(even)
    for row in linked.groupBy("shard").count().collect():
        loads[row["shard"]] = row["count"]
    if all(load <= most for load, most in zip(loads, even)):
        return linked.select("row", "shard")
    here = F.col("position") - at_shard("shard", [sum(loads[:s]) for s in range(len(even))])
    surplus = [max(0, load - most) for load, most in zip(loads, even)]
    passed_on = here - at_shard("shard", even) + at_shard("shard", [sum(surplus[:s]) for s in range(len(even))])
    room, target = 0, F.lit(None).cast("int")
    for s in sorted(range(len(even)), key=lambda s: loads[s] - even[s]):
        room += max(0, even[s] - loads[s])
        target = F.coalesce(target, F.when(passed_on < room, F.lit(s)))
    return (numbered(linked.withColumn("cut", ~F.col("whole")), ["shard", "cut", "hub", "mixed", "row"])
            .select("row", F.when(here < at_shard("shard", even), F.col("shard")).otherwise(target).alias("shard")))


def at_shard(column: str, values: list[int]) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col(column))


def start_shard(shards: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")


def balanced_shards(docs: DataFrame, shards: int = 16, rounds: int = 4) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by at most one.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``law``
    (``rows``), ``shard``, ``slot`` (gapless in the shard) and ``grown_shard``
    (always NULL: this law moves other rows too when a shard is added).

    Documents start in a shard chosen by hash.  Documents of equal text then move
    together (``propagate``).  Groups that exceed a shard go to others with room, and are
    cut only where none has enough (``fitted``).  Unlinked documents make room for them: shards that hold more than
    their even share pass these on.  Only one count per shard reaches the driver.

    A NULL text counts as no bytes and has no links.  Rows that repeat a ``doc_id``
    are placed one by one.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    facts = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), start_shard(shards).alias("start"),
                               F.xxhash64("doc_id", F.lit("order")).alias("mixed"), F.monotonically_increasing_id().alias("row")),
                   "shard-facts")
    total = facts.count()
    even = [total // shards + (s < total % shards) for s in range(shards)]
    labels = propagate(stored(equal_text_links(docs), "shard-links"), shards, rounds)
    linked = stored(facts.select("doc_id", "mixed", "row").join(labels, "doc_id"), "linked-rows")
    placed = (facts.join(fitted(linked, even), "row", "left")
              .select("doc_id", "size", "text_crc32", F.coalesce("shard", "start").cast("int").alias("held"),
                      F.col("shard").isNull().alias("free"), "mixed", "row"))
    ranked = numbered(placed, ["held", "free", "mixed", "row"])

    loads = [0] * shards
    for row in placed.groupBy("held").count().collect():
        loads[row["held"]] = row["count"]
    before = [sum(loads[:s]) for s in range(shards)]
    surplus = [max(0, load - most) for load, most in zip(loads, even)]
    missing = [max(0, most - load) for load, most in zip(loads, even)]

    here = F.col("position") - at_shard("held", before)
    passed_on = here - at_shard("held", even) + at_shard("held", [sum(surplus[:s]) for s in range(shards)])
    shard, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in reversed(range(shards)):
        fits = F.col("passed_on") < sum(missing[: s + 1])
        shard = F.when(fits, F.lit(s)).otherwise(shard)
        slot = F.when(fits, F.col("passed_on") - sum(missing[:s]) + loads[s]).otherwise(slot)
    stays = F.col("here") < at_shard("held", even)
    return (ranked.withColumn("here", here).withColumn("passed_on", passed_on)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    F.when(stays, F.col("held")).otherwise(shard).cast("int").alias("shard"),
                    F.when(stays, F.col("here")).otherwise(slot).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
