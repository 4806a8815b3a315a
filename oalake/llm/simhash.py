"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints nearly agree.

Fingerprints are searched through a hierarchical index.  In Gray order, neighbours
differ in few bits, so a run of them agrees in most leading bits.  An upper node holds
the bits in which all its children agree; a child holds only what it adds to them.
A search adds up the differences on its way down and leaves out a node, with all
below it, as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oalake.llm.components import components
from oalake.llm.tables import numbered, stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 2

# Fingerprints below one top node; a task compares those of one or two such nodes.
NODE_FINGERPRINTS = 100_000
CHILDREN = 8
# Searches that go down the index together, and hashes whose bits are counted together.
SEARCHES, HASHES = 1024, 1 << 18

ALL_BITS = np.uint64(2**64 - 1)
TOP_BIT = np.uint64(2**63)


def fingerprint(text: str | None) -> int:
    """The bits that over half of the text's shingle hashes have; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(SHINGLE_WORDS, len(words)) - 1
    shingles = map(line.__getitem__, map(slice, starts[:len(words) - last].tolist(), ends[last:].tolist()))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(words) - last)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), HASHES):
        octets = hashes[k:k + HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, the fingerprint, and its Gray rank less 2**63, so that signed numbers sort like ranks."""
    for batch in batches:
        codes = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64)),
                                          pa.array((gray_rank(codes) ^ TOP_BIT).view(np.int64))], ["doc_id", "code", "rank"])


class GrayIndex:
    """Nodes over bit patterns in Gray order; ``masks`` tell which bits of a pattern count."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray) -> None:
        levels = [(patterns & masks, masks)]
        while len(patterns) > 1:
            patterns, masks = levels[-1]
            first = np.arange(0, len(patterns), CHILDREN)
            ones, any_one = np.bitwise_and.reduceat(patterns, first), np.bitwise_or.reduceat(patterns, first)
            agreed = np.bitwise_and.reduceat(masks, first) & ~(ones ^ any_one)
            levels.append((ones & agreed, agreed))
            patterns = ones
        # Each node keeps only the bits that its parent does not have.
        self.levels = [(p, m & ~np.repeat(up[1], CHILDREN)[:len(m)]) for (p, m), up in zip(levels, levels[1:])] + levels[-1:]

    def near(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of codes and of leaves that differ in at most ``MOST_BITS`` bits, in blocks."""
        for start in range(0, len(codes), SEARCHES):
            search = np.arange(start, min(start + SEARCHES, len(codes)))
            node, bits = np.zeros(len(search), np.int64), np.zeros(len(search), np.int64)
            for depth, (patterns, masks) in enumerate(reversed(self.levels)):
                if depth:
                    node = (node[:, None] * CHILDREN + np.arange(CHILDREN)).ravel()
                    search, bits = np.repeat(search, CHILDREN), np.repeat(bits, CHILDREN)
                    there = node < len(patterns)
                    node, search, bits = node[there], search[there], bits[there]
                bits = bits + np.bitwise_count((codes[search] ^ patterns[node]) & masks[node])
                close = bits <= MOST_BITS
                node, search, bits = node[close], search[close], bits[close]
            yield search, node


def visits(top: list[tuple[int, int, int]]):
    """Send every fingerprint to its own top node and to all others that may hold a near one.

    ``top`` has each node's number, pattern and mask in Gray order.  Two nodes meet
    under ``a``, the smaller number, and ``b``.
    """
    numbers = np.array([t[0] for t in top], np.int64)
    patterns, masks = (np.array([t[k] for t in top], np.int64).view(np.uint64) for k in (1, 2))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = GrayIndex(patterns, masks)
        for batch in batches:
            own, codes = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for search, node in index.near(codes):
                there = numbers[node]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(own[search], there)), pa.array(np.maximum(own[search], there)),
                     *(batch.column(k).take(pa.array(search)) for k in range(4))], ["a", "b", "node", "code", "rank", "first_id"])
    return send


def stars(ids: np.ndarray, u: np.ndarray, v: np.ndarray) -> pa.Table:
    """Links from every place of a connected set to its first, in place of all links between them."""
    label, settled = np.arange(len(ids)), False
    while not settled:
        before = label.copy()
        np.minimum.at(label, u, before[v])
        np.minimum.at(label, v, before[u])
        label = label[label]
        settled = bool((label == before).all())
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"u": ids[moved], "v": ids[label[moved]]})


def near_codes(group: pa.Table) -> pa.Table:
    """Links between near fingerprints of two top nodes, or of one."""
    group = group.sort_by("rank")
    codes, node = group.column("code").to_numpy().view(np.uint64), group.column("node").to_numpy()
    left = np.flatnonzero(node == group.column("a")[0].as_py())
    right = np.flatnonzero(node == group.column("b")[0].as_py())
    u, v = [], []
    if len(left) and len(right):
        for search, leaf in GrayIndex(codes[right], np.full(len(right), ALL_BITS)).near(codes[left]):
            new = left[search] != right[leaf]
            u.append(left[search[new]])
            v.append(right[leaf[new]])
    none = [np.zeros(0, np.int64)]
    return stars(group.column("first_id").to_numpy(), np.concatenate(u + none), np.concatenate(v + none))


def with_class(rows: DataFrame, classes: DataFrame, key: str, size: str, hot_classes: int = 100_000) -> DataFrame:
    """Inner join of rows with the class of their ``key``, also where one class holds most rows.

    ``size`` is a class's number of rows.  Classes with over a ``hot_classes``-th of
    all rows, so fewer than ``hot_classes``, are broadcast; no other key is large.
    """
    total = classes.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(classes.where(F.col(size) * hot_classes > total).drop(size))
    rest = rows.join(hot.select(key), key, "left_anti").join(classes.where(F.col(size) * hot_classes <= total).drop(size), key)
    return rows.join(hot, key).unionByName(rest)


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most two of 64 bits.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Shingles are three
    lower-cased words, repeats included; a shorter text is one shingle.  Returns one
    row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` (the smallest ``doc_id`` reachable over links).

    Equal fingerprints first become one.  A fingerprint has at most 2,080 others
    within two bits, so the links to find grow with the data and not with its square.

    NULL, empty and blank texts have the fingerprint zero and are linked like any
    other.  Rows without an id link nothing and have no component.  Rows that repeat an
    id stay, and their fingerprints count as linked.  An empty table gives an empty
    result.
    """
    facts = stored(docs.select("doc_id", "text").mapInArrow(fingerprints, "doc_id long, code long, rank long"), "fingerprints")
    known = facts.where("doc_id IS NOT NULL")
    classes = stored(known.groupBy("code", "rank").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size")), "fingerprint-classes")
    placed = stored(numbered(classes, ["rank"]).select(
        F.floor(F.col("position") / NODE_FINGERPRINTS).alias("node"), "code", "rank", "first_id"), "fingerprint-nodes")
    ones = F.bit_and("code")
    top = placed.groupBy("node").agg(ones.alias("pattern"), F.bitwise_not(ones.bitwiseXOR(F.bit_or("code"))).alias("mask")).orderBy("node")
    met = placed.mapInArrow(visits([tuple(t) for t in top.collect()]), "a long, b long, node long, code long, rank long, first_id long")
    links = met.groupBy("a", "b").applyInArrow(near_codes, "u long, v long")
    repeated = known.groupBy("doc_id").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low <> high")
    same_id = known.join(repeated, "doc_id", "left_semi").join(classes, "code").select("doc_id", "first_id")
    groups = components(links.union(same_id))

    named = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "code", "size", F.coalesce("component", "first_id").alias("component_id"))
    found = with_class(known.select("doc_id", "code"), stored(named, "fingerprint-groups"), "code", "size")
    unnamed = facts.where("doc_id IS NULL").select("doc_id", "code", F.lit(None).cast("long").alias("component_id"))
    return found.unionByName(unnamed).select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
