"""Near-duplicate documents by MinHash bands, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oalake.llm.components import components
from oalake.llm.shingles import mixed, shingle_sets, text_slices
from oalake.llm.tables import broadcast_if_small, partitions, stored

# Two sets with a similarity of 0.75 share no band with a probability of 4 in a million.
BANDS, BAND_ROWS = 64, 6
SIMILARITY_PERCENT = 75

# A signature has one bit per hash function.  Sets with a similarity of 0.75 differ in 48 of the 384 bits on average;
# more than 80 have a probability of about one in a million.
MOST_DIFFERENT_BITS = 80
# Signatures are compared within bands of up to this many sets.  Larger bands go to the full comparison as they are.
COMPARED_BAND = 4096

# A confirming task compares two chunks of about this many documents or shingles.
CHUNK_DOCUMENTS, CHUNK_SHINGLES = 1000, 1_000_000
MATRIX_COLUMNS = 4096

_draw = np.random.default_rng(2024)
FACTORS = _draw.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _draw.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


def band_keys(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key per set and band, a hash of the band's minima under its universal hash functions, and a bit per minimum."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(starts), BANDS), np.uint64)
    bits = np.empty((len(starts), BANDS * BAND_ROWS), np.bool_)
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            least = np.minimum.reduceat(values * FACTORS[k] + TERMS[k], starts)
            bits[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
            key = mixed(key + least)
        keys[:, band] = key
    return keys, np.packbits(bits, axis=1)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, the size and an order-free 128-bit digest of the shingle set, its band keys and signature bits."""
    for batch in batches:
        ids = batch.column(0)
        for row, end, data, offsets in text_slices(batch.column(1)):
            shingles, bounds = shingle_sets(data, offsets)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            digest = np.zeros((2, end - row), np.uint64)
            keys, lengths = np.zeros(0, np.uint64), np.zeros(end - row, np.int32)
            bits = np.zeros((end - row, BANDS * BAND_ROWS // 8), np.uint8)
            if len(full):
                starts = bounds[:-1][full]
                digest[0, full] = np.add.reduceat(shingles, starts)
                digest[1, full] = np.add.reduceat(mixed(shingles + np.uint64(1)), starts)
                keys, bits[full] = band_keys(shingles, starts)
                lengths[full] = BANDS
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, end - row), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest), lists, pa.array(list(map(bytes, bits)), pa.binary())],
                ["doc_id", "n_shingles", "digest", "digest2", "bands", "bits"])


def least_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the links between ``a`` and ``b`` connect it with."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def similar_signatures(ends: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For each row the first row that pairs with nearly equal ``bits`` connect it with.

    Row i is compared with those after it up to ``ends[i]``.
    """
    label, step = np.arange(len(ends)), 1
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    while len(rows):
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]).sum(axis=1) <= MOST_DIFFERENT_BITS]
        new = near[label[near] != label[near + step]]
        if len(new):
            label = least_labels(len(label), label[new], label[new + step])[label]
        step += 1
        rows = rows[ends[rows] > rows + step]
    return label


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted (key, id) rows, those whose key may have further rows.

    The partition's first and last rows always stay, as their keys may go on in another one.
    """
    keys, ids, shared = np.zeros(0, np.int64), np.zeros(0, np.int64), True
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = np.concatenate([keys, batch.column(0).to_numpy()]), np.concatenate([ids, batch.column(1).to_numpy()])
        same = keys[1:] == keys[:-1]
        stay = np.concatenate([[shared], same])
        stay[:-1] |= same
        # The last row waits for its successor.
        yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][stay[:-1]]), pa.array(ids[:-1][stay[:-1]])], ["key", "first_id"])
        keys, ids, shared = keys[-1:], ids[-1:], bool(stay[-1])
    if len(keys):
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["key", "first_id"])


def bit_rows(bits: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(-1, BANDS * BAND_ROWS // 64)


def bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link (``u``, ``v``) sorted (key, id, signature bits) rows of equal keys and similar signatures.

    If a key has more than ``COMPARED_BAND`` rows, all are linked to the first of them,
    whatever their signatures.  This partition's first and last keys may go on in
    another one.  Their rows are returned with ``key`` and ``bits`` to be linked
    later; of too many rows only the first is, without ``bits``.
    """
    def links(u: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v), pa.nulls(len(u), pa.int64()), pa.nulls(len(u), pa.binary())], ["u", "v", "key", "bits"])

    def for_later(end: int) -> pa.RecordBatch:
        n = 1 if crowded[0] else end
        signs = [None] if crowded[0] else list(map(bytes, bits[:n]))
        return pa.RecordBatch.from_arrays([pa.array(ids[:n]), pa.nulls(n, pa.int64()), pa.array(keys[:n]), pa.array(signs, pa.binary())], ["u", "v", "key", "bits"])

    first_key, crowded = True, [False]
    keys, ids, bits = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, BANDS * BAND_ROWS // 64), np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = np.concatenate([keys, batch.column(0).to_numpy()]), np.concatenate([ids, batch.column(1).to_numpy()])
        bits = np.concatenate([bits, bit_rows(batch.column(2))])
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(starts, append=len(keys))
        crowded = (sizes > COMPARED_BAND) | (np.arange(len(sizes)) == 0) & crowded[0]
        # The last key's rows wait for the next batch, unless they are too many already.
        last = int(starts[-1])
        done = len(keys) if crowded[-1] else last
        ends = np.repeat(np.where(crowded, 0, starts + sizes), sizes)[:done]
        if first_key and last:
            yield for_later(int(sizes[0]))
            ends[: sizes[0]] = 0
            first_key = False
        label = np.where(np.repeat(crowded, sizes)[:done], np.repeat(starts, sizes)[:done], similar_signatures(ends, bits[:done]))
        moved = label != np.arange(done)
        yield links(ids[:done][moved], ids[label[moved]])
        kept = slice(last, last + 1 if crowded[-1] else None)
        keys, ids, bits, crowded = keys[kept], ids[kept], bits[kept], crowded[-1:]
    if len(keys):
        yield for_later(len(keys))


def links_across(group: pa.Table) -> pa.Table:
    """Links between the rows of one key that lay at the ends of partitions."""
    ids = group.column("u").to_numpy()
    if group.column("bits").null_count:
        label = np.zeros(len(ids), np.int64)
    else:
        label = similar_signatures(np.full(len(ids), len(ids)), bit_rows(group.column("bits")))
    return pa.table({"u": ids, "v": ids[label]})


def bucket_edges(classes: DataFrame) -> DataFrame:
    """Edges that connect all sets with a common band key and similar signatures.

    The keys are sorted over all partitions with their ids, so that one very common
    key spreads over several tasks like any others.  Most keys belong to a single set,
    so signatures are sent only with those that are left after a first sort.
    """
    n = partitions(classes.sparkSession)
    shared = stored(classes.select(F.explode("bands").alias("key"), "first_id").repartitionByRange(n, "key", "first_id")
                    .sortWithinPartitions("key", "first_id").mapInArrow(shared_keys, "key long, first_id long"), "shared-bands")
    found = stored(shared.join(classes.select("first_id", "bits"), "first_id").select("key", "first_id", "bits")
                   .repartitionByRange(n, "key", "first_id").sortWithinPartitions("key", "first_id")
                   .mapInArrow(bucket_links, "u long, v long, key long, bits binary"), "bucket-links")
    across = found.where("key IS NOT NULL").select("key", "u", "bits").groupBy("key").applyInArrow(links_across, "u long, v long")
    return found.where("key IS NULL").select("u", "v").union(across)


def shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the second column, a text, by its shingle set."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            shingles, bounds = shingle_sets(data, offsets)
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(shingles.view(np.int64)))
            rest = [c.slice(row, end - row) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([rest[0], lists, *rest[2:]], names=batch.schema.names)


def confirmed_links(group: pa.Table) -> pa.Table:
    """Links that connect the documents of one or two chunks as their similar pairs do.

    The sizes of all intersections come from products of 0/1 matrices over the
    shingles that at least two of the documents have.  Only a star per connected set
    is returned, never all pairs.
    """
    ids = group.column("doc_id").to_numpy()
    lists = group.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    _, column, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    row = np.repeat(np.arange(len(ids)), sizes)[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        width = min(MATRIX_COLUMNS, int(column[-1]) + 1 - first)
        part = np.zeros((len(ids), width), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = 100 * common >= SIMILARITY_PERCENT * (sizes[:, None] + sizes[None, :] - common)
    order = np.argsort(ids, kind="stable")
    linked, ids = linked[order][:, order], ids[order]
    label, settled = np.arange(len(ids)), False
    while not settled:
        least = np.where(linked, label[None, :], len(ids)).min(axis=1)
        least = np.minimum(least, label)
        least = least[least]
        settled = bool((least == label).all())
        label = least
    moved = ids != ids[label]
    return pa.table({"u": ids[moved], "v": ids[label][moved]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by links between near-duplicate texts.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A document's set holds
    its distinct shingles of five lower-cased words.  Two documents are linked when
    their sets' intersection is at least 75 % of their union.  Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links) and ``kept`` (whether that is the row's own id).

    Equal sets first become one.  Documents that share a MinHash band and have similar
    signatures, directly or through others, form a cluster.  Clusters are compared in full, in blocks of
    bounded size, so a very large group spreads over many tasks and no list of pairs
    is made.

    NULL, empty and blank texts have empty sets and are linked with nothing; so are
    rows without an id.  Rows that repeat an id share its component.  An empty table
    gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    facts = stored(texts.mapInArrow(signatures, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, bits binary"), "signatures")
    same = ["digest", "digest2", "n_shingles"]
    classes = stored(facts.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                     .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), "shingle-classes")

    clusters = components(bucket_edges(classes))
    members = stored(clusters.select("node", "component").union(clusters.select("component", "component").distinct())
                     .join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node"), "cluster-members")
    chunks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / CHUNK_DOCUMENTS, F.sum("n_shingles") / CHUNK_SHINGLES)).alias("chunks"))
    placed = stored(members.join(chunks, "component").select(
        F.col("node").alias("doc_id"), "component", "chunks", F.pmod(F.xxhash64("node"), F.col("chunks")).alias("chunk")), "cluster-chunks")
    sets = (texts.join(broadcast_if_small(placed), "doc_id").select("doc_id", "text", "component", "chunks", "chunk")
            .mapInArrow(shingle_rows, "doc_id long, shingles array<long>, component long, chunks long, chunk long"))
    blocks = (sets.withColumn("other", F.explode(F.expr("sequence(0L, chunks - 1)")))
              .select("doc_id", "shingles", "component", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b")))
    links = blocks.groupBy("component", "a", "b").applyInArrow(confirmed_links, "u long, v long")
    groups = components(links)

    named = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    found = facts.select("doc_id", *same).join(named, same, "left")
    component = F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.cast("long").alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))
