"""Removing every long byte string that occurs more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oalake.llm.shingles import BASE, BYTE_VALUES, mixed, powers, text_slices
from oalake.llm.suffixes import repeated
from oalake.llm.tables import partitions, stored

LENGTH = 200

# Strings of LENGTH bytes are dealt out by the least hash among the stretches of this many bytes in them.
ANCHOR_BYTES = 32

# Stretches of text are sorted together up to about this many bytes.
SHARD_BYTES = 8 << 20

# Different stretches of one anchor that are longer than this together are compared string by string over all tasks.
ANCHOR_LIMIT = 64 << 20

STRETCH = "text_hash long, text_size long, at long, starts long, anchor long, content long, twice boolean"

# The low bits of a hash make room for its position, which tells equal hashes in one string apart.
PLACE = np.uint64(0xFFFF)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row: a prefix and a suffix minimum over blocks of that width."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1: width - 1 + n])


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into stretches whose strings share an anchor: where each lies, its anchor and a hash of its bytes.

    ``twice`` marks stretches with a string that has its anchor in two places.  Only
    these can repeat a string within themselves.
    """
    inverse = pow(BASE, -1, 1 << 64)
    for batch in batches:
        hashes, sizes = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        for row, _, data, offsets in text_slices(batch.column(0)):
            if len(data) < LENGTH:
                continue
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data))[: len(data)], out=sums[1:])
            back = powers(inverse, len(data))
            grams = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * back[: len(sums) - ANCHOR_BYTES])
            place = np.arange(len(grams), dtype=np.uint64) & PLACE
            low, high = (sliding_least(grams & ~PLACE | p, LENGTH - ANCHOR_BYTES + 1) for p in (place, PLACE - place))
            twice = np.concatenate([[0], np.cumsum((low & PLACE) + (high & PLACE) != PLACE)])
            least = low >> np.uint64(16)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
            inside = np.arange(len(least)) + LENGTH <= offsets[1:][text]
            new = np.ones(len(least), np.bool_)
            new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
            first = np.flatnonzero(new & inside)
            if not len(first):
                continue
            ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
            of = text[first]
            content = mixed((sums[ends + LENGTH - 1] - sums[first]) * back[first] + (ends - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                hashes[row + of], sizes[row + of], first - offsets[of], ends - first, least[first].view(np.int64), content.view(np.int64),
                twice[ends] > twice[first])], ["text_hash", "text_size", "at", "starts", "anchor", "content", "twice"])


def stretch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, list of stretches) rows to one row per stretch with its bytes."""
    for batch in batches:
        for text, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = text.encode()
            for part in parts:
                part["bytes"] = data[part["at"]: part["at"] + part["starts"] + LENGTH - 1]
            yield pa.RecordBatch.from_pylist(parts, pa.schema([
                ("text_hash", pa.int64()), ("text_size", pa.int64()), ("at", pa.int64()), ("anchor", pa.int64()), ("bytes", pa.binary())]))


def repeated_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the stretches of whole anchors together and return the spans that their repeated strings cover."""
    def sort_shard(shard: list[tuple]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(s[4] for s in shard), np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(s[4]) for s in shard])])
        wanted = np.ones(len(text), np.bool_)
        for end in bounds[1:].tolist():
            wanted[end - LENGTH + 1: end] = False
        found = np.concatenate([[False], repeated(text, wanted, LENGTH), [False]])
        begin, end = np.flatnonzero(found[1:] & ~found[:-1]), np.flatnonzero(found[:-1] & ~found[1:])
        of = np.searchsorted(bounds, begin, "right") - 1
        column = [np.array([s[k] for s in shard], np.int64)[of] for k in range(3)]
        start = column[2] + begin - bounds[of]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (column[0], column[1], start, start + end - begin + LENGTH - 1)],
                                          ["text_hash", "text_size", "begin", "end"])

    shard, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_BYTES and row[3] != shard[-1][3]:
                yield sort_shard(shard)
                shard, size = [], 0
            shard.append(row)
            size += len(row[4])
    if shard:
        yield sort_shard(shard)


def string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every string of LENGTH bytes in the stretches, and where it begins."""
    for batch in batches:
        for text_hash, text_size, at, anchor, data in zip(*(c.to_pylist() for c in batch.columns)):
            values = BYTE_VALUES[np.frombuffer(data, np.uint8)] * powers(BASE, len(data))[: len(data)]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
            strings = mixed((sums[LENGTH:] - sums[:-LENGTH]) * powers(pow(BASE, -1, 1 << 64), len(data))[: len(sums) - LENGTH])
            same = [np.full(len(strings), x, np.int64) for x in (text_hash, text_size, at, anchor)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*same, at + np.arange(len(strings)), strings.view(np.int64))],
                                             ["text_hash", "text_size", "at", "anchor", "begin", "string"])


def repeated_strings(pieces: DataFrame) -> DataFrame:
    """The spans that ``repeated_parts`` finds, by counting hashed strings instead of sorting an anchor in one task."""
    strings = stored(pieces.mapInArrow(string_hashes, "text_hash long, text_size long, at long, anchor long, begin long, string long"), "strings")
    again = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "string")
    stretch = ["text_hash", "text_size", "at"]
    run = F.col("begin") - F.row_number().over(Window.partitionBy(*stretch).orderBy("begin"))
    return (strings.join(again, ["anchor", "string"]).withColumn("run", run).groupBy(*stretch, "run")
            .agg(F.min("begin").alias("begin"), (F.max("begin") + LENGTH).alias("end")).select("text_hash", "text_size", "begin", "end"))


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed spans out of each text."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data, kept, at, runs = text.encode(), [], 0, 0
            for span in sorted((s["begin"], s["end"]) for s in spans or []):
                if span[0] > at or not runs:
                    kept.append(data[at: span[0]])
                    runs += 1
                at = max(at, span[1])
            kept = b"".join([*kept, data[at:]])
            rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs, "kept": kept})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of 200 bytes which also starts elsewhere in the corpus.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes, which may cut a character).

    Equal strings have the same least hash of their 32-byte parts, so this anchor
    deals the text out in stretches of neighbouring strings.  A stretch whose anchor
    occurs once has no repeats.  Equal stretches are repeats as a whole and go on as
    one.  Different stretches of an anchor are compared by sorting their suffixes; if
    an anchor has too many for one task, by counting their strings.

    A NULL text is empty.  Equal texts share their spans, so ids may repeat or be
    NULL.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"), F.octet_length(text).cast("long").alias("text_size"))
    found = stored(keyed.select("text", "text_hash", "text_size").where(F.col("text_size") >= LENGTH).mapInArrow(stretches, STRETCH), "stretches")
    varied = F.bool_or("twice") | (F.min("content") != F.max("content"))
    anchors = (found.groupBy("anchor").agg(F.count("*").alias("n"), varied.alias("varied"))
               .where("n > 1 OR varied").select("anchor", "varied"))
    again = stored(found.drop("twice").join(anchors, "anchor"), "repeated-anchors")
    classes = again.groupBy("anchor", "content", "varied").agg(
        F.count("*").alias("n"), F.min(F.struct("text_hash", "text_size", "at", "starts")).alias("one"))
    classes = stored(classes, "stretch-classes")

    texts = ["text_hash", "text_size"]
    varied = classes.where("varied").select("one.*", "anchor")
    wide = stored(varied.groupBy("anchor").agg(F.sum(F.col("starts") + LENGTH - 1).alias("size"))
                  .where(F.col("size") > ANCHOR_LIMIT).select("anchor"), "wide-anchors")

    def pieces(rows: DataFrame) -> DataFrame:
        parts = rows.groupBy(*texts).agg(F.collect_list(F.struct(*texts, "at", "starts", "anchor")).alias("parts"))
        return (keyed.select("text", *texts).join(parts, texts).dropDuplicates(texts).select("text", "parts")
                .mapInArrow(stretch_texts, "text_hash long, text_size long, at long, anchor long, bytes binary"))

    some_wide = not wide.isEmpty()
    narrow = varied.join(wide, "anchor", "left_anti") if some_wide else varied
    partly = (pieces(narrow).repartition(partitions(docs.sparkSession), "anchor").sortWithinPartitions("anchor")
              .mapInArrow(repeated_parts, "text_hash long, text_size long, begin long, end long"))
    fully = (again.join(classes.where("n > 1").select("anchor", "content"), ["anchor", "content"])
             .select(*texts, F.col("at").alias("begin"), (F.col("at") + F.col("starts") + LENGTH - 1).alias("end")))
    if some_wide:
        partly = partly.union(repeated_strings(pieces(varied.join(wide, "anchor", "left_semi"))))
    spans = stored(partly.union(fully).groupBy(*texts).agg(F.collect_set(F.struct("begin", "end")).alias("spans")), "repeated-spans")
    return (keyed.join(spans, texts, "left").select("doc_id", "text", "spans")
            .mapInArrow(without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
