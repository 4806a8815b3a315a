"""Token ids of all documents in compressed binary files that can be decoded in parallel."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oalake.llm.entropy import FrequencyTable
from oalake.llm.files import create, new_folder, opened
from oalake.llm.shingles import LOWER, text_slices, word_hashes, word_spans
from oalake.llm.tables import partitions, stored

END_ID = 1

# Blocks close after the document that brings them to this many ids, files after this many blocks.
BLOCK_IDS = 1 << 20
FILE_BLOCKS = 256

# Words whose ids a worker remembers.
CACHED_WORDS = 1_000_000

MAGIC = b"rANS-ids"
HEADER = struct.Struct("<8sIIQQQ")  # magic, CRC-32 of what follows, lanes, documents, ids, words

_tokenizers: dict = {}


class WordTokenizer:
    """Encodes texts word by word and remembers the words.

    This suits tokenizers that lower-case, drop white space and never join words
    across it.  Texts that may hold special tokens are encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.whole = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.bounds = np.zeros(1 << 16, np.int64)

    def learn(self, words: list[bytes]) -> None:
        for found in range(0, len(words), 10_000):
            part = words[found: found + 10_000]
            for word, code in zip(part, self.whole.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)):
                ids, n = code.ids, len(self.known)
                if self.used + len(ids) > len(self.ids):
                    self.ids = np.resize(self.ids, 2 * self.used + len(ids))
                if n + 2 > len(self.bounds):
                    self.bounds = np.resize(self.bounds, 2 * len(self.bounds))
                self.ids[self.used: self.used + len(ids)] = ids
                self.used += len(ids)
                self.bounds[n + 1] = self.used
                self.known[word] = n

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text, with the end id."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        starts, ends, texts = word_spans(data, offsets)
        _, first, where = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        lowered = LOWER[data].tobytes()
        distinct = [lowered[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        self.learn([w for w in dict.fromkeys(distinct) if w not in self.known])
        number = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))[where]
        begin, length = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        after = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(begin - after[:-1], length) + np.arange(after[-1])]
        bounds = after[texts].tolist()
        out = [np.append(ids[a:b], np.uint32(END_ID)) for a, b in zip(bounds[:-1], bounds[1:])]
        raw = data.tobytes()
        if b"<|" in raw:
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                if b"<|" in raw[a:b]:
                    out[i] = np.array([*self.whole.encode(raw[a:b].decode(), add_special_tokens=False).ids, END_ID], np.uint32)
        return out


def tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def block_bytes(table: FrequencyTable, doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """A block that can be decoded on its own: document ids and lengths, lane states and words, with a checksum."""
    ids = np.concatenate(texts)
    states, words = table.encode(ids)
    body = b"".join([np.array([i is not None for i in doc_ids], np.uint8).tobytes(), np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
                     np.array([len(t) for t in texts], "<u8").tobytes(), states.astype("<u8").tobytes(), words.astype("<u4").tobytes()])
    return HEADER.pack(MAGIC, zlib.crc32(body), len(states), len(texts), len(ids), len(words)) + body


def read_block(table: FrequencyTable, block: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    magic, check, lanes, docs, n, words = HEADER.unpack_from(block)
    if magic != MAGIC or zlib.crc32(block[HEADER.size:]) != check:
        raise ValueError("a token block is damaged")
    at, parts = HEADER.size, []
    for kind, count in (("u1", docs), ("<i8", docs), ("<u8", docs), ("<u8", lanes), ("<u4", words)):
        parts.append(np.frombuffer(block, kind, count, at))
        at += parts[-1].nbytes
    known, doc_ids, lengths, states, stream = parts
    ids = table.decode(states, stream, n)
    return [i if k else None for k, i in zip(known.tolist(), doc_ids.tolist())], np.split(ids, np.cumsum(lengths)[:-1].astype(np.int64))


def tokenized(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 16-bit, or 32-bit for large vocabularies), sorted within ranges of ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(path)
        kind = "<u2" if words.whole.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                ids = [t.astype(kind).tobytes() for t in words.encode(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(ids, pa.binary()),
                                                  pa.array([int(kind[-1])] * len(ids), pa.int32())], ["doc_id", "ids", "width"])

    ranges = docs.select("doc_id", "text").repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    return stored(ranges.mapInArrow(encode, "doc_id long, ids binary, width int"), "token-ids", compression="zstd")


def id_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids, f"<u{width}") for ids, width in zip(batch.column("ids").to_pylist(), batch.column("width").to_pylist())]


def frequency_table(tokens: DataFrame) -> FrequencyTable:
    """Frequencies over all documents.  One count per distinct id reaches the driver, as many as the vocabulary has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                part = np.bincount(np.concatenate(id_arrays(batch)))
                total = np.pad(total, (0, max(0, len(part) - len(total))))
                total[: len(part)] += part
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    found = tokens.select("ids", "width").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = found.column("id").to_numpy(), found.column("n").to_numpy()
    counts = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.int64)
    counts[ids] = n
    return FrequencyTable(counts)


def write_token_files(tokens: DataFrame, table: FrequencyTable) -> DataFrame:
    """Write blocks in order of ``doc_id``; returns the checkpoints: where each block lies and what it starts with."""
    folder = new_folder(tokens.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = address = None
        offset = blocks = size = 0
        doc_ids, texts, done = [], [], []

        def close_block() -> None:
            nonlocal file, address, offset, blocks, size, doc_ids, texts
            if not texts:
                return
            if file is None:
                address, file = create(folder, ".ids")
                offset = blocks = 0
            block = block_bytes(table, doc_ids, texts)
            file.write(block)
            done.append({"file": address, "offset": offset, "length": len(block), "first_doc": doc_ids[0], "n_ids": size})
            offset, blocks, size, doc_ids, texts = offset + len(block), blocks + 1, 0, [], []

        def close_file() -> None:
            nonlocal file
            close_block()
            if file is not None:
                file.close()
                file = None

        last = None
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), id_arrays(batch)):
                # A task may read the rows of several ranges; each gets files of its own.
                if last is not None and (doc_id is None or doc_id < last):
                    close_file()
                doc_ids.append(doc_id)
                texts.append(ids)
                size, last = size + len(ids), doc_id
                if size >= BLOCK_IDS:
                    close_block()
                    if blocks == FILE_BLOCKS:
                        close_file()
        close_file()
        yield pa.RecordBatch.from_pylist(done, pa.schema([
            ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("first_doc", pa.int64()), ("n_ids", pa.int64())]))

    return stored(tokens.mapInArrow(write, "file string, offset long, length long, first_doc long, n_ids long"), "token-checkpoints")


def read_token_files(checkpoints: DataFrame, table: FrequencyTable) -> DataFrame:
    """Decode all blocks: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    Files follow each other by their first document.  Starts come from one total per
    file and running sums within files and blocks.
    """
    by_file = (checkpoints.groupBy("file").agg(F.min("first_doc").alias("first"), F.sum("n_ids").alias("n"),
                                               F.max(F.col("first_doc").isNull()).alias("unnamed"))
               .select("file", F.coalesce(F.sum("n").over(Window.orderBy(F.desc("unnamed"), "first", "file").rowsBetween(Window.unboundedPreceding, -1)),
                                          F.lit(0)).alias("before")))
    within = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = (checkpoints.withColumn("earlier", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(by_file, "file")
              .select("file", "offset", "length", (F.col("before") + F.col("earlier")).alias("start"))
              .repartition(partitions(checkpoints.sparkSession)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, offset, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                with opened(address) as file:
                    file.seek(offset)
                    doc_ids, texts = read_block(table, file.read(length))
                sizes = np.array([len(t) for t in texts], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array([zlib.crc32(t.astype("<u4").tobytes()) for t in texts], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and describe what is read back.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Every document ends in
    id 1.  The result has one row per input row, see ``read_token_files``.

    A NULL text is empty and has only the end id.  Rows without an id come first;
    rows that repeat an id follow each other in any order.  An empty table gives an
    empty result.
    """
    tokens = tokenized(docs, tokenizer_path)
    table = frequency_table(tokens)
    return read_token_files(write_token_files(tokens, table), table)
