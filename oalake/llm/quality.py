"""A text quality classifier: averaged vectors of hashed words and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from oalake.llm.shingles import text_slices, word_hashes, word_spans

BUCKET_BITS = 17
DIMENSIONS = 16
NGRAM_BYTES = (3, 4)

# Learning reads at most this many labelled documents of each class, chosen by hash.
TRAIN_PER_CLASS = 1000
EPOCHS = 12
RATE = 0.3

# The last buckets stand for a word that repeats the one before it, or the one before that.
REPEATS = (1 << BUCKET_BITS, (1 << BUCKET_BITS) + 1)
BUCKETS = (1 << BUCKET_BITS) + len(REPEATS)


def subwords(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features of each text: arrays of buckets, each with the texts' first and end index in it."""
    groups = []
    wide = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    gram = wide[:-4].copy()
    for n in range(2, max(NGRAM_BYTES) + 1):
        gram |= wide[n - 1: len(data) + n - 1] << np.uint32(8 * (n - 1))
        if n in NGRAM_BYTES:
            buckets = (gram * np.uint32(2654435761) + np.uint32(n)) * np.uint32(2246822519) >> np.uint32(32 - BUCKET_BITS)
            groups.append((buckets, offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - n + 1)))
    starts, ends, texts = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    groups.append(((words >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), texts[:-1], texts[1:]))
    for back, bucket in enumerate(REPEATS, 1):
        again = np.flatnonzero(words[back:] == words[:-back]) + back
        again = again[again - back >= texts[np.searchsorted(texts, again, "right") - 1]]
        found = np.searchsorted(again, texts)
        groups.append((np.full(len(again), bucket, np.uint32), found[:-1], found[1:]))
    return groups


def feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, text) rows to the label with the text's distinct buckets and their counts."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            groups = subwords(data, offsets)
            found = [np.unique(np.concatenate([b[first[i]: last[i]] for b, first, last in groups]), return_counts=True)
                     for i in range(end - row)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
                 pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))], ["label", "buckets", "counts"])


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 5) -> tuple[np.ndarray, float]:
    """Fit by stochastic gradient descent; returns a logit per bucket and a bias.

    A document is the mean of its features' vectors, a softmax over two classes
    reads it.  As the output is linear in the mean, each bucket's vector can be
    replaced by one number for scoring.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    output, bias = draw.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    examples = [(label, buckets, counts / counts.sum()) for label, buckets, counts in examples if len(buckets)]
    steps = EPOCHS * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = draw.permutation(len(examples))
        label, buckets, share = examples[order[step % len(examples)]]
        mean = share @ vectors[buckets]
        logits = mean @ output + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[label] -= 1
        rate = RATE * (1 - step / steps)
        # The step is scaled by the features' weights, so that long documents move their mean as far as short ones.
        vectors[buckets] -= rate * np.outer(share / (share @ share) , output @ wrong)
        output -= rate * np.outer(mean, wrong)
        bias -= rate * 0.1 * wrong
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float]:
    """Learn from documents with a ``quality`` label of 0 or 1.

    Returns a logit per bucket, a bias and the share of good labels, which is the
    score of texts without features.  A class without examples leaves the model at 0.5.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_PER_CLASS)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(feature_counts, "label int, buckets array<int>, counts array<int>").toArrow())
    examples = [(label, b.values.to_numpy(), n.values.to_numpy()) for label, b, n in
                zip(rows.column("label").to_pylist(), rows.column("buckets"), rows.column("counts"))]
    # Rows arrive in any order; sorted ones give the same model on every run.
    examples.sort(key=lambda e: (e[0], len(e[1]), e[1].tobytes(), e[2].tobytes()))
    if len({label for label, *_ in examples}) < 2:
        return np.zeros(BUCKETS, np.float32), 0.0, 0.5
    return *train(examples), known.agg(F.avg("label")).first()[0]


def quality_scores(docs: DataFrame, model: tuple[np.ndarray, float, float], column: str = "score") -> DataFrame:
    """Add ``column``, the probability of good quality, to every document; a column of that name is replaced.

    Reads the whole ``text``.  NULL and empty texts have no features and get the share
    of good labels.  Rows keep their number and repeats; an empty table stays empty.
    """
    logits, bias, prior = model
    docs = docs.drop(column)
    text_at = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(text_at)):
                total, count = np.zeros(end - row), np.zeros(end - row)
                for buckets, first, last in subwords(data, offsets):
                    sums = np.concatenate([[0], np.cumsum(logits[buckets], dtype=np.float64)])
                    total += sums[last] - sums[first]
                    count += last - first
                score = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -500, 500)))
                yield pa.RecordBatch.from_arrays([*(c.slice(row, end - row) for c in batch.columns), pa.array(np.where(count > 0, score, prior))],
                                                 [*batch.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(column, DoubleType())]))
