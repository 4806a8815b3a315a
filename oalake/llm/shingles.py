"""Hashed word shingles of whole texts, computed on Arrow string buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

# Texts are handled in slices of about this many bytes (whole texts, at least one), which keeps the arrays small.
SLICE_BYTES = 1 << 20

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Polynomial hashes modulo 2**64 can be made to collide, but only by words of many hundred bytes.
LONG_WORD_BYTES = 128

BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for successive runs of whole texts; NULL is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the 0th, 1st ... power modulo 2**64, at least ``n`` of them, kept per process."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every white-space-delimited word, and each text's range of words."""
    inside = np.zeros(len(data) + 1, np.bool_)
    inside[:-1] = ~SPACES[data]
    after = np.zeros(len(data) + 1, np.bool_)
    after[1:] = inside[:-1]
    after[offsets] = False
    starts = np.flatnonzero(inside & ~after)
    ends = inside.copy()
    ends[offsets] = False
    ends = np.flatnonzero(inside[:-1] & ~ends[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z read as a-z.

    It is a difference of prefix sums of a polynomial hash; long words get a cryptographic one.
    """
    scaled = BYTE_VALUES[LOWER[data]] * powers(BASE, len(data))[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(scaled, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(data))[starts])
    for k in np.flatnonzero(ends - starts > LONG_WORD_BYTES):
        hashes[k] = int.from_bytes(blake2b(LOWER[data[starts[k]: ends[k]]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, end to end, and each text's range of them.

    A text of fewer words than a shingle has its whole word sequence as one shingle.
    """
    starts, ends, texts = word_spans(data, offsets)
    words = np.concatenate([word_hashes(data, starts, ends), np.zeros(SHINGLE_WORDS, np.uint64)])
    counts = np.diff(texts)
    shingles = np.zeros(len(starts), np.uint64)
    left = np.repeat(texts[1:], counts) - np.arange(len(starts))
    for k in range(SHINGLE_WORDS):
        shingles = mixed(shingles + np.where(left > k, words[k: k + len(starts)], np.uint64(0)) + np.uint64(k))
    first = left == np.repeat(counts, counts)
    shingles = shingles[(left >= SHINGLE_WORDS) | first]
    bounds = np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(1, counts - SHINGLE_WORDS + 1), 0))])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), np.bool_)
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]
