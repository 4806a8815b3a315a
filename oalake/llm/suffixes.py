"""Sorting suffixes by induction, with bucket queues that move to disk when they grow."""

from __future__ import annotations

import tempfile

import numpy as np

# Positions that a sort keeps in memory before its queues write to temporary files, which go when the sort ends.
QUEUED_IN_MEMORY = 1 << 24


class Queues:
    """A priority queue of suffixes by first byte: equal bytes leave in the order in which they came."""

    def __init__(self) -> None:
        self.parts: list[list[np.ndarray]] = [[] for _ in range(256)]
        self.files: dict[int, object] = {}
        self.held = 0

    def push(self, first: np.ndarray, positions: np.ndarray) -> None:
        if not len(positions):
            return
        order = np.argsort(first, kind="stable")
        first, positions = first[order], positions[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for byte, part in zip(first[np.concatenate([[0], cuts])].tolist(), np.split(positions, cuts)):
            self.parts[byte].append(part)
        self.held += len(positions)
        if self.held > QUEUED_IN_MEMORY:
            for byte, parts in enumerate(self.parts):
                if parts:
                    np.concatenate(parts).tofile(self.files.setdefault(byte, tempfile.TemporaryFile()))
                    self.parts[byte] = []
            self.held = 0

    def pop(self, byte: int) -> np.ndarray:
        parts, self.parts[byte] = self.parts[byte], []
        self.held -= sum(map(len, parts))
        if byte in self.files:
            with self.files.pop(byte) as file:
                file.seek(0)
                parts = [np.fromfile(file, np.int64), *parts]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def words_at(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    words = np.zeros(len(padded) - 8, np.uint64)
    for k in range(8):
        words |= padded[k: k + len(words)].astype(np.uint64) << np.uint64(56 - 8 * k)
    return words


def sorted_to_depth(words: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` in the order of the next ``depth`` bytes, eight at a time; only ties are read on."""
    order = positions[np.argsort(words[positions], kind="stable")]
    key = words[order]
    same = np.concatenate([[False], key[1:] == key[:-1]])
    for read in range(8, depth, 8):
        tied = np.flatnonzero(same | np.append(same[1:], False))
        if not len(tied):
            break
        group = np.cumsum(~same)[tied]
        part = order[tied]
        key = words[part + read]
        by = np.lexsort((key, group))
        order[tied] = part[by]
        key = key[by]
        same[tied[1:]] &= key[1:] == key[:-1]
    return order


def suffix_order(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text``, sorted by their first ``depth`` bytes at least.

    A suffix is small if it sorts before the next one, else large.  Only small ones
    that follow a large one are compared.  A sweep up over the first bytes then puts
    the large suffixes in order, a sweep down the small ones: each suffix taken from
    the queues places the one that starts a byte earlier.
    """
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    decides = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    small = step[decides] > 0
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    seeds = sorted_to_depth(words, seeds, depth)
    seed_ends = np.searchsorted(text[seeds], np.arange(257))

    def sweep(queues: Queues, byte: int, kind: bool) -> list[np.ndarray]:
        """Take a byte's suffixes of one kind; those they place under the same byte join the end."""
        taken, part = [], queues.pop(byte)
        while len(part):
            taken.append(part)
            before = part[part > 0] - 1
            before = before[small[before] == kind]
            first = text[before]
            queues.push(first[first != byte], before[first != byte])
            part = before[first == byte]
        return taken

    def place(queues: Queues, taken: np.ndarray, kind: bool) -> None:
        before = taken[taken > 0] - 1
        before = before[small[before] == kind]
        queues.push(text[before], before)

    empty = np.zeros(0, np.int64)
    up, large = Queues(), []
    up.push(text[-1:], np.array([n - 1]))
    for byte in range(256):
        large.append(np.concatenate([empty, *sweep(up, byte, False)]))
        place(up, seeds[seed_ends[byte]: seed_ends[byte + 1]], False)
    down, result = Queues(), []
    for byte in reversed(range(256)):
        result.extend(sweep(down, byte, True))
        found = large[byte][::-1]
        place(down, found, True)
        result.append(found)
    return np.concatenate(result)[::-1]


def repeated(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Which positions of the mask ``wanted`` start ``length`` bytes that also start at another of them."""
    if not len(text):
        return np.zeros(0, np.bool_)
    words = words_at(text, length)
    order = suffix_order(text, words, length)
    order = order[wanted[order]]
    a, b = order[:-1], order[1:]
    for read in range(0, length, 8):
        shift = np.uint64(8 * max(0, read + 8 - length))
        same = words[a + read] >> shift == words[b + read] >> shift
        a, b = a[same], b[same]
    found = np.zeros(len(text), np.bool_)
    found[a] = found[b] = True
    return found
