"""Static range asymmetric numeral system (rANS) over interleaved lanes, vectorised with numpy."""

from __future__ import annotations

import numpy as np

# Frequencies add up to 2**SCALE.  States stay at or above LOWEST and give off 32 bits at a time.
SCALE = 18
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
MOST_LANES = 4096


class FrequencyTable:
    """Symbol frequencies shared by all blocks; every counted symbol gets at least one of 2**SCALE parts."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.float64)
        total = 1 << SCALE
        if (counts > 0).sum() > total:
            raise ValueError("more symbols than the table has room for")
        parts = np.where(counts > 0, np.maximum(1, np.floor(counts / max(1, counts.sum()) * total)), 0).astype(np.int64)
        while parts.sum() and (over := int(parts.sum()) - total):
            # Rounding is made up for at the most frequent symbols, where it costs least.
            largest = int(parts.argmax())
            parts[largest] -= min(over, int(parts[largest]) // 2) if over > 0 else over
        self.parts = parts.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(parts)[:-1]]).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(parts), dtype=np.uint32), parts)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final lane states and the 32-bit words that ``decode`` reads in order."""
        lanes = max(1, min(MOST_LANES, len(symbols) // 64))
        states = np.full(lanes, LOWEST, np.uint64)
        words = []
        for first in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
            part = symbols[first: first + lanes]
            state, parts = states[: len(part)], self.parts[part]
            if not parts.all():
                raise ValueError("a symbol is not in the frequency table")
            full = state >= parts << np.uint64(63 - SCALE)
            words.append(state[full].astype(np.uint32))
            state[full] >>= WORD
            times, rest = np.divmod(state, parts)
            state[:] = (times << np.uint64(SCALE)) + rest + self.starts[part]
        return states, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)

    def decode(self, states: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        states, out, at = states.copy(), np.empty(n, np.uint32), 0
        for first in range(0, n, len(states)):
            state = states[: min(len(states), n - first)]
            slot = state & np.uint64((1 << SCALE) - 1)
            found = self.symbols[slot]
            state[:] = self.parts[found] * (state >> np.uint64(SCALE)) + slot - self.starts[found]
            low = np.flatnonzero(state < LOWEST)
            state[low] = state[low] << WORD | words[at: at + len(low)]
            at += len(low)
            out[first: first + len(state)] = found
        return out
