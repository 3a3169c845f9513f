"""Range asymmetric numeral systems over one static frequency table, vectorised in lanes.

A block of symbols is dealt to lanes, symbol i to lane i modulo their number.  All
lanes advance together and share one stream of 32-bit words, so NumPy codes a few
thousand symbols per step.  Blocks are independent of each other.
"""

from __future__ import annotations

import numpy as np

SCALE = 20  # frequencies add up to 2**SCALE
LOW = np.uint64(1 << 31)  # lane states stay in [LOW, LOW * 2**32)
MOST_LANES = 4096
STEPS = 128
_SCALE, _WORD = np.uint64(SCALE), np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies adding up to ``2**SCALE``, at least 1 for every symbol that occurs."""
    if len(counts) > 1 << SCALE:
        raise ValueError(f"at most {1 << SCALE} symbols, not {len(counts)}")
    present = counts > 0
    if not present.any():
        return np.zeros(len(counts), dtype=np.uint64)
    spare = (1 << SCALE) - int(present.sum())
    share = counts * (spare / counts.sum())
    out = np.floor(share).astype(np.int64) + present
    rest = (1 << SCALE) - int(out.sum())
    out[np.argmax(out)] += rest
    return out.astype(np.uint64)


class Coder:
    def __init__(self, frequencies: np.ndarray):
        self.freq = frequencies.astype(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(self.freq)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final lane states and the words to read while decoding."""
        lanes = int(np.clip(len(symbols) // STEPS, 1, MOST_LANES))
        state = np.full(lanes, LOW, dtype=np.uint64)
        freq, before = self.freq[symbols], self.before[symbols]
        limit = freq << np.uint64(63 - SCALE)
        words = []
        for at in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
            f = freq[at : at + lanes]
            own = state[: len(f)]
            full = own >= limit[at : at + lanes]
            words.append(own[full].astype(np.uint32))
            own = np.where(full, own >> _WORD, own)
            quotient = own // f
            state[: len(f)] = (quotient << _SCALE) + (own - quotient * f) + before[at : at + lanes]
        return state, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)

    def decode(self, state: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        state, lanes, read = state.copy(), len(state), 0
        out = np.zeros(n, dtype=np.uint32)
        mask = np.uint64((1 << SCALE) - 1)
        for at in range(0, n, lanes):
            own = state[: min(lanes, n - at)]
            slot = own & mask
            symbol = self.symbol[slot]
            out[at : at + lanes] = symbol
            own = self.freq[symbol] * (own >> _SCALE) + slot - self.before[symbol]
            low = np.flatnonzero(own < LOW)
            own[low] = (own[low] << _WORD) | words[read : read + len(low)]
            read += len(low)
            state[: len(own)] = own
        return out
