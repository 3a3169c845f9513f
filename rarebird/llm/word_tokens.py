"""Token ids of many texts, encoding each distinct word once per worker.

For tokenizers whose tokens never reach across white space, a text's ids are those of
its words in turn.  A worker keeps the ids of words it has met in flat arrays, so most
words cost a few array reads.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from rarebird.llm.text_arrays import Chunk, Hasher, words

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

SLOT_BITS = 20
MOST_WORDS = 700_000  # with their ids, some 30 MB


class WordTokens:
    """Ids of words, found through two possible slots for each hash."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.clear()

    def clear(self) -> None:
        self.key = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.word = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.used = 1  # entry 0 is the end of a text
        self.start, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.count[0] = 1
        self.pool, self.filled = np.full(1 << 18, self.end_id, np.uint32), 1

    @staticmethod
    def _slots(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64((1 << SLOT_BITS) - 1)
        return (value & mask).astype(np.int64), (value >> np.uint64(SLOT_BITS) & mask).astype(np.int64)

    def _add(self, value: np.ndarray, texts: list[str]) -> np.ndarray:
        """Encode new words and return their entries."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.uint32, int(count.sum()))
        entry = np.arange(self.used, self.used + len(ids))
        while self.used + len(ids) > len(self.start):
            self.start, self.count = np.append(self.start, self.start), np.append(self.count, self.count)
        while self.filled + len(flat) > len(self.pool):
            self.pool = np.append(self.pool, self.pool)
        self.start[entry], self.count[entry] = self.filled + np.cumsum(count) - count, count
        self.pool[self.filled : self.filled + len(flat)] = flat
        self.used, self.filled = self.used + len(ids), self.filled + len(flat)
        first, second = self._slots(value)
        slot = np.where(self.key[first] == 0, first, second)
        self.key[slot] = value
        self.word[slot] = entry
        # Two new words may share a slot; the one written last keeps it.
        return entry

    def entries(self, chunk: Chunk, value: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        first, second = self._slots(value)
        in_first = self.key[first] == value
        found = np.where(in_first, self.word[first], self.word[second])
        missing = np.flatnonzero(~in_first & (self.key[second] != value))
        if len(missing):
            new, at, back = np.unique(value[missing], return_index=True, return_inverse=True)
            data = chunk.data.tobytes()
            spans = zip(starts[missing[at]].tolist(), ends[missing[at]].tolist(), strict=True)
            found[missing] = self._add(new, [data[a:b].decode("utf-8", "replace") for a, b in spans])[back]
        return found

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk's texts, each text closed by the end id, and the number of ids of each text."""
        if self.used > MOST_WORDS:
            self.clear()
        found = words(chunk)
        value = Hasher(chunk.data)(found.starts, found.ends)
        entry = np.insert(self.entries(chunk, value, found.starts, found.ends), found.first[1:], 0)
        count = self.count[entry]
        upto = np.cumsum(count)
        ids = self.pool[np.repeat(self.start[entry] - upto + count, count) + np.arange(upto[-1])]
        last = upto[found.first[1:] + np.arange(chunk.rows)]
        return ids, np.diff(last, prepend=0)


@lru_cache(maxsize=2)
def word_tokens(path: str, end_id: int) -> WordTokens:
    """One per worker process and tokenizer, kept between tasks."""
    return WordTokens(path, end_id)
