"""Counts that describe each text: characters by kind, repeated words and repeated lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rarebird.llm.text_arrays import Chunk, Hasher, Words, chunks, mix, windows, words

REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOLS = b"#*$%&|<>"


def _kinds(*members: bytes) -> np.ndarray:
    """One column of a byte table for each group of bytes."""
    table = np.zeros((len(members), 256), dtype=np.int32)
    for k, group in enumerate(members):
        table[k, list(group)] = 1
    return table


_ASCII_WHITE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Continuation bytes of UTF-8 are no characters of their own.
_IN_WORDS = _kinds(bytes(b for b in range(256) if b not in _ASCII_WHITE and b & 0xC0 != 0x80))[0]
_SYMBOL = _kinds(_SYMBOLS)[0]


def per_text(chunk: Chunk, table: np.ndarray) -> np.ndarray:
    """Sum a byte table's entries over each text."""
    return spans_sum(table[chunk.data], chunk.starts)


def spans_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum consecutive values between the given bounds; an empty stretch gives 0."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def repeated(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, value): does it occur again in its row, and is it a later occurrence?"""
    key = values ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, later = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    later[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | later, later


def lines(chunk: Chunk, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every line that has a word."""
    breaks = np.flatnonzero(chunk.data == 0x0A)
    starts = np.union1d(chunk.starts[:-1], breaks + 1)
    ends = np.append(starts[1:], len(chunk.data))
    ends = ends - np.isin(ends - 1, breaks)  # without the line break
    row = np.searchsorted(chunk.starts, starts, side="right") - 1
    has_word = np.searchsorted(found.starts, np.maximum(ends, starts)) > np.searchsorted(found.starts, starts)
    return starts[has_word], ends[has_word], row[has_word]


def repeat_words(hashes: np.ndarray, found: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``size`` words found twice or more in it."""
    at, value = windows(hashes, found.first, size)
    again, _ = repeated(found.rows[at], value)
    cover = np.zeros(len(hashes) + 1, dtype=np.int32)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + size, -1)
    return spans_sum(np.cumsum(cover)[:-1] > 0, found.first)


def text_counts(texts: pa.Array) -> pa.Array:
    """The counts named in ``COUNTS`` for each text; all are 0 for a null or empty text."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in COUNTS]
    for chunk in chunks(texts):
        found = words(chunk)
        hasher = Hasher(chunk.data)
        start, end, row = lines(chunk, found)
        _, later = repeated(row, hasher(start, end))
        values = (
            found.counts,
            per_text(chunk, _IN_WORDS),
            per_text(chunk, _SYMBOL),
            np.bincount(row[later], minlength=chunk.rows),
            repeat_words(hasher(found.starts, found.ends), found),
            np.bincount(row, minlength=chunk.rows),
        )
        for part, value in zip(parts, values, strict=True):
            part.append(value)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(p).astype(np.int64)) for p in parts], list(COUNTS))
