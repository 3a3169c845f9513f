"""Restore words written with look-alike characters, inserted separators or repeated letters.

The written characters span a lattice of letters that may have been meant.  A Viterbi
search finds the most likely letters under a letter-trigram model of ordinary text, in
which the channel's changes have a small cost each.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from rarebird.llm.text_arrays import Chunk, Words

LETTERS = " abcdefghijklmnopqrstuvwxyz?"  # a word's edge, a to z, any other letter
SYMBOLS = len(LETTERS)
LOOK_ALIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "(": "c", "*": "aeiou", "#": "h", "%": "", "&": "",
}
CHANGE = -1.0  # log-probability of writing a look-alike, a separator or a repetition
STATES = 24  # most promising pairs of last letters kept at each character

_CODE = np.full(256, 27, dtype=np.int64)
_CODE[:0x80] = 0
_CODE[ord("a") : ord("z") + 1] = _CODE[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_LETTER = _CODE > 0
_SWAPPED = np.zeros(256, dtype=bool)
_SWAPPED[list("".join(LOOK_ALIKE).encode())] = True
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a character in UTF-8
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0") : ord("9") + 1] = True


def trigram_counts(data: np.ndarray) -> np.ndarray:
    """How often each three symbols follow each other in UTF-8 bytes."""
    code = _CODE[data]
    return np.bincount(code[:-2] * SYMBOLS**2 + code[1:-1] * SYMBOLS + code[2:], minlength=SYMBOLS**3) if len(code) > 2 else np.zeros(SYMBOLS**3, np.int64)


class LetterModel:
    """Log-probability of a letter after two others, smoothed by shorter contexts."""

    def __init__(self, counts: np.ndarray):
        three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
        two, one = three.sum(0), three.sum((0, 1))
        p1 = (one + 1) / (one.sum() + SYMBOLS)
        p2 = (two + 5 * p1) / (two.sum(1, keepdims=True) + 5)
        self.log = np.log((three + 5 * p2) / (three.sum(2, keepdims=True) + 5))

    def restore(self, written: str) -> str:
        """The most likely words behind ``written``; spaces in it may be separators."""
        log, best = self.log, {(0, 0): (0.0, "")}
        at, text = 0, written.lower()
        while at < len(text):
            end = at + 1
            while end < len(text) and text[end] == text[at]:
                end += 1
            options = _options(text[at], end - at)
            step: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, out) in best.items():
                for letters, cost in options:
                    x, y, total = a, b, score + cost
                    for letter in letters:
                        code = LETTERS.find(letter)
                        code = 27 if code < 0 else code
                        total += log[x, y, code]
                        x, y = y, code
                    if (x, y) not in step or step[x, y][0] < total:
                        step[x, y] = (total, out + letters)
            best = dict(sorted(step.items(), key=lambda s: -s[1][0])[:STATES])
            at = end
        return max((score + log[a, b, 0], out) for (a, b), (score, out) in best.items())[1]


@lru_cache(maxsize=4096)
def _options(char: str, times: int) -> tuple[tuple[str, float], ...]:
    """What a run of one character may stand for, with its cost."""
    if char.isalpha():
        kept = ((char, 0.0),) if times == 1 else ((char, CHANGE), (char * 2, 0.0 if times == 2 else CHANGE))
        return kept
    if char == " ":
        return (("", CHANGE / 4), (" ", 0.0))
    meant = LOOK_ALIKE.get(char, "")
    return (("", CHANGE), *((m, CHANGE) for m in meant), *((m * 2, 2 * CHANGE) for m in meant if times > 1))


def suspicious(chunk: Chunk, found: Words) -> list[tuple[int, int, int]]:
    """Stretches that may be disguised words: text index, start and end byte.

    A look-alike or separator between two letters of a word, three equal letters in a
    row, or four single characters in a row.  Those may be letters of any alphabet or
    look-alikes, with punctuation after them, as long as one of them is a letter.
    """
    data, n = chunk.data, len(chunk.data)
    if not len(found.starts):
        return []
    letter = _LETTER[data]
    marks = np.zeros(n + 1, dtype=np.int64)
    inner = np.zeros(n, dtype=bool)
    inner[1:-1] = ~letter[1:-1] & letter[:-2] & (letter[2:] | _SWAPPED[data[2:]]) & (data[1:-1] > 0x20)
    inner[:-1] |= _SWAPPED[data[:-1]] & letter[1:]
    inner[2:] |= letter[2:] & (_CODE[data[2:]] == _CODE[data[1:-1]]) & (_CODE[data[1:-1]] == _CODE[data[:-2]]) & (data[2:] < 0x80)
    np.cumsum(inner, out=marks[1:])
    letters = np.concatenate([[0], np.cumsum(letter)])
    count = letters[found.ends] - letters[found.starts]
    odd = (marks[found.ends] > marks[found.starts]) & (count >= 2)

    written = np.concatenate([[0], np.cumsum((letter | _DIGIT[data]) & _FIRST_BYTE[data])])
    head = data[found.starts]
    spelled = written[found.ends] - written[found.starts]
    single = (_LETTER[head] | _SWAPPED[head]) & (spelled == (_LETTER[head] | _DIGIT[head]))
    rows = found.rows
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.where(single, rows + 1, 0), [0]])))
    letters_before = np.concatenate([[0], np.cumsum(_LETTER[head])])
    runs = [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if single[a] and b - a >= 4 and letters_before[b] > letters_before[a]]
    spans = [(int(rows[a]), int(found.starts[a]), int(found.ends[b - 1])) for a, b in runs]
    return spans + [(int(rows[w]), int(found.starts[w]), int(found.ends[w])) for w in np.flatnonzero(odd)]
