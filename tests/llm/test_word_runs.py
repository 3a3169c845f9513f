"""Repeated stretches of words against a search that tries every period and start."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rarebird.llm.word_runs import collapse_runs

DOCS = "doc_id long, text string, runs string, n_words string"


def every_run(words: list[str], times: int, shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // times + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i - start + q
                stretch = words[start : start + length]
                smaller = any(stretch[d:] == stretch[:-d] for d in range(1, q))
                if length >= max(times * q, shortest) and not smaller:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_text(rng: random.Random) -> str:
    words = [rng.choice("ab cd é f".split()[: rng.choice([1, 2, 4])]) for _ in range(rng.randrange(40))]
    for _ in range(rng.randrange(4)):
        at, period = rng.randrange(len(words) + 1), [rng.choice("abé") for _ in range(rng.randrange(1, 7))]
        words[at:at] = (period * 9)[: rng.randrange(45)]
    return rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\n "]).join(words) + rng.choice(["", "\r\n"])


@pytest.mark.parametrize(("times", "shortest"), [(4, 6), (2, 2), (3, 10)])
def test_runs_equal_those_of_a_full_search(spark, times, shortest):
    rng = random.Random(times)
    texts = [looping_text(rng) for _ in range(600)]
    rows = collapse_runs(spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS), times, shortest).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id].split()
        expected = every_run(words, times, shortest)
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), expected)
        assert row.collapsed == without_repeats(words, expected)


def test_odd_and_very_long_texts(spark):
    long = "start " + "one two three " * 60_000 + "end"
    rows = [(1, None, "x", None), (2, "", "x", None), (3, " \n", None, None), (4, "word", "x", "y"), (None, "a " * 6, "x", None), (5, "a " * 6, "x", None), (5, "a " * 6, "x", None), (6, long, "x", None)]
    got = sorted((row.doc_id or 0, row.n_words, [tuple(r) for r in row.runs], row.collapsed) for row in collapse_runs(spark.createDataFrame(rows, DOCS)).collect())
    six = (6, [(0, 6, 1)], "a")
    assert got == [(0, *six), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 1, [], "word"), (5, *six), (5, *six), (6, 180_002, [(1, 180_000, 3)], "start one two three end")]
    assert collapse_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_a_run_inside_each_period_of_another_is_found(spark):
    words = (["a"] * 8 + [str(i) for i in range(5)]) * 4
    row = collapse_runs(spark.createDataFrame([(1, " ".join(words), "", "")], DOCS)).first()
    assert [tuple(r) for r in row.runs] == every_run(words, 4, 6)
    assert len(row.runs) == 5 and np.max([r.period for r in row.runs]) == 13
