"""Find stretches of words that repeat themselves back to back, and write each only once.

Generated or badly scraped text often loops: the same words return several times in
a row.  Such a run of period ``q`` is a stretch in which words ``q`` apart are equal.
Its first word and the word one period later begin a *maximal pair*: two equal
passages that neither a word to the left nor one to the right would prolong.

1. The suffixes of each text are sorted by prefix doubling, for many texts at once.
2. Neighbours in that order and the words they share give the LCP-interval tree.  It
   is built bottom-up: each interval joins the lists of its parts, which hold places in
   the text, each in the class of the word to its left.
3. Two places of different parts and classes are a maximal pair, as long as the
   interval is deep.  If they are near enough for their depth, they are a run, whose
   length is known: nothing has to be prolonged word by word.

In a list only neighbours can be a run: a third place between them would mean a
shorter period.  So no interval enumerates all its pairs.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rarebird.llm.text_arrays import Chunk, Hasher, Words, chunks, mix, words

RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")


def suffix_order(letters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of all texts: their places, and how many letters each shares with the one before it.

    ``letters`` are 64-bit values and ``first`` is where each text begins.  Suffixes of
    different texts share nothing.  Letters are ordered by an arbitrary value.
    """
    n, text = len(letters), np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    rank, order, places, after = np.ones(n + 1, np.int64), np.arange(n), np.arange(n), letters ^ mix(text.astype(np.uint64) + np.uint64(1))
    rank[n] = 0
    levels: list[np.ndarray] = []
    reach = 0
    while True:
        # Places in one group agree so far; ``after`` tells them apart, a group's rank is its first slot.
        by = np.argsort(after, kind="stable")
        if reach:
            by = by[np.argsort(rank[places[by]], kind="stable")]
        places, after, group = places[by], after[by], rank[places[by]]
        new_group, new = np.ones(len(places), bool), np.ones(len(places), bool)
        new_group[1:] = group[1:] != group[:-1]
        new[1:] = new_group[1:] | (after[1:] != after[:-1])
        at = np.arange(len(places))
        slot = group + at - np.maximum.accumulate(np.where(new_group, at, 0))
        order[slot - 1] = places
        rank[places] = slot[np.maximum.accumulate(np.where(new, at, 0))]
        levels.append(rank.astype(np.int32))
        several = ~new
        several[:-1] |= ~new[1:]
        places = places[several]
        if not len(places):
            break
        reach = 2 * reach or 1
        ahead = places + reach
        after = np.where(ahead < end[places], rank[np.minimum(ahead, n)], 0)
    common = np.zeros(n, np.int64)
    if n > 1:
        pair = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
        one, two = order[pair - 1], order[pair]
        for level in range(len(levels) - 1, -1, -1):
            here = (one < end[order[pair - 1]]) & (two < end[order[pair]])
            same = here & (levels[level][np.minimum(one, n)] == levels[level][np.minimum(two, n)])
            one, two = one + (same << level), two + (same << level)
        common[pair] = one - order[pair - 1]
    return order, common


def _neighbours(one: list[int], other: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Join two sorted lists; also the neighbours in the result that come from different lists."""
    few, many = (one, other) if len(one) < len(other) else (other, one)
    pairs, before = [], -1
    for i, place in enumerate(few):
        at = bisect(many, place)
        if at and many[at - 1] > before:
            pairs.append((many[at - 1], place))
        if at < len(many) and (i + 1 == len(few) or many[at] < few[i + 1]):
            pairs.append((place, many[at]))
        before = place
    if len(few) == 1:
        many.insert(at, place)
    else:
        many += few
        many.sort()
    return many, pairs


def _tree_runs(order: list[int], common: list[int], left: list[int], times: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Walk the interval tree below one interval and yield ``(start, length, period)`` of its runs.

    ``common[i]`` is shared by ``order[i - 1]`` and ``order[i]``; the first is ignored.
    """
    parts, depths = [[order[0]]], [0]
    for place, depth in zip(order[1:] + [-1], common[1:] + [0], strict=True):
        while depths[-1] >= max(depth, 1):
            deep = depths.pop()
            last = parts.pop()
            parts[-1], pairs = _neighbours(parts[-1], last)
            for start, again in pairs:
                period = again - start
                if deep >= (times - 1) * period and deep + period >= shortest and left[start] != left[again]:
                    yield start, deep + period, period
        parts.append([place])
        depths.append(depth)


def find_runs(found: Words, letters: np.ndarray, times: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows ``text, start, length, period`` of all runs of at least ``times`` periods and ``shortest`` words, in order.

    ``start`` counts from the text's first word.
    """
    order, common = suffix_order(letters, found.first)
    # Intervals that are less deep than any run's pair hold nothing.
    least = min(max((times - 1) * q, shortest - q) for q in range(1, shortest + 2))
    deep = np.flatnonzero(common >= least)
    if not len(deep):
        return np.zeros((0, 4), np.int64)
    # The class of the word to the left of each place; nothing is left of a text's first word.
    left = np.append(np.int64(-1), letters[:-1].view(np.int64))
    left[found.first[:-1][found.counts > 0]] = -1
    left = left.tolist()
    cuts = np.flatnonzero(np.diff(deep) > 1) + 1
    runs = []
    for first, last in zip(deep[np.concatenate([[0], cuts])], deep[np.concatenate([cuts - 1, [-1]])], strict=True):
        runs += _tree_runs(order[first - 1 : last + 1].tolist(), common[first - 1 : last + 1].tolist(), left, times, shortest)
    if not runs:
        return np.zeros((0, 4), np.int64)
    table = np.array(runs, np.int64)
    text = np.searchsorted(found.first, table[:, 0], side="right") - 1
    table = np.column_stack([text, table[:, 0] - found.first[text], table[:, 1:]])
    return table[np.lexsort((table[:, 3], table[:, 1], table[:, 0]))]


def collapsed(chunk: Chunk, found: Words, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text without the words that a run repeats, joined by single spaces: bytes and where each text ends."""
    change = np.zeros(len(found.starts) + 1, np.int64)
    begin = found.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    text = np.searchsorted(found.first, kept, side="right") - 1
    followed = np.zeros(len(kept), bool)
    followed[:-1] = text[1:] == text[:-1]
    data = np.append(chunk.data, np.uint8(0x20))
    data[found.ends[kept[followed]]] = 0x20
    edge = np.zeros(len(data) + 1, np.int8)
    edge[found.starts[kept]] += 1
    edge[found.ends[kept] + followed] -= 1
    take = np.cumsum(edge[:-1], dtype=np.int8) > 0
    size = np.concatenate([[0], np.cumsum(take)])
    return data[take], size[chunk.starts[1:]]


def collapse_runs(documents: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``documents`` (``doc_id``, ``text``).

    ``runs`` lists the start (in words, from 0), length and smallest period of each
    longest stretch that holds its period at least ``times`` times (2 or more) and has
    ``shortest`` words, by start, then period.  ``collapsed`` keeps the first period of
    each run and joins the words by single spaces.

    A null, empty or blank text has no runs and collapses to an empty one.  Rows are
    handled one by one, so repeated rows and ids give repeated results; an empty table
    gives an empty one.  Other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                found = words(chunk)
                runs = find_runs(found, Hasher(chunk.data)(found.starts, found.ends), times, shortest)
                data, ends = collapsed(chunk, found, runs)
                each = np.searchsorted(runs[:, 0], np.arange(chunk.rows + 1))
                fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, i])) for i in (1, 2, 3)], ["start", "length", "period"])
                text = pa.LargeStringArray.from_buffers(chunk.rows, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(chunk.first, chunk.rows), pa.array(found.counts), pa.ListArray.from_arrays(pa.array(each.astype(np.int32)), fields), text.cast(pa.string()),
                ], ["doc_id", "n_words", "runs", "collapsed"])

    given = documents.select("doc_id", "text")
    schema = T.StructType([given.schema["doc_id"]]).add("n_words", "long").add("runs", T.ArrayType(RUN)).add("collapsed", "string")
    return given.mapInArrow(collapse, schema)
