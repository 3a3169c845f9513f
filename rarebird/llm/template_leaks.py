"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Numbers, names and units become typed placeholders, and windows of eight such words
are joined by hash.  A match is a leak when enough of a question's windows are in the
document and its slots are consistent: wherever the question repeats a value, the
document repeats one value too.  Each place of a document is judged by itself, so that
a copy is found beside other questions of the same template.

What templates cannot tell apart must match to the word: windows of mostly numbers,
names and units, and short questions as a whole.

Wording that many questions share, such as an instruction, says nothing about any one of
them, so a question is sought by the windows that are its own.  Where many questions fill
in one template, the first of them stands for that template, most of which must be found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.llm.text_arrays import _SPACE, Chunk, Hasher, chunks, mix, windows, words
from rarebird.sources.tables import read_table

WINDOW = 8
LEAST_LITERAL = 5  # words of a window that are no placeholders
LEAST_WINDOWS = 6  # thirteen words in a row
LEAST_SHARE = 0.25
LONG_COPY = 25  # windows in one place that suffice whatever their share: 32 words in a row
SHORT_ITEM = WINDOW + LEAST_WINDOWS - 1  # words up to which an item is also sought as a whole
OPENING = 4  # words; an item of fewer is only found as a whole text
CONSISTENT = 0.8
MOST_OWNERS = 16  # items that may share a window before it is common wording
COMMON_SHARE = 0.75  # of an item's windows, where its template is common
FILTER_BITS = 26

NUMBER, UNIT, NAME = 1, 2, 3
# Units count as such only right after a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg lb lbs oz ton tons gram grams meter meters "
    "kilometer kilometers ml l liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros pound pounds percent degrees c f k mph kmh w kw v hz"
).split()
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?:;\"")] = True
_ITEM = (
    "item_id long, item_at int, item_words int, item_windows int, item_templates int, templated boolean, whole boolean, "
    "window long, opening long, item_slots array<long>, shape long"
)
_HIT = "doc_id long, text_hash long, at int, window long, slots array<long>"


def _hashes(values: Iterable[str]) -> np.ndarray:
    out = [Hasher(c.data, True)(c.starts[:-1], c.starts[1:]) for c in chunks(pa.array(list(values)))]
    return np.sort(np.concatenate(out))


_UNIT_HASHES = _hashes(UNITS)


def template(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a chunk without punctuation: hashes, kinds (0 for a literal word) and each text's first word."""
    keep = np.flatnonzero(~_PUNCTUATION[chunk.data])
    bare = Chunk(chunk.first, chunk.data[keep], np.searchsorted(keep, chunk.starts))
    found = words(bare)
    value = Hasher(bare.data, fold_case=True)(found.starts, found.ends)
    digits = np.concatenate([[0], np.cumsum((bare.data >= 0x30) & (bare.data <= 0x39))])
    number = digits[found.ends] > digits[found.starts]

    head = bare.data[found.starts]
    second = bare.data[np.minimum(found.starts + 1, max(len(bare.data) - 1, 0))]
    capital = (head >= 0x41) & (head <= 0x5A) | (head == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    # A capital says nothing at the start of a text or sentence.
    at = keep[found.starts] if len(found.starts) else found.starts
    filled = np.maximum.accumulate(np.where(_SPACE[chunk.data], 0, np.arange(len(chunk.data)))) if len(chunk.data) else chunk.data
    opens = _SENTENCE_END[chunk.data[filled[np.maximum(at - 1, 0)]]] if len(at) else np.zeros(0, bool)
    opens[found.first[:-1][found.counts > 0]] = True

    kind = np.where(capital & ~opens, NAME, 0)
    kind[number] = NUMBER
    after_number = np.zeros(len(value), dtype=bool)
    after_number[1:] = number[:-1]
    kind[after_number & ~number & np.isin(value, _UNIT_HASHES)] = UNIT
    return value, kind, found.first


@dataclass
class Windows:
    """Stretches of a chunk's words: first word, hash, and whether it is a template's."""

    at: np.ndarray
    window: np.ndarray
    templated: np.ndarray


def template_windows(value: np.ndarray, kind: np.ndarray, first: np.ndarray) -> Windows:
    """Windows with enough literal words as templates, the others by their very words.

    Those with just enough are given both ways: whether a text's first word is a name
    depends on what stands before it.
    """
    at, window = windows(np.where(kind > 0, kind.astype(np.uint64), value), first, WINDOW)
    literal = np.concatenate([[0], np.cumsum(kind == 0)])
    count = literal[at + WINDOW] - literal[at]
    enough, dense = count >= LEAST_LITERAL, at[count <= LEAST_LITERAL]
    at = np.concatenate([at[enough], dense])
    return Windows(at, np.concatenate([window[enough], exact_hash(value, dense, WINDOW)]), np.arange(len(at)) < enough.sum())


def exact_hash(value: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the words themselves, of another kind than a template's of the same words."""
    total = np.full(len(at), size, dtype=np.uint64)
    for j in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + value[at + j]
    return mix(total)


def whole_texts(value: np.ndarray, first: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of texts of one word up to ``longest``, and the hashes of all their words."""
    size = np.diff(first)
    rows = [np.flatnonzero(size == n) for n in range(1, longest + 1)]
    return np.concatenate(rows), np.concatenate([exact_hash(value, first[r], n) for n, r in enumerate(rows, 1)])


def shapes(value: np.ndarray, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text that only differs if more than the values of its slots do.

    A slot counts as its kind and the place where its value came first, so texts of one
    shape repeat their values alike.
    """
    out = np.zeros(len(first) - 1, dtype=np.int64)
    for row, (a, b) in enumerate(pairwise(first)):
        _, at, back = np.unique(value[a:b], return_index=True, return_inverse=True)
        text = np.where(kind[a:b] > 0, (4 * at[back] + kind[a:b]).astype(np.uint64), value[a:b])
        out[row] = np.frombuffer(blake2b(text.tobytes(), digest_size=8).digest(), np.int64)[0]
    return out


def _slots(at: np.ndarray, value: np.ndarray, kind: np.ndarray) -> pa.Array:
    return pa.array([value[a : a + WINDOW][kind[a : a + WINDOW] > 0].view(np.int64) for a in at], pa.list_(pa.int64()))


def _no_slots(n: int) -> pa.Array:
    return pa.array([[]] * n, pa.list_(pa.int64()))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of every item, and short items as a whole.

    ``item_windows`` counts all of an item's windows, ``item_templates`` those that are
    templates; ``opening`` is the hash of a whole item's first words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                value, kind, first = template(chunk)
                size = np.diff(first)
                found = template_windows(value, kind, first)
                row = np.searchsorted(first, found.at, side="right") - 1
                templates = np.bincount(row[found.templated], minlength=chunk.rows)
                shape = shapes(value, kind, first)

                def table(row: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
                    columns |= {
                        "item_id": batch["item_id"].take(pa.array(row + chunk.first)),
                        "item_words": pa.array(size[row], pa.int32()),
                        "item_windows": pa.array(np.maximum(size[row] - WINDOW + 1, 1), pa.int32()),
                        "item_templates": pa.array(templates[row], pa.int32()),
                        "shape": pa.array(shape[row]),
                    }
                    return pa.RecordBatch.from_pydict({name: columns[name] for name in names})

                yield table(
                    row, item_at=pa.array(found.at - first[row], pa.int32()), templated=pa.array(found.templated), whole=pa.array(np.zeros(len(row), bool)),
                    window=pa.array(found.window.view(np.int64)), opening=pa.nulls(len(row), pa.int64()), item_slots=_slots(found.at, value, kind),
                )
                row, window = whole_texts(value, first, SHORT_ITEM)
                opens = size[row] >= OPENING
                opening = np.zeros(len(row), dtype=np.uint64)
                opening[opens] = exact_hash(value, first[row[opens]], OPENING)
                yield table(
                    row, item_at=pa.array(np.zeros(len(row)), pa.int32()), templated=pa.array(np.zeros(len(row), bool)), whole=pa.array(np.ones(len(row), bool)),
                    window=pa.array(window.view(np.int64)), opening=pa.array(opening.view(np.int64), mask=~opens), item_slots=_no_slots(len(row)),
                )

    names = [column.split()[0] for column in _ITEM.split(", ")]
    return benchmark.selectExpr("CAST(item_id AS long) AS item_id", "text").mapInArrow(cut, _ITEM)


def own_windows(items: DataFrame, most_owners: int = MOST_OWNERS) -> DataFrame:
    """Leave out windows that more than ``most_owners`` items share, and count each item's windows anew.

    An item whose templates are all common, or that is sought as a whole, keeps its windows
    if it has the smallest id of its shape.  ``item_share`` is the share of windows that a
    copy must hold.
    """
    by_window, by_item = ["window", "whole"], F.col("item_id").eqNullSafe(F.col("_item"))
    common = items.groupBy(by_window).agg(F.count_distinct("item_id").alias("_owners")).where(F.col("_owners") > most_owners)
    marked = items.join(common, by_window, "left").withColumn("_own", F.col("_owners").isNull()).drop("_owners").checkpoint()
    own = F.col("_own") & ~F.col("whole")
    counts = marked.groupBy(F.col("item_id").alias("_item")).agg(
        F.count_distinct(F.when(own, F.col("item_at"))).cast("int").alias("_windows"),
        F.count_distinct(F.when(own & F.col("templated"), F.col("item_at"))).cast("int").alias("_templates"),
        F.bool_or(~F.col("_own") & ~F.col("whole")).alias("_shares"),
    )
    first = marked.groupBy("shape").agg(F.min("item_id").alias("_first"))
    is_first = F.col("item_id").eqNullSafe(F.col("_first"))
    stands = is_first & F.col("_shares") & (F.col("_templates") == 0)
    return marked.join(counts, by_item).join(first, "shape").where(F.col("_own") | stands | is_first & F.col("whole")).withColumns({
        "item_windows": F.when(stands | (F.col("_windows") == 0), F.col("item_windows")).otherwise(F.col("_windows")),
        "item_templates": F.when(stands, F.col("item_templates")).otherwise(F.col("_templates")),
        "item_share": F.when(stands, F.lit(COMMON_SHARE)).otherwise(F.lit(LEAST_SHARE)),
    }).select(*items.columns, "item_share")


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the lowest bits of ``hash``, so that most other hashes are dropped where they are read."""
    bit = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = hashes.groupBy(F.shiftright(bit, 6).cast("int").alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(hash & 63 AS int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[bits["cell"].to_numpy()] = bits["bits"].to_numpy()
    return table.view(np.uint64)


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def whole_items(value: np.ndarray, first: np.ndarray, openings: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Where short items may stand as a whole: first words and hashes."""
    row, window = whole_texts(value, first, OPENING - 1)
    at, found = [first[row]], [window]
    if openings is not None and len(value) >= OPENING:
        start = np.arange(len(value) - OPENING + 1)
        start = start[passes(openings, exact_hash(value, start, OPENING))]
        end = first[np.searchsorted(first, start, side="right")]
        for size in range(OPENING, SHORT_ITEM + 1):
            start, end = start[start + size <= end], end[start + size <= end]
            at.append(start)
            found.append(exact_hash(value, start, size))
    return np.concatenate(at), np.concatenate(found)


def places() -> Column:
    """Where a match counts: anywhere in the document, in one exact alignment with the item, and in a stretch.

    Alignments in a stretch differ by less than the item's length, so that two copies never
    share one, and values of another number of words do not split a copy.  Stretches
    overlap by half, lest a copy lies across an edge.
    """
    shift = F.col("at") - F.col("item_at")

    def place(way: int, text: Column, at: Column) -> Column:
        return F.struct("doc_id", "item_id", F.lit(way).alias("way"), text.cast("long").alias("text"), at.cast("long").alias("at"))

    text, half = F.col("text_hash"), F.floor(F.col("item_words") / 2)
    return F.explode(F.array(
        place(0, F.lit(0), F.lit(0)), place(1, text, shift),
        place(2, text, F.floor(shift / F.col("item_words"))), place(3, text, F.floor((shift + half) / F.col("item_words"))),
    ))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``windows`` (the item's own windows found),
    ``item_windows`` (all of its own), ``consistency`` (share of slot values that map to one value) and
    ``changed`` (whether any slot value differs), all of the fullest copy.  Clean documents give no row.  Null
    and empty texts match nothing, and items of fewer than four words only a text of
    just these words; a short item found as a whole counts as all its windows; rows that
    share an id count as one document, null ids too; other columns are ignored.
    """
    items = own_windows(benchmark_windows(benchmark).checkpoint()).checkpoint()
    known = hash_filter(items.select(F.col("window").alias("hash")))
    opening = items.where("opening IS NOT NULL").select(F.col("opening").alias("hash"))
    openings = None if opening.isEmpty() else hash_filter(opening)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                value, kind, first = template(chunk)
                found = template_windows(value, kind, first)
                hit = passes(known, found.window)
                whole_at, whole = whole_items(value, first, openings)
                whole_hit = passes(known, whole)
                at = np.concatenate([found.at[hit], whole_at[whole_hit]])
                if len(at):
                    row = np.searchsorted(first, at, side="right") - 1
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch["doc_id"].take(pa.array(row + chunk.first)),
                        "text_hash": batch["text_hash"].take(pa.array(row + chunk.first)),
                        "at": pa.array(at - first[row], pa.int32()),
                        "window": pa.array(np.concatenate([found.window[hit], whole[whole_hit]]).view(np.int64)),
                        "slots": pa.concat_arrays([_slots(found.at[hit], value, kind), _no_slots(int(whole_hit.sum()))]),
                    })

    hits = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "xxhash64(text) AS text_hash", "text").mapInArrow(probe, _HIT)
    matches = hits.join(items, "window").select(
        places().alias("place"), "item_at", "item_windows", "item_templates", "item_share", "templated", "whole", "item_slots",
        F.when(F.col("templated"), F.col("slots")).otherwise(F.col("item_slots")).alias("slots"),  # the same words hold the same values
    ).checkpoint()

    def enough(found: str, of: str) -> Column:
        share = F.col("item_share") * F.col(of)
        anywhere = (F.col("place.way") == 0) | (F.col("item_share") == COMMON_SHARE)
        least = F.when(anywhere, share).otherwise(F.least(share, F.lit(LONG_COPY)))
        return (F.col(found) >= F.least(F.lit(LEAST_WINDOWS), of)) & (F.col(found) >= least) & (F.col(found) > 0)

    covered = matches.groupBy("place").agg(
        F.count_distinct("item_at").alias("windows"), F.count_distinct(F.when(F.col("templated"), F.col("item_at"))).alias("templates"),
        F.max("item_windows").alias("item_windows"), F.max("item_templates").alias("item_templates"),
        F.max("item_share").alias("item_share"), F.max("whole").alias("whole"), F.max(F.col("slots") != F.col("item_slots")).alias("changed"),
    ).where(F.col("whole") | enough("windows", "item_windows") | enough("templates", "item_templates"))
    covered = covered.withColumn("windows", F.when(F.col("whole"), F.col("item_windows")).otherwise(F.col("windows")))
    slots = (
        matches.select("place", F.explode(F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours"))).alias("slot"))
        .select("place", F.col("slot.theirs").alias("theirs"), F.col("slot.ours").alias("ours")).distinct()
        .groupBy("place").agg((F.count_distinct("theirs") / F.count(F.lit(1))).alias("consistency"))
    )
    best = F.max(F.struct("windows", (~F.col("changed")).alias("same"), "consistency", "item_windows")).alias("best")
    return (
        covered.join(slots, "place", "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(F.col("consistency") >= CONSISTENT).groupBy("place.doc_id", "place.item_id").agg(best)
        .select("doc_id", "item_id", "best.windows", "best.item_windows", "best.consistency", (~F.col("best.same")).alias("changed"))
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Documents without an id are told apart by their text.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    found = find_leaks(documents.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return documents.join(found, key == F.col("_leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``documents`` that hold an item of ``benchmark``, copied or re-parameterised."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
