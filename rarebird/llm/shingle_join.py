"""Join documents whose sets of word n-grams overlap by Jaccard similarity, exactly.

Equal sets are joined first.  Other sets are indexed under their rarest n-grams only: two
similar sets always share one.  Each index list has a pivot, and the pivot's answers
serve the rest of the list:

1. Every set is compared with the pivots of its lists, one row per entry.
2. Sets that a pivot connects need no comparison with each other.  Only pairs that are
   still apart are looked at, and positions in the list, sizes and small bit sketches
   rule out nearly all of them before any set is read.

Lists never become tables of all pairs, and every remaining pair is checked on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebird.llm.components import connected_components
from rarebird.llm.fixed_tables import summed
from rarebird.llm.text_arrays import Chunk, Hasher, chunks, mix, windows, words
from rarebird.llm.text_measures import spans_sum
from rarebird.session import work_path
from rarebird.sources.tables import read_table

CELLS = 1 << 22  # of the frequency table that orders n-grams
SKETCH = 8  # longs
WANTED_BITS = 26
BROADCAST_SETS = 100_000
_SET = ["n", "sig1", "sig2"]
_BITS = [f"bits{i}" for i in range(SKETCH)]


def shingle_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as (text index, hash); a text of fewer words has one, all its words."""
    found = words(chunk)
    value = Hasher(chunk.data, fold_case=True)(found.starts, found.ends)
    at, shingle = windows(value, found.first, size)
    rows, shingles = [found.rows[at]], [shingle]
    for short in range(1, size):
        texts = np.flatnonzero(found.counts == short)
        if len(texts):
            total = np.full(len(texts), short, dtype=np.uint64)
            for j in range(short):
                total = mix(total + value[found.first[texts] + j])
            rows.append(texts)
            shingles.append(total)
    row, shingle = np.concatenate(rows), np.concatenate(shingles)
    # One sort of mixed keys finds repeats; the sets' order doesn't matter here.
    key = shingle ^ mix(row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(key, return_index=True)
    first.sort()
    row, shingle = row[first], shingle[first]
    order = np.argsort(row, kind="stable")
    return row[order], shingle[order]


def signatures(row: np.ndarray, shingle: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size of each text's set and 128 bits that tell different sets apart."""
    first = np.searchsorted(row, np.arange(rows + 1))
    one, two = (spans_sum(mix(shingle + np.uint64(salt)).view(np.int64), first) for salt in (1, 2))
    return np.diff(first), one, two


def _frequency_classes(documents: DataFrame, size: int) -> np.ndarray:
    """For each cell, in how many texts its n-grams occur, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(CELLS, dtype=np.int32)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                _, shingle = shingle_sets(chunk, size)
                np.add.at(total, (shingle & np.uint64(CELLS - 1)).astype(np.int64), 1)
        return total

    return np.floor(4 * np.log2(summed(documents.select("text"), count, CELLS, "int32") + 1.0)).astype(np.uint8)


def _index(documents: DataFrame, size: int, percent: int, classes: np.ndarray) -> DataFrame:
    """A row per document: number, set size and signature, bit sketch and rarest n-grams."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for chunk in chunks(batch["text"]):
                row, shingle = shingle_sets(chunk, size)
                n, one, two = signatures(row, shingle, chunk.rows)
                order = np.lexsort((shingle, classes[(shingle & np.uint64(CELLS - 1)).astype(np.int64)], row))
                upto = np.cumsum(n)
                place = np.arange(len(row)) - (upto - n)[row]
                rare = n - (percent * n + 99) // 100 + (n > 0)
                bit = row * (64 * SKETCH) + (mix(shingle) & np.uint64(64 * SKETCH - 1)).astype(np.int64)
                odd = np.bincount(bit, minlength=chunk.rows * 64 * SKETCH).astype(np.uint8) & 1
                sketch = np.packbits(odd.reshape(-1, 8), axis=1, bitorder="little").ravel().view(np.int64).reshape(-1, SKETCH)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(chunk.rows) + number), batch["doc_id"].slice(chunk.first, chunk.rows), pa.array(n), pa.array(one), pa.array(two),
                    *[pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(SKETCH)],
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)), pa.array(shingle[order][place < rare[row]].view(np.int64))),
                ], ["row", "doc_id", *_SET, *_BITS, "rare"])
                number += chunk.rows

    columns = ["row", "doc_id", *_SET, *_BITS]
    return documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(entries, ", ".join(f"{c} long" for c in columns) + ", rare array<long>")


def _similar(shared: Column, total: Column, percent: int) -> Column:
    """Does an overlap suffice for two sets of ``total`` members together?"""
    return (100 + percent) * shared >= percent * total


def _with_partners(lists: DataFrame, percent: int) -> DataFrame:
    """The entries that have another entry of similar size under their n-gram."""
    by_size = Window.partitionBy("shingle").orderBy("n")
    return (
        lists.withColumns({"_under": F.lag("n").over(by_size), "_over": F.lead("n").over(by_size)})
        .where((100 * F.col("_under") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("_over"))).drop("_under", "_over")
    )


def _possible(percent: int) -> Column:
    """Can sets ``x`` and ``y`` be similar?  Bits in which their sketches differ are members that only one has."""
    apart = sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in _BITS), F.lit(0))
    total = F.col("x.n") + F.col("y.n")
    return _similar(F.least("x.n", "y.n"), total, percent) & ((100 + percent) * (total - apart) >= 2 * percent * total)


def _verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose full sets are similar."""
    pairs = pairs.checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(ends, "node").select("node", "doc_id", *_SET).checkpoint()
    # A fixed number of bits says which documents may be wanted, so that only theirs are cut into n-grams.
    bit = F.xxhash64(F.coalesce("doc_id", F.lit(-1))).bitwiseAND((1 << WANTED_BITS) - 1)
    bits = (
        wanted.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).cast("int").alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS int))")).alias("bits")).toArrow()
    )
    table = np.zeros(1 << (WANTED_BITS - 6), dtype=np.uint64)
    table[bits["cell"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["bit"].to_numpy()
            keep = np.flatnonzero(table[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1))
            for chunk in chunks(batch["text"].take(pa.array(keep))) if len(keep) else ():
                row, shingle = shingle_sets(chunk, size)
                n, one, two = signatures(row, shingle, chunk.rows)
                members = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32)), pa.array(shingle.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(n), pa.array(one), pa.array(two), members], [*_SET, "members"])

    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(bit.alias("bit"), "text")
    read = known.mapInArrow(sets, ", ".join(f"{c} long" for c in _SET) + ", members array<long>")
    small = F.broadcast if max(pairs.count(), wanted.count()) <= BROADCAST_SETS else (lambda df: df)
    full = read.join(small(wanted.drop("doc_id")), _SET).select("node", "n", "members").checkpoint()
    first = full.join(small(pairs), F.col("node") == F.col("a")).select("a", "b", F.col("n").alias("n_a"), F.col("members").alias("of_a"))
    second = full.join(small(pairs.select(F.col("b").alias("node")).distinct()), "node").select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("members").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return first.join(second, "b").where(_similar(shared, F.col("n_a") + F.col("n_b"), percent)).select("a", "b").distinct().checkpoint()


def similar_documents(documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    Two rows are linked when at least ``percent`` of the n-grams in either text are in
    both; a component is all that links connect, named by its smallest id.  Words are
    compared with A to Z in lower case.  A text of fewer than ``size`` words has one
    n-gram.  Null texts and texts without words have none and stay alone.  Rows that
    share an id are rows of their own; a null id names no component unless the
    component has no other.  Other columns are ignored.
    """
    path = work_path(documents.sparkSession, "shingles")
    _index(documents, size, percent, _frequency_classes(documents, size)).write.parquet(path)
    index = documents.sparkSession.read.parquet(path)
    classes = index.where("n > 0").groupBy(*_SET).agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    # An entry whose neighbours by size are both too far has no partner in its list.  That
    # drops most entries, and all entries of equal sets but one go next.
    lists = _with_partners(index.select("row", "n", F.posexplode("rare").alias("place", "shingle")), percent)
    lists = lists.join(classes.select(F.col("node").alias("row"), "copies"), "row")
    # The pivot of a list is its set with most copies, then the first; both in one number.
    rank = F.shiftleft(F.lit(40) - F.least(F.floor(F.log2("copies")), F.lit(40)).cast("long"), 57).bitwiseOR(F.col("row"))
    pivot = F.min(F.struct(rank.alias("rank"), "n", "place")).over(Window.partitionBy("shingle"))
    shared = (
        _with_partners(lists, percent).withColumn("first", pivot)
        .select("shingle", F.col("row").alias("node"), "n", "place", F.col("first.rank").bitwiseAND((1 << 57) - 1).alias("pivot"), F.col("first.n").alias("pivot_n"), F.col("first.place").alias("pivot_place"))
        .checkpoint()
    )

    nodes = index.join(classes.select(F.col("node").alias("row"), "node"), "row").select("node", "doc_id", *_SET, *_BITS).checkpoint()
    sketches = nodes.select("node", "n", *_BITS)
    x, y = sketches.alias("x"), sketches.alias("y")
    # Under the first n-gram that two sets share, neither shares what comes before it.  So
    # places limit the overlap there, and entries further down both lists are skipped.
    reach = F.least(F.col("n") - F.col("place"), F.col("pivot_n") - F.col("pivot_place"))
    near = _similar(reach, F.col("n") + F.col("pivot_n"), percent)
    stars = shared.where("node <> pivot").where(near).select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    stars = stars.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node")).where(_possible(percent)).select("a", "b")
    linked = _verified(stars, nodes, documents, size, percent)

    # What a pivot has connected carries one label; a pivot carries its own.
    label = linked.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    pivot_label = linked.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    labels = pivot_label.union(label.join(pivot_label, "node", "left_anti"))
    members = shared.select("shingle", "node", "place", "pivot").join(sketches, "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")).checkpoint()
    x, y = members.where("label <> pivot").alias("x"), members.alias("y")
    reach = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    apart = (F.col("x.label") != F.col("y.label")) & ((F.col("x.node") < F.col("y.node")) | (F.col("y.label") == F.col("y.pivot"))) & (F.col("y.node") != F.col("y.pivot"))
    rest = (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & _similar(reach, F.col("x.n") + F.col("y.n"), percent) & _possible(percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    )
    links = linked.union(_verified(rest, nodes, documents, size, percent))

    roots = connected_components(links)
    rooted = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_set = rooted.join(named, "root").select(*_SET, "component_id")
    return index.select("doc_id", *_SET).join(by_set, _SET, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each component of similar documents, that of the smallest id, with all its columns.

    Of rows with equal id and text one stays.  Rows without an id stay, but for equal texts.
    """
    others = similar_documents(documents, size, percent).where("doc_id <> component_id").select("doc_id").distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0)))
    return documents.join(others, "doc_id", "left_anti").select(documents.columns).withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def documents_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with the component of near-copies it belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
