"""Find the vectors with the largest inner products, searching only partitions where they probably are.

A classifier, learned from the neighbour graph of a sample (``learned_partitions``), places
every row in one partition and sends each query to its most probable ones.  There all
rows are compared, the best again in double precision.  How many partitions a query
visits is measured, not guessed: the neighbours of some queries are found among all rows,
and the fewest partitions are taken that hold the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebird.llm.learned_partitions import Router, fit_router
from rarebird.llm.vector_cells import cells
from rarebird.llm.vector_rows import matrix, same_width, stored_vectors
from rarebird.sources.tables import read_table

SAMPLE = 16_384  # vectors that the partitions are learned from
TRIALS = 1_000  # queries that set the number of partitions to visit
QUERIES = 256
WIDEST = 4096
_MATCH = "query long, row long, vec_id long, part int, score double"
_ARROW = pa.schema([("query", pa.int64()), ("row", pa.int64()), ("vec_id", pa.int64()), ("part", pa.int32()), ("score", pa.float64())])


def best_products(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, order: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``most`` rows by inner product: query, row and score.

    ``own[i]`` is a row that query ``i`` leaves out, or -1.  Ties go to the smaller
    ``order``.  Single precision decides which products are worth computing exactly.
    """
    size = lambda m: np.maximum(np.linalg.norm(m, axis=1), 1e-300)
    largest = size(rows).max(initial=1e-300)
    short = (rows / largest).astype(np.float32).T
    doubt = (rows.shape[1] + 8) * 2.0**-23
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for first in range(0, len(queries), QUERIES):
        asked, without = queries[first : first + QUERIES], own[first : first + QUERIES]
        scale = size(asked) * largest
        rough, low = (asked / size(asked)[:, None]).astype(np.float32), np.full(len(asked), -np.inf)
        query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        start, width = 0, 64
        while start < len(rows):
            q, r = np.nonzero(rough @ short[:, start : start + width] >= (low - doubt)[:, None])
            r += start
            keep = r != without[q]
            q, r = q[keep], r[keep]
            query, row, score = np.append(query, q), np.append(row, r), np.append(score, (asked[q] * rows[r]).sum(axis=1))
            by = np.lexsort((order[row], -score, query))
            by = by[np.arange(len(by)) - np.searchsorted(query[by], query[by]) < most]
            query, row, score = query[by], row[by], score[by]
            full = np.flatnonzero(np.bincount(query, minlength=len(asked)) == most)
            low[full] = score[np.searchsorted(query, full, side="right") - 1] / scale[full]
            start, width = start + width, min(2 * width, WIDEST)
        found.append((query + first, row, score))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _nearest(queries: DataFrame, rows: DataFrame, key: str, most: int, kind: str) -> DataFrame:
    """The ``most`` best rows of each query among those that share its ``key``, numbered from 1 in ``rank``."""

    def compare(asked: pa.Table, others: pa.Table) -> pa.Table:
        if not len(asked) or not len(others):
            return _ARROW.empty_table()
        of_queries, of_rows = same_width(matrix(asked["vector"], kind).astype(np.float64), matrix(others["vector"], kind).astype(np.float64))
        query, row, ids = asked["row"].to_numpy(), others["row"].to_numpy(), others["vec_id"].to_numpy()
        by_row = np.argsort(row)
        at = by_row[np.minimum(np.searchsorted(row[by_row], query), len(row) - 1)]
        order = np.empty(len(ids), np.int64)
        order[np.lexsort((row, ids))] = np.arange(len(ids))
        q, r, score = best_products(of_queries, of_rows, np.where(row[at] == query, at, -1), order, most)
        return pa.table([query[q], row[r], ids[r], others["part"].to_numpy()[r], score], schema=_ARROW)

    queries, rows, keys = cells(queries.select("row", "vector", key), rows.select("row", "vec_id", "vector", "part", *({key} - {"part"})), key)
    matches = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(compare, _MATCH)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _routed(rows: DataFrame, router: Router, kind: str, most: int) -> DataFrame:
    """Add ``parts``, the ``most`` most probable partitions of each row."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.preference(matrix(batch["vector"], kind).astype(np.float64))[:, :most].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]), pa.array(parts.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "parts"])

    return rows.mapInArrow(route, T.StructType([*rows.schema.fields]).add("parts", T.ArrayType(T.IntegerType())))


def _about(rows: DataFrame, wanted: int, total: int, salt: int) -> DataFrame:
    """About ``wanted`` rows, chosen by a hash of their number."""
    return rows.where(F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(1 << 30)) < int(min(wanted / max(total, 1), 1) * (1 << 30)))


def _learned(rows: DataFrame, total: int, parts: int, most: int, kind: str) -> Router:
    """Learn partitions from the neighbour graph of a sample."""
    sample = _about(rows, SAMPLE, total, 1).withColumns({"all": F.lit(0), "part": F.lit(0)}).checkpoint()
    graph = _nearest(sample, sample, "all", most, kind).select("query", "row").toArrow()
    table = sample.select("row", "vector").toArrow()
    row = table["row"].to_numpy()
    by_row = np.argsort(row)
    one, other = (by_row[np.searchsorted(row[by_row], graph[c].to_numpy())] for c in ("query", "row"))
    return fit_router(matrix(table["vector"], kind).astype(np.float64), one, other, parts)


def _visits(rows: DataFrame, queries: DataFrame, total: int, parts: int, most: int, recall: float, router: Router, kind: str) -> int:
    """The fewest partitions to visit that hold the wanted share of some queries' true neighbours."""
    trials = _routed(_about(queries, TRIALS, total, 2), router, kind, parts).withColumn("all", F.lit(0)).checkpoint()
    true = _nearest(trials, rows.withColumn("all", F.lit(0)), "all", most, kind)
    place = F.expr("array_position(parts, part)").alias("place")
    counts = dict(true.join(trials.select(F.col("row").alias("query"), "parts"), "query").groupBy(place).count().collect())
    held = np.cumsum([counts.get(i + 1, 0) for i in range(parts)])
    return int(np.searchsorted(held, recall * held[-1])) + 1


def nearest_vectors(vectors: DataFrame, is_query: Column, most: int = 20, parts: int = 64, recall: float = 0.94) -> DataFrame:
    """For each query among ``vectors`` (``vec_id``, ``embedding``), about its ``most`` rows of largest inner product.

    Returns ``query_id, rank, vec_id, score``; scores are exact in double precision and
    ties go to the smaller id.  A query is no answer to itself.  ``recall`` is the share
    of true neighbours to find; it decides how many of the ``parts`` partitions a query
    visits, which is nearly all of them where vectors are spread evenly.  If a query's
    partitions hold fewer than ``most`` rows, it gets those.

    Rows without an id or a vector, with a component that is null or not finite, or with
    only zeros, take no part.  Rows that repeat an id are rows of their own.  A shorter
    vector counts as one that ends in zeros.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType == T.FloatType() else "<f8"
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"), "embedding")
    rows = stored_vectors(kept, lambda x: x.astype(kind), zeros=False)
    total, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    # Few vectors need few partitions, and below that size a search of everything is as fast.
    parts = max(1, min(parts, total // (8 * most)))
    router = _learned(rows, total, parts, most, kind)
    placed = _routed(rows, router, kind, 1).withColumn("part", F.element_at("parts", 1)).drop("parts").checkpoint()
    queries = placed.where("is_query").drop("part")
    visits = _visits(placed, queries, n_queries, parts, most, recall, router, kind)
    sent = _routed(queries, router, kind, visits).withColumn("part", F.explode("parts")).drop("parts")
    named = queries.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return _nearest(sent, placed, "part", most, kind).join(named, "query").select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector of ``embeddings``."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0)
