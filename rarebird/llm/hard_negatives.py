"""Find hard negatives for contrastive training: rows of another label nearly as close as a true match.

For each anchor row the closest rows of its label are its positives.  Each positive sets
a range of scores below its own, and the best rows of other labels within that range are
its hard negatives.  Scores are exact inner products of quantised components, several to
a multiplication (``packed_products``).

All pairs of anchors and rows are scored, in cells of bounded size (``vector_cells``), and
only each anchor's best leave a cell.  Positives are sought in cells of the anchor's own
label, then negatives in cells of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebird.llm.packed_products import HIGHEST, LOWEST, Candidates, best_in_ranges, largest_square
from rarebird.llm.vector_cells import cells
from rarebird.llm.vector_rows import matrix, same_width, stored_vectors

LARGEST = 1 << 25  # of a quantised component, either way; products then fit in 64 bits
_MATCH = "anchor long, positive int, row long, vec_id long, score long"
_ARROW = pa.schema([("anchor", pa.int64()), ("positive", pa.int32()), ("row", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _scored(anchors: DataFrame, rows: DataFrame, key: str, most: int, alike: bool, percent: tuple[int, int]) -> DataFrame:
    """Each anchor's best rows in every cell, of its own label if ``alike``, else of others and in the ranges that ``scores`` give."""

    def score(anchors: pa.Table, others: pa.Table) -> pa.Table:
        if not len(anchors) or not len(others):
            return _ARROW.empty_table()
        of_anchors, of_rows = same_width(matrix(anchors["vector"], "<i4").astype(np.int64), matrix(others["vector"], "<i4").astype(np.int64))
        ids, row, kind = (others[c].to_numpy() for c in ("vec_id", "row", "kind"))
        anchor_row, anchor_kind = anchors["row"].to_numpy(), anchors["kind"].to_numpy()
        if alike:
            low, high = (np.full((len(anchors), 1), limit) for limit in (LOWEST, HIGHEST))
        else:
            low, high = _ranges(anchors["scores"], percent)
        order = np.empty(len(ids), np.int64)
        order[np.lexsort((row, ids))] = np.arange(len(ids))
        allowed = (lambda a, c: anchor_row[a] != row[c]) if alike else (lambda a, c: anchor_kind[a] != kind[c])
        a, r, c, s = best_in_ranges(of_anchors, low, high, Candidates(of_rows, largest_square(of_anchors)), order, most, allowed)
        return pa.table([anchor_row[a], (r + 1).astype(np.int32), row[c], ids[c], s], schema=_ARROW)

    anchors, rows, keys = cells(anchors, rows, key)
    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(score, _MATCH)


def _ranges(scores: pa.ChunkedArray, percent: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The scores that lie between the given percentages of each positive's score; missing positives have an empty range."""
    lists = scores.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    filled = np.arange(sizes.max()) < sizes[:, None]
    low, high = np.full(filled.shape, HIGHEST), np.full(filled.shape, LOWEST)
    value = lists.flatten().to_numpy()
    low[filled], high[filled] = -(-percent[0] * value // 100), percent[1] * value // 100
    return low, high


def _first(matches: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Number the best matches of all cells from 1, ties by smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id", "row")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """Hard negatives of the anchors among ``vectors`` (``vec_id``, ``label``, ``embedding``).

    A component ``x`` counts as ``floor(scale * x)``.  An anchor's positives are its
    ``positives`` best rows of the same label, itself left out.  For each of them, the
    ``negatives`` best rows of other labels are returned whose score lies between the
    given percentages of the positive's: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.  Ties go to the smaller id.

    Rows without an id, label or vector, or with a component that is null or not finite,
    take no part.  Rows that repeat an id are rows of their own.  A shorter vector counts
    as one that ends in zeros.  Components are cut off at 2**25.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    kept = vectors.where(F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("kind"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), "embedding",
    )
    rows = stored_vectors(kept, lambda x: np.clip(np.floor(scale * x), -LARGEST, LARGEST).astype("<i4"))
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    alike = _first(_scored(anchors, rows, "kind", positives, True, percent), ["anchor"], positives)
    alike = alike.select("anchor", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    scores = F.transform(F.sort_array(F.collect_list(F.struct("positive", "positive_score"))), lambda p: p["positive_score"])
    ready = anchors.join(alike.groupBy(F.col("anchor").alias("row")).agg(scores.alias("scores")), "row")
    together = _scored(ready.withColumn("all", F.lit(0)), rows.withColumn("all", F.lit(0)), "all", negatives, False, percent)
    other = _first(together, ["anchor", "positive"], negatives)
    named = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return other.select("anchor", "positive", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(alike, ["anchor", "positive"]).join(named, "anchor").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
