"""Classification forests grown until every leaf is pure, without limits on depth or cuts.

Most nodes of a deep tree hold few rows, and one Spark job per level would be spent on
ever smaller ones.  So a tree is grown in two steps:

1. While a node holds more than ``NODE_ROWS`` rows, tasks count its classes on either side
   of approximate quantiles, Spark adds the counts up and each node's cut is chosen.
2. Each remaining node is handed with its rows to one task, which finishes the branch with
   exact cuts.  On small tables that is the root already.  On large ones a few trees are
   finished at a time, so the rows on their way to tasks stay in proportion to the table.

Branches stay a table, as a forest's size grows with its training rows: rows to be scored
meet the branches in the same groups as the training rows did.  All random choices derive
from the seed, the tree and the row's id, so a rerun grows the same forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.operators.trees import Tree, fit_cuts, route_bins, row_uniform
from rarebird.session import short_lived_shuffles, stored, work_path

NODE_ROWS = 250_000
# Rows sent to branches at a time, but at least those of one tree.
SENT_ROWS = 8_000_000
MAX_BINS = 256
_COUNTS = "tree int, node int, feature int, bin int, rows double, positives double"
_SPLIT = "tree int, node int, feature int, bin int, gain double, rows_left double, rows_right double"
_BRANCH = "tree int, branch int, feature binary, threshold binary, left binary, share binary, gain array<double>"
_BRANCH_ARROW = pa.schema([("tree", pa.int32()), ("branch", pa.int32()), *[(c, pa.binary()) for c in ("feature", "threshold", "left", "share")], ("gain", pa.list_(pa.float64()))])


@dataclass
class ForestParams:
    """``candidates`` features are tried at a split (None: all); ``random_cuts`` draws one cut for each."""

    n_trees: int = 100
    candidates: int | None = None
    random_cuts: bool = False
    bootstrap: bool = True
    seed: int = 42
    missing: float = -1.0  # stands for missing values


@dataclass
class Forest:
    """The cuts of large nodes, and a table of branches below them."""

    tops: list[Tree]
    branches: DataFrame
    params: ForestParams
    n_rows: int


def weights(ids: np.ndarray, params: ForestParams, tree: int) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample (Poisson with mean 1), or 1."""
    if not params.bootstrap:
        return np.ones(len(ids))
    upto = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])
    return np.searchsorted(upto, row_uniform(ids, params.seed, tree), side="right").astype(float)


def impurity(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Gini impurity times rows; 0 for an empty side."""
    return 2 * positives * (rows - positives) / np.maximum(rows, 1e-300)


def _exact_cut(x: np.ndarray, w: np.ndarray, wy: np.ndarray, rare: np.ndarray) -> tuple[float, float] | None:
    """The cut of least impurity: that impurity and the threshold (smaller values go left).

    The best cut always lies next to a value of the rarer class, so only those are counted.
    """
    values = np.unique(x[rare])
    at = np.searchsorted(values, x)
    at = 2 * at + (values[np.minimum(at, len(values) - 1)] == x)
    rows, positives = np.cumsum(np.bincount(at, w)), np.cumsum(np.bincount(at, wy))
    left = np.flatnonzero((rows > 0) & (rows < rows[-1]))
    if not len(left):
        return None
    total = impurity(rows[left], positives[left]) + impurity(rows[-1] - rows[left], positives[-1] - positives[left])
    best = total.argmin()
    goes_left = at <= left[best]
    low, high = x[goes_left].max(), x[~goes_left].min()
    middle = low + (high - low) / 2
    return total[best], middle if low < middle <= high else high


def _random_cut(x: np.ndarray, w: np.ndarray, wy: np.ndarray, draw: float) -> tuple[float, float] | None:
    """A cut drawn evenly from the range of the values."""
    low, high = x.min(), x.max()
    if low == high:
        return None
    cut = low + draw * (high - low)
    cut = cut if low < cut <= high else high
    left = x < cut
    rows, positives = w[left].sum(), wy[left].sum()
    return impurity(rows, positives) + impurity(w.sum() - rows, wy.sum() - positives), cut


def grow(columns: np.ndarray, y: np.ndarray, w: np.ndarray, params: ForestParams, random: np.random.Generator) -> tuple[list, list, list, list, np.ndarray]:
    """Grow one branch to purity: feature (-1: leaf), threshold, left child (the right one is next) and share of each node, and gain per feature.

    ``columns`` has a row for each feature.
    """
    feature, threshold, left, share = [-1], [0.0], [0], [0.0]
    gain = np.zeros(len(columns))
    most = params.candidates or len(columns)
    open_nodes = [(0, np.flatnonzero(w))]
    while open_nodes:
        node, at = open_nodes.pop()
        w_at, y_at = w[at], y[at]
        wy = w_at * y_at
        rows, positives = w_at.sum(), wy.sum()
        share[node] = positives / rows if rows else 0.0
        if positives in (0, rows):
            continue
        rare = y_at == (1 if 2 * positives <= rows else 0)
        best, tried = None, 0
        # A feature that is constant here does not count, unless all are.
        for f in random.permutation(len(columns)):
            x = columns[f][at]
            cut = _random_cut(x, w_at, wy, random.random()) if params.random_cuts else _exact_cut(x, w_at, wy, rare)
            tried += 1
            if cut and (best is None or cut[0] < best[0]):
                best = (*cut, f)
            if tried >= most and best:
                break
        if not best:
            continue
        total, cut, f = best
        gain[f] += impurity(rows, positives) - total
        goes_left = columns[f][at] < cut
        feature[node], threshold[node], left[node] = f, cut, len(feature)
        open_nodes += [(len(feature), at[goes_left]), (len(feature) + 1, at[~goes_left])]
        for column, value in ((feature, -1), (threshold, 0.0), (left, 0), (share, 0.0)):
            column += [value, value]
    return feature, threshold, left, share, gain


def route(columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches."""
    node, going = np.zeros(columns.shape[1], np.int64), np.arange(columns.shape[1])
    while True:
        going = going[feature[node[going]] >= 0]
        if not len(going):
            return node
        at = node[going]
        node[going] = left[at] + (columns[feature[at], going] >= threshold[at])


def _columns(vectors: pa.Array | pa.ChunkedArray, missing: float) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    table = np.array(values.reshape(len(vectors), -1).T, order="C") if len(vectors) else np.zeros((0, 0))
    table[np.isnan(table)] = missing
    return table


def _top_arrays(top: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.array(top.feature), np.array(top.threshold), np.array(top.left)


def _groups(spark: SparkSession, params: ForestParams) -> int:
    return min(params.n_trees, 2 * spark.sparkContext.defaultParallelism)


def _packed(rows: DataFrame, tops: list[Tree], params: ForestParams, trees: Sequence[int]) -> DataFrame:
    """Send each row to its branch of those ``trees`` whose sample holds it.

    A batch's rows of one branch travel as one record, feature by feature, which compresses well.
    """
    arrays = {tree: _top_arrays(tops[tree]) for tree in trees}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns, y, ids = _columns(batch["features"], params.missing), batch["label"].to_numpy(), batch["id"].to_numpy()
            for tree, top in arrays.items():
                held = np.flatnonzero(weights(ids, params, tree))
                branch = route(columns[:, held], *top)
                order = np.argsort(branch, kind="stable")
                found, first = np.unique(branch[order], return_index=True)
                parts = [held[at] for at in np.split(order, first[1:])] if len(found) else []
                packed = [pa.array([a.tobytes() for a in kind], pa.binary()) for kind in ([ids[at] for at in parts], [y[at] for at in parts], (columns[:, at] for at in parts))]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), tree, np.int32)), pa.array(found.astype(np.int32)), *packed], ["trees", "branch", "id", "label", "features"])

    return rows.mapInArrow(deal, "trees int, branch int, id binary, label binary, features binary")


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (a row for each), labels and ids of a branch's records."""
    ids, y = ([np.frombuffer(v.as_buffer(), kind) for v in table[c]] for c, kind in (("id", np.int64), ("label", np.float64)))
    columns = [np.frombuffer(v.as_buffer(), np.float64).reshape(-1, len(n)) for v, n in zip(table["features"], ids, strict=True)]
    return np.concatenate(columns, axis=1), np.concatenate(y), np.concatenate(ids)


def _dealt(rows: DataFrame, tops: list[Tree], params: ForestParams, trees: Sequence[int]) -> DataFrame:
    """Send each row to its branch of those ``trees``: columns ``trees`` (one, or a group that shares its rows) and ``branch``."""
    if all(top.leaf[0] for top in tops):
        # Trees that start with the same rows share a task's copy of them.
        groups = _groups(rows.sparkSession, params)
        return rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("trees"), F.lit(0).alias("branch"))
    return _packed(rows, tops, params, trees)


def _order(params: ForestParams, tree: int, node: int, width: int) -> tuple[np.ndarray, np.random.Generator]:
    """The order in which a large node tries its features, and the generator of its further draws."""
    random = np.random.default_rng([params.seed, tree, node])
    return random.permutation(np.arange(width)), random


def _choose(counts: pd.DataFrame, params: ForestParams, width: int) -> pd.DataFrame:
    """The cut of one large node, from its class counts between quantiles; feature -1 if all features counted are constant, but not all are counted."""
    tree, node = int(counts["tree"].iloc[0]), int(counts["node"].iloc[0])
    order, random = _order(params, tree, node, width)
    best, tried = None, 0
    features = {f: part.sort_values("bin") for f, part in counts.groupby("feature")}
    for f in order[:len(features)]:
        part = features[f]
        rows, positives, bins = part["rows"].cumsum().to_numpy(), part["positives"].cumsum().to_numpy(), part["bin"].to_numpy()
        tried += 1
        if len(bins) > 1:
            total = impurity(rows[:-1], positives[:-1]) + impurity(rows[-1] - rows[:-1], positives[-1] - positives[:-1])
            at = int(random.integers(len(total))) if params.random_cuts else int(total.argmin())
            if best is None or total[at] < best[0]:
                best = (total[at], f, bins[at], rows[at], rows[-1], positives[-1])
        if best and tried >= (params.candidates or width):
            break
    if best is None and len(features) < width:
        return pd.DataFrame([(tree, node, -1, 0, 0.0, 0.0, 0.0)], columns=[c.split()[0] for c in _SPLIT.split(", ")])
    if best is None or best[5] in (0, best[4]):
        return pd.DataFrame(columns=[c.split()[0] for c in _SPLIT.split(", ")])
    total, f, bin_, left, rows, positives = best
    return pd.DataFrame([(tree, node, f, bin_, impurity(rows, positives) - total, left, rows - left)], columns=[c.split()[0] for c in _SPLIT.split(", ")])


def _large_nodes(rows: DataFrame, n_rows: int, params: ForestParams) -> tuple[list[Tree], np.ndarray]:
    """Split every node of more than ``NODE_ROWS`` rows; also the gain of each feature in each tree."""
    tops, width = [Tree() for _ in range(params.n_trees)], rows.select(F.size("features")).first()[0]
    for top in tops:
        top.add()
    gain = np.zeros((params.n_trees, width))
    # Nodes to split, and how many features to count there: those that are tried, or all if they turn out constant.
    first = min(params.candidates or width, width)
    wanted = {tree: {0: first} for tree in range(params.n_trees)} if n_rows > NODE_ROWS else {}
    cuts = fit_cuts(rows.withColumn("features", F.transform("features", lambda x: F.nanvl(x, F.lit(params.missing)))), "features", width, MAX_BINS) if wanted else []
    while wanted:
        arrays = {tree: (tops[tree].arrays(), {node: _order(params, tree, node, width)[0][:n] for node, n in nodes.items()}) for tree, nodes in wanted.items()}

        def count(batches: Iterator[pa.RecordBatch], arrays=arrays) -> Iterator[pa.RecordBatch]:
            total: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                columns = _columns(batch["features"], params.missing)
                bins = np.array([np.searchsorted(c, x, side="right") for c, x in zip(cuts, columns, strict=False)], np.uint8)
                y = batch["label"].to_numpy()
                for tree, (top, nodes) in arrays.items() if batch.num_rows else ():
                    w, leaf = weights(batch["id"].to_numpy(), params, tree), route_bins(top, bins)
                    for node, features in nodes.items():
                        at = np.flatnonzero(leaf == node)
                        w_at, wy = w[at], w[at] * y[at]
                        both = total.setdefault((tree, node), np.zeros((2, len(features), MAX_BINS)))
                        for i, f in enumerate(features):
                            x = bins[f].take(at)
                            both[0, i] += np.bincount(x, w_at, minlength=MAX_BINS)
                            both[1, i] += np.bincount(x, wy, minlength=MAX_BINS)
            for (tree, node), both in total.items():
                i, bin_ = np.nonzero(both[0])
                full = lambda v, n=len(i): np.full(n, v, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (full(tree), full(node), arrays[tree][1][node][i].astype(np.int32), bin_.astype(np.int32), both[0][i, bin_], both[1][i, bin_])], ["tree", "node", "feature", "bin", "rows", "positives"])

        counts = rows.select("id", "label", "features").mapInArrow(count, _COUNTS).groupBy("tree", "node", "feature", "bin").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
        wanted = {}
        for s in counts.groupBy("tree", "node").applyInPandas(lambda part: _choose(part, params, width), _SPLIT).collect():
            if s.feature < 0:
                wanted.setdefault(s.tree, {})[s.node] = width
                continue
            low, high = tops[s.tree].split(s.node, s.feature, s.bin, float(cuts[s.feature][s.bin]))
            gain[s.tree, s.feature] += s.gain
            large = {node: first for node, size in ((low, s.rows_left), (high, s.rows_right)) if size > NODE_ROWS}
            if large:
                wanted.setdefault(s.tree, {}).update(large)
    return tops, gain


def fit_forest(rows: DataFrame, params: ForestParams, id_col: str, label: str, vec_col: str = "features") -> Forest:
    """Grow a forest on the 0/1 ``label`` of ``rows``; ids must be whole numbers."""
    spark = rows.sparkSession
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("double").alias("label"), F.col(vec_col).alias("features"))
    rows = stored(rows, "forest_rows")
    n_rows = rows.count()
    tops, top_gain = _large_nodes(rows, n_rows, params)
    whole = all(top.leaf[0] for top in tops)
    groups = _groups(spark, params)

    def finish(table: pa.Table) -> pa.Table:
        columns, y, ids = (_columns(table["features"], params.missing), table["label"].to_numpy(), table["id"].to_numpy()) if whole else _unpacked(table)
        first, branch = table["trees"][0].as_py(), table["branch"][0].as_py()
        grown = []
        for tree in range(first, params.n_trees, groups) if whole else [first]:
            *nodes, gain = grow(columns, y, weights(ids, params, tree), params, np.random.default_rng([params.seed, tree, branch]))
            feature, threshold, left, share = (np.array(n, kind).tobytes() for n, kind in zip(nodes, ("<i4", "<f8", "<i4", "<f8"), strict=True))
            grown.append({"tree": tree, "branch": branch, "feature": feature, "threshold": threshold, "left": left, "share": share, "gain": gain.tolist()})
        return pa.Table.from_pylist(grown, schema=_BRANCH_ARROW)

    path, at_once = work_path(spark, "branches"), params.n_trees if whole else max(1, SENT_ROWS // n_rows)
    with short_lived_shuffles(spark):
        for start in range(0, params.n_trees, at_once):
            chosen = range(start, min(start + at_once, params.n_trees))
            dealt = _dealt(rows, tops, params, chosen)
            if not whole:
                dealt = dealt.repartition(sum(sum(tops[tree].leaf) for tree in chosen), "trees", "branch")
            dealt.groupBy("trees", "branch").applyInArrow(finish, _BRANCH).write.mode("append").parquet(path)
    branches = spark.read.schema(_BRANCH).parquet(path)
    if not whole:
        found = [(tree, -1, b"", b"", b"", b"", gain.tolist()) for tree, gain in enumerate(top_gain)]
        branches = branches.union(spark.createDataFrame(found, _BRANCH))
    return Forest(tops, branches, params, n_rows)


def importances(forest: Forest) -> list[float]:
    """Mean decrease of impurity by each feature over the trees, summing to 1 (all 0 if nothing was split)."""
    sums = forest.branches.select(F.posexplode("gain").alias("feature", "gain")).groupBy("feature").agg(F.sum("gain").alias("gain")).orderBy("feature").collect()
    total = sum(row.gain for row in sums)
    return [row.gain / total if total else 0.0 for row in sums]


def score_forest(rows: DataFrame, forest: Forest, id_col: str, keep: list[str], vec_col: str = "features") -> DataFrame:
    """``keep`` and ``score``, the mean over trees of the share of label 1 in the row's leaf.  Ids must be unique."""
    spark, params, whole = rows.sparkSession, forest.params, all(top.leaf[0] for top in forest.tops)
    groups = _groups(spark, params)
    rows = rows.where(F.col(id_col).isNotNull())
    # Every tree scores every row, whichever rows its own sample held.
    given, every_row = rows.select(F.col(id_col).cast("long").alias("id"), F.lit(0.0).alias("label"), F.col(vec_col).alias("features")), replace(params, bootstrap=False)

    def score(branches: pa.Table, table: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"id": pa.array([], pa.int64()), "total": pa.array([], pa.float64())})
        columns, ids = (_columns(table["features"], params.missing), table["id"].to_numpy()) if whole else _unpacked(table)[::2]
        total = np.zeros(len(ids))
        for b in branches.select(["feature", "threshold", "left", "share"]).to_pylist():
            leaf = route(columns, np.frombuffer(b["feature"], "<i4"), np.frombuffer(b["threshold"], "<f8"), np.frombuffer(b["left"], "<i4"))
            total += np.frombuffer(b["share"], "<f8")[leaf]
        # Most leaves hold label 0 alone and add nothing.
        voted = np.flatnonzero(total)
        return pa.table({"id": ids[voted], "total": total[voted]})

    def votes(trees: Sequence[int]) -> DataFrame:
        group = (F.col("tree") % groups if whole else F.col("tree")).cast("int")
        branches = forest.branches.where((F.col("branch") >= 0) & F.col("tree").between(trees[0], trees[-1])).withColumn("trees", group)
        dealt = _dealt(given, forest.tops, every_row, trees)
        return branches.groupBy("trees", "branch").cogroup(dealt.groupBy("trees", "branch")).applyInArrow(score, "id long, total double")

    if whole:
        found = votes(range(params.n_trees))
    else:
        given, path = stored(given, "scored_rows"), work_path(spark, "votes")
        at_once = max(1, SENT_ROWS // max(1, given.count()))
        with short_lived_shuffles(spark):
            for start in range(0, params.n_trees, at_once):
                votes(range(start, min(start + at_once, params.n_trees))).write.mode("append").parquet(path)
        found = spark.read.schema("id long, total double").parquet(path)
    scores = found.groupBy(F.col("id").alias("_id")).agg((F.sum("total") / params.n_trees).alias("_score"))
    return rows.join(scores, F.col(id_col) == F.col("_id"), "left").withColumn("score", F.coalesce("_score", F.lit(0.0))).select(*keep, "score")
