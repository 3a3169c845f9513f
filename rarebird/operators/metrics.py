"""Classifier evaluation on tables of ``(group…, label, score)``.

Everything is grouped: pass ``group_cols`` such as ``["model_name"]`` or
``["model", "fold"]`` to evaluate many models in one job.  The ROC curve is
built from per-(group, score) class counts whose running sums come from
:func:`rarebird.operators.ordering.ordered_prefix`, so a group holding most
rows is still spread over all partitions.

Conventions: a row is *flagged* when ``score > 0.5`` by default, or
``score >= threshold`` at a chosen operating point; precision, recall and F1
are 0 when their denominator is 0; AUC is null for a single class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebird.operators.ordering import ordered_prefix

DEFAULT_CUT = 0.5


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def score_counts(df: DataFrame, group_cols: Sequence[str], label: str, score: str) -> DataFrame:
    """``(group…, score, pos, neg)``: class counts per distinct score."""
    return df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("neg"),
    )


def roc_points(
    df: DataFrame, group_cols: Sequence[str], label: str = "fraud_bool", score: str = "score", thin: bool = True
) -> DataFrame:
    """ROC points per group: ``point, threshold, fp, tp, fpr, tpr`` plus origin.

    Point j (1-based) is the j-th distinct score in descending order with the
    cumulative counts of rows scoring at least that.  With ``thin`` an
    interior point is dropped when both count sequences have zero second
    difference there, i.e. its class counts equal those of the next score.
    """
    group_cols = list(group_cols)
    sc = score_counts(df, group_cols, label, score)
    pref = ordered_prefix(sc, group_cols, [F.col(score).desc()], sums=["pos", "neg"], index_col="point")
    totals = sc.groupBy(*group_cols).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("m")
    )
    # totals has one row per group.
    pts = pref.join(totals, group_cols) if group_cols else pref.crossJoin(totals)
    pts = pts.select(
        *group_cols,
        F.col("point").cast("int").alias("point"),
        F.col(score).alias("threshold"),
        F.col("neg_cum").cast("bigint").alias("fp"),
        F.col("pos_cum").cast("bigint").alias("tp"),
        "pos", "neg", "P", "N", "m",
    )
    if thin:
        nxt = pts.select(
            *group_cols, (F.col("point") - 1).alias("point"), F.col("pos").alias("_npos"), F.col("neg").alias("_nneg")
        )
        pts = pts.join(nxt, [*group_cols, "point"], "left")
        interior = (F.col("point") > 1) & (F.col("point") < F.col("m"))
        same = (F.col("pos") == F.col("_npos")) & (F.col("neg") == F.col("_nneg"))
        pts = pts.where(~(interior & same))
    origin = totals.select(
        *group_cols,
        F.lit(0).cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("fp"),
        F.lit(0).cast("bigint").alias("tp"),
        "P", "N",
    )
    pts = pts.select(*group_cols, "point", F.col("threshold").cast("double"), "fp", "tp", "P", "N").unionByName(origin)
    return pts.select(
        *group_cols,
        "point",
        "threshold",
        "fp",
        "tp",
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )


def roc_auc(df: DataFrame, group_cols: Sequence[str], label: str = "fraud_bool", score: str = "score") -> DataFrame:
    """Exact AUC per group: the share of (positive, negative) pairs ranked right, ties half.

    Computed as Σ over distinct scores of ``pos·(negatives scored lower +
    neg/2)``; the running sum comes from the distributed prefix helper.
    """
    group_cols = list(group_cols)
    sc = score_counts(df, group_cols, label, score)
    pref = ordered_prefix(sc, group_cols, [F.col(score).asc()], sums=["neg"], index_col="_i")
    below = F.col("neg_cum") - F.col("neg")
    per = pref.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_w"),
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg")))
    return per.select(*group_cols, "n_pos", "n_neg", auc.alias("roc_auc"))


def auc_differences(scored: DataFrame, id_col: str, label: str = "fraud_bool") -> DataFrame:
    """Compare the AUC of each pair of models over the rows that both have scored, by DeLong's test.

    ``scored`` has ``model_name``, ``score``, the label and one row per model and ``id_col``.
    A row's placement is the share of the other class that its model ranks on the right
    side of it, ties half.  The AUC is the mean placement of class 1, and the spread of the
    differences in placement gives the standard error.  Null where a class has no rows, or
    for the error fewer than two.
    """
    pair = ["model_a", "model_b"]
    sides = [scored.select(id_col, label, F.col("model_name").alias(f"model_{s}"), F.col("score").alias(f"score_{s}")) for s in "ab"]
    both = sides[0].join(sides[1].drop(label), id_col).where("model_a < model_b").checkpoint()
    placed, positive = both, F.col(label) == 1
    for side in "ab":
        score = f"score_{side}"
        counts = score_counts(both, pair, label, score)
        totals = counts.groupBy(*pair).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        # One row per pair of models.
        places = ordered_prefix(counts, pair, [F.col(score)], sums=["pos", "neg"]).join(F.broadcast(totals), pair).select(
            *pair, score, F.try_divide(F.col("neg_cum") - F.col("neg") / 2, "N").alias("_pos"), F.try_divide(F.col("P") - F.col("pos_cum") + F.col("pos") / 2, "P").alias("_neg")
        )
        placed = placed.join(places, [*pair, score]).withColumn(side, F.when(positive, F.col("_pos")).otherwise(F.col("_neg"))).drop("_pos", "_neg")
    gap = F.col("a") - F.col("b")
    tested = placed.groupBy(*pair).agg(
        F.count_if(positive).alias("n_pos"), F.count_if(~positive).alias("n_neg"),
        F.avg(F.when(positive, F.col("a"))).alias("auc_a"), F.avg(F.when(positive, F.col("b"))).alias("auc_b"),
        F.var_samp(F.when(positive, gap)).alias("_v1"), F.var_samp(F.when(~positive, gap)).alias("_v0"),
    )
    error = F.sqrt(F.try_divide("_v1", "n_pos") + F.try_divide("_v0", "n_neg"))
    tested = tested.withColumns({"difference": F.col("auc_a") - F.col("auc_b"), "std_error": error}).drop("_v1", "_v0")
    return tested.withColumns({"low": F.col("difference") - 1.96 * F.col("std_error"), "high": F.col("difference") + 1.96 * F.col("std_error")})


def binned_roc_auc(
    df: DataFrame, group_cols: Sequence[str], label: str = "fraud_bool", score: str = "score", bins: int = 1000
) -> DataFrame:
    """AUC from fixed-width score histograms of ``bins`` bins on [0, 1].

    Pairs in the same bin count half, so the error is at most half the share
    of pairs sharing a bin.  Only ``bins`` counts per group are sorted.
    """
    group_cols = list(group_cols)
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    hist = df.groupBy(*group_cols, b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    w = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    per = hist.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("_below") + F.col("neg") / 2.0)).alias("_w"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return per.select(*group_cols, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N"))).alias("auc"))


def average_precision(
    df: DataFrame, group_cols: Sequence[str], label: str = "fraud_bool", score: str = "score"
) -> DataFrame:
    """Σ (R_j − R_{j−1})·P_j over distinct descending scores; null without positives."""
    group_cols = list(group_cols)
    sc = score_counts(df, group_cols, label, score)
    pref = ordered_prefix(sc, group_cols, [F.col(score).desc()], sums=["pos", "neg"], index_col="_i")
    prec = F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))
    per = pref.groupBy(*group_cols).agg(F.sum(F.col("pos") * prec).alias("_s"), F.sum("pos").alias("P"))
    return per.select(*group_cols, F.when(F.col("P") > 0, F.col("_s") / F.col("P")).alias("average_precision"))


def threshold_at_fpr(points: DataFrame, group_cols: Sequence[str], target: float = 0.05) -> DataFrame:
    """The ROC point whose FPR is nearest ``target``; ties to the higher threshold.

    The origin (null threshold) counts as the highest threshold.  Groups
    without negatives (null FPR) give no row.
    """
    group_cols = list(group_cols)
    key = F.struct(
        # Rounded, so that rates equally far below and above the target tie.
        F.round(F.abs(F.col("fpr") - F.lit(target)), 15).alias("d"),
        F.col("threshold").isNotNull().alias("has_t"),
        (-F.col("threshold")).alias("neg_t"),
    )
    best = (
        points.where(F.col("fpr").isNotNull())
        .groupBy(*group_cols)
        .agg(F.min_by(F.struct("point", "threshold", "fp", "tp", "fpr", "tpr"), key).alias("b"))
    )
    return best.select(
        *group_cols, "b.point", "b.threshold", "b.fp", "b.tp", "b.fpr", F.col("b.tpr").alias("recall")
    )


def flag(score: Column, threshold: Column | None = None) -> Column:
    """1 when ``score >= threshold`` (0 for a null threshold), or ``score > 0.5``."""
    if threshold is None:
        return (score > F.lit(DEFAULT_CUT)).cast("int")
    return F.when(threshold.isNull(), F.lit(0)).otherwise((score >= threshold).cast("int"))


def confusion(df: DataFrame, group_cols: Sequence[str], label: str = "fraud_bool", pred: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp and fpr per group from a 0/1 prediction column."""
    y = F.col(label) == 1
    p = F.col(pred) == 1
    per = df.groupBy(*group_cols).agg(
        F.count_if(~y & ~p).cast("bigint").alias("tn"),
        F.count_if(~y & p).cast("bigint").alias("fp"),
        F.count_if(y & ~p).cast("bigint").alias("fn"),
        F.count_if(y & p).cast("bigint").alias("tp"),
    )
    return per.withColumn("fpr", _safe_div(F.col("fp"), F.col("fp") + F.col("tn")))


def with_rates(conf: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 of class 1 to confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    prec = _safe_div(tp, tp + fp)
    rec = _safe_div(tp, tp + fn)
    return (
        conf.withColumn("accuracy", _safe_div(tp + tn, tp + tn + fp + fn))
        .withColumn("precision", prec)
        .withColumn("recall", rec)
        .withColumn("f1", _safe_div(2 * prec * rec, prec + rec))
    )


def classification_report(conf: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per-class rows '0' and '1', plus 'accuracy', 'macro avg' and 'weighted avg'."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1_1 = _safe_div(2 * p1 * r1, p1 + r1)
    f1_0 = _safe_div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    acc = _safe_div(tp + tn, total)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row(
            "weighted avg",
            _safe_div(p0 * s0 + p1 * s1, total),
            _safe_div(r0 * s0 + r1 * s1, total),
            _safe_div(f1_0 * s0 + f1_1 * s1, total),
            total,
        ),
    )
    return conf.select(*group_cols, F.inline(rows))


def fold_summary(df: DataFrame, group_cols: Sequence[str], value: str = "value") -> DataFrame:
    """Count of non-null values, mean and population std per group."""
    v = F.col(value)
    return df.groupBy(*group_cols).agg(
        F.count(v).cast("bigint").alias("n_folds"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std")
    )

