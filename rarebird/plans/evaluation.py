"""Evaluation reports over stored model scores and tuning results.

Scores come from ``model_scores`` joined to the applications' labels (see
:func:`rarebird.sources.tables.scored_applications`); every report is grouped
by ``model_name`` so all models are evaluated in the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebird.operators import metrics as M
from rarebird.sources.tables import LABEL, TRIALS, dedupe_by_key, read_table, scored_applications

G = ["model_name"]
TARGET_FPR = 0.05

# Scored applications: repeats once, null scores dropped, joined to labels.
SCORED_CTE = """
apps AS (SELECT DISTINCT ON (application_id) application_id, fraud_bool FROM account_applications),
ms AS (SELECT DISTINCT ON (application_id, model_name) application_id, model_name, score FROM model_scores),
scored AS (SELECT ms.model_name, ms.application_id, ms.score, apps.fraud_bool
           FROM ms JOIN apps USING (application_id) WHERE ms.score IS NOT NULL)"""

# ROC points per model before thinning, with the origin.
ROC_CTE = SCORED_CTE + """,
sc AS (SELECT model_name, score, COUNT(*) FILTER (WHERE fraud_bool = 1) AS pos,
              COUNT(*) FILTER (WHERE fraud_bool <> 1) AS neg FROM scored GROUP BY 1, 2),
tot AS (SELECT model_name, SUM(pos) AS P, SUM(neg) AS N, COUNT(*) AS m FROM sc GROUP BY 1),
pts AS (SELECT model_name, score,
          row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point,
          SUM(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
          SUM(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
          pos, neg,
          lead(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS npos,
          lead(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS nneg
        FROM sc),
kept AS (
  SELECT p.model_name, CAST(point AS INTEGER) AS point, score AS threshold, fp::BIGINT AS fp, tp::BIGINT AS tp,
         CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
  FROM pts p JOIN tot USING (model_name)
  WHERE NOT (point > 1 AND point < m AND pos = npos AND neg = nneg)
  UNION ALL
  SELECT model_name, 0, NULL, 0, 0, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM tot
)"""

# The kept point nearest 5% FPR per model; ties to the higher threshold.
CHOSEN_CTE = ROC_CTE + """,
chosen AS (
  SELECT model_name, point, threshold, fp, tp, fpr, tpr AS recall FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name
        ORDER BY round(abs(fpr - 0.05), 15), threshold IS NOT NULL, threshold DESC) AS rn
    FROM kept WHERE fpr IS NOT NULL) WHERE rn = 1
)"""


# Confusion counts at the default cut and exact AUC per model, over `scored`.
COUNTS_AUC_CTE = """
c AS (SELECT model_name,
  COUNT(*) FILTER (WHERE fraud_bool <> 1 AND NOT score > 0.5) AS tn,
  COUNT(*) FILTER (WHERE fraud_bool <> 1 AND score > 0.5) AS fp,
  COUNT(*) FILTER (WHERE fraud_bool = 1 AND NOT score > 0.5) AS fn,
  COUNT(*) FILTER (WHERE fraud_bool = 1 AND score > 0.5) AS tp FROM scored GROUP BY 1),
rk AS (SELECT model_name, fraud_bool, rank() OVER (PARTITION BY model_name ORDER BY score) AS r,
              COUNT(*) OVER (PARTITION BY model_name, score) AS t FROM scored),
auc AS (SELECT model_name,
  CASE WHEN MAX(c.tp + c.fn) > 0 AND MAX(c.tn + c.fp) > 0 THEN
    (SUM(CASE WHEN fraud_bool = 1 THEN r + (t - 1) / 2.0 ELSE 0 END)
     - MAX(c.tp + c.fn) * (MAX(c.tp + c.fn) + 1) / 2.0) / (MAX(c.tp + c.fn) * MAX(c.tn + c.fp)) END AS roc_auc
  FROM rk JOIN c USING (model_name) GROUP BY model_name)"""


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_applications(spark, data_dir)


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC curve of each scored model, from the origin."""
    return M.roc_points(_scored(spark, data_dir), G)


ROC_CURVE_SQL = f"WITH {ROC_CTE} SELECT * FROM kept"


def roc_aucs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of each scored model, ties counting half."""
    return M.roc_auc(_scored(spark, data_dir), G)


ROC_AUC_SQL = f"""WITH {SCORED_CTE},
pairs AS (
  SELECT model_name, COUNT(*) FILTER (WHERE fraud_bool = 1)::BIGINT AS n_pos,
         COUNT(*) FILTER (WHERE fraud_bool <> 1)::BIGINT AS n_neg FROM scored GROUP BY 1),
rk AS (SELECT model_name, fraud_bool, rank() OVER (PARTITION BY model_name ORDER BY score) AS r,
              COUNT(*) OVER (PARTITION BY model_name, score) AS t FROM scored)
SELECT p.model_name, p.n_pos, p.n_neg,
  CASE WHEN p.n_pos > 0 AND p.n_neg > 0 THEN
    (SUM(CASE WHEN fraud_bool = 1 THEN r + (t - 1) / 2.0 ELSE 0 END) - p.n_pos * (p.n_pos + 1) / 2.0)
    / (p.n_pos * p.n_neg) END AS roc_auc
FROM pairs p JOIN rk USING (model_name) GROUP BY p.model_name, p.n_pos, p.n_neg
"""


def average_precisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step area under the PR curve) of each scored model."""
    return M.average_precision(_scored(spark, data_dir), G)


AVERAGE_PRECISION_SQL = f"""WITH {ROC_CTE}
SELECT p.model_name, CASE WHEN MAX(t.P) > 0 THEN SUM(pos * tp / (tp + fp)) / MAX(t.P) END AS average_precision
FROM pts p JOIN tot t USING (model_name) GROUP BY p.model_name
"""


def binned_roc_aucs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC of each model from 1,000-bin score histograms."""
    return M.binned_roc_auc(_scored(spark, data_dir), G, bins=1000)


def thresholds_at_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the ROC point whose FPR is nearest 5%."""
    return M.threshold_at_fpr(M.roc_points(_scored(spark, data_dir), G), G, TARGET_FPR)


THRESHOLD_AT_FPR_SQL = f"WITH {CHOSEN_CTE} SELECT * FROM chosen"


def flagged_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored application flagged when its score reaches its model's 5%-FPR threshold."""
    scored = _scored(spark, data_dir)
    chosen = M.threshold_at_fpr(M.roc_points(scored, G), G, TARGET_FPR).select(*G, F.col("threshold").alias("_t"))
    # One row per model.
    j = scored.join(F.broadcast(chosen), G, "left")
    return j.select("application_id", "model_name", "score", M.flag(F.col("score"), F.col("_t")).alias("flag"))


APPLY_THRESHOLD_SQL = f"""WITH {CHOSEN_CTE}
SELECT s.application_id, s.model_name, s.score,
       CASE WHEN c.threshold IS NOT NULL AND s.score >= c.threshold THEN 1 ELSE 0 END AS flag
FROM scored s LEFT JOIN chosen c USING (model_name)
"""


def _default_confusion(scored: DataFrame) -> DataFrame:
    return M.confusion(scored.withColumn("prediction", M.flag(F.col("score"))), G, LABEL)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp and FPR of each model at the default 0.5 cut."""
    return _default_confusion(_scored(spark, data_dir))


CONFUSION_SQL = f"""WITH {SCORED_CTE}
SELECT model_name,
  COUNT(*) FILTER (WHERE fraud_bool <> 1 AND NOT score > 0.5)::BIGINT AS tn,
  COUNT(*) FILTER (WHERE fraud_bool <> 1 AND score > 0.5)::BIGINT AS fp,
  COUNT(*) FILTER (WHERE fraud_bool = 1 AND NOT score > 0.5)::BIGINT AS fn,
  COUNT(*) FILTER (WHERE fraud_bool = 1 AND score > 0.5)::BIGINT AS tp,
  CASE WHEN COUNT(*) FILTER (WHERE fraud_bool <> 1) > 0 THEN
    COUNT(*) FILTER (WHERE fraud_bool <> 1 AND score > 0.5) / COUNT(*) FILTER (WHERE fraud_bool <> 1)
  ELSE 0.0 END AS fpr
FROM scored GROUP BY model_name
"""


def binary_metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall, F1 of each model at the default cut."""
    m = M.with_rates(_default_confusion(_scored(spark, data_dir)))
    return m.select("model_name", "accuracy", "precision", "recall", "f1")


BINARY_METRICS_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT model_name,
  COUNT(*) FILTER (WHERE fraud_bool <> 1 AND NOT score > 0.5) AS tn,
  COUNT(*) FILTER (WHERE fraud_bool <> 1 AND score > 0.5) AS fp,
  COUNT(*) FILTER (WHERE fraud_bool = 1 AND NOT score > 0.5) AS fn,
  COUNT(*) FILTER (WHERE fraud_bool = 1 AND score > 0.5) AS tp FROM scored GROUP BY 1),
r AS (SELECT *, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT model_name, accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM r
"""


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support with accuracy and averages."""
    return M.classification_report(_default_confusion(_scored(spark, data_dir)), G)


CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_CTE},{COUNTS_AUC_CTE},
r AS (SELECT model_name, tn, fp, fn, tp,
   CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
   CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
   tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS tot FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1_1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f1_0 FROM r)
SELECT model_name, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1_1, s1::BIGINT FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, CASE WHEN tot > 0 THEN (tp + tn) / tot ELSE 0.0 END, tot::BIGINT FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, tot::BIGINT FROM f
UNION ALL SELECT model_name, 'weighted avg', CASE WHEN tot > 0 THEN (p0 * s0 + p1 * s1) / tot ELSE 0.0 END,
  CASE WHEN tot > 0 THEN (r0 * s0 + r1 * s1) / tot ELSE 0.0 END,
  CASE WHEN tot > 0 THEN (f1_0 * s0 + f1_1 * s1) / tot ELSE 0.0 END, tot::BIGINT FROM f
"""


def classifier_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model at the default cut and at the 5%-FPR threshold, with its AUC."""
    scored = _scored(spark, data_dir)
    chosen = M.threshold_at_fpr(M.roc_points(scored, G), G, TARGET_FPR).select(*G, F.col("threshold").alias("_t"))
    auc = M.roc_auc(scored, G).select(*G, "roc_auc")
    # Both settings in one pass: a two-element array of (setting, threshold, flag).
    j = scored.join(F.broadcast(chosen), G, "left")
    settings = F.array(
        F.struct(F.lit("default").alias("setting"), F.lit(0.5).alias("threshold"), M.flag(F.col("score")).alias("prediction")),
        F.struct(F.lit("target").alias("setting"), F.col("_t").alias("threshold"),
                 M.flag(F.col("score"), F.col("_t")).alias("prediction")),
    )
    long_df = j.select(*G, LABEL, F.inline(settings))
    conf = M.with_rates(M.confusion(long_df, [*G, "setting", "threshold"], LABEL))
    return conf.join(auc, G, "left").select(
        "model_name", "setting", "threshold", "tn", "fp", "fn", "tp", "fpr", "precision", "recall", "f1", "roc_auc"
    )


EVALUATE_CLASSIFIER_SQL = f"""WITH {CHOSEN_CTE},{COUNTS_AUC_CTE},
flags AS (
  SELECT s.model_name, 'default' AS setting, 0.5 AS threshold, s.fraud_bool,
         CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS pred FROM scored s
  UNION ALL
  SELECT s.model_name, 'target', ch.threshold, s.fraud_bool,
         CASE WHEN ch.threshold IS NOT NULL AND s.score >= ch.threshold THEN 1 ELSE 0 END
  FROM scored s LEFT JOIN chosen ch USING (model_name)),
k AS (SELECT model_name, setting, threshold,
  COUNT(*) FILTER (WHERE fraud_bool <> 1 AND pred = 0) AS tn, COUNT(*) FILTER (WHERE fraud_bool <> 1 AND pred = 1) AS fp,
  COUNT(*) FILTER (WHERE fraud_bool = 1 AND pred = 0) AS fn, COUNT(*) FILTER (WHERE fraud_bool = 1 AND pred = 1) AS tp
  FROM flags GROUP BY 1, 2, 3),
m AS (SELECT *, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fpr,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM k)
SELECT m.model_name, setting, threshold, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp, fpr,
  precision, recall, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
  auc.roc_auc
FROM m LEFT JOIN auc USING (model_name)
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC, default recall and 5%-FPR recall per model in long form, best first."""
    scored = _scored(spark, data_dir)
    auc = M.roc_auc(scored, G).select(*G, "roc_auc")
    rates = M.with_rates(_default_confusion(scored)).select(*G, F.col("recall").alias("default_recall"))
    chosen = M.threshold_at_fpr(M.roc_points(scored, G), G, TARGET_FPR).select(*G, F.col("recall").alias("target_recall"))
    wide = (
        auc.join(rates, G, "full")
        .join(chosen, G, "left")
        .withColumn("target_recall", F.coalesce("target_recall", F.lit(0.0)))
    )
    # One row per model: a small window.
    wide = wide.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("target_recall"), F.asc("model_name"))).cast("int")
    )
    long_df = wide.unpivot(["model_name", "rank"], ["roc_auc", "default_recall", "target_recall"], "metric", "value")
    return long_df.select("model_name", "metric", "value", "rank")


MODEL_COMPARISON_SQL = f"""WITH {CHOSEN_CTE},{COUNTS_AUC_CTE},
w AS (SELECT c.model_name, auc.roc_auc,
        CASE WHEN c.tp + c.fn > 0 THEN c.tp / (c.tp + c.fn) ELSE 0.0 END AS default_recall,
        COALESCE(ch.recall, 0.0) AS target_recall
      FROM c LEFT JOIN auc USING (model_name) LEFT JOIN chosen ch USING (model_name)),
rw AS (SELECT *, CAST(row_number() OVER (ORDER BY target_recall DESC, model_name) AS INTEGER) AS rank FROM w)
SELECT model_name, 'roc_auc' AS metric, roc_auc AS value, rank FROM rw
UNION ALL SELECT model_name, 'default_recall', default_recall, rank FROM rw
UNION ALL SELECT model_name, 'target_recall', target_recall, rank FROM rw
"""


# --------------------------------------------------------------- tuning trials


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_by_key(read_table(spark, data_dir, TRIALS), ["trial_id", "fold", "metric"])


def trial_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of each metric per trial over its folds."""
    t = _trials(spark, data_dir)
    per = t.groupBy("trial_id", "metric").agg(
        F.first("model_name").alias("model_name"),
        F.first("sampler").alias("sampler"),
        F.count("value").cast("bigint").alias("n_folds"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
    )
    return per.select("trial_id", "metric", "model_name", "sampler", "n_folds", "mean", "std")


FOLD_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT ON (trial_id, fold, metric) * FROM tuning_trials)
SELECT trial_id, metric, FIRST(model_name) AS model_name, FIRST(sampler) AS sampler,
       COUNT(value)::BIGINT AS n_folds, AVG(value) AS mean, STDDEV_POP(value) AS std
FROM t GROUP BY trial_id, metric
"""


def search_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of each search ranked by mean validation ROC-AUC over folds."""
    t = _trials(spark, data_dir).where((F.col("metric") == "roc_auc") & F.col("value").isNotNull())
    per = t.groupBy("trial_id").agg(
        F.first("search_id").alias("search_id"),
        F.first("model_name").alias("model_name"),
        F.first("sampler").alias("sampler"),
        F.first("params").alias("params"),
        F.avg("value").alias("mean_score"),
        F.count("value").cast("bigint").alias("n_folds"),
    )
    # One row per candidate of a search: results-sized, not data-sized.
    w = Window.partitionBy("search_id").orderBy(F.desc("mean_score"), F.asc("trial_id"))
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


SEARCH_LEADERBOARD_SQL = """
WITH t AS (SELECT DISTINCT ON (trial_id, fold, metric) * FROM tuning_trials),
per AS (SELECT trial_id, FIRST(search_id) AS search_id, FIRST(model_name) AS model_name,
               FIRST(sampler) AS sampler, FIRST(params) AS params, AVG(value) AS mean_score,
               COUNT(value)::BIGINT AS n_folds
        FROM t WHERE metric = 'roc_auc' AND value IS NOT NULL GROUP BY trial_id)
SELECT *, CAST(row_number() OVER (PARTITION BY search_id ORDER BY mean_score DESC, trial_id) AS INTEGER) AS rank
FROM per
"""
