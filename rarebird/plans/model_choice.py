"""Before a model is deployed: is it better by more than chance, and what do its scores mean?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.operators.calibration import calibrate, fit_calibration
from rarebird.operators.metrics import auc_differences
from rarebird.plans.evaluation import SCORED_CTE
from rarebird.session import work_path
from rarebird.sources.tables import ID, scored_applications


def _valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_applications(spark, data_dir).where(~F.isnan("score"))


def model_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference in ROC-AUC of each pair of scored models, with its 95% confidence interval."""
    return auc_differences(_valid_scores(spark, data_dir), ID)


def _placement(score: str) -> str:
    """A fraud's share of lower legitimate scores, a legitimate row's share of higher fraud scores; ties half."""
    upto, at = f"OVER (PARTITION BY model_a, model_b ORDER BY {score})", f"OVER (PARTITION BY model_a, model_b, {score})"
    return (
        f"CASE WHEN y = 1 THEN (SUM(1 - y) {upto} - SUM(1 - y) {at} / 2.0) / NULLIF(n_neg, 0) "
        f"ELSE (n_pos - SUM(y) {upto} + SUM(y) {at} / 2.0) / NULLIF(n_pos, 0) END"
    )


MODEL_DIFFERENCES_SQL = f"""WITH {SCORED_CTE},
pairs AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, CAST(a.fraud_bool = 1 AS INTEGER) AS y, a.score AS score_a, b.score AS score_b
  FROM scored a JOIN scored b USING (application_id) WHERE a.model_name < b.model_name AND NOT isnan(a.score) AND NOT isnan(b.score)
), counted AS (
  SELECT *, SUM(y) OVER (PARTITION BY model_a, model_b) AS n_pos, SUM(1 - y) OVER (PARTITION BY model_a, model_b) AS n_neg FROM pairs
), placed AS (SELECT *, {_placement("score_a")} AS a, {_placement("score_b")} AS b FROM counted
), tested AS (
  SELECT model_a, model_b, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg, AVG(a) FILTER (WHERE y = 1) AS auc_a, AVG(b) FILTER (WHERE y = 1) AS auc_b,
    sqrt(var_samp(a - b) FILTER (WHERE y = 1) / n_pos + var_samp(a - b) FILTER (WHERE y = 0) / n_neg) AS std_error
  FROM placed GROUP BY model_a, model_b, n_pos, n_neg
)
SELECT *, auc_a - auc_b AS difference, auc_a - auc_b - 1.96 * std_error AS low, auc_a - auc_b + 1.96 * std_error AS high FROM tested
"""


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored score with the fraud rate it stands for; the models' maps are saved for new scores."""
    scored = _valid_scores(spark, data_dir).checkpoint()
    folder = work_path(spark, "calibration")
    return calibrate(scored, folder, fit_calibration(scored, folder)).select(ID, "model_name", "score", "probability")
