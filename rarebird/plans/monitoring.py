"""Watch a model in service: who its errors fall on, and whether new applications still look like the old ones.

Features that depend on other applications are computed here for old and new ones alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.functions.columns import LABEL, feature_categorical_columns, feature_numeric_columns
from rarebird.operators import metrics as M
from rarebird.operators.drift import drift
from rarebird.operators.velocity import trailing_counts
from rarebird.plans import evaluation, jobs
from rarebird.sources.tables import ID, applications, scored_applications

GROUPINGS = ("customer_age", "employment_status")


def errors_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive rate and recall per age band and employment status, at each model's one 5%-FPR threshold."""
    scored = scored_applications(spark, data_dir).checkpoint()
    chosen = M.threshold_at_fpr(M.roc_points(scored, ["model_name"]), ["model_name"], evaluation.TARGET_FPR)
    groups = applications(spark, data_dir).select(ID, F.inline(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value")) for g in GROUPINGS])))
    # One row per model.
    flagged = scored.join(F.broadcast(chosen.select("model_name", "threshold")), "model_name").withColumn("flag", M.flag(F.col("score"), F.col("threshold")))
    fraud = F.col(LABEL) == 1
    counts = flagged.join(groups, ID).groupBy("model_name", "grouping", "group_value").agg(
        F.count_if(~fraud).alias("n_neg"), F.count_if(fraud).alias("n_pos"),
        F.count_if(~fraud & (F.col("flag") == 1)).alias("fp"), F.count_if(fraud & (F.col("flag") == 1)).alias("tp"),
    )
    return counts.withColumns({"fpr": F.try_divide("fp", "n_neg"), "recall": F.try_divide("tp", "n_pos")})


ERRORS_BY_GROUP_SQL = f"""WITH {evaluation.CHOSEN_CTE},
flagged AS (
  SELECT s.model_name, s.fraud_bool, coalesce(s.score >= c.threshold, false) AS flag, a.customer_age, a.employment_status
  FROM scored s JOIN chosen c USING (model_name)
  JOIN (SELECT DISTINCT ON (application_id) * FROM account_applications) a USING (application_id)
), long AS (
  SELECT model_name, fraud_bool, flag, 'customer_age' AS grouping, CAST(customer_age AS VARCHAR) AS group_value FROM flagged
  UNION ALL SELECT model_name, fraud_bool, flag, 'employment_status', employment_status FROM flagged
), counts AS (
  SELECT model_name, grouping, group_value, COUNT(*) FILTER (WHERE fraud_bool <> 1) AS n_neg, COUNT(*) FILTER (WHERE fraud_bool = 1) AS n_pos,
    COUNT(*) FILTER (WHERE fraud_bool <> 1 AND flag) AS fp, COUNT(*) FILTER (WHERE fraud_bool = 1 AND flag) AS tp
  FROM long GROUP BY ALL
)
SELECT *, fp / NULLIF(n_neg, 0) AS fpr, tp / NULLIF(n_pos, 0) AS recall FROM counts
"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly delivered applications against those that models were trained on."""
    old = applications(spark, data_dir)
    new = jobs.ingest_landing(spark, data_dir).drop("file_name", "line_no").distinct()
    return drift(old, new, feature_categorical_columns(old), feature_numeric_columns(old))


HOURS = {"velocity_6h": 6, "velocity_24h": 24, "velocity_4w": 4 * 7 * 24}


def velocities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per hour before each application, and its branch's count of eight weeks.

    Old and newly delivered applications count alike; of an application delivered more
    than once, the last line counts, and an old one is not replaced.
    """
    old = applications(spark, data_dir).select(ID, "submitted_at", "branch_id")
    last = F.max_by(F.struct("submitted_at", "branch_id"), F.struct("file_name", "line_no")).alias("last")
    new = jobs.ingest_landing(spark, data_dir).dropna(subset=[ID, "submitted_at"]).groupBy(ID).agg(last).select(ID, "last.*")
    every = old.unionByName(new.join(old, ID, "left_anti")).checkpoint()
    overall = trailing_counts(every, [], "submitted_at", {name: f"{hours} HOURS" for name, hours in HOURS.items()})
    by_branch = trailing_counts(every, ["branch_id"], "submitted_at", {"bank_branch_count_8w": "56 DAYS"})
    return every.join(overall, "submitted_at", "left").join(by_branch, ["branch_id", "submitted_at"], "left").select(
        ID, *[(F.col(name) / hours).alias(name) for name, hours in HOURS.items()], "bank_branch_count_8w"
    )
