"""Readers for the application tables.

``account_applications`` may deliver an application twice; every analysis
works on one row per ``application_id`` (copies are identical), so
:func:`applications` removes copies with a single hash-partitioned
aggregation on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.session import ensure_checkpoint_dir, work_path

APPLICATIONS = "account_applications"
LANDING = "application_landing"
SCORES = "model_scores"
TRIALS = "tuning_trials"

ID = "application_id"
LABEL = "fraud_bool"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    Reports checkpoint intermediate results, so reading also makes sure the
    session has its checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def dedupe_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key; rows sharing a key are copies, so any one is kept."""
    return df.dropDuplicates(key)


def applications(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """``account_applications`` with one row per application.

    Reports that scan the table several times pass ``materialize=True``: the
    deduplicated rows are written once as a Parquet table in the shared work
    folder and read back, so the key shuffle is not repeated for every pass
    and later passes read only the columns they use.
    """
    df = dedupe_by_key(read_table(spark, data_dir, APPLICATIONS), [ID])
    if not materialize:
        return df
    path = work_path(spark, "applications")
    df.write.parquet(path)
    return spark.read.parquet(path)


def scored_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores joined to their application's label.

    Repeated scorings count once, failed (null) scores are dropped and scores
    of unknown applications are dropped by the inner join.  Columns:
    ``model_name, application_id, score, fraud_bool``.
    """
    scores = (
        dedupe_by_key(read_table(spark, data_dir, SCORES), [ID, "model_name"])
        .where(F.col("score").isNotNull())
        .select("model_name", ID, "score")
    )
    labels = applications(spark, data_dir).select(ID, LABEL)
    return scores.join(labels, ID, "inner").select("model_name", ID, "score", LABEL)
