"""Turn scores into probabilities by isotonic regression, one saved map for each model."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.operators.metrics import score_counts


def map_path(folder: str, model_name: str) -> str:
    return f"{folder}/{quote(model_name, safe='')}"


def fit_calibration(scored: DataFrame, folder: str, label: str = "fraud_bool") -> list[str]:
    """Fit and save a non-decreasing map from ``score`` to the share of label 1, for each ``model_name``.

    Rows are first counted by score, so a fit sees each score once.  Returns the models' names.
    """
    total = F.col("pos") + F.col("neg")
    counts = score_counts(scored, ["model_name"], label, "score").select("model_name", "score", total.alias("rows"), (F.col("pos") / total).alias("share")).checkpoint()
    names = sorted(r.model_name for r in counts.select("model_name").distinct().collect())
    for name in names:
        one = counts.where(F.col("model_name") == name)
        IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows").fit(one).write().overwrite().save(map_path(folder, name))
    return names


def calibrate(scored: DataFrame, folder: str, names: list[str]) -> DataFrame:
    """Add ``probability`` by the saved maps of the models in ``names``; rows of other models are left out.

    A score that no map has seen gets a probability between those of its neighbours.
    """
    parts = [
        IsotonicRegressionModel.load(map_path(folder, name)).setFeaturesCol("score").setPredictionCol("probability").transform(scored.where(F.col("model_name") == name))
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts, scored.withColumn("probability", F.lit(None).cast("double")).limit(0))
