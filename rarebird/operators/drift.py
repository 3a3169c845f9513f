"""How far two deliveries of the same columns differ, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.operators.ordering import ordered_prefix
from rarebird.operators.profile import value_table

SIDES = ("old", "new")


def drift(old: DataFrame, new: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """``feature, kind, old_missing, new_missing, distance, unseen`` for each feature.

    Numeric features are compared by the largest gap between their distribution functions,
    categorical ones by half the sum of all differences in share; both lie in [0, 1].
    ``unseen`` is the share of new values that no old row has.  Only the values' counts
    are compared, so both tables are read once.
    """
    features = [*categorical, *numeric]
    sides = [value_table(df, features).withColumns({s: F.when(F.lit(s == side), F.col("cnt")).otherwise(0) for s in SIDES}) for side, df in zip(SIDES, (old, new), strict=True)]
    is_number = F.col("column_name").isin(list(numeric))
    # A bigint carries its text as well; as a feature its number counts.
    text = F.when(~is_number, F.col("text"))
    counts = sides[0].unionByName(sides[1]).groupBy("column_name", "number", text.alias("text")).agg(*[F.sum(s).alias(s) for s in SIDES]).checkpoint()
    given = counts.where(F.when(is_number, F.col("number").isNotNull() & ~F.isnan("number")).otherwise(F.col("text").isNotNull()))

    rows = counts.groupBy("column_name").agg(*[F.sum(s).alias(f"{s}_rows") for s in SIDES])
    present = given.groupBy("column_name").agg(*[F.sum(s).alias(f"{s}_n") for s in SIDES], F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("unseen_n"))
    # A row per feature.
    totals = F.broadcast(present.checkpoint())
    running = ordered_prefix(given.where(is_number), ["column_name"], [F.col("number")], sums=SIDES)
    gap = running.join(totals, "column_name").groupBy("column_name").agg(F.max(F.abs(F.try_divide("old_cum", "old_n") - F.try_divide("new_cum", "new_n"))).alias("distance"))
    share = given.where(~is_number).join(totals, "column_name").groupBy("column_name").agg((F.sum(F.abs(F.try_divide("old", "old_n") - F.try_divide("new", "new_n"))) / 2).alias("distance"))

    names = old.sparkSession.createDataFrame([(f, "categorical" if f in categorical else "numeric") for f in features], "column_name string, kind string")
    joined = names.join(rows, "column_name", "left").join(totals, "column_name", "left").join(gap.unionByName(share), "column_name", "left")
    missing = [F.try_divide(F.col(f"{s}_rows") - F.coalesce(F.col(f"{s}_n"), F.lit(0)), F.col(f"{s}_rows")).alias(f"{s}_missing") for s in SIDES]
    return joined.select(
        F.col("column_name").alias("feature"), "kind", *missing, F.when(F.col("distance") > 1, F.lit(1.0)).otherwise(F.col("distance")).alias("distance"),
        F.when(F.col("kind") == "categorical", F.try_divide("unseen_n", "new_n")).alias("unseen"),
    )
