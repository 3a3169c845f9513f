"""How many events a trailing window holds, at every instant at which something happened."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.operators.ordering import ordered_prefix


def trailing_counts(events: DataFrame, group_cols: Sequence[str], time: str, windows: Mapping[str, str]) -> DataFrame:
    """One row per group and instant of ``time``, with a count for each of ``windows`` (name to SQL interval).

    A window of length w at instant t holds the events after t - w and up to t, others of
    the same instant too.  Events without a time or group are left out.  A count is the
    difference of two running totals, so its cost does not depend on how much a window
    holds, and a group of most events is spread over all tasks.
    """
    group_cols = list(group_cols)
    instants = events.dropna(subset=[*group_cols, time]).groupBy(*group_cols, F.col(time).alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    # The name of the total up to the instant itself sorts first, so that totals at a
    # window's start hold what happened right then.
    none = F.lit(0).cast("long")
    wanted = [("", F.col("_at"), F.col("_n")), *[(name, F.col("_at") - F.expr(f"INTERVAL {length}"), none) for name, length in windows.items()]]
    totals = [F.struct(F.lit(name).alias("_total"), at.alias("_upto"), new.alias("_new")) for name, at, new in wanted]
    running = ordered_prefix(
        instants.select(*group_cols, "_at", F.inline(F.array(*totals))), group_cols, [F.col("_upto"), F.col("_total"), F.col("_at")], sums=["_new"], index_col="_i"
    )

    def upto(name: str):
        return F.max(F.when(F.col("_total") == name, F.col("_new_cum")))

    return running.groupBy(*group_cols, F.col("_at").alias(time)).agg(*[(upto("") - upto(name)).alias(name) for name in windows])
