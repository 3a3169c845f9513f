"""Global order without single-task windows.

A window ordered over a whole table, or partitioned by a two-valued label,
runs in one or two tasks.  :func:`ordered_prefix` instead range-partitions the
rows on ``(group, order)``, numbers and sums them inside each range partition,
and adds the totals of the earlier partitions of the same group (a table with
at most one row per partition and group).  Every step is spread over all
partitions, so a group holding most of the rows does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_rb_part"


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_prefix(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: Sequence[str] = (),
    index_col: str = "idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position within each group and running sums.

    ``order`` must be a total order within each group (add a unique key as
    the last sort column).  Each name in ``sums`` gains ``<name>_cum``, the
    inclusive running sum in that order.  Group columns must not be null.
    """
    group_cols = list(group_cols)
    n = _num_partitions(df, num_partitions)
    # Materialise the range partition once so the numbering and the totals see
    # the same partition ids; checkpointing also cuts the lineage.
    keyed = (
        df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
        .withColumn(PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w_local = Window.partitionBy(PART, *group_cols).orderBy(*order)
    w_run = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("_rb_lidx", F.row_number().over(w_local))
    for s in sums:
        local = local.withColumn(f"_rb_l_{s}", F.sum(s).over(w_run))

    totals = keyed.groupBy(PART, *group_cols).agg(
        F.count(F.lit(1)).alias("_rb_n"), *[F.sum(s).alias(f"_rb_t_{s}") for s in sums]
    )
    w_before = (
        Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
        if group_cols
        else Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        PART,
        *group_cols,
        F.coalesce(F.sum("_rb_n").over(w_before), F.lit(0)).alias("_rb_off_n"),
        *[F.coalesce(F.sum(f"_rb_t_{s}").over(w_before), F.lit(0)).alias(f"_rb_off_{s}") for s in sums],
    )
    out = local.join(offsets, [PART, *group_cols], "inner")
    out = out.withColumn(index_col, (F.col("_rb_off_n") + F.col("_rb_lidx")).cast("bigint"))
    for s in sums:
        out = out.withColumn(f"{s}_cum", F.col(f"_rb_off_{s}") + F.col(f"_rb_l_{s}"))
    drop = [PART, "_rb_lidx", "_rb_off_n"] + [f"_rb_l_{s}" for s in sums] + [f"_rb_off_{s}" for s in sums]
    return out.drop(*drop)


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """1-based row number within each group, in a total order."""
    return ordered_prefix(df, group_cols, order, (), rank_col, num_partitions)
