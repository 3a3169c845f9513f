"""Let every row of one table meet every row of another that shares a key, in cells of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 16  # rows of either side in a cell
BROADCAST_KEYS = 100_000


def cells(few: DataFrame, many: DataFrame, key: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both tables with the columns that name their cells, and those columns.

    For each value of ``key`` the rows of both sides are dealt into blocks by their number
    ``row``, and each block of one side meets each of the other.  So a key that holds most
    rows has more cells, not larger ones.  Rows whose key the other side lacks are left out.
    """
    # Both sides may come from one table; new names keep their columns apart.
    few = few.select(*[F.col(c).alias(c) for c in few.columns])
    sizes = few.groupBy(key).agg(F.count(F.lit(1)).alias("few_rows")).join(many.groupBy(key).agg(F.count(F.lit(1)).alias("many_rows")), key).checkpoint()
    if sizes.count() <= BROADCAST_KEYS:
        sizes = F.broadcast(sizes)

    def blocks(rows: str) -> Column:
        return F.ceil(F.col(rows) / BLOCK).cast("int")

    def own(rows: str) -> Column:
        return F.pmod(F.xxhash64("row"), blocks(rows)).cast("int")

    def each(rows: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(rows) - 1))

    few = few.join(sizes, key).withColumn("few_block", own("few_rows")).withColumn("many_block", each("many_rows"))
    many = many.join(sizes, key).withColumn("many_block", own("many_rows")).withColumn("few_block", each("few_rows"))
    return few.drop("few_rows", "many_rows"), many.drop("few_rows", "many_rows"), [key, "few_block", "many_block"]
