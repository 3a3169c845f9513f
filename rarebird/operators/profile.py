"""Profiling aggregates.

Each profile is one pass of wide aggregates (``count``, ``avg``,
``stddev_samp``, ``count_distinct`` …) over the table, unpivoted into one row
per column.  Exact quartiles use value counts plus distributed running sums
(:mod:`rarebird.operators.ordering`) instead of ``percentile``, whose buffer
holds every value of a column in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebird.functions.columns import (
    is_floating,
    is_numeric,
    missing,
    present,
    type_name,
)
from rarebird.operators.ordering import ordered_prefix

QUARTILES = (0.25, 0.5, 0.75)
# Values whose kernels are computed at once.
KERNEL_VALUES = 1000


def _rows_to_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _stack(df_one_row: DataFrame, entries: list[tuple[str, list]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into rows: one struct per entry, exploded."""
    structs = [
        F.struct(F.lit(key).alias(names[0]), *[v.alias(n) for v, n in zip(vals, names[1:])])
        for key, vals in entries
    ]
    return df_one_row.select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------- shape / info


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and top-level column count of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_info(tables: dict[str, DataFrame]) -> DataFrame:
    """Position, name, type and non-null count of every column of each table."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
        entries = [
            (f.name, [F.lit(i + 1).cast("int"), F.lit(type_name(f.dataType)), F.col(f"c{i}").cast("bigint")])
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(
            _stack(agg, entries, ["column_name", "position", "type", "non_null"]).select(
                F.lit(name).alias("table_name"), "position", "column_name", "type", "non_null"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ distinct counts


def _present_value(df: DataFrame, name: str) -> Column:
    return F.when(present(df, name), F.col(f"`{name}`"))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct non-null (and non-NaN) values per column.

    Exact counts read one column at a time, so a task only ever holds values of one:
    store the table before.  ``approx=True`` uses HyperLogLog++ sketches
    (``approx_count_distinct``), which merge map-side and need no shuffle of the values.
    """
    columns = list(columns or df.columns)
    if approx:
        agg = df.agg(*[F.approx_count_distinct(_present_value(df, c), rsd).alias(f"d{i}") for i, c in enumerate(columns)])
        return _stack(agg, [(c, [F.col(f"d{i}").cast("bigint")]) for i, c in enumerate(columns)], ["column_name", "approx_distinct"])
    counts = [df.agg(F.count_distinct(_present_value(df, c)).alias("distinct_values")).select(F.lit(c).alias("column_name"), "distinct_values") for c in columns]
    return reduce(DataFrame.unionByName, counts)


def few_valued(df: DataFrame, columns: Sequence[str], most: int = 9) -> dict[str, int]:
    """Exact number of distinct values of each column that has at most ``most`` of them.

    A sketch never sees more values than there are, so columns with far more by its
    estimate are out, and only the others' values are counted one by one.
    """
    if not columns:
        return {}
    estimates = df.agg(*[F.approx_count_distinct(_present_value(df, c)).alias(f"d{i}") for i, c in enumerate(columns)]).first()
    few = [c for c, n in zip(columns, estimates, strict=True) if n <= 2 * most]
    if not few:
        return {}
    counts = df.agg(*[F.count_distinct(_present_value(df, c)).alias(f"d{i}") for i, c in enumerate(few)]).first()
    return {c: n for c, n in zip(few, counts, strict=True) if n <= most}


# ------------------------------------------------------------------ quartiles


def numeric_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to ``(keep…, column_name, value)``, missing dropped."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.when(present(df, c), F.col(f"`{c}`").cast("double")).alias("value"))
        for c in columns
    ]
    return (
        df.select(*keep, F.explode(F.array(*structs)).alias("_kv"))
        .select(*keep, "_kv.column_name", "_kv.value")
        .where(F.col("value").isNotNull())
    )


def value_count_table(long_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``(group…, value, cnt)``: duplicates collapse map-side before the shuffle."""
    return long_df.groupBy(*group_cols, "value").agg(F.count(F.lit(1)).alias("cnt"))


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = ("q1", "median", "q3"),
) -> DataFrame:
    """Linearly interpolated quantiles at 0-based positions ``p·(n−1)``.

    ``counts`` is a value-count table from :func:`value_count_table`.  The
    sorted values are numbered by distributed running sums; only the rows
    covering the wanted positions are aggregated per group.
    """
    group_cols = list(group_cols)
    totals = counts.groupBy(*group_cols).agg(F.sum("cnt").alias("_n"))
    pref = ordered_prefix(counts, group_cols, [F.col("value")], sums=["cnt"])
    # One row per group: small, bounded by the number of groups.
    j = pref.join(F.broadcast(totals), group_cols)
    lo_hi = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo_hi.append((i, F.floor(pos), F.ceil(pos), pos))

    def covers(k):
        return (F.col("cnt_cum") - F.col("cnt") <= k) & (k < F.col("cnt_cum"))

    cond = None
    for _, lo, hi, _ in lo_hi:
        c = covers(lo) | covers(hi)
        cond = c if cond is None else cond | c
    picked = j.where(cond)
    aggs = []
    for i, lo, hi, pos in lo_hi:
        aggs += [
            F.min(F.when(covers(lo), F.col("value"))).alias(f"_lo{i}"),
            F.min(F.when(covers(hi), F.col("value"))).alias(f"_hi{i}"),
            F.first(pos - lo).alias(f"_fr{i}"),
        ]
    q = picked.groupBy(*group_cols).agg(*aggs)
    return q.select(
        *group_cols,
        *[
            (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(names[i])
            for i in range(len(probs))
        ],
    )


def approx_quantiles(long_df: DataFrame, group_cols: Sequence[str], accuracy: int = 10000,
                     probs: Sequence[float] = QUARTILES, names: Sequence[str] = ("q1", "median", "q3")) -> DataFrame:
    """Quantiles from mergeable sketches (``percentile_approx``), rank error 1/accuracy."""
    q = long_df.groupBy(*group_cols).agg(F.percentile_approx("value", list(probs), accuracy).alias("_q"))
    return q.select(*group_cols, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# ------------------------------------------------------------------ describe


def value_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each column holds each value: ``column_name, number, text, cnt``, null values included.

    One pass over the rows serves every exact statistic of the columns.  ``number`` is set
    for numeric columns; ``text`` for all others, and for ``bigint`` ones, whose values a
    double may not tell apart.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for c in columns:
        value, numeric = F.col(f"`{c}`"), is_numeric(types[c])
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            (value.cast("double") if numeric else F.lit(None).cast("double")).alias("number"),
            (value.cast("string") if not numeric or types[c] == T.LongType() else F.lit(None).cast("string")).alias("text"),
        ))
    long_df = df.select(F.inline(F.array(*entries)))
    return long_df.groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()


def column_summary(values: DataFrame) -> DataFrame:
    """Counts, mean, sample deviation, extremes and quartiles of each column of a :func:`value_table`."""
    number = F.when(~F.isnan("number"), F.col("number"))
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    present_value = filled & ~F.coalesce(F.isnan("number"), F.lit(False))
    counts = values.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.coalesce(F.sum(F.when(filled, F.col("cnt"))), F.lit(0)).alias("non_null"),
        F.coalesce(F.sum(F.when(present_value, F.col("cnt"))), F.lit(0)).alias("count"),
        F.count_if(present_value).alias("distinct_values"),
        (F.sum(number * F.col("cnt")) / F.sum(F.when(number.isNotNull(), F.col("cnt")))).alias("mean"),
        F.min(number).alias("min"), F.max(number).alias("max"),
    )
    # A row per column; deviations are summed around the mean, as squares of large values would lose digits.
    numbers = values.where(number.isNotNull()).select("column_name", F.col("number").alias("value"), "cnt")
    spread = numbers.join(F.broadcast(counts.select("column_name", "mean", "count")), "column_name").groupBy("column_name").agg(
        F.when(F.first("count") > 1, F.sqrt(F.sum(F.col("cnt") * (F.col("value") - F.col("mean")) ** 2) / (F.first("count") - 1))).alias("std")
    )
    quartiles = exact_quantiles(numbers, ["column_name"])
    return counts.withColumn("missing", F.col("rows") - F.col("count")).join(spread, "column_name", "left").join(quartiles, "column_name", "left")


def _sketched(df: DataFrame, columns: Sequence[str], accuracy: int) -> DataFrame:
    """Exact moments and approximate quartiles, which need no count of each value."""
    long_df = numeric_long(df, columns)
    moments = long_df.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    return moments.withColumn("std", F.when(F.col("count") > 1, F.col("std"))).join(approx_quantiles(long_df, ["column_name"], accuracy), "column_name")


def describe_numeric(df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column."""
    names = _rows_to_df(df.sparkSession, [(c, i + 1) for i, c in enumerate(columns)], "column_name string, _pos int")
    found = _sketched(df, columns, accuracy) if approx else column_summary(value_table(df, columns))
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "q1", "median", "q3", "max", "_pos"
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, unique, top (most frequent; ties to the smallest) and freq per text column."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]
    long_df = df.select(F.explode(F.array(*structs)).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    vc = long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v")))
    per = vc.groupBy("column_name").agg(
        F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("unique"), best.alias("_best")
    )
    names = _rows_to_df(
        df.sparkSession, [(c, i + 1) for i, c in enumerate(columns)], "column_name string, _pos int"
    )
    return (
        names.join(per, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            F.col("_best.v").alias("top"),
            (-F.col("_best.neg")).cast("bigint").alias("freq"),
            "_pos",
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value (as text) per column, ranked by count.

    Meant for few-valued columns: the rank window holds one row per distinct
    value of a column.
    """
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns]
    long_df = df.select(F.explode(F.array(*structs)).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    vc = long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return vc.withColumn("rank", F.row_number().over(w).cast("int"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows and share of each label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def missing_counts(df: DataFrame, label: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Null (or NaN in floating columns) counts per column, overall and per class 0/1."""
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        m = missing(df, c)
        aggs += [
            F.count_if(m).alias(f"a{i}"),
            F.count_if(m & (F.col(label) == 0)).alias(f"l{i}"),
            F.count_if(m & (F.col(label) == 1)).alias(f"f{i}"),
        ]
    agg = df.agg(*aggs)
    entries = [
        (c, [F.col(f"a{i}").cast("bigint"), F.col(f"l{i}").cast("bigint"), F.col(f"f{i}").cast("bigint"),
             F.lit(i + 1).cast("int")])
        for i, c in enumerate(columns)
    ]
    return _stack(agg, entries, ["column_name", "missing", "missing_legit", "missing_fraud", "_pos"])


# ---------------------------------------------------------------------- roles


def roles_by_type(schema: T.StructType, label: str, exclude: Iterable[str]) -> list[tuple[int, str, str, str]]:
    """(position, column, type, role) from the schema alone."""
    excluded = set(exclude)
    rows = []
    for i, f in enumerate(schema.fields):
        if f.name == label:
            role = "label"
        elif f.name in excluded:
            role = "excluded"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        elif is_numeric(f.dataType):
            role = "numeric"
        else:
            role = "skipped"
        rows.append((i + 1, f.name, type_name(f.dataType), role))
    return rows


def cardinality_role(distinct: int) -> str:
    if distinct >= 10:
        return "numeric"
    if distinct >= 2:
        return "categorical"
    return "constant"


def roles_by_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct count and role (numeric ≥ 10, categorical 2–9, else constant)."""
    d = distinct_counts(df, columns)
    role = (
        F.when(F.col("distinct_values") >= 10, "numeric")
        .when(F.col("distinct_values") >= 2, "categorical")
        .otherwise("constant")
    )
    return d.withColumn("role", role)


def numeric_by_cardinality(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns with 10 or more distinct values, in the given order (driver list)."""
    few = few_valued(df, columns)
    return [c for c in columns if c not in few]


# ------------------------------------------------------ per-class distributions


def class_box_stats(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier counts per (feature, class)."""
    long_df = numeric_long(df, columns, keep=[label]).withColumnRenamed("column_name", "feature")
    groups = ["feature", label]
    vc = value_count_table(long_df, groups).checkpoint()
    q = exact_quantiles(vc, groups).withColumn("iqr", F.col("q3") - F.col("q1")).checkpoint()
    # One row per (feature, class): bounded by the schema, safe to broadcast.
    j = vc.join(F.broadcast(q), groups)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    stats = j.groupBy(groups).agg(
        F.sum("cnt").cast("bigint").alias("n"),
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_high"),
    )
    out = q.join(stats, groups)
    j2 = vc.join(F.broadcast(out.select(*groups, "whisker_low", "whisker_high")), groups)
    outl = j2.groupBy(groups).agg(
        F.sum(
            F.when((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high")), F.col("cnt"))
            .otherwise(0)
        ).cast("bigint").alias("outliers")
    )
    return out.join(outl, groups).select(
        "feature", F.col(label).cast("int").alias(label), "n", "q1", "median", "q3", "iqr",
        "whisker_low", "whisker_high", "outliers",
    )


def class_density(df: DataFrame, columns: Sequence[str], label: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per (feature, class) on an evenly spaced grid.

    Bandwidth ``h = s·n^(−1/5)`` (Scott); grid ``[min − 3h, max + 3h]``.  Tasks add up
    the kernels of their distinct values at every grid point, so only ``points`` sums
    per group and partition are shuffled.
    """
    long_df = numeric_long(df, columns, keep=[label]).withColumnRenamed("column_name", "feature")
    groups = ["feature", label]
    vc = value_count_table(long_df, groups).checkpoint()
    params = (
        vc.groupBy(groups)
        .agg(
            F.sum("cnt").alias("n"),
            (F.sum(F.col("cnt") * F.col("value")) / F.sum("cnt")).alias("_mean"),
            F.min("value").alias("_min"),
            F.max("value").alias("_max"),
        )
    )
    # Sample std from a second pass around the mean (stable).
    dev = vc.join(F.broadcast(params.select(*groups, "_mean")), groups).groupBy(groups).agg(
        F.sum(F.col("cnt") * (F.col("value") - F.col("_mean")) ** 2).alias("_ss")
    )
    params = params.join(dev, groups).withColumn(
        "s", F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    )
    params = params.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    params = params.withColumn("lo", F.col("_min") - 3 * F.col("h")).withColumn("hi", F.col("_max") + 3 * F.col("h"))
    # One row per (feature, class): bounded by the schema.
    grid_params = params.select(F.col("feature"), F.col(label), "n", "h", "lo", "hi").withColumn("_g", F.monotonically_increasing_id()).checkpoint()
    grids = {r["_g"]: (r["h"], r["lo"] + np.arange(points) * (r["hi"] - r["lo"]) / (points - 1)) for r in grid_params.collect()}

    def kernel_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            group, value, cnt = (batch[c].to_numpy() for c in ("_g", "value", "cnt"))
            for g in np.unique(group):
                (h, x), at = grids[g], np.flatnonzero(group == g)
                total = sums.setdefault(g, np.zeros(points))
                for part in np.split(at, range(KERNEL_VALUES, len(at), KERNEL_VALUES)):
                    total += np.exp(-0.5 * ((x[:, None] - value[part]) / h) ** 2) @ cnt[part].astype(float)
        for g, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(points, g)), pa.array(np.arange(points)), pa.array(total)], ["_g", "point", "_k"])

    placed = vc.join(F.broadcast(grid_params.select(*groups, "_g")), groups).select("_g", "value", "cnt")
    sums = placed.mapInArrow(kernel_sums, "_g long, point long, _k double").groupBy("_g", "point").agg(F.sum("_k").alias("_k"))
    dens = sums.join(F.broadcast(grid_params), "_g")
    return dens.select(
        "feature",
        F.col(label).cast("int").alias(label),
        F.col("point").cast("int"),
        (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("x"),
        (F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


# ----------------------------------------------------------- variance / corr


def variance_filter(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Population variance and an exact constant flag (min = max, or no values)."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(present(df, c), F.col(f"`{c}`").cast("double"))
        aggs += [F.var_pop(v).alias(f"v{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    agg = df.agg(*aggs)
    entries = [
        (
            c,
            [
                F.when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.lit(0.0)).otherwise(F.col(f"v{i}")),
                (F.col(f"lo{i}").isNull() | (F.col(f"lo{i}") == F.col(f"hi{i}"))),
                F.lit(i + 1).cast("int"),
            ],
        )
        for i, c in enumerate(columns)
    ]
    return _stack(agg, entries, ["feature", "variance", "constant", "_pos"])


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r and n for every ordered pair, over pairwise-complete rows.

    Each task turns its Arrow batches into co-moment matrices with NumPy
    (pair counts, shifted sums, squares and cross products for all pairs at
    once); a ``groupBy`` adds the per-task matrices, so the shuffle carries
    d² numbers per task.  Values are shifted by the column means first, which
    keeps the one-pass formulas numerically stable.
    """
    cols = list(columns)
    d = len(cols)
    means_row = df.agg(*[F.avg(F.when(present(df, c), F.col(f"`{c}`").cast("double"))).alias(f"m{i}")
                         for i, c in enumerate(cols)]).collect()[0]
    shift = [float(means_row[f"m{i}"]) if means_row[f"m{i}"] is not None else 0.0 for i in range(d)]
    vals = df.select(*[F.when(present(df, c), F.col(f"`{c}`").cast("double")).alias(f"v{i}") for i, c in enumerate(cols)])

    def moments(batches):
        import numpy as np
        import pandas as pd

        n = np.zeros((d, d)); sa = np.zeros((d, d)); qa = np.zeros((d, d)); p = np.zeros((d, d))
        seen = False
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - np.asarray(shift)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sa += x0.T @ m
            qa += (x0 * x0).T @ m
            p += x0.T @ x0
            seen = True
        if not seen:
            return
        ia, ib = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        yield pd.DataFrame({
            "a": ia.ravel().astype("int32"), "b": ib.ravel().astype("int32"),
            "n": n.ravel(), "sa": sa.ravel(), "sb": sa.T.ravel(), "qa": qa.ravel(), "qb": qa.T.ravel(),
            "p": p.ravel(),
        })

    schema = "a int, b int, n double, sa double, sb double, qa double, qb double, p double"
    parts = vals.mapInPandas(moments, schema)
    tot = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "qa", "qb", "p")])
    n = F.col("n")
    cov = F.col("p") - F.col("sa") * F.col("sb") / n
    va = F.col("qa") - F.col("sa") * F.col("sa") / n
    vb = F.col("qb") - F.col("sb") * F.col("sb") / n
    # Relative tolerance for a column that is constant over the pair's rows.
    eps = 1e-12
    const_a = va <= eps * (F.col("qa") + F.lit(1e-300))
    const_b = vb <= eps * (F.col("qb") + F.lit(1e-300))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(va * vb)))
    r = F.when((n >= 2) & ~const_a & ~const_b, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(r))
    names = F.array(*[F.lit(c) for c in cols])
    return tot.select(
        F.element_at(names, F.col("a") + 1).alias("feature_a"),
        F.element_at(names, F.col("b") + 1).alias("feature_b"),
        n.cast("bigint").alias("n"),
        r.alias("r"),
        F.col("a").alias("_pa"),
        F.col("b").alias("_pb"),
    )
