"""Feature encoding and scaling.

The schema decides the roles: string columns are categorical, numeric
columns numeric, anything else is skipped.  Statistics (vocabularies,
minimum/maximum, mean/std) come from one aggregate pass and are applied in a
single ``select``, so a transform is a narrow, codegen-friendly projection.
The classic pipeline (index → one-hot → assemble → scale → assemble) is
also offered as a Spark ML ``Pipeline`` that can be saved and reloaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebird.functions.columns import is_numeric, present

SCALERS = ("minmax", "standard")
# Guard for indicator columns: a "categorical" column with more levels than
# this is free text, and one column per value would not be a usable schema.
MAX_LEVELS = 1000


# ---------------------------------------------------------------- vocabulary


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, index, count, k)``: values by falling count, ties ascending."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]
    long_df = df.select(F.explode(F.array(*structs)).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    vc = long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    # One row per distinct value of a categorical column.
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (
        vc.withColumn("index", (F.row_number().over(w) - 1).cast("int"))
        .withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int"))
        .select("column_name", "value", "index", "count", "k")
    )


def sorted_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null values of each column in ascending order (driver dict)."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]
    rows = (
        df.select(F.explode(F.array(*structs)).alias("kv"))
        .select("kv.*")
        .where(F.col("value").isNotNull())
        .distinct()
        # One value more than all columns may have together shows that one has too many.
        .limit(MAX_LEVELS * len(columns) + 1)
        .collect()
    )
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["column_name"]].append(r["value"])
    for c, vals in out.items():
        if len(vals) > MAX_LEVELS:
            raise ValueError(f"column {c} has more than {MAX_LEVELS} levels and is not categorical")
        vals.sort(key=lambda s: s.encode("utf-8"))
    return out


def indicator_exprs(levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """``(<column>_<value>, 0/1 int)`` per level; null matches nothing."""
    return [
        (f"{c}_{v}", F.coalesce((F.col(f"`{c}`") == F.lit(v)).cast("int"), F.lit(0)))
        for c, vals in levels.items()
        for v in vals
    ]


def unique_names(names: Sequence[str]) -> list[str]:
    """Number the names that differ from an earlier one only by case: ``a_X, a_x`` gives ``a_X, a_x__2``.

    A number already taken by another name is passed over.
    """
    taken = {n.lower() for n in names}
    seen: set[str] = set()
    out = []
    for name in names:
        new, number = name, 2
        while new.lower() in seen or (new != name and new.lower() in taken):
            new, number = f"{name}__{number}", number + 1
        seen.add(new.lower())
        out.append(new)
    return out


def dummy_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace string columns by 0/1 indicators ``<column>_<value>``, placed last.

    Names that would differ only by case are numbered, as Spark treats them as equal.
    """
    indicators = indicator_exprs(sorted_levels(df, columns))
    kept = [c for c in df.columns if c not in set(columns)]
    names = unique_names([*kept, *[n for n, _ in indicators]])[len(kept) :]
    return df.select(*[F.col(f"`{c}`") for c in kept], *[e.alias(n) for n, (_, e) in zip(names, indicators)])


# ------------------------------------------------------------------ scaling


def _stats(df: DataFrame, columns: Sequence[str], kind: str) -> dict[str, tuple]:
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(present(df, c), F.col(f"`{c}`").cast("double"))
        if kind == "minmax":
            aggs += [F.min(v).alias(f"a{i}"), F.max(v).alias(f"b{i}")]
        else:
            aggs += [F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"b{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(columns)}


def minmax_exprs(df: DataFrame, columns: Sequence[str], constant_value: float = 0.5) -> dict[str, Column]:
    """``(x − min)/(max − min)`` per column; a constant gives ``constant_value``.

    Null stays null and NaN stays NaN (NaN arithmetic), as both are ignored
    by the fitted statistics.
    """
    stats = _stats(df, columns, "minmax")
    out = {}
    for c in columns:
        lo, hi = stats[c]
        x = F.col(f"`{c}`").cast("double")
        if lo is None:
            out[c] = x
        elif hi == lo:
            out[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(F.isnan(x), x).otherwise(F.lit(constant_value))
        else:
            out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return out


def standard_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """``(x − mean)/sample std`` per column; a constant gives 0."""
    stats = _stats(df, columns, "standard")
    out = {}
    for c in columns:
        mu, sd = stats[c]
        x = F.col(f"`{c}`").cast("double")
        if mu is None:
            out[c] = x
        elif sd is None or sd == 0:
            out[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(F.isnan(x), x).otherwise(F.lit(0.0))
        else:
            out[c] = (x - F.lit(mu)) / F.lit(sd)
    return out


def scale_columns(df: DataFrame, chosen: Sequence[str], key: str, prefix: str = "scaled__") -> DataFrame:
    """Min-max scale ``chosen`` into ``<prefix><col>`` placed first; a constant gives 0."""
    exprs = minmax_exprs(df, chosen, constant_value=0.0)
    rest = [c for c in df.columns if c not in set(chosen) and c != key]
    return df.select(F.col(key), *[exprs[c].alias(prefix + c) for c in chosen], *[F.col(f"`{c}`") for c in rest])


# ------------------------------------------------------------ point vectors


def point_vectors(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    key: str,
    label: str,
    scale: bool = True,
) -> DataFrame:
    """``(key, label, features array<double>)`` for distance-based operators.

    Numerics min-max scaled (or raw with ``scale=False``), then 0/1
    indicators of each categorical value in ascending order; missing → 0.
    """
    if scale:
        exprs = minmax_exprs(df, numeric)
    else:
        exprs = {c: F.col(f"`{c}`").cast("double") for c in numeric}
    num = [F.when(F.isnan(exprs[c]) | exprs[c].isNull(), F.lit(0.0)).otherwise(exprs[c]) for c in numeric]
    ind = [e.cast("double") for _, e in indicator_exprs(sorted_levels(df, categorical))]
    return df.select(F.col(key), F.col(label), F.array(*num, *ind).alias("features"))


def point_feature_names(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> list[str]:
    return list(numeric) + [n for n, _ in indicator_exprs(sorted_levels(df, categorical))]


# --------------------------------------------------------- Spark ML pipeline


def feature_roles(schema: T.StructType, exclude: Sequence[str], label: str) -> tuple[list[str], list[str], list[str]]:
    """(categorical, numeric, skipped) by type, in schema order; unknown exclusions ignored."""
    excluded = set(exclude) | {label}
    cats, nums, skipped = [], [], []
    for f in schema.fields:
        if f.name in excluded:
            continue
        if isinstance(f.dataType, T.StringType):
            cats.append(f.name)
        elif is_numeric(f.dataType):
            nums.append(f.name)
        else:
            skipped.append(f.name)
    return cats, nums, skipped


def feature_pipeline(df: DataFrame, exclude: Sequence[str], label: str, scaler: str = "minmax") -> Pipeline:
    """Index → one-hot per categorical column, assemble and scale numerics, assemble all.

    ``features`` holds the one-hot blocks in schema order, then the scaled
    numerics.  Raises when no feature column remains or the scaler name is
    unknown.
    """
    cats, nums, _ = feature_roles(df.schema, list(exclude), label)
    if scaler not in SCALERS:
        raise ValueError(f"scaler must be one of {SCALERS}, got {scaler!r}")
    if not cats and not nums:
        raise ValueError("no feature columns remain after exclusions")
    stages = []
    final_inputs = []
    if cats:
        idx = [f"{c}_index" for c in cats]
        vec = [f"{c}_vec" for c in cats]
        stages.append(
            StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc")
        )
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True))
        final_inputs += vec
    if nums:
        stages.append(VectorAssembler(inputCols=nums, outputCol="_numeric_vec", handleInvalid="keep"))
        if scaler == "minmax":
            stages.append(MinMaxScaler(inputCol="_numeric_vec", outputCol="_scaled_vec"))
        else:
            stages.append(StandardScaler(inputCol="_numeric_vec", outputCol="_scaled_vec", withMean=True, withStd=True))
        final_inputs.append("_scaled_vec")
    stages.append(VectorAssembler(inputCols=final_inputs, outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages)


def encode(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Apply a fitted feature pipeline: ``keep`` columns plus ``features`` as array<double>."""
    return model.transform(df).select(*keep, vector_to_array(F.col("features")).alias("features"))
