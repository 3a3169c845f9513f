"""Row sampling, splits, folds and random class rebalancing.

Every random choice uses :func:`rarebird.functions.hashing.uniform` of the row
key, so results do not depend on partitioning.  Exact-size selections (test
share, quotas, undersampling) rank rows by that draw with the distributed
:func:`rarebird.operators.ordering.rank_within`; only per-class counts reach
the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.functions.hashing import uniform
from rarebird.operators.ordering import rank_within


def drop_negative_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is below 0; nulls are kept."""
    c = F.col(column)
    return df.where(c.isNull() | (c >= 0))


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int = 42, purpose: str = "sample") -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``."""
    return df.where(uniform(key, seed, purpose) < F.lit(fraction))


def stratified_sample(
    df: DataFrame, key: str, label: str, fractions: dict | float, seed: int = 42, purpose: str = "stratified"
) -> DataFrame:
    """Per-class Bernoulli sample; a float applies the same fraction to every class."""
    if isinstance(fractions, (int, float)):
        frac = F.lit(float(fractions))
    else:
        frac = F.lit(0.0)
        for cls, f in fractions.items():
            frac = F.when(F.col(label) == F.lit(cls), F.lit(float(f))).otherwise(frac)
    return df.where(uniform(key, seed, purpose) < frac)


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class, on the driver (one row per class)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _ranked(df: DataFrame, key: str, groups: list[str], seed: int, purpose: str) -> DataFrame:
    keyed = df.withColumn("_u", uniform(key, seed, purpose))
    return rank_within(keyed, groups, [F.col("_u"), F.col(key)], "_rank").drop("_u")


def train_test_split(df: DataFrame, key: str, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``part``: exactly ``ceil(test_share·n)`` rows, chosen at random, are 'test'."""
    n = df.count()
    n_test = math.ceil(test_share * n)
    r = _ranked(df, key, [], seed, "split")
    return r.withColumn("part", F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop("_rank")


def largest_remainder(total: int, sizes: dict) -> dict:
    """Split ``total`` across classes in proportion to ``sizes`` (largest remainder)."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    exact = {k: total * v / n for k, v in sizes.items()}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(quota.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - quota[k]), str(k)))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``part`` with ``ceil(test_share·n)`` test rows split across classes by largest remainder."""
    sizes = class_counts(df, label)
    n_test = math.ceil(test_share * sum(sizes.values()))
    quota = largest_remainder(n_test, sizes)
    q = F.lit(0)
    for cls, v in quota.items():
        q = F.when(F.col(label) == F.lit(cls), F.lit(v)).otherwise(q)
    r = _ranked(df, key, [label], seed, "stratified_split")
    return r.withColumn("part", F.when(F.col("_rank") <= q, "test").otherwise("train")).drop("_rank")


def stratified_kfold(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k−1: shuffled within each class, sizes within one."""
    r = _ranked(df, key, [label], seed, "kfold")
    return r.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def random_undersample(df: DataFrame, key: str, label: str, minority=1, seed: int = 42) -> DataFrame:
    """Keep every minority row and as many randomly chosen other rows."""
    sizes = class_counts(df, label)
    n_min = sizes.get(minority, 0)
    r = _ranked(df, key, [label], seed, "undersample")
    keep = (F.col(label) == F.lit(minority)) | (F.col("_rank") <= n_min)
    return r.where(keep).drop("_rank")


def random_oversample(df: DataFrame, key: str, label: str, minority=1, seed: int = 42) -> DataFrame:
    """Originals (``synthetic`` false) plus ``n_maj − n_min`` minority copies drawn with replacement.

    Copy j takes the minority row ranked ``floor(u(j)·n_min) + 1``; the copies
    come from ``spark.range`` and one equi-join on that rank.
    """
    sizes = class_counts(df, label)
    n_min = sizes.get(minority, 0)
    n_maj = sum(v for c, v in sizes.items() if c != minority)
    g = max(n_maj - n_min, 0)
    originals = df.withColumn("synthetic", F.lit(False))
    if g == 0 or n_min == 0:
        return originals
    spark = df.sparkSession
    ranked = _ranked(df.where(F.col(label) == F.lit(minority)), key, [], seed, "oversample_rank")
    picks = spark.range(g).select(
        (F.floor(uniform("id", seed, "oversample_pick") * n_min) + 1).cast("bigint").alias("_rank")
    )
    copies = picks.join(ranked, "_rank").drop("_rank").withColumn("synthetic", F.lit(True))
    return originals.unionByName(copies)
