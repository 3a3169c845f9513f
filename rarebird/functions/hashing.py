"""Repeatable per-row randomness.

``sample(seed=…)`` and ``randomSplit`` depend on how rows are partitioned, so
the same seed gives different rows after a repartition.  Every random choice
in the library instead derives from the row's own key:

    u(id) = first 8 hex digits of md5("<seed>:<purpose>:<id>") / 2**32

which is uniform on [0, 1), independent of partitioning, and reproducible in
plain SQL (DuckDB and Spark agree).  ``purpose`` keeps different operators
(sampling, splitting, folds) from drawing correlated values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_bits(key: Column | str, seed: int, purpose: str) -> Column:
    """The 32-bit integer ``u(id)`` is made from, as a bigint."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(key: Column | str, seed: int, purpose: str) -> Column:
    """A uniform draw in [0, 1) tied to ``key``."""
    return hash_bits(key, seed, purpose) / F.lit(TWO_POW_32)


def uniform_sql(key_sql: str, seed: int, purpose: str) -> str:
    """The same draw as a DuckDB SQL expression, for oracle queries."""
    return (
        f"(('0x' || substr(md5('{seed}:{purpose}:' || CAST({key_sql} AS VARCHAR)), 1, 8))"
        f"::BIGINT / {TWO_POW_32})"
    )
