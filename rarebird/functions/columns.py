"""Column roles of a table, decided from its schema.

The applications table carries an id, a branch code, a free-text device
string and the label besides its features; these helpers name the feature
columns in schema order so no job hard-codes the feature list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)

# Columns of the applications that are keys, labels or free text, not features.
ID_COLUMNS = ("application_id", "branch_id")
LABEL = "fraud_bool"
FREE_TEXT = ("user_agent",)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def feature_numeric_columns(df: DataFrame) -> list[str]:
    """The numeric features: every numeric column except ids and the label."""
    return numeric_columns(df, (*ID_COLUMNS, LABEL))


def feature_categorical_columns(df: DataFrame) -> list[str]:
    """The categorical features: string columns except free text."""
    return string_columns(df, FREE_TEXT)


def present(df: DataFrame, name: str) -> Column:
    """True when the value is neither null nor (for floating types) NaN."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if is_floating(dtype):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def missing(df: DataFrame, name: str) -> Column:
    return ~present(df, name)


def clean_value(df: DataFrame, name: str) -> Column:
    """The value as double, or null when missing (null or NaN)."""
    return F.when(present(df, name), F.col(name).cast("double"))


def type_name(dtype: T.DataType) -> str:
    """Spark type name as written in a schema string, e.g. ``timestamp_ntz``."""
    return dtype.simpleString()
