"""Profiling reports over the application tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the raw tables (views named like the tables);
the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.functions.columns import FREE_TEXT, ID_COLUMNS, LABEL, feature_numeric_columns, is_numeric
from rarebird.operators import profile as P
from rarebird.sources.tables import (
    APPLICATIONS,
    ID,
    LANDING,
    SCORES,
    TRIALS,
    applications,
    read_table,
)

INPUT_TABLES = (APPLICATIONS, LANDING, SCORES, TRIALS)

# Applications with one row per application_id (copies are identical).
APPS_CTE = "apps AS (SELECT DISTINCT ON (application_id) * FROM account_applications)"


def _ordered(df: DataFrame, pos: str = "_pos") -> DataFrame:
    return df.orderBy(pos).drop(pos)


def _input_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in INPUT_TABLES}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the four input tables, repeats included."""
    return P.table_shape(_input_tables(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT 'account_applications' AS table_name, COUNT(*)::BIGINT AS rows, 37 AS columns FROM account_applications
UNION ALL SELECT 'application_landing', COUNT(*)::BIGINT, 3 FROM application_landing
UNION ALL SELECT 'model_scores', COUNT(*)::BIGINT, 4 FROM model_scores
UNION ALL SELECT 'tuning_trials', COUNT(*)::BIGINT, 9 FROM tuning_trials
"""


def column_infos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count of every column of the four input tables."""
    return P.column_info(_input_tables(spark, data_dir))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every application column (NaN not counted)."""
    df = applications(spark, data_dir, materialize=True)
    return P.distinct_counts(df)


def approx_distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per column.

    ``rsd`` 0.04 gives 2^10 registers per column: a standard error of about
    3.3%, inside a 5% allowance, with buffers small enough to merge quickly.
    """
    df = applications(spark, data_dir)
    return P.distinct_counts(df, approx=True, rsd=0.04)


def _describe_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name != ID]


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact interpolated quartiles and max per numeric column."""
    df = applications(spark, data_dir, materialize=True)
    return _ordered(P.describe_numeric(df, _describe_columns(df)))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`numeric_summary` with sketch quartiles (rank error 1/10000)."""
    df = applications(spark, data_dir, materialize=True)
    return _ordered(P.describe_numeric(df, _describe_columns(df), approx=True, accuracy=10000))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, unique, top and freq of every text column."""
    df = applications(spark, data_dir)
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return _ordered(P.describe_categorical(df, cols))


DESCRIBE_CATEGORICAL_SQL = f"""
WITH {APPS_CTE},
names(column_name, pos) AS (VALUES ('payment_type', 1), ('employment_status', 2), ('housing_status', 3),
                                   ('source', 4), ('device_os', 5), ('user_agent', 6)),
long AS (
  SELECT 'payment_type' AS column_name, payment_type AS value FROM apps
  UNION ALL SELECT 'employment_status', employment_status FROM apps
  UNION ALL SELECT 'housing_status', housing_status FROM apps
  UNION ALL SELECT 'source', source FROM apps
  UNION ALL SELECT 'device_os', device_os FROM apps
  UNION ALL SELECT 'user_agent', user_agent FROM apps),
vc AS (SELECT column_name, value, COUNT(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM vc),
per AS (SELECT column_name, SUM(n) AS cnt, COUNT(*) AS uniq, MAX(CASE WHEN rn = 1 THEN value END) AS top,
               MAX(CASE WHEN rn = 1 THEN n END) AS freq FROM ranked GROUP BY column_name)
SELECT names.column_name, COALESCE(cnt, 0)::BIGINT AS count, COALESCE(uniq, 0)::BIGINT AS unique, top,
       freq::BIGINT AS freq
FROM names LEFT JOIN per USING (column_name)
"""

# Double columns of the applications: NaN counts as missing only there.
DOUBLE_COLUMNS = (
    "income", "name_email_similarity", "days_since_request", "intended_balcon_amount", "velocity_6h",
    "velocity_24h", "velocity_4w", "proposed_credit_limit", "session_length_in_minutes",
)

MISSING_COUNTS_SQL = f"""
WITH {APPS_CTE},
wide AS (SELECT fraud_bool AS _label, COLUMNS(*)::VARCHAR FROM apps),
long AS (FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (_label)))))
SELECT column_name,
  COUNT(*) FILTER (WHERE v IS NULL OR (v = 'nan' AND column_name IN {tuple(DOUBLE_COLUMNS)}))::BIGINT AS missing,
  COUNT(*) FILTER (WHERE _label = 0 AND (v IS NULL OR (v = 'nan' AND column_name IN {tuple(DOUBLE_COLUMNS)})))::BIGINT
    AS missing_legit,
  COUNT(*) FILTER (WHERE _label = 1 AND (v IS NULL OR (v = 'nan' AND column_name IN {tuple(DOUBLE_COLUMNS)})))::BIGINT
    AS missing_fraud
FROM long GROUP BY column_name
"""


DISTINCT_COUNTS_SQL = f"""
WITH {APPS_CTE},
wide AS (SELECT COLUMNS(*)::VARCHAR FROM apps),
long AS (FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name,
  COUNT(DISTINCT v) FILTER (WHERE NOT (v = 'nan' AND column_name IN {tuple(DOUBLE_COLUMNS)}))::BIGINT
    AS distinct_values
FROM long GROUP BY column_name
"""


VALUE_COUNT_COLUMNS = (
    LABEL, "device_distinct_emails_8w", "payment_type", "employment_status", "housing_status", "source", "device_os",
)


def label_and_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the label, device email count and categorical columns."""
    df = applications(spark, data_dir)
    return P.value_counts(df, VALUE_COUNT_COLUMNS)


VALUE_COUNTS_SQL = f"""
WITH {APPS_CTE},
long AS (
  SELECT 'fraud_bool' AS column_name, CAST(fraud_bool AS VARCHAR) AS value FROM apps
  UNION ALL SELECT 'device_distinct_emails_8w', CAST(device_distinct_emails_8w AS VARCHAR) FROM apps
  UNION ALL SELECT 'payment_type', payment_type FROM apps
  UNION ALL SELECT 'employment_status', employment_status FROM apps
  UNION ALL SELECT 'housing_status', housing_status FROM apps
  UNION ALL SELECT 'source', source FROM apps
  UNION ALL SELECT 'device_os', device_os FROM apps
), vc AS (
  SELECT column_name, value, COUNT(*)::BIGINT AS count FROM long WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank
FROM vc
"""


def class_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and share per fraud_bool class."""
    return P.class_balance(applications(spark, data_dir), LABEL)


CLASS_BALANCE_SQL = f"""
WITH {APPS_CTE}
SELECT fraud_bool, COUNT(*)::BIGINT AS rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM apps GROUP BY fraud_bool
"""


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null, or NaN in double columns) counts per column, overall and per class."""
    df = applications(spark, data_dir)
    return _ordered(P.missing_counts(df, LABEL))


def applications_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column: type, non-null, missing, distinct and numeric summary."""
    df = applications(spark, data_dir, materialize=True)
    types = [(i + 1, f.name, P.type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    names = spark.createDataFrame(types, "position int, column_name string, type string")
    return names.join(P.column_summary(P.value_table(df, df.columns)), "column_name").select(
        "position", "column_name", "type", "rows", "non_null", "missing", "distinct_values",
        "mean", "std", "min", "q1", "median", "q3", "max",
    ).orderBy("position")


def type_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature role of every application column from its type alone."""
    schema = read_table(spark, data_dir, APPLICATIONS).schema
    rows = P.roles_by_type(schema, LABEL, (*ID_COLUMNS, *FREE_TEXT))
    return spark.createDataFrame(rows, "position int, column_name string, type string, role string")


CARDINALITY_EXCLUDED = (*ID_COLUMNS, *FREE_TEXT, "submitted_at", "loaded_at", LABEL)


def cardinality_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each feature column from its distinct count (≥10 numeric, 2–9 categorical)."""
    df = applications(spark, data_dir, materialize=True)
    cols = [c for c in df.columns if c not in CARDINALITY_EXCLUDED]
    return P.roles_by_cardinality(df, cols)


ROLES_BY_CARDINALITY_SQL = f"""
WITH {APPS_CTE},
wide AS (SELECT COLUMNS(* EXCLUDE (application_id, branch_id, user_agent, submitted_at, loaded_at, fraud_bool))::VARCHAR
         FROM apps),
long AS (FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
d AS (SELECT column_name,
        COUNT(DISTINCT v) FILTER (WHERE NOT (v = 'nan' AND column_name IN {tuple(DOUBLE_COLUMNS)})) AS dv
      FROM long GROUP BY column_name)
SELECT column_name, dv::BIGINT AS distinct_values,
  CASE WHEN dv >= 10 THEN 'numeric' WHEN dv >= 2 THEN 'categorical' ELSE 'constant' END AS role
FROM d
"""


def _cardinality_numeric(df: DataFrame) -> list[str]:
    cols = [f.name for f in df.schema if f.name not in CARDINALITY_EXCLUDED and is_numeric(f.dataType)]
    return P.numeric_by_cardinality(df, cols)


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each many-valued feature within each fraud class."""
    df = applications(spark, data_dir, materialize=True)
    return P.class_box_stats(df, _cardinality_numeric(df), LABEL)


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel densities of each many-valued feature per fraud class."""
    df = applications(spark, data_dir, materialize=True)
    return P.class_density(df, _cardinality_numeric(df), LABEL)


def zero_variance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance and constant flag of each numeric feature."""
    df = applications(spark, data_dir)
    return _ordered(P.variance_filter(df, feature_numeric_columns(df)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric features, pairwise-complete rows."""
    df = applications(spark, data_dir, materialize=True)
    out = P.pearson_matrix(df, feature_numeric_columns(df))
    return out.orderBy("_pa", "_pb").drop("_pa", "_pb")


def correlated_feature_pairs(spark: SparkSession, data_dir: str, bound: float = 0.4) -> DataFrame:
    """Pairs of distinct numeric features with |r| at least ``bound``."""
    df = applications(spark, data_dir, materialize=True)
    out = P.pearson_matrix(df, feature_numeric_columns(df))
    return (
        out.where((F.col("_pa") < F.col("_pb")) & F.col("r").isNotNull() & (F.abs("r") >= bound))
        .orderBy("_pa", "_pb")
        .select("feature_a", "feature_b", "n", "r")
    )


def deduplicated_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application_id, every value unchanged."""
    return applications(spark, data_dir)


DEDUPE_SQL = "SELECT DISTINCT ON (application_id) * FROM account_applications"


def without_negative_device_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose device_distinct_emails_8w is null or at least 0."""
    from rarebird.operators.sampling import drop_negative_rows

    return drop_negative_rows(applications(spark, data_dir), "device_distinct_emails_8w")


DROP_NEGATIVE_SQL = f"""
WITH {APPS_CTE}
SELECT * FROM apps WHERE device_distinct_emails_8w IS NULL OR device_distinct_emails_8w >= 0
"""
