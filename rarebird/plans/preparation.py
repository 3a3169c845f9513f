"""Sampling, splitting, encoding, scaling and feature scoring of the applications.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame over
the deduplicated applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.functions.columns import (
    LABEL,
    feature_categorical_columns,
    feature_numeric_columns,
)
from rarebird.functions.hashing import uniform_sql
from rarebird.operators import features as FE
from rarebird.operators import profile as P
from rarebird.operators import sampling as S
from rarebird.operators import selection as X
from rarebird.sources.tables import ID, applications

SEED = 42
APPS_CTE = "apps AS (SELECT DISTINCT ON (application_id) * FROM account_applications)"


def sampled_applications(spark: SparkSession, data_dir: str, fraction: float = 0.3) -> DataFrame:
    """Bernoulli 30% sample of the applications (seed 42), all columns."""
    return S.sample_rows(applications(spark, data_dir), ID, fraction, SEED)


SAMPLE_ROWS_SQL = f"WITH {APPS_CTE} SELECT * FROM apps WHERE {uniform_sql('application_id', SEED, 'sample')} < 0.3"


def stratified_applications_sample(spark: SparkSession, data_dir: str, fraction: float = 0.10) -> DataFrame:
    """10% of each fraud_bool class, drawn independently per row (seed 42)."""
    return S.stratified_sample(applications(spark, data_dir), ID, LABEL, fraction, SEED)


STRATIFIED_SAMPLE_SQL = (
    f"WITH {APPS_CTE} SELECT * FROM apps WHERE {uniform_sql('application_id', SEED, 'stratified')} < 0.1"
)


def applications_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled split with exactly ceil(25%) of the applications in 'test'."""
    df = applications(spark, data_dir).select(ID, LABEL)
    return S.train_test_split(df, ID, 0.25, SEED)


TRAIN_TEST_SPLIT_SQL = f"""WITH {APPS_CTE},
r AS (SELECT application_id, fraud_bool,
        row_number() OVER (ORDER BY {uniform_sql('application_id', SEED, 'split')}, application_id) AS rn,
        COUNT(*) OVER () AS n FROM apps)
SELECT application_id, fraud_bool, CASE WHEN rn <= ceil(0.25 * n) THEN 'test' ELSE 'train' END AS part FROM r
"""


def applications_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """25% test split keeping each class's share (largest-remainder quotas)."""
    df = applications(spark, data_dir).select(ID, LABEL)
    return S.stratified_split(df, ID, LABEL, 0.25, SEED)


STRATIFIED_SPLIT_SQL = f"""WITH {APPS_CTE},
tot AS (SELECT COUNT(*) AS n, ceil(0.25 * COUNT(*)) AS nt FROM apps),
cls AS (SELECT fraud_bool, COUNT(*) AS nc FROM apps GROUP BY 1),
q AS (SELECT fraud_bool, nt * nc / n AS ex, floor(nt * nc / n) AS fl FROM cls CROSS JOIN tot),
extra AS (SELECT (SELECT nt FROM tot) - SUM(fl) AS k FROM q),
quota AS (SELECT fraud_bool, fl + CASE WHEN row_number() OVER (ORDER BY ex - fl DESC, CAST(fraud_bool AS VARCHAR))
                                      <= (SELECT k FROM extra) THEN 1 ELSE 0 END AS quota FROM q),
r AS (SELECT application_id, fraud_bool, row_number() OVER (PARTITION BY fraud_bool
        ORDER BY {uniform_sql('application_id', SEED, 'stratified_split')}, application_id) AS rn FROM apps)
SELECT application_id, fraud_bool, CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS part
FROM r JOIN quota USING (fraud_bool)
"""


def applications_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds with per-class sizes within one of each other."""
    df = applications(spark, data_dir).select(ID, LABEL)
    return S.stratified_kfold(df, ID, LABEL, 5, SEED)


STRATIFIED_KFOLD_SQL = f"""WITH {APPS_CTE}
SELECT application_id, fraud_bool,
  CAST((row_number() OVER (PARTITION BY fraud_bool
        ORDER BY {uniform_sql('application_id', SEED, 'kfold')}, application_id) - 1) % 5 AS INTEGER) AS fold
FROM apps
"""


def undersampled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud plus an equal number of random legitimate applications."""
    df = applications(spark, data_dir).select(ID, LABEL)
    return S.random_undersample(df, ID, LABEL, 1, SEED).select(ID, LABEL)


RANDOM_UNDERSAMPLE_SQL = f"""WITH {APPS_CTE},
r AS (SELECT application_id, fraud_bool,
        row_number() OVER (PARTITION BY fraud_bool
          ORDER BY {uniform_sql('application_id', SEED, 'undersample')}, application_id) AS rn FROM apps)
SELECT application_id, fraud_bool FROM r
WHERE fraud_bool = 1 OR rn <= (SELECT COUNT(*) FROM apps WHERE fraud_bool = 1)
"""


def oversampled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application plus random fraud copies (with replacement) up to 1:1."""
    df = applications(spark, data_dir).select(ID, LABEL)
    return S.random_oversample(df, ID, LABEL, 1, SEED).select(ID, LABEL, "synthetic")


# ------------------------------------------------------------------ encoding


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category → index per categorical column, most frequent first."""
    df = applications(spark, data_dir)
    return FE.vocabulary(df, feature_categorical_columns(df))


STRING_INDEX_SQL = f"""WITH {APPS_CTE},
long AS (
  SELECT 'payment_type' AS column_name, payment_type AS value FROM apps
  UNION ALL SELECT 'employment_status', employment_status FROM apps
  UNION ALL SELECT 'housing_status', housing_status FROM apps
  UNION ALL SELECT 'source', source FROM apps
  UNION ALL SELECT 'device_os', device_os FROM apps),
vc AS (SELECT column_name, value, COUNT(*)::BIGINT AS count FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INTEGER) AS index, count,
  CAST(COUNT(*) OVER (PARTITION BY column_name) AS INTEGER) AS k
FROM vc
"""


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vectors of the five categorical values; null or unseen → zeros."""
    df = applications(spark, data_dir, materialize=True)
    cats = feature_categorical_columns(df)
    from pyspark.ml.feature import OneHotEncoder, StringIndexer
    from pyspark.ml.functions import vector_to_array

    idx = [f"{c}_index" for c in cats]
    vec = [f"{c}_vec" for c in cats]
    indexer = StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc")
    model = indexer.fit(df)
    encoded = OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True).fit(model.transform(df))
    out = encoded.transform(model.transform(df))
    return out.select(ID, *[vector_to_array(F.col(v)).alias(v) for v in vec])


def dummy_encoded_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns replaced by ``<column>_<value>`` indicators, placed last."""
    df = applications(spark, data_dir, materialize=True)
    return FE.dummy_columns(df, feature_categorical_columns(df))


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric feature rescaled to [0, 1]; a constant gives 0.5."""
    df = applications(spark, data_dir, materialize=True)
    cols = feature_numeric_columns(df)
    exprs = FE.minmax_exprs(df, cols)
    return df.select(ID, *[exprs[c].alias(c) for c in cols])


def standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric feature to mean 0, sample std 1; a constant gives 0."""
    df = applications(spark, data_dir, materialize=True)
    cols = feature_numeric_columns(df)
    exprs = FE.standard_exprs(df, cols)
    return df.select(ID, *[exprs[c].alias(c) for c in cols])


def many_valued_numeric(df: DataFrame) -> list[str]:
    """Numeric features with 10 or more distinct values, in schema order."""
    return P.numeric_by_cardinality(df, feature_numeric_columns(df))


# Features of many values.  They are named, so that the result's columns don't depend on the data.
SCALED = (
    "name_email_similarity", "prev_address_months_count", "current_address_months_count", "days_since_request",
    "intended_balcon_amount", "zip_count_4w", "velocity_6h", "velocity_24h", "velocity_4w", "bank_branch_count_8w",
    "date_of_birth_distinct_emails_4w", "credit_risk_score", "bank_months_count", "session_length_in_minutes",
)


def scaled_many_valued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Many-valued numerics min-max scaled into leading ``scaled__`` columns."""
    df = applications(spark, data_dir, materialize=True)
    return FE.scale_columns(df, SCALED, ID)


# ---------------------------------------------------------------- selection


def chi2_table(df: DataFrame) -> DataFrame:
    """Chi-squared scores after dropping rows with a negative device email count."""
    kept = S.drop_negative_rows(df, "device_distinct_emails_8w")
    feats = X.chi2_features(kept, feature_numeric_columns(kept), feature_categorical_columns(kept))
    return X.chi2_scores(kept, LABEL, feats)


def chi2_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-form chi-squared score and p-value of each few-valued feature."""
    return chi2_table(applications(spark, data_dir, materialize=True))


def best_chi2_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 features with the highest chi-squared scores, in input order."""
    return X.select_k_best(chi2_table(applications(spark, data_dir, materialize=True)), 15)


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features with missing values filled by chained linear regressions."""
    from rarebird.operators.impute import apply_imputer, fit_iterative_imputer

    df = applications(spark, data_dir, materialize=True)
    cols = feature_numeric_columns(df)
    model = fit_iterative_imputer(df, cols, max_iter=10, tol=1e-3)
    return apply_imputer(df, model, [ID])
