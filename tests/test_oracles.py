"""Each query against a SQL statement of the same result, run on DuckDB over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from rarebird.plans import evaluation as E
from rarebird.plans import preparation as R
from rarebird.plans import profiling as P
from tests.helpers import assert_same, duck_rows, spark_rows

CASES = [
    ("table_shape", P.table_shapes, P.TABLE_SHAPE_SQL),
    ("value_counts", P.label_and_category_counts, P.VALUE_COUNTS_SQL),
    ("class_balance", P.class_balances, P.CLASS_BALANCE_SQL),
    ("describe_categorical", P.categorical_summary, P.DESCRIBE_CATEGORICAL_SQL),
    ("missing_counts", P.missing_value_counts, P.MISSING_COUNTS_SQL),
    ("distinct_counts", P.distinct_value_counts, P.DISTINCT_COUNTS_SQL),
    ("roles_by_cardinality", P.cardinality_roles, P.ROLES_BY_CARDINALITY_SQL),
    ("dedupe_applications", P.deduplicated_applications, P.DEDUPE_SQL),
    ("drop_negative_rows", P.without_negative_device_emails, P.DROP_NEGATIVE_SQL),
    ("roc_curve", E.roc_curves, E.ROC_CURVE_SQL),
    ("roc_auc", E.roc_aucs, E.ROC_AUC_SQL),
    ("average_precision", E.average_precisions, E.AVERAGE_PRECISION_SQL),
    ("threshold_at_fpr", E.thresholds_at_fpr, E.THRESHOLD_AT_FPR_SQL),
    ("apply_threshold", E.flagged_applications, E.APPLY_THRESHOLD_SQL),
    ("confusion_matrix", E.confusion_matrices, E.CONFUSION_SQL),
    ("binary_metrics", E.binary_metric_table, E.BINARY_METRICS_SQL),
    ("classification_report", E.classification_reports, E.CLASSIFICATION_REPORT_SQL),
    ("evaluate_classifier", E.classifier_evaluations, E.EVALUATE_CLASSIFIER_SQL),
    ("model_comparison_report", E.model_comparison, E.MODEL_COMPARISON_SQL),
    ("fold_summary", E.trial_fold_summary, E.FOLD_SUMMARY_SQL),
    ("search_leaderboard", E.search_leaderboards, E.SEARCH_LEADERBOARD_SQL),
    ("sample_rows", R.sampled_applications, R.SAMPLE_ROWS_SQL),
    ("stratified_sample", R.stratified_applications_sample, R.STRATIFIED_SAMPLE_SQL),
    ("train_test_split", R.applications_train_test, R.TRAIN_TEST_SPLIT_SQL),
    ("stratified_split", R.applications_stratified_split, R.STRATIFIED_SPLIT_SQL),
    ("stratified_kfold", R.applications_folds, R.STRATIFIED_KFOLD_SQL),
    ("random_undersample", R.undersampled_applications, R.RANDOM_UNDERSAMPLE_SQL),
    ("string_index", R.category_vocabulary, R.STRING_INDEX_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, duck, name, query, sql):
    df = query(spark, sf001)
    cols = [c for c in df.columns if c not in ("submitted_at", "loaded_at", "params")]
    assert_same(spark_rows(df, cols), duck_rows(duck, sql, cols))
