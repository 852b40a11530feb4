"""Run evaluation jobs against DuckDB statements of the same results."""

import pytest

from churnlab.plans import evaluation as E
from helpers import assert_same

CASES = [
    ("threshold_profit_sweep", E.THRESHOLD_PROFIT_SWEEP_SQL),
    ("confusion_counts", E.CONFUSION_COUNTS_SQL),
    ("confusion_matrix", E.CONFUSION_MATRIX_SQL),
    ("fbeta", E.FBETA_SQL),
    ("campaign_gain", E.CAMPAIGN_GAIN_SQL),
    ("thresholded_fbeta_metric", E.THRESHOLDED_FBETA_METRIC_SQL),
    ("gain_at_threshold", E.GAIN_AT_THRESHOLD_SQL),
    ("roc_curve", E.ROC_CURVE_SQL),
    ("roc_auc", E.ROC_AUC_SQL),
    ("youden_threshold", E.YOUDEN_THRESHOLD_SQL),
    ("max_auc_threshold", E.MAX_AUC_THRESHOLD_SQL),
    ("min_fn_threshold", E.MIN_FN_THRESHOLD_SQL),
    ("outcome_tags", E.OUTCOME_TAGS_SQL),
    ("overfit_report", E.OVERFIT_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(E, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_odd_tables(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same(getattr(E, name)(spark, odd), odd, sql)
