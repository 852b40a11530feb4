"""Drift jobs against DuckDB statements, plus the worked examples of the two statistics."""

import math

import pytest
from pyspark.sql import functions as F

from churnlab.operators.drift import ks_test, psi, side_counts
from churnlab.plans import drift as DR
from helpers import assert_same

CASES = [(DR.ks_drift, DR.KS_DRIFT_SQL), (DR.psi_drift, DR.PSI_DRIFT_SQL), (DR.top_features, DR.TOP_FEATURES_SQL),
         (DR.drift_report, DR.DRIFT_REPORT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, tol=1e-6)


def _long(spark, a, b):
    rows = [("x", 1, float(v)) for v in a] + [("x", 2, float(v)) for v in b]
    return spark.createDataFrame(rows, "feature string, side int, value double")


def test_ks_worked_example(spark):
    row = ks_test(side_counts(_long(spark, [1, 2, 3, 4], [3, 4, 5, 6]))).first()
    assert row.d == pytest.approx(0.5)


def test_psi_worked_example(spark):
    # Baseline deciles of {1, 1, 1, 1, 1, 2, 2, 2, 2, 2} are 1 and 2: bins (-inf, 1], (1, 2], (2, inf).
    counts = side_counts(_long(spark, [1] * 5 + [2] * 5, [1] * 2 + [2] * 6))
    row = psi(counts).where(F.col("feature") == "x").first()
    # Shares (0.5, 0.5, floor) against (0.25, 0.75, floor): the empty third bin adds nothing.
    assert row.psi == pytest.approx(0.25 * math.log(3.0), rel=1e-9)
    assert row.psi_stable is False
