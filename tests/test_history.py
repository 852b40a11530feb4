"""Churn labels, history features, the leak screen, list changes and the one-sample test against SQL and NumPy."""

import numpy as np
import pytest

from churnlab.plans import history, runs, screening, stats
from churnlab.sources.snapshot import CURRENT_ROWS_SQL
from helpers import assert_same, duck

CASES = [(history.churn_labels, history.CHURN_LABELS_SQL), (history.customer_history_features, history.CUSTOMER_HISTORY_FEATURES_SQL),
         (screening.label_leak_screen, screening.LABEL_LEAK_SCREEN_SQL), (runs.contact_list_changes, runs.CONTACT_LIST_CHANGES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_labels_of_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(history.churn_labels(spark, odd), odd, history.CHURN_LABELS_SQL)


def test_history_never_bridges_a_missing_month(spark):
    rows = [(1, 201912, 2.0), (1, 202001, float("nan")), (1, 202003, 5.0), (2, 202003, float("inf"))]
    got = {(r[0], r[1]): tuple(r)[3:] for r in history.with_history(spark.createDataFrame(rows, "numero_de_cliente long, foto_mes int, x double"), ["x"]).collect()}
    assert got == {(1, 201912): (None, None, 2.0), (1, 202001): (2.0, -2.0, 1.0), (1, 202003): (None, None, 2.5), (2, 202003): (None, None, None)}


def test_one_sample_test_equals_numpy_and_ignores_units(spark, sf001):
    cols = stats.CHANGE_COLUMNS
    diffs = ", ".join(f"b.{c}::DOUBLE - a.{c}::DOUBLE" for c in cols)
    x = np.array(duck(sf001, f"WITH {CURRENT_ROWS_SQL} SELECT {diffs} FROM cur a JOIN cur b USING (numero_de_cliente) "
                             "WHERE a.foto_mes = 202009 AND b.foto_mes = 202011")[1], float)
    x = x[np.isfinite(x).all(axis=1)]
    got = stats.hotelling_one_sample(spark, sf001).first()
    mean, cov = x.mean(axis=0), np.cov(x.T)
    assert got["n"] == len(x) and got["t2"] == pytest.approx(len(x) * mean @ np.linalg.inv(cov) @ mean, rel=1e-6)
    scale = np.array([1e-6, 1.0, 1e6])
    same = stats.S.hotelling_one_sample(len(x), mean * scale, cov * np.outer(scale, scale))
    assert same["p_value"] == pytest.approx(got["p_value"], abs=1e-9)
    assert stats.S.hotelling_one_sample(3, mean, cov)["t2"] is None
    assert stats.S.hotelling_one_sample(50, mean, np.ones((3, 3)))["t2"] is None
