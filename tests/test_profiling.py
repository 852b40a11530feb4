"""Profiling jobs against DuckDB statements, and brute-force NumPy checks where SQL lacks the functions."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from churnlab.plans import profiling as PR
from churnlab.sources.snapshot import CURRENT_ROWS_SQL
from helpers import assert_same, duck

CASES = [(PR.central_tendency, PR.CENTRAL_TENDENCY_SQL), (PR.histogram, PR.HISTOGRAM_SQL),
         (PR.box_stats, PR.BOX_STATS_SQL), (PR.column_histograms, PR.COLUMN_HISTOGRAMS_SQL),
         (PR.correlation_matrix, PR.CORRELATION_MATRIX_SQL), (PR.per_column_mean, PR.PER_COLUMN_MEAN_SQL),
         (PR.correlated_columns, PR.CORRELATED_COLUMNS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, tol=1e-6)


def _values(data_dir, column):
    sql = f"WITH {CURRENT_ROWS_SQL} SELECT CAST({column} AS DOUBLE) FROM cur WHERE foto_mes = 202009 AND {column} IS NOT NULL"
    return np.array([r[0] for r in duck(data_dir, sql)[1]])


def test_kernel_density_brute_force(spark, sf001):
    v = _values(sf001, "cliente_edad")
    n = len(v)
    q1, q3 = np.quantile(v, [0.25, 0.75])
    h = 0.9 * min(v.std(ddof=1), (q3 - q1) / 1.34) * n ** -0.2
    grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 512)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = sorted((r.x, r.density) for r in PR.kernel_density(spark, sf001).collect())
    assert len(got) == 512
    np.testing.assert_allclose([g[0] for g in got], grid, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose([g[1] for g in got], dens, rtol=1e-7, atol=1e-12)


def test_qq_points_brute_force(spark, sf001):
    rows = PR.qq_points(spark, sf001).collect()
    for column in ("mcuentas_saldo", "ctrx_quarter"):
        v = _values(sf001, column)
        z = np.sort((v - v.mean()) / v.std(ddof=1))
        n = len(z)
        a = 3 / 8 if n <= 10 else 0.5
        theo = [NormalDist().inv_cdf((i - a) / (n + 1 - 2 * a)) for i in range(1, n + 1)]
        mine = sorted((r.i, r.theoretical, r.sample, r.slope, r.intercept) for r in rows if r.feature == column)
        assert [m[0] for m in mine] == list(range(1, n + 1))
        np.testing.assert_allclose([m[1] for m in mine], theo, rtol=1e-8)
        np.testing.assert_allclose([m[2] for m in mine], z, rtol=1e-9, atol=1e-12)
        q1, q3 = np.quantile(z, [0.25, 0.75])
        z1, z3 = NormalDist().inv_cdf(0.25), NormalDist().inv_cdf(0.75)
        slope = (q3 - q1) / (z3 - z1)
        assert mine[0][3] == pytest.approx(slope, rel=1e-9)
        assert mine[0][4] == pytest.approx(q1 - slope * z1, rel=1e-9, abs=1e-12)


def test_per_column_apply_keeps_all_null_columns(spark):
    from pyspark.sql import functions as F
    from churnlab.plans.profiling import per_column_apply
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    got = {r["feature"]: r["mean"] for r in per_column_apply(df, ["a", "b"], F.avg, "mean").collect()}
    assert got == {"a": 2.0, "b": None}
