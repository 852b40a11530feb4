"""Statistical tests against direct NumPy computations on the same rows."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from churnlab.functions import distributions as D
from churnlab.plans import stats as ST
from churnlab.sources.snapshot import CURRENT_ROWS_SQL
from helpers import duck

COLS = ST.TEST_COLUMNS


def _rows(data_dir, labelled):
    cond = " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ('nan', '-nan')" for c in COLS)
    extra = "AND target IS NOT NULL" if labelled else ""
    sql = f"WITH {CURRENT_ROWS_SQL} SELECT target, {', '.join(f'CAST({c} AS DOUBLE)' for c in COLS)} FROM cur " \
          f"WHERE foto_mes = 202009 {extra} AND {cond}"
    return np.array(duck(data_dir, sql)[1], dtype=float)


def test_distribution_tails_match_tables():
    assert D.f_sf(2.4626, 4, 100) == pytest.approx(0.05, abs=2e-4)
    assert D.chi2_sf(18.307, 10) == pytest.approx(0.05, abs=1e-4)
    assert D.chi2_sf(3.841, 1) == pytest.approx(0.05, abs=1e-4)


def test_hotelling_and_box_m(spark, sf001):
    data = _rows(sf001, True)
    g1, g0 = data[data[:, 0] == 1, 1:], data[data[:, 0] == 0, 1:]
    n1, n0, p = len(g1), len(g0), len(COLS)
    s1, s0 = np.cov(g1, rowvar=False), np.cov(g0, rowvar=False)
    sp = ((n1 - 1) * s1 + (n0 - 1) * s0) / (n1 + n0 - 2)
    d = g1.mean(0) - g0.mean(0)
    t2 = n1 * n0 / (n1 + n0) * d @ np.linalg.solve(sp, d)
    row = ST.hotelling_t2(spark, sf001).first()
    assert row.t2 == pytest.approx(t2, rel=1e-6)
    assert row.df1 == p and row.df2 == n1 + n0 - p - 1
    box = ST.box_m(spark, sf001).first()
    assert box.df == 10
    dets = [np.linalg.det(sp), np.linalg.det(s1), np.linalg.det(s0)]
    if min(dets) <= 0:
        assert box.m is None and box.p_value is None
    else:
        m = (n1 + n0 - 2) * np.log(dets[0]) - (n1 - 1) * np.log(dets[1]) - (n0 - 1) * np.log(dets[2])
        assert box.m == pytest.approx(m, rel=1e-6)
        assert 0 <= box.p_value <= 1


def test_box_m_on_two_made_up_groups(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), *map(float, rng.normal(size=4) * (1 + g))) for g in (0, 1) for _ in range(200)]
    df = spark.createDataFrame(rows, "target int, " + ", ".join(f"{c} double" for c in COLS))
    from churnlab.operators.stats import box_m_test, group_moments
    r = box_m_test(group_moments(df, "target", COLS))
    assert r["p_value"] < 1e-6


def _swilk(x):
    """Royston's Shapiro-Wilk written directly on a sorted array."""
    x = np.sort(x)
    n = len(x)
    m = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    summ2 = (m ** 2).sum()
    u = 1 / math.sqrt(n)
    a = m / math.sqrt(summ2)
    an = -2.706056 * u ** 5 + 4.434685 * u ** 4 - 2.071190 * u ** 3 - 0.147981 * u ** 2 + 0.221157 * u + a[-1]
    an1 = -3.582633 * u ** 5 + 5.682633 * u ** 4 - 1.752461 * u ** 3 - 0.293762 * u ** 2 + 0.042981 * u + a[-2]
    phi = (summ2 - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
    a = m / math.sqrt(phi)
    a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    w = (a @ x) ** 2 / ((x - x.mean()) ** 2).sum()
    ln = math.log(n)
    mu = 0.0038915 * ln ** 3 - 0.083751 * ln ** 2 - 0.31082 * ln - 1.5861
    sigma = math.exp(0.0030302 * ln ** 2 - 0.082676 * ln - 0.4803)
    return w, 1 - NormalDist().cdf((math.log(1 - w) - mu) / sigma)


def test_shapiro_matches_direct_formula(spark, sf001):
    data = _rows(sf001, False)
    got = {r.feature: r for r in ST.shapiro_by_column(spark, sf001).collect()}
    for k, c in enumerate(COLS):
        w, p = _swilk(data[:, k + 1])
        assert got[c].n == len(data)
        assert got[c].w == pytest.approx(w, abs=1e-6)
        assert got[c].p_value == pytest.approx(p, abs=1e-6)


def test_shapiro_of_normal_sample_is_near_one(spark):
    rng = np.random.default_rng(3)
    long = spark.createDataFrame([("z", float(v)) for v in rng.normal(size=400)], "feature string, value double")
    from churnlab.operators.stats import shapiro_table
    (_, n, w, p), = shapiro_table(long)
    assert n == 400 and w > 0.99 and p > 0.01


def test_anderson_darling_matches_direct_formula(spark, sf001):
    data = _rows(sf001, False)
    got = {r.feature: r for r in ST.anderson_darling(spark, sf001).collect()}
    for k, c in enumerate(COLS):
        x = np.sort(data[:, k + 1])
        n = len(x)
        z = np.array([NormalDist().cdf(v) for v in (x - x.mean()) / x.std(ddof=1)])
        i = np.arange(1, n + 1)
        with np.errstate(divide="ignore"):
            a2 = -n - np.mean((2 * i - 1) * (np.log(z) + np.log(1 - z[::-1])))
        if np.isfinite(a2):
            assert got[c].a2 == pytest.approx(a2, rel=1e-6)
        assert 0 <= got[c].p_value <= 1


def test_shapiro_multivariate_runs(spark, sf001):
    row = ST.shapiro_multivariate(spark, sf001).first()
    assert row.n > 3 and 0 < row.w <= 1 and 0 <= row.p_value <= 1
