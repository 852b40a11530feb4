"""Statistical tests on DataFrames: Hotelling's two-sample T^2, Box's M, Shapiro-Wilk and Anderson-Darling.

Spark computes the moments, ranks and sums over all rows; what reaches the driver is one small row per group or
feature (means and covariances, or a handful of sums), where the closed-form finish runs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions import distributions as D
from churnlab.operators.drift import long_values
from churnlab.operators.ranking import expand_ranks, value_ranks

# Royston (1992) polynomial corrections of the two most extreme Shapiro-Wilk coefficients, in powers of
# 1/sqrt(n) from degree 0 to 5 (AS R94).
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Royston's normalising transform of W: small samples (4 <= n <= 11) use gamma = G0 + G1 n with polynomials C3, C4
# in n; larger samples use polynomials C5, C6 in ln n. Coefficients from degree 0 upwards.
SW_G = [-2.273, 0.459]
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_MAX_N = 5000


def _poly(coeffs: list[float], x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(coeffs))


def group_moments(df: DataFrame, group: str, columns: list[str]) -> dict:
    """Per group value: row count, mean vector and sample covariance matrix, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c_{a}__{b}"))
    out = {}
    for row in df.groupBy(group).agg(*aggs).collect():
        p = len(columns)
        cov = np.zeros((p, p))
        for i, a in enumerate(columns):
            for j, b in enumerate(columns[i:], start=i):
                cov[i, j] = cov[j, i] = row[f"c_{a}__{b}"]
        out[row[group]] = (row["n"], np.array([row[f"m_{c}"] for c in columns]), cov)
    return out


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond).select(*[F.col(c).cast("double").alias(c) for c in columns], *[
        c for c in df.columns if c not in columns])


def hotelling_two_sample(moments: dict, first, second) -> dict:
    """T², its F value and p-value; all None if one of the groups has no rows."""
    if first not in moments or second not in moments:
        return dict.fromkeys(("t2", "f", "df1", "df2", "p_value"))
    n1, m1, s1 = moments[first]
    n0, m0, s0 = moments[second]
    p = len(m1)
    # A group of one row has no covariance and no weight in the pooled one.
    pooled = sum((n - 1) * s for n, s in ((n1, s1), (n0, s0)) if n > 1) / (n1 + n0 - 2)
    diff = m1 - m0
    t2 = float(n1 * n0 / (n1 + n0) * diff @ np.linalg.solve(pooled, diff))
    n = n1 + n0
    f = (n - p - 1) / ((n - 2) * p) * t2
    return {"t2": t2, "f": float(f), "df1": int(p), "df2": int(n - p - 1), "p_value": float(D.f_sf(f, p, n - p - 1))}


def hotelling_one_sample(n: int, mean: np.ndarray, cov: np.ndarray) -> dict:
    """T² of the hypothesis that the mean vector is zero, with its F value and p-value; None if there are too few rows or their
    covariance is singular. Columns are first scaled to unit variance, so their units don't decide what counts as singular."""
    p = len(mean)
    out = {"n": int(n), "t2": None, "f": None, "df1": p, "df2": int(n - p), "p_value": None}
    spread = np.sqrt(np.diag(cov))
    if n <= p or not np.isfinite(cov).all() or not spread.all():
        return out
    scaled = cov / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < 1e-12:
        return out
    m = mean / spread
    t2 = float(n * m @ np.linalg.inv(scaled) @ m)
    f = (n - p) / (p * (n - 1)) * t2
    return out | {"t2": t2, "f": f, "p_value": float(D.f_sf(f, p, n - p))}


def box_m_test(moments: dict) -> dict:
    groups = list(moments.values())
    g = len(groups)
    p = len(groups[0][1])
    n = sum(x[0] for x in groups)
    pooled = sum((x[0] - 1) * x[2] for x in groups) / (n - g)
    df = p * (p + 1) * (g - 1) // 2
    dets = [np.linalg.slogdet(pooled)] + [np.linalg.slogdet(x[2]) for x in groups]
    if any(sign <= 0 or not np.isfinite(logdet) for sign, logdet in dets):
        # A singular covariance (a column constant within a group) leaves the statistic undefined.
        return {"m": None, "chi2": None, "df": df, "p_value": None}
    m = (n - g) * dets[0][1] - sum((x[0] - 1) * d[1] for x, d in zip(groups, dets[1:]))
    c = (2 * p * p + 3 * p - 1) / (6 * (p + 1) * (g - 1)) * (sum(1 / (x[0] - 1) for x in groups) - 1 / (n - g))
    chi2 = (1 - c) * m
    return {"m": float(m), "chi2": float(chi2), "df": df, "p_value": float(D.chi2_sf(chi2, df))}


def shapiro_sums(long: DataFrame) -> DataFrame:
    """Per feature the sums Shapiro-Wilk needs, from exact ranks of all values: n, the sum of squared normal
    scores m_i, the score-weighted sum of the middle order statistics, the two lowest and two highest values,
    and the centred sum of squares."""
    ranks = value_ranks(long, ["feature"], "value")
    sizes = ranks.groupBy("feature").agg(F.sum("_n").alias("n"))
    per_rank = expand_ranks(ranks.join(sizes, "feature"))
    m = D.norm_ppf_col((F.col("i") - F.lit(0.375)) / (F.col("n") + F.lit(0.25)))
    inner = F.when(F.col("n") > 5, 3).otherwise(2)
    middle = (F.col("i") >= inner) & (F.col("i") <= F.col("n") + 1 - inner)
    sums = per_rank.groupBy("feature").agg(
        F.first("n").alias("n"), F.sum(m * m).alias("summ2"), F.sum(F.when(middle, m * F.col("value"))).alias("mid"),
        F.max(F.when(F.col("i") == 1, F.col("value"))).alias("x1"),
        F.max(F.when(F.col("i") == 2, F.col("value"))).alias("x2"),
        F.max(F.when(F.col("i") == F.col("n") - 1, F.col("value"))).alias("xn1"),
        F.max(F.when(F.col("i") == F.col("n"), F.col("value"))).alias("xn"))
    ssq = long.groupBy("feature").agg((F.var_samp("value") * (F.count(F.lit(1)) - 1)).alias("ssq"))
    return sums.join(ssq, "feature")


def shapiro_finish(row) -> tuple[float | None, float | None]:
    """W and its p-value (Royston 1992 / AS R94) from the per-feature sums."""
    n = int(row["n"])
    if n < 3 or row["ssq"] is None or row["ssq"] <= 0:
        return None, None
    if n == 3:
        a1 = math.sqrt(0.5)
        num = a1 * (row["xn"] - row["x1"])
    else:
        summ2 = row["summ2"]
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        m1 = D.norm_ppf((1 - 0.375) / (n + 0.25))
        m2 = D.norm_ppf((2 - 0.375) / (n + 0.25))
        a1 = _poly(SW_C1, rsn) - m1 / ssumm2
        if n > 5:
            a2 = -m2 / ssumm2 + _poly(SW_C2, rsn)
            fac = math.sqrt((summ2 - 2 * m1 * m1 - 2 * m2 * m2) / (1 - 2 * a1 * a1 - 2 * a2 * a2))
            num = a1 * (row["xn"] - row["x1"]) + a2 * (row["xn1"] - row["x2"]) + (row["mid"] or 0.0) / fac
        else:
            fac = math.sqrt((summ2 - 2 * m1 * m1) / (1 - 2 * a1 * a1))
            num = a1 * (row["xn"] - row["x1"]) + (row["mid"] or 0.0) / fac
    w = min(1.0, num * num / row["ssq"])
    if n > SW_MAX_N:
        return w, None
    if n == 3:
        return w, max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    y = math.log(1 - w) if w < 1 else -math.inf
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu, sigma = _poly(SW_C3, n), math.exp(_poly(SW_C4, n))
    else:
        ln = math.log(n)
        mu, sigma = _poly(SW_C5, ln), math.exp(_poly(SW_C6, ln))
    return w, D.norm_sf((y - mu) / sigma)


def anderson_darling_sums(long: DataFrame) -> DataFrame:
    """Per feature: n and sum_i [(2i - 1) ln z_i + (2n + 1 - 2i) ln(1 - z_i)] with z the normal CDF of the
    standardised order statistics; tied values share a block of ranks, summed in closed form."""
    moments = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("_m"),
                                          F.stddev_samp("value").alias("_s"))
    ranks = value_ranks(long, ["feature"], "value").join(moments, "feature")
    s = (F.col("value") - F.col("_m")) / F.when(F.col("_s") > 0, F.col("_s"))  # NULL for a constant column
    lo, hi, k, n = (F.col(c).cast("double") for c in ("_lo", "_hi", "_n", "n"))
    odd_sum = hi * hi - (lo - 1) * (lo - 1)
    rev_sum = k * (2 * n + 1) - (hi * (hi + 1) - (lo - 1) * lo)
    term = odd_sum * D.log_norm_cdf_col(s) + rev_sum * D.log_norm_cdf_col(-s)
    return ranks.groupBy("feature").agg(F.first("n").alias("n"), F.sum(term).alias("s"))


def anderson_darling_finish(n: int, s: float | None) -> tuple[float | None, float | None]:
    """The statistic and its p-value; both None for a constant column."""
    if s is None:
        return None, None
    a2 = -n - s / n
    aa = a2 * (1 + 0.75 / n + 2.25 / (n * n))
    if aa < 0.2:
        p = 1 - math.exp(-13.436 + 101.14 * aa - 223.73 * aa * aa)
    elif aa < 0.34:
        p = 1 - math.exp(-8.318 + 42.796 * aa - 59.938 * aa * aa)
    elif aa < 0.6:
        p = math.exp(0.9177 - 4.279 * aa - 1.38 * aa * aa)
    elif aa < 10:
        p = math.exp(1.2937 - 5.709 * aa + 0.0186 * aa * aa)
    else:
        p = 3.7e-24
    return a2, p


def shapiro_table(long: DataFrame) -> list[tuple]:
    out = []
    for row in shapiro_sums(long).collect():
        w, p = shapiro_finish(row)
        out.append((row["feature"], int(row["n"]), w, p))
    return out


def long_complete(df: DataFrame, columns: list[str]) -> DataFrame:
    return long_values(df, columns, null_as=None)
