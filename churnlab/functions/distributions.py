"""Normal, Kolmogorov, chi-squared and F distribution functions.

Column versions run inside Spark expressions (per row or per feature); the plain-float versions finish tests on
rows already aggregated to one per feature. Approximations are the published ones named beside each function.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chebyshev fit of erfc with fractional error below 1.2e-7 everywhere (Numerical Recipes, "erfcc"):
# erfc(z) = t exp(-z^2 + P(t)), t = 1 / (1 + z / 2), P's coefficients from degree 0 to 9.
ERFC_COEFFS = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398,
               1.48851587, -0.82215223, 0.17087277]

# Rational approximation of the inverse normal CDF by P. J. Acklam (relative error below 1.15e-9):
# central-region numerator a, denominator b; tail numerator c, denominator d; tail cut-off P_LOW.
ACKLAM_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02, 1.383577518672690e+02,
            -3.066479806614716e+01, 2.506628277459239e+00]
ACKLAM_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02, 6.680131188771972e+01,
            -1.328068155288572e+01]
ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00, -2.549732539343734e+00,
            4.374664141464968e+00, 2.938163982698783e+00]
ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
ACKLAM_P_LOW = 0.02425


def _horner(coeffs: list[float], x):
    """coeffs[0] x^(n-1) + ... + coeffs[-1], for Columns or floats."""
    acc = coeffs[0] * (x * 0 + 1) if isinstance(x, Column) else coeffs[0]
    for c in coeffs[1:]:
        acc = acc * x + c
    return acc


def log_erfc_col(z: Column) -> Column:
    """ln erfc(z) for z >= 0, accurate deep into the tail (no underflow)."""
    t = F.lit(1.0) / (F.lit(1.0) + z / F.lit(2.0))
    poly = _horner(list(reversed(ERFC_COEFFS)), t)
    return F.log(t) - z * z + poly


def log_norm_cdf_col(x: Column) -> Column:
    """ln Phi(x) for any x: ln(erfc(-x / sqrt 2) / 2) below 0, ln(1 - erfc(x / sqrt 2) / 2) above."""
    r2 = math.sqrt(2.0)
    low = log_erfc_col(-x / F.lit(r2)) - F.lit(math.log(2.0))
    high = F.log1p(-F.exp(log_erfc_col(x / F.lit(r2))) / F.lit(2.0))
    return F.when(x < 0, low).otherwise(high)


def norm_cdf_col(x: Column) -> Column:
    return F.exp(log_norm_cdf_col(x))


def norm_ppf_col(p: Column) -> Column:
    """Inverse standard normal CDF (Acklam), for 0 < p < 1."""
    q = p - F.lit(0.5)
    r = q * q
    central = _horner(ACKLAM_A, r) * q / (_horner(ACKLAM_B, r) * r + F.lit(1.0))
    tail_low = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _horner(ACKLAM_C, tail_low) / (_horner(ACKLAM_D, tail_low) * tail_low + F.lit(1.0))
    tail_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_horner(ACKLAM_C, tail_high) / (_horner(ACKLAM_D, tail_high) * tail_high + F.lit(1.0))
    return (F.when(p < F.lit(ACKLAM_P_LOW), low).when(p > F.lit(1 - ACKLAM_P_LOW), high).otherwise(central))


def kolmogorov_q_col(x: Column, terms: int = 100) -> Column:
    """Kolmogorov tail Q(x) = 2 sum_{j>=1} (-1)^(j-1) exp(-2 j^2 x^2).

    Below x = 1 the equal theta-function form 1 - sqrt(2 pi)/x sum exp(-(2k-1)^2 pi^2 / (8 x^2)) is used, which
    converges fast where the alternating series does not.
    """
    js = F.sequence(F.lit(1), F.lit(terms))
    series = F.lit(2.0) * F.aggregate(js, F.lit(0.0), lambda acc, j: acc + F.when(j % 2 == 1, F.lit(1.0)).otherwise(
        F.lit(-1.0)) * F.exp(F.lit(-2.0) * j * j * x * x))
    theta = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / x * F.aggregate(
        js, F.lit(0.0), lambda acc, k: acc + F.exp(-((F.lit(2) * k - 1) ** 2) * F.lit(math.pi ** 2) / (F.lit(8.0) * x * x)))
    q = F.when(x <= 0, F.lit(1.0)).when(x < 1, theta).otherwise(series)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), q))


# ---- plain-float helpers for results already reduced to one row per feature ----

def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_sf(x: float) -> float:
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    return NormalDist().inv_cdf(p)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def gammainc_upper(s: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(s, x): series below s + 1, continued fraction above."""
    if x <= 0:
        return 1.0
    ln_front = -x + s * math.log(x) - math.lgamma(s)
    if x < s + 1.0:
        term = total = 1.0 / s
        ap = s
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 3e-16:
                break
        return max(0.0, 1.0 - total * math.exp(ln_front))
    tiny = 1e-300
    b = x + 1.0 - s
    c, d = 1.0 / tiny, 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - s)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 3e-16:
            break
    return math.exp(ln_front) * h


def chi2_sf(x: float, df: float) -> float:
    return gammainc_upper(df / 2.0, x / 2.0)
