"""Pairwise-complete co-moments of many columns in one distributed pass.

Each task folds its rows into p x p sums with NumPy (counts of rows where both columns are present, shifted sums,
sums of squares and cross products); Spark adds the per-task matrices by cell. Work is O(rows x p^2) in
vectorised code, and the result is sized by the number of columns, never by rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Centred sums of squares below this share of the raw sum of squares are rounding noise.
RELATIVE_ZERO = 1e-10
CELL_SCHEMA = "i int, j int, n double, s1 double, s2 double, p double"


def _cells(columns: list[str], shift: np.ndarray):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(columns)
        n = np.zeros((k, k))
        s1 = np.zeros((k, k))
        s2 = np.zeros((k, k))
        pp = np.zeros((k, k))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan) - shift
            m = np.isfinite(x).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            s1 += x0.T @ m
            s2 += (x0 * x0).T @ m
            pp += x0.T @ x0
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"), "n": n.ravel(),
                            "s1": s1.ravel(), "s2": s2.ravel(), "p": pp.ravel()})
    return fold


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every pair (a before b in ``columns``) over rows where both are present and finite.

    Returns ``a, b, r, n``; r is NULL when fewer than two rows pair up or a deviation is 0.
    """
    cast = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
                       for c in columns])
    means = cast.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shift = np.array([0.0 if means[c] is None else float(means[c]) for c in columns])
    cells = cast.mapInPandas(_cells(columns, shift), CELL_SCHEMA)
    total = cells.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "s1", "s2", "p")])
    t = total.select(F.col("i").alias("j"), F.col("j").alias("i"), F.col("s1").alias("s1t"), F.col("s2").alias("s2t"))
    both = total.where(F.col("i") < F.col("j")).join(t, ["i", "j"])
    n = F.col("n")
    cov = F.col("p") - F.col("s1") * F.col("s1t") / n
    var_a = F.col("s2") - F.col("s1") * F.col("s1") / n
    var_b = F.col("s2t") - F.col("s1t") * F.col("s1t") / n
    # A pairwise-constant column leaves only rounding noise in its centred sum of squares: treat it as zero.
    tol = F.lit(RELATIVE_ZERO)
    r = F.when((n >= 2) & (var_a > tol * F.col("s2")) & (var_b > tol * F.col("s2t")), cov / F.sqrt(var_a * var_b))
    names = F.array(*[F.lit(c) for c in columns])
    return both.select(F.element_at(names, F.col("i") + 1).alias("a"), F.element_at(names, F.col("j") + 1).alias("b"),
                       F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))).alias("r"),
                       n.cast("long").alias("n"))
