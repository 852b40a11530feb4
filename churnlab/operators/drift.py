"""Distribution drift between a baseline and a compared sample, for many features at once.

Features are unpivoted to ``(feature, side, value)`` and reduced to counts per distinct value; the two-sample
Kolmogorov-Smirnov statistic comes from bucketed running sums of those counts, and the population stability
index from baseline decile edges found the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.distributions import kolmogorov_q_col
from churnlab.operators.ranking import prefix_sums

# Floor for bin shares, so that empty bins keep the index finite.
SHARE_FLOOR = 1e-6


def long_values(df: DataFrame, features: list[str], ids: list[str] | None = None, null_as: float | None = 0.0,
                drop_nan: bool = True) -> DataFrame:
    """Unpivot ``features`` to ``(*ids, feature, value double)``; NULL becomes ``null_as`` (or is dropped when
    ``null_as`` is None) and NaN is dropped."""
    ids = ids or []
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features])
    long = cast.unpivot(ids, features, "feature", "value")
    if null_as is None:
        long = long.where(F.col("value").isNotNull())
    else:
        long = long.withColumn("value", F.coalesce(F.col("value"), F.lit(float(null_as))))
    if drop_nan:
        long = long.where(~F.isnan("value"))
    return long


def side_counts(long: DataFrame, side: str = "side") -> DataFrame:
    """Per ``(feature, value)``: ``c1`` baseline rows (side 1) and ``c2`` compared rows (side 2)."""
    return long.groupBy("feature", "value").agg(F.count_if(F.col(side) == 1).alias("c1"),
                                                F.count_if(F.col(side) == 2).alias("c2"))


def ks_test(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """D = max |F1 - F2| over all values per feature, asymptotic p-value Q(sqrt(m n / (m + n)) D)."""
    cum = prefix_sums(counts, ["feature"], "value", {"c1": "cum1", "c2": "cum2"})
    totals = counts.groupBy("feature").agg(F.sum("c1").alias("n1"), F.sum("c2").alias("n2"))
    gaps = cum.join(totals, "feature").select(
        "feature", "n1", "n2", F.abs(F.col("cum1") / F.col("n1") - F.col("cum2") / F.col("n2")).alias("gap"))
    d = gaps.groupBy("feature").agg(F.max("gap").alias("d"), F.first("n1").alias("n1"), F.first("n2").alias("n2"))
    x = F.sqrt(F.col("n1").cast("double") * F.col("n2") / (F.col("n1") + F.col("n2"))) * F.col("d")
    p = kolmogorov_q_col(x)
    return d.select("feature", "d", p.alias("p_value"), (p < F.lit(alpha)).alias("rejected"))


def decile_edges(counts: DataFrame, parts: int = 10) -> DataFrame:
    """Distinct baseline quantile edges per feature: for k = 1 .. parts - 1 the smallest baseline value whose
    cumulative count reaches ceil(k n / parts)."""
    base = counts.where(F.col("c1") > 0).select("feature", "value", "c1")
    cum = prefix_sums(base, ["feature"], "value", {"c1": "cum1"})
    totals = base.groupBy("feature").agg(F.sum("c1").alias("n1"))
    cum = cum.join(totals, "feature")
    edges = []
    for k in range(1, parts):
        need = F.floor((F.col("n1") * k + (parts - 1)) / parts)
        edges.append(F.min(F.when(F.col("cum1") >= need, F.col("value"))))
    return cum.groupBy("feature").agg(F.array_distinct(F.array_sort(F.array(*edges))).alias("edges"))


def psi(counts: DataFrame, stable_below: float = 0.1, parts: int = 10) -> DataFrame:
    """Population stability index sum (a - e) ln(a / e) over baseline-decile bins, shares floored at 1e-6.

    A bin holds the values up to and including its upper edge; both ends are open. Features with fewer than two
    bins give no row.
    """
    edges = decile_edges(counts, parts)
    binned = counts.join(edges, "feature").withColumn(
        "bin", F.size(F.filter(F.col("edges"), lambda e: e < F.col("value"))))
    per_bin = binned.groupBy("feature", "bin").agg(F.sum("c1").alias("b1"), F.sum("c2").alias("b2"))
    totals = counts.groupBy("feature").agg(F.sum("c1").alias("n1"), F.sum("c2").alias("n2"))
    grid = edges.select("feature", (F.size("edges") + 1).alias("bins")).where(F.col("bins") >= 2)
    grid = grid.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
    dense = grid.join(per_bin, ["feature", "bin"], "left").fillna(0, ["b1", "b2"]).join(totals, "feature")
    e = F.greatest(F.col("b1") / F.col("n1"), F.lit(SHARE_FLOOR))
    a = F.greatest(F.col("b2") / F.col("n2"), F.lit(SHARE_FLOOR))
    out = dense.groupBy("feature").agg(F.first("bins").cast("int").alias("bins"),
                                       F.sum((a - e) * F.log(a / e)).alias("psi"))
    return out.withColumn("psi_stable", F.col("psi") < F.lit(stable_below))

