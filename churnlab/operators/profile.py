"""Column profiling in long form: order statistics, trimmed means, modes, histograms, box statistics, kernel
density and pairwise correlations.

Order statistics come from value counts with exact running ranks (``value_ranks``), so no task ever holds a
whole column; only per-feature summaries are small enough to meet on one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.ranking import value_ranks
from churnlab.operators.sampling import attach_totals
from churnlab.session import materialize


def order_statistics(ranks: DataFrame, by: list[str], positions: dict[str, Column]) -> DataFrame:
    """Values at given 1-based ranks per group; ``positions`` maps an output name to a rank expression over the
    group's count ``n``. Each rank lands in exactly one ``[_lo, _hi]`` block of the value counts."""
    sizes = ranks.groupBy(*by).agg(F.sum("_n").alias("n"))
    staged = ranks.join(sizes, by)
    aggs = [F.max(F.when((pos >= F.col("_lo")) & (pos <= F.col("_hi")), F.col("value"))).alias(name)
            for name, pos in positions.items()]
    return staged.groupBy(*by).agg(F.first("n").alias("n"), *aggs)


def interpolated_quantiles(ranks: DataFrame, by: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (h = (n - 1) p + 1)."""
    n = F.col("n")
    pos = {}
    for name, p in probs.items():
        h = (n - 1) * F.lit(p) + 1
        pos[f"{name}_lo"] = F.floor(h)
        pos[f"{name}_hi"] = F.ceil(h)
    stats = order_statistics(ranks, by, pos)
    out = stats
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p) + 1
        frac = h - F.floor(h)
        out = out.withColumn(name, F.col(f"{name}_lo") + frac * (F.col(f"{name}_hi") - F.col(f"{name}_lo")))
    return out.drop(*[f"{name}_{e}" for name in probs for e in ("lo", "hi")])


def central_tendency(long: DataFrame, by: list[str], trim: float = 0.05) -> DataFrame:
    """n, mean, trimmed mean (floor(n * trim) values off each end), median, all modes (ascending), min, max."""
    ranks = value_ranks(long, by, "value")
    sizes = ranks.groupBy(*by).agg(F.sum("_n").alias("n"), F.max("_n").alias("_top"))
    staged = ranks.join(sizes, by)
    g = F.floor(F.col("n") * F.lit(trim))
    keep = F.greatest(F.lit(0), F.least(F.col("_hi"), F.col("n") - g) - F.greatest(F.col("_lo"), g + 1) + 1)
    mid_lo = F.floor((F.col("n") + 1) / 2)
    mid_hi = F.ceil((F.col("n") + 1) / 2)

    def at(p: Column) -> Column:
        return F.when((p >= F.col("_lo")) & (p <= F.col("_hi")), F.col("value"))

    agg = staged.groupBy(*by).agg(
        F.first("n").cast("long").alias("n"),
        (F.sum(F.col("value") * F.col("_n")) / F.first("n")).alias("mean"),
        (F.sum(F.col("value") * keep) / (F.first("n") - 2 * F.first(g))).alias("trimmed_mean"),
        ((F.max(at(mid_lo)) + F.max(at(mid_hi))) / 2).alias("median"),
        F.array_sort(F.collect_list(F.when(F.col("_n") == F.col("_top"), F.col("value")))).alias("modes"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return agg


def fixed_histogram(long: DataFrame, by: list[str], width: float, origin: float = 0.0) -> DataFrame:
    """Bins [origin + b w, origin + (b + 1) w) with counts and densities count / (n w); empty bins omitted."""
    b = F.floor((F.col("value") - F.lit(origin)) / F.lit(width))
    counts = long.groupBy(*by, b.alias("_b")).agg(F.count(F.lit(1)).alias("count"))
    out = attach_totals(counts, by, [F.sum("count").alias("_total")])
    lower = F.col("_b") * F.lit(width) + F.lit(origin)
    return out.select(*by, lower.cast("double").alias("lower"), (lower + F.lit(width)).cast("double").alias("upper"),
                      F.col("count").cast("long").alias("count"),
                      (F.col("count") / (F.col("_total") * F.lit(width))).alias("density"))


def equal_bins(long: DataFrame, by: list[str], bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins from each group's min to max (the max in the last bin), empty bins included;
    constant or empty groups give no rows."""
    # Ranges and bins both read the values; they read one written table of per-value counts instead.
    values = materialize(long.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("_n")))
    rng = values.groupBy(*by).agg(F.min("value").alias("_min"), F.max("value").alias("_max")) \
        .where(F.col("_min") < F.col("_max"))
    w = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    binned = values.join(rng, by).withColumn(
        "bin", F.least(F.lit(bins - 1), F.floor((F.col("value") - F.col("_min")) / w)).cast("int"))
    counts = binned.groupBy(*by, "bin").agg(F.sum("_n").alias("count"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, [*by, "bin"], "left").fillna(0, ["count"])
    return out.select(*by, "bin", (F.col("_min") + F.col("bin") * w).alias("lower"),
                      F.col("count").cast("long").alias("count"))


def box_stats(long: DataFrame, by: list[str], coef: float = 1.5) -> DataFrame:
    """Tukey hinges (medians of the halves, each including the median when n is odd), whiskers at the most
    extreme values within ``coef`` IQR of the hinges, and the number of values beyond the whiskers."""
    ranks = value_ranks(long, by, "value")
    n = F.col("n")
    n4 = F.floor((n + 3) / 2) / 2
    pos = {"lh_a": F.floor(n4), "lh_b": F.ceil(n4), "md_a": F.floor((n + 1) / 2), "md_b": F.ceil((n + 1) / 2),
           "uh_a": F.floor(n + 1 - n4), "uh_b": F.ceil(n + 1 - n4)}
    five = order_statistics(ranks, by, pos).select(
        *by, ((F.col("lh_a") + F.col("lh_b")) / 2).alias("lower_hinge"),
        ((F.col("md_a") + F.col("md_b")) / 2).alias("median"), ((F.col("uh_a") + F.col("uh_b")) / 2).alias("upper_hinge"))
    iqr = F.col("upper_hinge") - F.col("lower_hinge")
    lo_fence, hi_fence = F.col("lower_hinge") - F.lit(coef) * iqr, F.col("upper_hinge") + F.lit(coef) * iqr
    staged = ranks.join(five, by)
    inside = (F.col("value") >= lo_fence) & (F.col("value") <= hi_fence)
    whiskers = staged.groupBy(*by).agg(
        F.first("lower_hinge").alias("lower_hinge"), F.first("median").alias("median"),
        F.first("upper_hinge").alias("upper_hinge"),
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"))
    beyond = ranks.join(whiskers, by).groupBy(*by).agg(F.sum(F.when(
        (F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")), F.col("_n"))
        .otherwise(0)).cast("long").alias("outliers"))
    return whiskers.join(beyond, by)


FINE_CELLS = 32_768  # cells of the grid that values are binned to; the error falls with their square
REACH = 8.5  # bandwidths beyond which a value adds less than 1e-16 of its peak


def gaussian_kde(long: DataFrame, by: list[str], points: int = 512, cut: float = 3.0, cells: int = FINE_CELLS) -> DataFrame:
    """Gaussian kernel density on an even grid from min - cut h to max + cut h, bandwidth 0.9 min(sd, IQR / 1.34) n^(-1/5).

    Groups with at most ``cells`` distinct values are summed value by value. In larger ones each value first gives its weight to the two
    nearest of ``cells`` even places, in proportion to how near they are. Their number is fixed, so the cost no longer grows with the
    values; the density is off by at most (range / cells / h)^2 / 8 of the highest possible one, 0.4 / h.
    """
    ranks = materialize(value_ranks(long, by, "value"))
    quart = interpolated_quantiles(ranks, by, {"q1": 0.25, "q3": 0.75})
    mean = F.sum(F.col("value") * F.col("_n")) / F.sum("_n")
    moments = ranks.groupBy(*by).agg(mean.alias("mean"), F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("*").alias("distinct"))
    spread = ranks.join(moments, by).groupBy(*by).agg(
        F.sqrt(F.try_divide(F.sum(F.col("_n") * (F.col("value") - F.col("mean")) ** 2), F.sum("_n") - 1)).alias("sd"))
    params = quart.join(moments, by).join(spread, by).withColumn(
        "h", F.lit(0.9) * F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / F.lit(1.34)) * F.pow(F.col("n"), -0.2))
    params = params.withColumn("start", F.col("lo") - F.lit(cut) * F.col("h")).withColumn(
        "step", (F.col("hi") - F.col("lo") + F.lit(2 * cut) * F.col("h")) / F.lit(points - 1)).withColumn(
        "cell", F.when(F.col("distinct") > cells, (F.col("hi") - F.col("lo")) / (cells - 1)))
    params = materialize(params.select(*by, "n", "h", "lo", "start", "step", "cell"))
    # Weights: one entry for a value of a small group, two neighbouring places for one of a large group.
    place = (F.col("value") - F.col("lo")) / F.col("cell")
    low = F.floor(place)

    def at(i: Column, weight: Column) -> Column:
        return F.struct((F.col("lo") + i * F.col("cell")).alias("v"), (weight * F.col("_n")).alias("w"))

    entries = F.when(F.col("cell").isNull(), F.array(F.struct(F.col("value").alias("v"), F.col("_n").cast("double").alias("w")))).otherwise(
        F.array(at(low, 1 - (place - low)), at(low + 1, place - low)))
    weights = ranks.join(params, by).select(*by, F.explode(entries).alias("_e")).groupBy(*by, "_e.v").agg(F.sum("_e.w").alias("w"))
    staged = weights.join(params, by)
    # A value reaches only the grid points within a few bandwidths.
    near = [F.round((F.col("v") + F.lit(side * REACH) * F.col("h") - F.col("start")) / F.col("step")).cast("int") for side in (-1, 1)]
    staged = staged.withColumn("_g", F.explode(F.sequence(F.greatest(F.lit(0), near[0]), F.least(F.lit(points - 1), near[1]))))
    u = (F.col("start") + F.col("_g") * F.col("step") - F.col("v")) / F.col("h")
    sums = staged.groupBy(*by, "_g").agg(F.sum(F.col("w") * F.exp(F.lit(-0.5) * u * u)).alias("_s"))
    grid = params.withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    return grid.join(sums, [*by, "_g"], "left").select(
        *by, (F.col("start") + F.col("_g") * F.col("step")).alias("x"),
        (F.coalesce("_s", F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every pair (a before b) on rows where both are present and not NaN, in one aggregation;
    NULL when a deviation is 0 or fewer than two rows pair up."""
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            ok = F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(F.col(a)) & ~F.isnan(F.col(b))
            va, vb = F.when(ok, F.col(a).cast("double")), F.when(ok, F.col(b).cast("double"))
            k = len(pairs)
            aggs += [F.count_if(ok).alias(f"n{k}"), F.covar_samp(va, vb).alias(f"c{k}"),
                     F.stddev_samp(va).alias(f"sa{k}"), F.stddev_samp(vb).alias(f"sb{k}")]
            pairs.append((a, b))
    row = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        den = F.col(f"sa{k}") * F.col(f"sb{k}")
        r = F.when((F.col(f"n{k}") >= 2) & (den > 0), F.col(f"c{k}") / den)
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r"),
                                F.col(f"n{k}").cast("long").alias("n")))
    return row.select(F.inline(F.array(*structs)))
