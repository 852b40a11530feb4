"""Exact ranks, running sums and row numbers that scale past one task per group.

A window partitioned only by a feature or a run would put a whole column on one task. Instead rows are first cut
into buckets that are monotone in the sort order (approximate quantile edges, or a prefix of a uniform hash), the
window runs within ``(group, bucket)``, and each bucket's offset comes from a small table of bucket totals. The
result is exact; the approximation only decides how evenly the work is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
CHUNK_ROWS = 65_536  # copies of one value that one array holds


def spread(df: DataFrame, by: list[str]) -> DataFrame:
    """Deal rows out by group and bucket. Without this a window per bucket would accept an earlier layout by group
    alone, and one task would still order the whole group."""
    return df.repartition(*by, "_bucket")


def expand_ranks(ranks: DataFrame, name: str = "i") -> DataFrame:
    """One row per rank from ``_lo`` to ``_hi``. The copies of a frequent value are made in chunks spread over tasks."""
    chunk = F.explode(F.sequence("_lo", "_hi", F.lit(CHUNK_ROWS).cast("long")))
    chunks = ranks.withColumn("_from", chunk).repartition("_from", *[c for c in ranks.columns if c in ("feature", "value")])
    last = F.least(F.col("_from") + (CHUNK_ROWS - 1), F.col("_hi"))
    return chunks.withColumn(name, F.explode(F.sequence("_from", last))).drop("_from")


def quantile_bucket(df: DataFrame, by: list[str], order: str, buckets: int = DEFAULT_BUCKETS,
                    descending: bool = False) -> DataFrame:
    """Add ``_bucket``: a bucket number that never decreases along the sort order within each group.

    Edges are per-group approximate quantiles (a table of groups x buckets values, joined on the group keys).
    Equal values always share a bucket.
    """
    probs = [i / buckets for i in range(1, buckets)]
    if not by:
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    edges = df.groupBy(*by).agg(F.percentile_approx(order, probs, 10000).alias("_edges"))
    joined = df.join(edges, by, "left")
    v = F.col(order)
    if descending:
        bucket = F.size(F.filter(F.col("_edges"), lambda e: e > v))
    else:
        bucket = F.size(F.filter(F.col("_edges"), lambda e: e < v))
    return joined.withColumn("_bucket", bucket).drop("_edges", "_all")


def prefix_sums(df: DataFrame, by: list[str], order: str, sums: dict[str, str], descending: bool = False,
                inclusive: bool = True, bucket: Column | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Running sums of ``sums`` (source column -> output column) along ``order`` within each ``by`` group.

    ``inclusive`` counts rows tied with the current value (a range frame), otherwise only strictly earlier values.
    ``bucket`` may give a ready-made monotone bucket expression (for example a hash prefix); by default buckets
    come from approximate quantiles of ``order``.
    """
    if bucket is None:
        staged = quantile_bucket(df, by, order, buckets, descending)
    else:
        staged = df.withColumn("_bucket", bucket)
    staged = spread(staged, by)
    o = F.col(order).desc() if descending else F.col(order).asc()
    # A range frame includes every row tied with the current value; for a strict sum those ties are taken out.
    local = Window.partitionBy(*by, "_bucket").orderBy(o).rangeBetween(Window.unboundedPreceding, 0)
    ties = Window.partitionBy(*by, "_bucket", order)
    for src, dst in sums.items():
        running = F.sum(src).over(local)
        if not inclusive:
            running = running - F.sum(src).over(ties)
        staged = staged.withColumn(f"_local_{dst}", running)
    totals = staged.groupBy(*by, "_bucket").agg(*[F.sum(s).alias(f"_tot_{d}") for s, d in sums.items()])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[F.coalesce(F.sum(f"_tot_{d}").over(before), F.lit(0)).alias(
        f"_off_{d}") for d in sums.values()])
    out = staged.join(offsets, [*by, "_bucket"], "left")
    for dst in sums.values():
        out = out.withColumn(dst, F.col(f"_local_{dst}") + F.col(f"_off_{dst}"))
    return out.drop("_bucket", *[f"_local_{d}" for d in sums.values()], *[f"_off_{d}" for d in sums.values()])


def value_counts(df: DataFrame, by: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Rows per ``(group, value)`` (or summed weights): the map-side-combined input to rank computations."""
    agg = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*by, value).agg(agg.cast("long").alias("_n"))


def value_ranks(df: DataFrame, by: list[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per distinct ``(group, value)`` with ``_n`` copies occupying ranks ``_lo`` .. ``_hi`` (1-based)."""
    counts = value_counts(df, by, value)
    ranked = prefix_sums(counts, by, value, {"_n": "_hi"}, buckets=buckets)
    return ranked.withColumn("_lo", F.col("_hi") - F.col("_n") + 1)


def hash_order(seed: int, *cols: str) -> Column:
    """A seeded, partitioning-independent pseudo-random sort key: md5 of the seed and the row's key text."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def hash_bucket(h: Column, digits: int = 3) -> Column:
    """Monotone bucket of an md5 hex key: its leading hex digits as a number (16**digits buckets)."""
    return F.conv(F.substring(h, 1, digits), 16, 10).cast("int")


def row_numbers(df: DataFrame, by: list[str], order: list[str], name: str = "index",
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Dense 1-based row numbers in ``order`` within each ``by`` group, exact, without a single-task window.

    ``order`` must identify rows uniquely within a group. Rows are bucketed on the first order column by
    approximate quantiles; the window runs within buckets and bucket offsets are added.
    """
    staged = spread(quantile_bucket(df, by, order[0], buckets), by)
    w = Window.partitionBy(*by, "_bucket").orderBy(*order)
    staged = staged.withColumn("_local", F.row_number().over(w))
    totals = staged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_tot"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    out = staged.join(offsets, [*by, "_bucket"], "left")
    return out.withColumn(name, (F.col("_local") + F.col("_off")).cast("long")).drop("_bucket", "_local", "_off")


def rank_by_hash(df: DataFrame, by: list[str], h: Column, name: str = "_rank", digits: int = 3,
                 total: str | None = None) -> DataFrame:
    """0-based position of each row in the order of the hash key ``h`` within ``by`` groups (hash ties broken by
    nothing, so ``h`` must be unique per row). Buckets are hash prefixes, which are uniform by construction.

    With ``total`` the group's row count is added under that name, summed from the bucket totals (no extra pass).
    """
    staged = spread(df.withColumn("_h", h).withColumn("_bucket", hash_bucket(F.col("_h"), digits)), by)
    w = Window.partitionBy(*by, "_bucket").orderBy("_h")
    staged = staged.withColumn("_local", F.row_number().over(w) - 1)
    totals = staged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_tot"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_tot").over(Window.partitionBy(*by)).cast("long").alias(total)] if total else []
    offsets = totals.select(*by, "_bucket", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"), *extra)
    out = staged.join(offsets, [*by, "_bucket"], "left")
    return out.withColumn(name, (F.col("_local") + F.col("_off")).cast("long")).drop("_h", "_bucket", "_local",
                                                                                      "_off")
