"""Group totals, weighting and synthetic oversampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.neighbours import nearest_neighbours
from churnlab.operators.ranking import hash_bucket, hash_order, prefix_sums


def attach_totals(df: DataFrame, by: list[str], aggs: list[Column]) -> DataFrame:
    """Join per-group aggregates back onto every row (the aggregate side holds one row per group).

    With no grouping columns the single total row is joined on a constant key; the optimizer broadcasts it.
    """
    if by:
        return df.join(df.groupBy(*by).agg(*aggs), by, "left")
    totals = df.agg(*aggs).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").drop("_one")


def _unit_hash(*parts: Column) -> Column:
    """Deterministic uniform number in [0, 1) from the given values."""
    h = F.xxhash64(*parts)
    return (F.abs(h % F.lit(1_000_000_007)).cast("double")) / F.lit(1_000_000_007.0)


# Synthetic rows made from one distinct vector in one task; a vector repeated in many rows makes many rows, and
# its share is cut into chunks of this size that are spread over tasks before they are expanded.
SYNTHETIC_CHUNK = 100_000


def smote(df: DataFrame, label: str, columns: list[str], k: int = 5, seed: int = 1,
          keep: list[str] | None = None) -> DataFrame:
    """SMOTE: synthetic minority rows on segments between a minority point and one of its k nearest minority
    points (exact Euclidean neighbours), added until both classes have the same number of rows.

    The s missing rows are shared over the m minority rows in a seeded order: the rows of each distinct vector
    together make floor(s C / m) - floor(s (C - w) / m) synthetic rows, for w copies and C copies up to and
    including this vector in that order. Each synthetic row picks one of the k neighbours (by rank) and a position
    on the segment from seeded hashes. Original rows keep ``keep`` columns; synthetic rows have them NULL.
    """
    keep = keep or []
    base = df.select(*keep, label, *[F.col(c).cast("double").alias(c) for c in columns]) \
        .withColumn("is_synthetic", F.lit(False))
    counts = {r[label]: r["count"] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if len(counts) < 2:
        return base
    minority = min(counts, key=counts.get)
    m, s = counts[minority], max(counts.values()) - counts[minority]
    if s == 0 or m < 2:
        return base
    k = min(k, m - 1)
    vectors, nn = nearest_neighbours(df.where(F.col(label) == minority), columns, k, seed=seed)
    ordered = vectors.withColumn("_h", hash_order(seed, "vid"))
    ordered = prefix_sums(ordered, [], "_h", {"w": "_cum"}, bucket=hash_bucket(F.col("_h")))
    share = "CAST({s} AS DECIMAL(38, 0)) * CAST({c} AS DECIMAL(38, 0)) div {m}"
    owed = F.expr(share.format(s=s, c="_cum", m=m)) - F.expr(share.format(s=s, c="_cum - w", m=m))
    ordered = ordered.withColumn("_owed", owed.cast("long")).where(F.col("_owed") > 0)
    lists = nn.groupBy("vid").agg(F.collect_list(F.struct("lo", "hi", *[f"n_{c}" for c in columns])).alias("_nb"))
    made = ordered.join(lists, "vid")
    chunks = F.expr(f"(_owed - 1) div {SYNTHETIC_CHUNK}")
    made = made.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks)))
    made = made.repartition("vid", "_chunk")
    first = F.col("_chunk") * SYNTHETIC_CHUNK + 1
    made = made.withColumn("_j", F.explode(F.sequence(first, F.least(first + SYNTHETIC_CHUNK - 1, F.col("_owed")))))
    rank = (F.floor(_unit_hash(F.lit(seed), F.col("vid"), F.col("_j")) * k) + 1).cast("long")
    made = made.withColumn("_n", F.filter("_nb", lambda e: (e["lo"] <= rank) & (e["hi"] >= rank))[0])
    gap = _unit_hash(F.lit(seed + 1), F.col("vid"), F.col("_j"))
    synthetic = made.select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in keep],
                            F.lit(minority).cast(df.schema[label].dataType).alias(label),
                            *[(F.col(c) + gap * (F.col("_n")[f"n_{c}"] - F.col(c))).alias(c) for c in columns],
                            F.lit(True).alias("is_synthetic"))
    return base.unionByName(synthetic)
