"""Jobs over stored frequency tables: scan one collection, weighted means, and weighted histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.ranking import prefix_sums
from churnlab.session import materialize
from churnlab.sources.collections import frequency_table, read_documents, valid_frequencies
from churnlab.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, table_path(data_dir, "value_frequencies"))


def freq_table_scan(spark: SparkSession, data_dir: str, collection: str = "mcuentas_saldo_freq") -> DataFrame:
    return frequency_table(_documents(spark, data_dir), collection)


def weighted_summary(valid: DataFrame, by: list[str]) -> DataFrame:
    """Weighted mean, total, document count, minimum and maximum per group."""
    return valid.groupBy(*by).agg(
        (F.sum(F.col("value") * F.col("frequency")) / F.sum("frequency")).alias("mean"),
        F.sum("frequency").cast("long").alias("total"), F.count(F.lit(1)).alias("documents"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def weighted_median(valid: DataFrame, by: list[str]) -> DataFrame:
    """Smallest value whose cumulative frequency reaches half of the group's total frequency."""
    per_value = valid.groupBy(*by, "value").agg(F.sum("frequency").alias("_f"))
    cum = prefix_sums(per_value, by, "value", {"_f": "_cum"})
    totals = per_value.groupBy(*by).agg(F.sum("_f").alias("_total"))
    return (cum.join(totals, by).where(F.col("_cum") * 2 >= F.col("_total"))
            .groupBy(*by).agg(F.min("value").alias("median")))


def freq_table_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = weighted_summary(valid_frequencies(_documents(spark, data_dir)), ["collection"])
    return summary.select("collection", "mean", "total", "documents")


def freq_table_histogram(spark: SparkSession, data_dir: str, collection: str = "cliente_edad_freq",
                         width: float = 5.0, origin: float = 0.0) -> DataFrame:
    """Fixed-width histogram of a frequency table (each value counted ``frequency`` times), with the table's
    weighted mean, weighted median, minimum and maximum on every bin row."""
    # The collection's documents feed the bins, the summary and the median; they are written once.
    docs = materialize(valid_frequencies(_documents(spark, data_dir)).where(F.col("collection") == F.lit(collection)))
    lower = F.floor((F.col("value") - F.lit(origin)) / F.lit(width)) * F.lit(width) + F.lit(origin)
    bins = docs.groupBy(lower.cast("double").alias("lower")).agg(F.sum("frequency").cast("long").alias("count"))
    summary = weighted_summary(docs, ["collection"]).join(weighted_median(docs, ["collection"]), "collection")
    return (bins.withColumn("collection", F.lit(collection)).join(summary, "collection")
            .select("lower", "count", "mean", "median", "min", "max"))


# Reference SQL (DuckDB dialect).
FREQ_TABLE_SCAN_SQL = "SELECT value, frequency FROM value_frequencies WHERE collection = 'mcuentas_saldo_freq'"

_VALID = "SELECT * FROM value_frequencies WHERE value IS NOT NULL AND frequency IS NOT NULL AND frequency > 0"

FREQ_TABLE_MEAN_SQL = f"""
SELECT collection, sum(value * frequency) / sum(frequency) AS mean, sum(frequency)::BIGINT AS total,
       count(*) AS documents
FROM ({_VALID}) GROUP BY collection"""

FREQ_TABLE_HISTOGRAM_SQL = f"""
WITH d AS ({_VALID} AND collection = 'cliente_edad_freq'),
v AS (SELECT value, sum(frequency) AS f FROM d GROUP BY value),
c AS (SELECT value, sum(f) OVER (ORDER BY value) AS cum, sum(f) OVER () AS total FROM v),
s AS (SELECT sum(value * frequency) / sum(frequency) AS mean, min(value) AS min, max(value) AS max FROM d)
SELECT floor(value / 5) * 5 AS lower, sum(frequency)::BIGINT AS count, any_value(s.mean) AS mean,
       (SELECT min(value) FROM c WHERE cum * 2 >= total) AS median, any_value(s.min) AS min, any_value(s.max) AS max
FROM d, s GROUP BY floor(value / 5) * 5"""
