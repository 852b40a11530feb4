"""Drift jobs between the training month and the scoring month of the current snapshot."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.operators.drift import ks_test, long_values, psi, side_counts
from churnlab.session import job_folder, materialize
from churnlab.sources.csv import write_csv
from churnlab.sources.snapshot import CURRENT_ROWS_SQL, FEATURE_COLUMNS, load_current, nan_sql
from churnlab.sources.tables import table_path

BASELINE_MONTH = 202009
COMPARED_MONTH = 202011
DRIFT_REPORT_SCHEMA = "feature string, k_test_p_value double, k_test_h0_rejected boolean, psi double, psi_stable boolean"


def month_counts(spark: SparkSession, data_dir: str, baseline: int = BASELINE_MONTH,
                 compared: int = COMPARED_MONTH, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Value counts of every feature in the two months (NULL as 0, NaN dropped), one long table for all.

    The table is written once to the checkpoint folder: KS and PSI read it several times (cumulative sums,
    totals, decile edges, bins), and each read would otherwise rescan and re-deduplicate the snapshot.
    """
    cur = load_current(spark, table_path(data_dir, "monthly_snapshot")).where(
        F.col("foto_mes").isin(baseline, compared))
    cur = cur.withColumn("side", F.when(F.col("foto_mes") == baseline, F.lit(1)).otherwise(F.lit(2)))
    return materialize(side_counts(long_values(cur, features, ids=["side"])))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks_test(month_counts(spark, data_dir)).orderBy("p_value", "feature")


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return psi(month_counts(spark, data_dir)).select("feature", "bins", "psi", "psi_stable") \
        .orderBy(F.col("psi").desc(), "feature")


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Features whose PSI rank (1 = most drift, ties sharing the lowest rank) is at most k."""
    scored = psi(month_counts(spark, data_dir)).select("feature", "psi")
    ranked = scored.withColumn("rank", F.rank().over(Window.orderBy(F.col("psi").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k).orderBy(F.col("psi").desc(), "feature")


def drift_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """KS p-values left-joined with PSI per feature, ascending p-value, written as one headed CSV report."""
    counts = month_counts(spark, data_dir)
    ks = ks_test(counts).select("feature", F.col("p_value").alias("k_test_p_value"),
                                F.col("rejected").alias("k_test_h0_rejected"))
    report = ks.join(psi(counts).select("feature", "psi", "psi_stable"), "feature", "left") \
        .orderBy("k_test_p_value", "feature")
    path = output or os.path.join(job_folder(spark, "drift_report"), "report")
    write_csv(report, path, single_file=True)
    return spark.read.schema(DRIFT_REPORT_SCHEMA).option("header", True).csv(path)


# Reference SQL (DuckDB dialect), brute force: every feature unpivoted, ECDFs by window sums.
_LONG = f"""WITH {CURRENT_ROWS_SQL},
wide AS (SELECT CASE WHEN foto_mes = 202009 THEN 1 ELSE 2 END AS side,
                {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)}
         FROM cur WHERE foto_mes IN (202009, 202011)),
long0 AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURE_COLUMNS)}))),
long AS (SELECT side, feature, coalesce(value, 0) AS value FROM long0
         WHERE value IS NULL OR NOT {nan_sql('value')}),
counts AS (SELECT feature, value, count(*) FILTER (WHERE side = 1) AS c1, count(*) FILTER (WHERE side = 2) AS c2
           FROM long GROUP BY ALL),
tot AS (SELECT feature, sum(c1) AS n1, sum(c2) AS n2 FROM counts GROUP BY feature)"""

_KS = f"""{_LONG},
cum AS (SELECT feature, sum(c1) OVER w AS cum1, sum(c2) OVER w AS cum2 FROM counts
        WINDOW w AS (PARTITION BY feature ORDER BY value)),
d AS (SELECT feature, max(abs(cum1 / n1 - cum2 / n2)) AS d, any_value(n1) AS n1, any_value(n2) AS n2
      FROM cum JOIN tot USING (feature) GROUP BY feature),
x AS (SELECT feature, d, sqrt(n1 * n2 / (n1 + n2)) * d AS x FROM d),
q AS (SELECT feature, d, CASE WHEN x <= 0 THEN 1.0 ELSE
        least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * x * x))
                                      FROM range(1, 3001) t(j)))) END AS p_value FROM x)"""

KS_DRIFT_SQL = f"""{_KS}
SELECT feature, d, p_value, p_value < 0.05 AS rejected FROM q"""

_PSI = f"""{_LONG},
base AS (SELECT feature, value, c1, sum(c1) OVER (PARTITION BY feature ORDER BY value) AS cum1,
                sum(c1) OVER (PARTITION BY feature) AS n1 FROM counts WHERE c1 > 0),
e AS (SELECT feature, k, min(value) AS edge FROM base, range(1, 10) t(k)
      WHERE cum1 >= (k * n1 + 9) // 10 GROUP BY ALL),
edges AS (SELECT feature, list_sort(list_distinct(list(edge))) AS edges FROM e GROUP BY feature),
binned AS (SELECT c.feature, len(list_filter(edges, lambda x: x < c.value)) AS bin, c.c1, c.c2
           FROM counts c JOIN edges USING (feature)),
grid AS (SELECT feature, len(edges) + 1 AS bins, unnest(range(0, len(edges) + 1)) AS bin FROM edges),
dense AS (SELECT g.feature, g.bins, g.bin, coalesce(sum(b.c1), 0) AS b1, coalesce(sum(b.c2), 0) AS b2
          FROM grid g LEFT JOIN binned b USING (feature, bin) GROUP BY ALL),
p AS (SELECT feature, any_value(bins)::INTEGER AS bins,
             sum((greatest(b2 / n2, 1e-6) - greatest(b1 / n1, 1e-6)) * ln(greatest(b2 / n2, 1e-6) / greatest(b1 / n1, 1e-6))) AS psi
      FROM dense JOIN tot USING (feature) WHERE bins >= 2 GROUP BY feature)"""

PSI_DRIFT_SQL = f"""{_PSI}
SELECT feature, bins, psi, psi < 0.1 AS psi_stable FROM p"""

TOP_FEATURES_SQL = f"""{_PSI}
SELECT feature, psi, CAST(rank() OVER (ORDER BY psi DESC) AS INTEGER) AS rank FROM p
QUALIFY rank() OVER (ORDER BY psi DESC) <= 10"""

DRIFT_REPORT_SQL = f"""{_PSI}, {_KS.split(_LONG + ",", 1)[1]}
SELECT q.feature, q.p_value AS k_test_p_value, q.p_value < 0.05 AS k_test_h0_rejected, p.psi, p.psi < 0.1 AS psi_stable
FROM q LEFT JOIN p USING (feature)"""
