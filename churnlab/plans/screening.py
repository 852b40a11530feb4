"""Screening features before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.drift import long_values
from churnlab.operators.metrics import roc_auc
from churnlab.session import materialize
from churnlab.sources.snapshot import CURRENT_ROWS_SQL, FEATURE_COLUMNS, labelled_month, nan_sql
from churnlab.sources.tables import table_path

TRAIN_MONTH = 202009


def label_leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone, and its being missing, tells churners from the rest in the training month.

    ``auc`` is the share of (churner, other) pairs in which the churner's value is larger, ties counting half; a value far from 0.5
    hints at a column that knows the label. Values are counted once for each feature before they are ranked.
    """
    rows = materialize(labelled_month(spark, table_path(data_dir, "monthly_snapshot"), TRAIN_MONTH).select("target", *FEATURE_COLUMNS))
    auc = roc_auc(long_values(rows, FEATURE_COLUMNS, ids=["target"], null_as=None), ["feature"], "value", "target")
    totals = rows.agg(F.count_if(F.col("target") == 1).alias("all_churners"), F.count_if(F.col("target") == 0).alias("all_others")).first()
    features = spark.createDataFrame([(c,) for c in FEATURE_COLUMNS], "feature string")
    counts = features.join(auc, "feature", "left").select(
        "feature", F.coalesce("positives", F.lit(0)).cast("long").alias("churners"), F.coalesce("negatives", F.lit(0)).cast("long").alias("others"), "auc")
    # Of two rates of missing values, the AUC of a 0/1 column is one half plus half their difference.
    lacking = [F.try_divide(F.lit(total) - F.col(c), F.lit(total)) for c, total in zip(("churners", "others"), totals)]
    return counts.withColumn("missing_auc", (1 + lacking[0] - lacking[1]) / 2)


# Reference SQL (DuckDB dialect): all pairs, compared one by one.
LABEL_LEAK_SCREEN_SQL = f"""
WITH {CURRENT_ROWS_SQL},
r AS (SELECT * FROM cur WHERE foto_mes = 202009 AND target IS NOT NULL),
v AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS feature, target, CASE WHEN NOT {nan_sql(c)} THEN {c}::DOUBLE END AS v FROM r" for c in FEATURE_COLUMNS) + """),
n AS (SELECT feature, target, v, count(*) AS k FROM v GROUP BY ALL),
p AS (SELECT a.feature, sum(a.k * b.k * CASE WHEN a.v IS NULL OR b.v IS NULL THEN NULL WHEN a.v > b.v THEN 1.0 WHEN a.v = b.v THEN 0.5 ELSE 0 END) AS wins,
      sum(a.k * b.k * CASE WHEN a.v IS NULL AND b.v IS NOT NULL THEN 1.0 WHEN (a.v IS NULL) = (b.v IS NULL) THEN 0.5 ELSE 0 END) AS missing_wins,
      sum(a.k * b.k) AS pairs FROM n a JOIN n b ON a.feature = b.feature AND a.target = 1 AND b.target = 0 GROUP BY 1),
c AS (SELECT feature, count(v) FILTER (WHERE target = 1) AS churners, count(v) FILTER (WHERE target = 0) AS others FROM v GROUP BY 1)
SELECT feature, churners, others, wins / nullif(churners * others, 0) AS auc, missing_wins / nullif(pairs, 0) AS missing_auc
FROM c LEFT JOIN p USING (feature)"""
