"""Jobs on the course of customers over the months: derived churn labels and features of their recent past."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.plans.ingest import LAST_MONTH, window_months
from churnlab.session import job_folder
from churnlab.sources.snapshot import (CHURN_LATER, CHURN_NEXT, CURRENT_ROWS_SQL, FEATURE_COLUMNS, KEY, LABEL, STAYS, load_current,
                                      nan_sql)
from churnlab.sources.tables import read_table, table_path

SHOWN = ["ctrx_quarter", "mcuentas_saldo", "mpasivos_margen"]


def month_number(month: Column) -> Column:
    """Months counted without gaps, so that January follows December."""
    return F.floor(month / 100).cast("int") * 12 + month % 100


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn class of every customer and month from who is still present later, and whether a delivered class differs.

    Only a customer's last month matters: one who comes back after a gap has stayed. The two newest months have no label yet.
    """
    rows = read_table(spark, data_dir, "monthly_snapshot").where(F.col("foto_mes").isin(window_months()) & (F.col("numero_de_cliente") > 0))
    present = rows.groupBy(*KEY).agg(F.min(LABEL).alias("_low"), F.max(LABEL).alias("_high"))
    month = month_number(F.col("foto_mes"))
    left = F.max(month).over(Window.partitionBy("numero_de_cliente")) - month
    newest = month_number(F.lit(LAST_MONTH)) - month
    label = F.when(newest >= 2, F.when(left == 0, CHURN_NEXT).when(left == 1, CHURN_LATER).otherwise(STAYS))
    labelled = present.select(*KEY, label.alias("label"), "_low", "_high")
    differs = F.col("_low").isNotNull() & (F.col("label").isNull() | (F.col("_low") != F.col("label")) | (F.col("_high") != F.col("label")))
    return labelled.select(*KEY, "label", F.coalesce(differs, F.lit(False)).alias("disagrees"))


def with_history(current: DataFrame, features: list[str]) -> DataFrame:
    """Add to each row of a customer and month the value of every feature in the month before (``_prev``), the change since (``_change``) and
    the mean of three months (``_avg3``). Windows go by calendar month, so a missing month is never bridged."""
    def clean(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(F.isnan(v), 0.0).when(F.abs(v) == float("inf"), None).otherwise(v)

    rows = current.withColumn("_month", month_number(F.col("foto_mes"))).withColumns({f"_{c}": clean(c) for c in features})
    order = Window.partitionBy("numero_de_cliente").orderBy("_month")
    before, three = order.rangeBetween(-1, -1), order.rangeBetween(-2, 0)
    rows = rows.withColumns({f"{c}_prev": F.max(f"_{c}").over(before) for c in features} | {f"{c}_avg3": F.avg(f"_{c}").over(three) for c in features})
    added = [x for c in features for x in (F.col(f"{c}_prev"), (F.col(f"_{c}") - F.col(f"{c}_prev")).alias(f"{c}_change"), F.col(f"{c}_avg3"))]
    return rows.select(*current.columns, *added)


def customer_history_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every current row with the history of all features; return that of three of them."""
    current = load_current(spark, table_path(data_dir, "monthly_snapshot")).where(F.col("foto_mes").isin(window_months()))
    path = os.path.join(output or job_folder(spark, "customer_history_features"), "snapshot")
    history = with_history(current, FEATURE_COLUMNS)
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*KEY, *[f"{c}_{x}" for c in SHOWN for x in ("prev", "change", "avg3")])


# Reference SQL (DuckDB dialect).
CHURN_LABELS_SQL = """
WITH m AS (SELECT numero_de_cliente, foto_mes, foto_mes // 100 * 12 + foto_mes % 100 AS i, clase_ternaria FROM monthly_snapshot
           WHERE numero_de_cliente > 0 AND foto_mes BETWEEN 201912 AND 202011 AND foto_mes % 100 BETWEEN 1 AND 12),
k AS (SELECT DISTINCT numero_de_cliente, foto_mes, i FROM m),
l AS (SELECT k.*, CASE WHEN foto_mes >= 202010 THEN NULL
        WHEN NOT EXISTS (SELECT 1 FROM k o WHERE o.numero_de_cliente = k.numero_de_cliente AND o.i > k.i) THEN 'BAJA+1'
        WHEN NOT EXISTS (SELECT 1 FROM k o WHERE o.numero_de_cliente = k.numero_de_cliente AND o.i > k.i + 1) THEN 'BAJA+2'
        ELSE 'CONTINUA' END AS label FROM k)
SELECT numero_de_cliente, foto_mes, label,
       EXISTS (SELECT 1 FROM m WHERE m.numero_de_cliente = l.numero_de_cliente AND m.foto_mes = l.foto_mes
               AND m.clase_ternaria IS NOT NULL AND m.clase_ternaria IS DISTINCT FROM l.label) AS disagrees
FROM l"""


def _history_sql(c: str) -> str:
    return f"""p.{c} AS {c}_prev, c.{c} - p.{c} AS {c}_change,
       (SELECT avg(o.{c}) FROM v o WHERE o.numero_de_cliente = c.numero_de_cliente AND o.i BETWEEN c.i - 2 AND c.i) AS {c}_avg3"""


CUSTOMER_HISTORY_FEATURES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
v AS (SELECT numero_de_cliente, foto_mes, foto_mes // 100 * 12 + foto_mes % 100 AS i,
      {', '.join(f"CASE WHEN {nan_sql(c)} THEN 0 WHEN isinf({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in SHOWN)}
      FROM cur WHERE foto_mes BETWEEN 201912 AND 202011 AND foto_mes % 100 BETWEEN 1 AND 12)
SELECT c.numero_de_cliente, c.foto_mes, {', '.join(map(_history_sql, SHOWN))}
FROM v c LEFT JOIN v p ON p.numero_de_cliente = c.numero_de_cliente AND p.i = c.i - 1"""
