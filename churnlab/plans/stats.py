"""Statistical-test jobs on the training month: churners against stayers, and normality of selected columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import stats as S
from churnlab.operators.drift import long_values
from churnlab.sources.snapshot import KEY, load_current, month, with_target
from churnlab.sources.tables import table_path

TRAIN_MONTH, SCORE_MONTH = 202009, 202011
TEST_COLUMNS = ["mcuentas_saldo", "mpasivos_margen", "ctrx_quarter", "cliente_edad"]
CHANGE_COLUMNS = ["mcuentas_saldo", "mpasivos_margen", "ctrx_quarter"]


def _labelled_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_target(month(load_current(spark, table_path(data_dir, "monthly_snapshot")), TRAIN_MONTH))
    return S.complete_rows(df.where(F.col("target").isNotNull()).select(*KEY, "target", *TEST_COLUMNS), TEST_COLUMNS)


def hotelling_t2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Hotelling T^2 of churners against stayers on four columns, with its F p-value."""
    moments = S.group_moments(_labelled_complete(spark, data_dir), "target", TEST_COLUMNS)
    r = S.hotelling_two_sample(moments, 1, 0)
    return spark.createDataFrame([(r["t2"], r["f"], r["df1"], r["df2"], r["p_value"])],
                                 "t2 double, f double, df1 int, df2 long, p_value double")


def hotelling_one_sample(spark: SparkSession, data_dir: str, columns: list[str] = CHANGE_COLUMNS) -> DataFrame:
    """Whether customers changed at all between the training and the scoring month: one-sample T² of their differences."""
    both = load_current(spark, table_path(data_dir, "monthly_snapshot")).where(F.col("foto_mes").isin(TRAIN_MONTH, SCORE_MONTH))
    at = {m: [F.max(F.when(F.col("foto_mes") == m, F.col(c).cast("double"))).alias(f"{c}_{m}") for c in columns] for m in (TRAIN_MONTH, SCORE_MONTH)}
    pairs = both.groupBy("numero_de_cliente").agg(F.count("*").alias("months"), *at[TRAIN_MONTH], *at[SCORE_MONTH]).where("months = 2")
    changes = pairs.select(*[(F.col(f"{c}_{SCORE_MONTH}") - F.col(f"{c}_{TRAIN_MONTH}")).alias(c) for c in columns])
    finite = S.complete_rows(changes, columns).where(" AND ".join(f"abs({c}) < double('inf')" for c in columns))
    n, mean, cov = S.group_moments(finite.withColumn("_g", F.lit(0)), "_g", columns).get(0, (0, np.zeros(len(columns)), np.zeros([len(columns)] * 2)))
    r = S.hotelling_one_sample(n, mean, np.array(cov, float))
    return spark.createDataFrame([tuple(r.values())], "n long, t2 double, f double, df1 int, df2 long, p_value double")


def box_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box's M test that churners and stayers share one covariance matrix (chi-square approximation)."""
    r = S.box_m_test(S.group_moments(_labelled_complete(spark, data_dir), "target", TEST_COLUMNS))
    return spark.createDataFrame([(r["m"], r["chi2"], r["df"], r["p_value"])],
                                 "m double, chi2 double, df int, p_value double")


def _month_long(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = month(load_current(spark, table_path(data_dir, "monthly_snapshot")), TRAIN_MONTH)
    return long_values(cur, TEST_COLUMNS, null_as=None)


def shapiro_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk W of each column on all its values; p-value for 3 <= n <= 5000."""
    return spark.createDataFrame(S.shapiro_table(_month_long(spark, data_dir)),
                                 "feature string, n long, w double, p_value double")


def anderson_darling(spark: SparkSession, data_dir: str, min_n: int = 8) -> DataFrame:
    rows = []
    for r in S.anderson_darling_sums(_month_long(spark, data_dir)).collect():
        n = int(r["n"])
        a2, p = S.anderson_darling_finish(n, r["s"]) if n >= min_n and r["s"] is not None else (None, None)
        rows.append((r["feature"], n, a2, p))
    return spark.createDataFrame(rows, "feature string, n long, a2 double, p_value double")


def shapiro_multivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk along the direction of the most outlying row.

    Rows are whitened with the sample covariance; the row with the largest Mahalanobis distance gives a unit
    direction, every row is projected on it, and the projection gets the univariate test.
    """
    cur = month(load_current(spark, table_path(data_dir, "monthly_snapshot")), TRAIN_MONTH)
    rows = S.complete_rows(cur.select(*KEY, *TEST_COLUMNS), TEST_COLUMNS)
    rows = rows.withColumn("_g", F.lit(0))
    n, mean, cov = S.group_moments(rows, "_g", TEST_COLUMNS)[0]
    inv = np.linalg.inv(cov)
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(TEST_COLUMNS, mean)]
    dist = sum(centred[i] * centred[j] * F.lit(float(inv[i, j]))
               for i in range(len(centred)) for j in range(len(centred)))
    far = rows.withColumn("_d", dist).orderBy(F.col("_d").desc(), *KEY).limit(1).first()
    direction = inv @ np.array([far[c] - m for c, m in zip(TEST_COLUMNS, mean)])
    direction = direction / np.linalg.norm(direction)
    projected = sum(F.lit(float(w)) * c for w, c in zip(direction, centred))
    long = rows.select(F.lit("projection").alias("feature"), projected.alias("value"))
    feature, size, w, p = S.shapiro_table(long)[0]
    return spark.createDataFrame([(int(far["numero_de_cliente"]), float(far["_d"]), size, w, p)],
                                 "numero_de_cliente long, distance double, n long, w double, p_value double")
