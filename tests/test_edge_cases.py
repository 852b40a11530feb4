"""Results that depend on exact arithmetic, very large counts, constant columns and single-row groups."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import ranking
from churnlab.operators.drift import ks_test
from churnlab.operators.stats import (anderson_darling_finish, anderson_darling_sums, hotelling_two_sample,
                                      shapiro_sums)
from churnlab.plans import preparation


def test_split_sizes_use_decimal_shares(spark):
    rows = spark.range(90).select(F.col("id").alias("k"))
    sizes = {r["split"]: r["count"] for r in preparation.random_split(rows, 0.7, 1, ["k"]).groupBy("split").count().collect()}
    assert sizes == {"train": 63, "test": 27}


def test_drift_of_billions_of_rows(spark):
    counts = spark.createDataFrame([("x", 1.0, 4 * 10**9, 3 * 10**9), ("x", 2.0, 10**9, 2 * 10**9)],
                                   "feature string, value double, c1 long, c2 long")
    assert ks_test(counts).first()["d"] == pytest.approx(0.2)


def test_constant_column_has_no_normality_statistic(spark):
    long = spark.createDataFrame([("flat", 3.0)] * 20, "feature string, value double")
    row = anderson_darling_sums(long).first()
    assert row["n"] == 20 and anderson_darling_finish(20, row["s"]) == (None, None)


def test_a_single_churner_has_no_weight_in_the_pooled_covariance():
    stayers = (50, np.zeros(2), np.eye(2))
    result = hotelling_two_sample({1: (1, np.ones(2), np.full((2, 2), math.nan)), 0: stayers}, 1, 0)
    assert result["t2"] == pytest.approx(50 / 51 * 2)
    assert hotelling_two_sample({0: stayers}, 1, 0)["t2"] is None


def test_tied_values_are_expanded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "CHUNK_ROWS", 7)
    ranks = spark.createDataFrame([("x", 0.0, 1, 100), ("x", 1.0, 101, 101)], "feature string, value double, _lo long, _hi long")
    assert sorted(r["i"] for r in ranking.expand_ranks(ranks).collect()) == list(range(1, 102))
    long = spark.createDataFrame([("x", float(v)) for v in [0] * 100 + list(range(1, 201))], "feature string, value double")
    assert shapiro_sums(long).first()["x2"] == 0.0


@pytest.mark.parametrize("number", [ranking.row_numbers, ranking.rank_by_hash])
def test_windows_run_on_rows_dealt_by_group_and_bucket(spark, number):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(1000).select((F.col("id") % 2).alias("g"), "id")
        out = number(df, ["g"], ["id"]) if number is ranking.row_numbers else number(df, ["g"], F.md5(F.col("id").cast("string")))
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    window = plan[plan.index("row_number()"):]
    assert "_bucket" in window[window.index("hashpartitioning("):].split(")")[0]


def test_sample_replaces_only_null(spark, sf0001, monkeypatch):
    current = preparation._current(spark, sf0001).withColumn("mcuentas_saldo", F.lit(float("nan"))).withColumn(
        "ctrx_quarter", F.lit(None).cast("int"))
    monkeypatch.setattr(preparation, "_current", lambda *_: current)
    row = preparation.sample_fill(spark, sf0001).first()
    assert math.isnan(row["mcuentas_saldo"]) and row["ctrx_quarter"] == 0
