"""Model-input selection jobs against DuckDB, and the thresholded F-beta evaluator against its job."""

import pytest
from pyspark.sql import functions as F

from churnlab.operators.evaluator import ThresholdedFBetaEvaluator
from churnlab.plans import evaluation as EV
from churnlab.plans import selection as S
from helpers import assert_same, tied_keys

CASES = [
    ("feature_label_split", S.FEATURE_LABEL_SPLIT_SQL, True),
    ("select_numeric", S.SELECT_NUMERIC_SQL, True),
    ("align_columns", S.ALIGN_COLUMNS_SQL, True),
    ("filter_by_score", S.FILTER_BY_SCORE_SQL, False),
    ("encode_features", S.ENCODE_FEATURES_SQL, True),
    ("attach_columns", S.ATTACH_COLUMNS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ties", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, name, sql, ties):
    for data_dir in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        skip = tied_keys(data_dir) if ties else None
        assert_same(getattr(S, name)(spark, data_dir), data_dir, sql, skip_keys=skip)


def test_features_without_label_pass_through(spark):
    df = spark.createDataFrame([(1, 2.0)], ["a", "b"])
    assert S.features_of(df).columns == ["a", "b"]
    assert S.label_of(spark.createDataFrame([(1, 0)], ["a", "target"])).columns == ["target"]


def test_evaluator_matches_metric_job(spark, sf001):
    scored = EV.load_scored(spark, sf001)
    expected = {r["run_id"]: r["metric"] for r in EV.thresholded_fbeta_metric(spark, sf001).collect()}
    run = sorted(expected)[0]
    ev = ThresholdedFBetaEvaluator(scoreCol="score", labelCol="reality", threshold=0.025)
    assert ev.evaluate(scored.where(F.col("run_id") == run)) == pytest.approx(expected[run])
    assert ev.isLargerBetter()


def test_evaluator_reads_probability_vectors(spark):
    from pyspark.ml.linalg import Vectors
    rows = [(Vectors.dense([0.9, 0.1]), 1.0), (Vectors.dense([0.99, 0.01]), 1.0), (Vectors.dense([0.5, 0.5]), 0.0)]
    df = spark.createDataFrame(rows, ["probability", "label"])
    # tp = 1, fn = 1, fp = 1: 5 / (5 + 4 + 1)
    assert ThresholdedFBetaEvaluator().evaluate(df) == pytest.approx(0.5)
    assert ThresholdedFBetaEvaluator().evaluate(df.limit(0)) == 0.0


def test_string_codes_are_alphabetical_and_keep_null(spark):
    # made-up categories, one NULL
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("a",)], "s string")
    got = sorted(S.encode_strings(df, ["s"]).collect(), key=lambda r: (r["s"] is None, r["s"] or ""))
    assert [(r["s"], r["s_code"]) for r in got] == [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, None)]
