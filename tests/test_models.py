"""Boosted trees cut at a round, and cross-validated trials under early stopping."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnlab.operators import models as MD
from churnlab.plans.modeling import cross_validated_trial


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up customers whose churn depends on two of three features, with some noise."""
    rng = np.random.default_rng(5)
    x = rng.random((300, 3)).round(3)
    late = x[:, 0] + x[:, 1] + rng.normal(0, 0.2, 300) > 1.2
    made = spark.createDataFrame([(i, v.tolist(), float(y), "BAJA+2" if y else "CONTINUA", i % 3 + 1) for i, (v, y) in enumerate(
        zip(x, late))], "id int, x array<double>, target double, clase_ternaria string, fold int")
    return made.withColumn("features", array_to_vector("x")).drop("x").coalesce(1).cache()


def test_probability_of_the_first_trees(spark, rows):
    """Trees grow one after another, so the first four of nine are the model with four rounds."""
    long, short = MD.gbt(9, 3, 0.3).fit(rows), MD.gbt(4, 3, 0.3).fit(rows)
    for trees, model in ((9, long), (4, short)):
        want = {r.id: r.p for r in model.transform(rows).select("id", MD.positive_probability().alias("p")).collect()}
        got = {r.id: r.probability for r in MD.staged_probability(long, rows, trees).collect()}
        assert got == pytest.approx(want, abs=1e-12)


def test_gains_after_each_round(spark, rows):
    model = MD.gbt(6, 2, 0.3).fit(rows)
    hits = rows.withColumn("hit", F.col("target") == 1)
    got = {r.iteration: r.gain for r in MD.staged_gains(model, hits, 0.4, "hit", 10.0, 3.0).collect()}
    for trees in range(1, 7):
        chosen = MD.staged_probability(model, hits, trees).where("probability > 0.4")
        assert got[trees] == chosen.agg(F.sum(F.when(F.col("hit"), 10.0).otherwise(-3.0))).first()[0]


def test_trials_end_by_patience(spark, rows):
    trial = cross_validated_trial(spark, rows, 3, {"max_depth": 1, "learning_rate": 0.5}, patience=4)
    assert trial["rounds"] - trial["best_iteration"] >= 4
    assert trial["gain"] == sum(trial["fold_gains"])


def test_slowly_rising_profit_is_followed_to_its_end():
    assert MD.patience_stop([*range(700), *[0] * 600], 550) == (700, True)
