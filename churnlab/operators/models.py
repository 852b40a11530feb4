"""Tree models with MLlib: feature vectors, boosted trees, staged (per-iteration) metrics and concurrent fits.

Missing feature values (NULL, NaN, infinities) become a sentinel below every real value, so trees send them to
one side of a split, as boosting libraries do with missing values, and no row is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.sources.snapshot import FEATURE_COLUMNS

# Stand-in for a missing feature value: far below any amount, count or code in the snapshot.
MISSING_VALUE = -1e15
# Concurrent model fits: each MLlib fit is a chain of small jobs, so independent fits overlap well.
FIT_THREADS = 8


def model_features(df: DataFrame, exclude: tuple = ()) -> list[str]:
    """Every int or double snapshot column present in ``df`` except the key, the label and ``exclude``."""
    return [c for c in FEATURE_COLUMNS if c in df.columns and c not in exclude]


def filled(c: str) -> Column:
    v = F.col(c).cast("double")
    ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, v).otherwise(F.lit(MISSING_VALUE)).alias(c)


def assemble(df: DataFrame, features: list[str], keep: list[str], categorical: list[str] = (),
             output: str = "features") -> DataFrame:
    """``keep`` columns plus a feature vector; ``categorical`` codes are indexed as nominal features."""
    numeric = [c for c in features if c not in categorical]
    staged = df.select(*keep, *[filled(c) for c in numeric], *[F.col(c).cast("string").alias(c) for c in categorical])
    inputs = list(numeric)
    if categorical:
        idx = StringIndexer(inputCols=list(categorical), outputCols=[f"{c}_code" for c in categorical],
                            stringOrderType="alphabetAsc", handleInvalid="keep").fit(staged)
        staged = idx.transform(staged)
        inputs += [f"{c}_code" for c in categorical]
    out = VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep").transform(staged)
    return out.select(*keep, output)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def gbt(max_iter: int, max_depth: int, step: float, max_bins: int = 32, min_rows: int = 1, seed: int = 1,
        weight: str | None = None, subset: str = "all", min_gain: float = 0.0, label: str = "target"
        ) -> GBTClassifier:
    est = GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        stepSize=step, maxBins=max_bins, minInstancesPerNode=min_rows, seed=seed,
                        featureSubsetStrategy=subset, minInfoGain=min_gain)
    return est.setWeightCol(weight) if weight else est


def fit_all(jobs: list[Callable[[], object]], threads: int = FIT_THREADS) -> list:
    """Run independent fits concurrently (Spark schedules their jobs side by side); results keep job order."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(jobs)))) as pool:
        return list(pool.map(lambda job: job(), jobs))


def leaf_values(model: GBTClassificationModel) -> list[np.ndarray]:
    """Per tree the weighted prediction of each leaf, in the order in which MLlib numbers the leaves."""
    trees: list[list[float]] = []
    for line in model.toDebugString.splitlines():
        words = line.split()
        if words[:1] == ["Tree"]:
            trees.append([])
        elif words[:1] == ["Predict:"]:
            trees[-1].append(float(words[1]))
    return [np.array(leaves) * weight for leaves, weight in zip(trees, model.treeWeights)]


def tree_margins(leaves: pd.Series, values: list[np.ndarray]) -> np.ndarray:
    """What each of the first trees (columns) adds to the margin of each row, looked up by its leaf."""
    at = np.stack(leaves.to_numpy()).astype(int)
    return np.stack([v[at[:, i]] for i, v in enumerate(values)], axis=1)


def with_leaves(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """``df`` with the array ``_leaves``: the number of the leaf that each tree puts the row in."""
    found = model.copy().setLeafCol("_leaf_vector").transform(df)
    return found.select(*df.columns, vector_to_array("_leaf_vector").alias("_leaves"))


def staged_probability(model: GBTClassificationModel, df: DataFrame, trees: int, name: str = "probability"
                       ) -> DataFrame:
    """Churn probability using only the first ``trees`` trees: 1 / (1 + exp(-2 margin))."""
    values = leaf_values(model)[:trees]

    def probability(leaves: pd.Series) -> pd.Series:
        return pd.Series(1.0 / (1.0 + np.exp(-2.0 * tree_margins(leaves, values).sum(axis=1))))

    return with_leaves(model, df).withColumn(name, F.pandas_udf(probability, "double")("_leaves")).drop("_leaves")


def staged_gains(model: GBTClassificationModel, df: DataFrame, threshold: float, hit_col: str,
                 hit: float, cost: float) -> DataFrame:
    """Campaign profit after each iteration 1..T, over rows with probability > threshold: ``hit`` for rows with
    ``hit_col`` true, ``-cost`` otherwise. Each task folds its rows into per-iteration sums with NumPy
    cumulative margins; only T partial sums leave a task."""
    values = leaf_values(model)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(values))
        for pdf in batches:
            if len(pdf):
                prob = 1.0 / (1.0 + np.exp(-2.0 * np.cumsum(tree_margins(pdf["_leaves"], values), axis=1)))
                pay = np.where(pdf[hit_col].to_numpy(dtype=bool), hit, -cost)[:, None]
                sums += np.where(prob > threshold, pay, 0.0).sum(axis=0)
        yield pd.DataFrame({"iteration": np.arange(1, len(values) + 1, dtype="int32"), "gain": sums})

    partial = with_leaves(model, df).select(hit_col, "_leaves").mapInPandas(fold, "iteration int, gain double")
    return partial.groupBy("iteration").agg(F.sum("gain").alias("gain"))


def patience_stop(curve: list[float], patience: int) -> tuple[int, bool]:
    """Best 1-based iteration of a maximised curve under early stopping, and whether the stop rule fired."""
    best_i, best = 0, -math.inf
    for i, v in enumerate(curve):
        if v > best:
            best_i, best = i, v
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, False


def importance_table(model, features: list[str]) -> list[tuple[str, float]]:
    vec = model.featureImportances.toArray()
    total = float(vec.sum())
    return [(f, float(v) / total if total > 0 else 0.0) for f, v in zip(features, vec)]
