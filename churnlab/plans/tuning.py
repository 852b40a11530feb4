"""Sequential model-based tuning of boosted trees on cross-validated campaign profit, resumable from a trial log.

The search state is the trial table: completed trials (from the stored log and from earlier runs of this job)
feed a Gaussian-process surrogate (Matern 3/2 kernel) on the driver, expected improvement picks the next
setting among seeded random candidates, and each trial is a Spark cross-validation appended to the table
before the next one starts, so a stopped search resumes where it ended.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnlab.functions.distributions import norm_cdf
from churnlab.plans.modeling import MAX_ROUNDS, _labelled_vectors, cross_validated_trial
from churnlab.plans.preparation import stratified_folds
from churnlab.plans.trials import complete_attempts
from churnlab.session import log_folder, materialize
from churnlab.sources.tables import read_table

# Tuned parameters with their search bounds and whether they are integers. The contact threshold is one of them: a trial's profit
# counts the customers above its own threshold.
SPACE = [("learning_rate", 0.01, 0.5, False), ("feature_fraction", 0.1, 1.0, False),
         ("min_data_in_leaf", 1, 8000, True), ("max_depth", 1, 30, True), ("max_bin", 31, 255, True),
         ("num_leaves", 16, 1048, True), ("threshold", 0.01, 0.08, False), ("min_gain_to_split", 0.01, 100.0, False),
         ("lambda_l1", 0.0, 100.0, False), ("lambda_l2", 0.0, 100.0, False)]
TRIAL_SCHEMA = (f"study string, trial_no int, {', '.join(f'{n} {'int' if integer else 'double'}' for n, _, _, integer in SPACE)}, "
                "best_iteration int, fold_gains array<double>, gain double, source string")


def _unit(values: dict) -> np.ndarray:
    return np.array([(float(values[n]) - lo) / (hi - lo) for n, lo, hi, _ in SPACE])


def _value(u: np.ndarray) -> dict:
    out = {}
    for x, (n, lo, hi, integer) in zip(u, SPACE):
        v = lo + float(np.clip(x, 0, 1)) * (hi - lo)
        out[n] = int(round(v)) if integer else v
    return out


def matern32(a: np.ndarray, b: np.ndarray, scale: float = 0.3) -> np.ndarray:
    d = np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)) / scale
    return (1 + math.sqrt(3) * d) * np.exp(-math.sqrt(3) * d)


# The next two use einsum, which keeps them off the threaded BLAS and LAPACK paths: these can stall for good inside a process that also
# runs a Spark session.
def cholesky(k: np.ndarray) -> np.ndarray:
    """The lower triangular matrix whose product with its transpose is ``k``."""
    low = np.zeros_like(k)
    for j in range(len(k)):
        rest = k[j:, j] - np.einsum("ij,j->i", low[j:, :j], low[j, :j])
        low[j:, j] = rest / math.sqrt(max(rest[0], 1e-12))
    return low


def forward(low: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x for which ``low`` times x is ``b``."""
    x = np.array(b, float)
    for j in range(len(low)):
        x[j] = (x[j] - np.einsum("i,ij->j", low[j, :j], x[:j])) / low[j, j]
    return x


def propose(xs: np.ndarray, ys: np.ndarray, rng: np.random.Generator, candidates: int = 2000) -> np.ndarray:
    """Candidate with the largest expected improvement under a GP fitted to standardised gains."""
    pool = rng.random((candidates, len(SPACE)))
    if len(xs) < 2:
        return pool[0]
    mu_y, sd_y = ys.mean(), ys.std() or 1.0
    y = (ys - mu_y) / sd_y
    k = matern32(xs, xs) + 1e-6 * np.eye(len(xs))
    low = cholesky(k)
    ks = forward(low, matern32(xs, pool))
    mean = np.einsum("ij,i->j", ks, forward(low, y[:, None])[:, 0])
    sd = np.sqrt(np.clip(1.0 - np.einsum("ij,ij->j", ks, ks), 1e-12, None))
    best = y.max()
    z = (mean - best) / sd
    pdf = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    ei = (mean - best) * np.array([norm_cdf(t) for t in z]) + sd * pdf
    return pool[int(np.argmax(ei))]


def history(spark: SparkSession, data_dir: str, study: str, table: str) -> list[dict]:
    """Completed trials of ``study`` from the stored trial log plus those this job appended before."""
    done = complete_attempts(read_table(spark, data_dir, "tuning_trials")).where(F.col("study") == study)
    rows = [dict(trial_no=r["trial_no"], gain=r["gain"], **{n: r["params"][n] for n, *_ in SPACE})
            for r in done.collect()]
    try:
        rows += [r.asDict() for r in spark.read.schema(TRIAL_SCHEMA).parquet(table).collect()]
    except AnalysisException:
        pass  # no trial appended yet
    return [r for r in rows if all(r.get(n) is not None for n, *_ in SPACE) and r.get("gain") is not None]


def bayesian_search(spark: SparkSession, data_dir: str, study: str = "bo-light-gbm-p000", new_trials: int = 1,
                    max_rounds: int = MAX_ROUNDS, seed: int = 1, output: str | None = None) -> DataFrame:
    """Run ``new_trials`` more trials of the search and return the whole trial table of the study.

    Boosting goes on until the profit has not risen for floor(50 + 5 / rate) rounds. Without ``output`` the trials
    lie in the log of this data folder and study, so the next call goes on where this one ended.
    """
    root = output or log_folder(spark, "bayesian_search", data_dir, study)
    table = os.path.join(root, "trials")
    vec, _ = _labelled_vectors(spark, data_dir)
    folded = materialize(stratified_folds(vec, 3, seed))
    rng = np.random.default_rng(seed)
    for _ in range(new_trials):
        past = history(spark, data_dir, study, table)
        xs = np.array([_unit(r) for r in past]) if past else np.zeros((0, len(SPACE)))
        ys = np.array([float(r["gain"]) for r in past])
        params = _value(propose(xs, ys, rng))
        trial = cross_validated_trial(spark, folded, 3, {**params, "seed": seed}, math.floor(50 + 5 / params["learning_rate"]),
                                      max_rounds, params["threshold"])
        number = 1 + max([int(r["trial_no"]) for r in past], default=0)
        row = (study, number, *[params[n] for n, *_ in SPACE], int(trial["best_iteration"]),
               [float(g) for g in trial["fold_gains"]], float(trial["gain"]), "search")
        spark.createDataFrame([row], TRIAL_SCHEMA).write.mode("append").parquet(table)
    logged = complete_attempts(read_table(spark, data_dir, "tuning_trials")).where(F.col("study") == study)
    logged = logged.select("study", "trial_no", *[F.col("params")[n].alias(n) for n, *_ in SPACE],
                           "best_iteration", "fold_gains", "gain", F.lit("log").alias("source"))
    return logged.unionByName(spark.read.schema(TRIAL_SCHEMA).parquet(table))
