"""The per-fold callback against a DuckDB statement, and the resumable model-based search."""

import json
import tempfile

import numpy as np

from churnlab.plans import preparation as P
from churnlab.plans.modeling import champion_refit
from churnlab.plans.tuning import SPACE, bayesian_search, cholesky, forward, matern32, propose
from helpers import assert_same


def test_fold_balance_matches_reference_sql(spark, sf001):
    assert_same(P.fold_balance(spark, sf001), sf001, P.FOLD_BALANCE_SQL)


def test_search_resumes_from_its_trial_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="search-")
    first = bayesian_search(spark, sf0001, new_trials=1, max_rounds=20, output=out)
    searched = first.where("source = 'search'").collect()
    assert len(searched) == 1
    second = bayesian_search(spark, sf0001, new_trials=1, max_rounds=20, output=out, seed=2)
    rows = second.where("source = 'search'").orderBy("trial_no").collect()
    assert len(rows) == 2
    assert rows[1]["trial_no"] == rows[0]["trial_no"] + 1
    for r in rows:
        for name, lo, hi, _ in SPACE:
            assert lo <= r[name] <= hi
        assert len(r["fold_gains"]) == 3
    logged = second.where("source = 'log'").count()
    assert logged == first.where("source = 'log'").count()


def test_search_tunes_ten_parameters():
    assert {"num_leaves", "threshold", "min_gain_to_split", "lambda_l1", "lambda_l2"} < {n for n, *_ in SPACE} and len(SPACE) == 10


def test_next_setting_is_found_among_many_trials(spark):
    """Inside a process that runs Spark, as the search does."""
    rng = np.random.default_rng(3)
    xs = rng.random((1500, len(SPACE)))
    k = matern32(xs, xs) + 1e-6 * np.eye(len(xs))
    low = cholesky(k)
    assert np.allclose(np.einsum("ik,jk->ij", low[:50], low[:50]), k[:50, :50])
    b = rng.random((1500, 2))
    assert np.allclose(np.einsum("ij,jk->ik", low, forward(low, b)), b)
    assert propose(xs, xs[:, 0], rng).shape == (len(SPACE),)
