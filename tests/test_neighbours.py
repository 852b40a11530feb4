"""Exact nearest neighbours against brute force, and SMOTE's counts and geometry."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators.neighbours import build_tree, leaf_of, leaves_within, nearest_neighbours
from churnlab.operators.sampling import smote
from churnlab.plans.preparation import SMOTE_COLUMNS, smote_job

COLS = ["a", "b", "c"]


def _points():
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(300, 3)).round(1)
    pts[:40] = 0.0                      # one heavily repeated point
    pts[40:43] = pts[50]                # a few repeats of another
    pts[60:70, 0] = 1000.0              # far-away points
    return [tuple(float(v) for v in p) for p in pts]


def _brute_k_distances(pts, k):
    """Sorted distances to the k nearest other points of every distinct point, from all pairs."""
    arr = np.array(pts)
    out = {}
    for i, p in enumerate(arr):
        key = tuple(p)
        if key in out:
            continue
        d = np.sqrt(((arr - p) ** 2).sum(axis=1))
        d = np.delete(d, i)
        out[key] = np.sort(d)[:k]
    return out


@pytest.mark.parametrize("leaf_size,probes", [(16, 4096), (16, 3), (4096, 4096)])
def test_neighbours_match_brute_force(spark, leaf_size, probes):
    pts = _points()
    df = spark.createDataFrame(pts, COLS)
    k = 5
    vectors, nn = nearest_neighbours(df, COLS, k, leaf_size=leaf_size, probes_per_task=probes)
    vec = {r["vid"]: tuple(r[c] for c in COLS) for r in vectors.collect()}
    got = {}
    for r in nn.collect():
        got.setdefault(vec[r["vid"]], []).extend([r["dist"]] * int(r["hi"] - r["lo"] + 1))
    expected = _brute_k_distances(pts, k)
    assert set(got) == set(expected)
    for key, dists in expected.items():
        assert np.allclose(sorted(got[key]), dists), key


def test_tree_boxes_cover_their_points():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 2))
    tree = build_tree(x, 16)
    leaves = leaf_of(tree, x)
    assert len(set(leaves.tolist())) == 16
    rows, hit = leaves_within(tree, x, np.zeros(len(x)))
    own = {(r, l) for r, l in zip(rows.tolist(), hit.tolist())}
    assert all((i, l) in own for i, l in enumerate(leaves.tolist()))


def test_smote_balances_and_interpolates(spark):
    rows = [(i, 1 if i % 7 == 0 else 0, float(i % 13), float((i * 3) % 5), float(i % 2)) for i in range(400)]
    rows += [(1000 + i, 1, 0.0, 0.0, 0.0) for i in range(30)]      # a repeated minority point
    df = spark.createDataFrame(rows, ["id", "y", *COLS])
    out = smote(df, "y", COLS, k=5, seed=3, keep=["id"])
    counts = {(r["y"], r["is_synthetic"]): r["count"] for r in out.groupBy("y", "is_synthetic").count().collect()}
    neg, pos = counts[(0, False)], counts[(1, False)]
    assert counts[(1, True)] == neg - pos
    synth = out.where("is_synthetic").collect()
    assert all(r["id"] is None for r in synth)
    minority = np.array([r[2:] for r in rows if r[1] == 1])
    for r in synth[:200]:
        p = np.array([r[c] for c in COLS])
        assert _on_segment_to_neighbour(p, minority, 5)


def _on_segment_to_neighbour(p, minority, k):
    for i, x in enumerate(minority):
        d = np.sqrt(((minority - x) ** 2).sum(axis=1))
        d[i] = np.inf
        kth = np.sort(d)[k - 1]
        for y in minority[d <= kth + 1e-9]:
            seg = y - x
            length = (seg * seg).sum()
            t = 0.0 if length == 0 else float(((p - x) * seg).sum() / length)
            if -1e-9 <= t <= 1 + 1e-9 and np.allclose(x + t * seg, p, atol=1e-7):
                return True
    return False


def test_smote_job_counts(spark, sf001):
    out = smote_job(spark, sf001)
    assert out.columns == ["numero_de_cliente", "target", "is_synthetic", *SMOTE_COLUMNS]
    c = {(r["target"], r["is_synthetic"]): r["count"] for r in out.groupBy("target", "is_synthetic").count().collect()}
    positives = c[(1, False)] + c.get((1, True), 0)
    assert 0.9 * c[(0, False)] <= positives <= 1.1 * c[(0, False)]
    assert out.where(F.col("is_synthetic") & F.col("numero_de_cliente").isNotNull()).count() == 0
