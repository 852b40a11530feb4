"""Principal components, outliers and clusters: NumPy oracles and planted structure."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import unsupervised as U
from churnlab.plans import clustering as CL
from churnlab.sources.snapshot import CURRENT_ROWS_SQL
from helpers import duck


def _matrix(data_dir):
    cols = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0)" for c in CL.PROFILE_COLUMNS)
    return np.array(duck(data_dir, f"WITH {CURRENT_ROWS_SQL} SELECT {cols} FROM cur WHERE foto_mes = 202009")[1])


def test_pca_variables_match_numpy(spark, sf001):
    x = _matrix(sf001)
    values, vecs = np.linalg.eigh(np.corrcoef(x, rowvar=False))
    values = values[::-1]
    got = CL.pca_variables(spark, sf001).collect()
    eig = sorted({(r.component, r.eigenvalue) for r in got})
    np.testing.assert_allclose([e for _, e in eig], values, rtol=1e-8)
    for k in range(1, 7):
        loads = np.array([r.loading for r in got if r.component == k])
        assert loads[np.argmax(np.abs(loads))] > 0
        assert (loads ** 2).sum() == pytest.approx(values[k - 1], rel=1e-8)


def test_kmeans_rows_are_nearest_to_own_mean(spark, sf001):
    z = CL._standard(spark, sf001)
    assigned = z.join(CL.kmeans_assign(spark, sf001), "numero_de_cliente").toPandas()
    x = assigned[CL.PROFILE_COLUMNS].to_numpy()
    centres = {c: x[assigned.cluster == c].mean(axis=0) for c in sorted(assigned.cluster.unique())}
    for row, c in zip(x, assigned.cluster):
        d = {k: ((row - v) ** 2).sum() for k, v in centres.items()}
        assert d[c] <= min(d.values()) * (1 + 1e-6) + 1e-9


def test_isolation_forest_finds_planted_outlier(spark):
    rng = np.random.default_rng(0)
    # Made-up rows: a tight cloud plus one row far away from it.
    rows = [(i, 202009, *map(float, rng.normal(size=3))) for i in range(1, 400)] + [(9999, 202009, 40.0, 40.0, 40.0)]
    df = spark.createDataFrame(rows, "numero_de_cliente long, foto_mes int, a double, b double, c double")
    scores = U.isolation_forest(df, ["a", "b", "c"], ["numero_de_cliente", "foto_mes"], trees=50, seed=7)
    top = scores.orderBy(F.col("score").desc()).first()
    assert top.numero_de_cliente == 9999 and top.score > 0.6
    assert scores.where("numero_de_cliente < 9999").agg(F.max("score")).first()[0] < top.score


def test_cluster_sweep_shape(spark, sf001):
    rows = CL.cluster_sweep(spark, sf001).collect()
    assert [r.k for r in rows] == list(range(2, 11))
    for a, b in zip(rows, rows[1:]):
        assert b.wss <= a.wss * 1.05
    assert all(-1 <= r.silhouette <= 1 for r in rows)


def test_variable_clusters_cover_columns_once(spark, sf001):
    rows = CL.variable_clusters(spark, sf001).collect()
    names = [c for r in rows for c in r.columns.split(",")]
    assert len(names) == len(set(names)) and len(rows) <= 5

def test_medoids_are_rows_and_every_turn_lowers_the_distance(spark, sf001):
    z = CL._standard(spark, sf001)
    assigned, mean_distance, totals = CL.kmedoids(z, 4)
    assert all(b <= a for a, b in zip(totals, totals[1:]))
    x = np.array([r["features"].toArray() for r in assigned.collect()])
    around_mean = np.sqrt(((x - x.mean(axis=0)) ** 2).sum(axis=1)).mean()
    assert assigned.count() == len(x) and mean_distance < around_mean


def test_turns_of_medoids_do_not_sort_the_rows(spark):
    z = spark.range(50).select(*[(F.col("id") * (i + 1) % 7).cast("double").alias(c) for i, c in enumerate(CL.PROFILE_COLUMNS)])
    sums = CL._pulls(CL._nearest(z, [[0.0] * 6, [5.0] * 6]))
    assert sum(r.total for r in sums.collect()) > 0
    assert "Sort" not in sums._jdf.queryExecution().executedPlan().toString()


def _blobs(spark, n, seed=0, spread=1):
    """Made-up rows around three centres, with their clusters; a larger ``spread`` sets them further apart."""
    rng = np.random.default_rng(seed)
    own = rng.integers(0, 3, n)
    x = rng.normal(size=(n, 2)) + spread * np.array([[0, 0], [4, 0], [0, 3]])[own]
    df = spark.createDataFrame([(i, *map(float, p), int(c)) for i, (p, c) in enumerate(zip(x, own))], "id long, a double, b double, prediction int")
    return x, own, U.vectors(df, ["a", "b"], ["id", "prediction"])


def test_silhouette_matches_all_pairs_within_its_error(spark):
    x, own, df = _blobs(spark, 1500)
    apart = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    means = np.array([apart[:, own == c].sum(axis=1) / ((own == c).sum() - (own == c)) for c in range(3)]).T
    a = means[np.arange(len(x)), own]
    means[np.arange(len(x)), own] = np.inf
    b = means.min(axis=1)
    expected = ((b - a) / np.maximum(a, b)).mean()
    assert U.silhouette(df, ["id"], probes=2000) == (pytest.approx(expected, abs=1e-9), 0.0)
    value, error = U.silhouette(df, ["id"], probes=64)
    assert 0 < error < 0.05 and abs(value - expected) < 4 * error


def test_hierarchy_matches_full_linkage_and_finds_groups_from_summaries(spark):
    x, own, df = _blobs(spark, 70)
    groups = [[i] for i in range(len(x))]

    def scatter(rows):
        return ((x[rows] - x[rows].mean(axis=0)) ** 2).sum()

    while len(groups) > 4:
        i, j = min(((i, j) for j in range(len(groups)) for i in range(j)),
                   key=lambda p: scatter(groups[p[0]] + groups[p[1]]) - scatter(groups[p[0]]) - scatter(groups[p[1]]))
        groups[i] += groups.pop(j)

    def partition(rows):
        found = {}
        for r in rows:
            found.setdefault(r.prediction, set()).add(r.id)
        return sorted(map(sorted, found.values()))

    rows = df.drop("prediction")
    assert partition(U.hierarchical_groups(rows, 4).collect()) == sorted(map(sorted, groups))
    x, own, df = _blobs(spark, 600, seed=3, spread=3)
    found = partition(U.hierarchical_groups(df.drop("prediction"), 3, summaries=40).collect())
    assert len(found) == 3 and sum(np.bincount(own[g]).max() for g in found) > 0.99 * len(x)
