"""Principal components, outliers and clusters of customers (and of columns) in the training month."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import models as MD
from churnlab.operators import unsupervised as U
from churnlab.operators.moments import pairwise_correlations
from churnlab.session import materialize
from churnlab.sources.snapshot import FEATURE_COLUMNS, KEY, load_current, month, with_target
from churnlab.sources.tables import table_path

TRAIN_MONTH = 202009
PROFILE_COLUMNS = ["mcuentas_saldo", "mpasivos_margen", "mrentabilidad", "ctrx_quarter", "cproductos", "cliente_edad"]


def _rows(spark: SparkSession, data_dir: str, columns: list[str] = PROFILE_COLUMNS) -> DataFrame:
    cur = with_target(month(load_current(spark, table_path(data_dir, "monthly_snapshot")), TRAIN_MONTH))
    return cur.select(*KEY, "target", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])


def _standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(U.zscore(_rows(spark, data_dir), PROFILE_COLUMNS, [*KEY, "target"]))


def pca_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues, explained shares and variable loadings of the correlation matrix of six columns."""
    values, vecs = U.eigen(U.correlation_matrix(_rows(spark, data_dir), PROFILE_COLUMNS))
    p = len(PROFILE_COLUMNS)
    rows = [(k + 1, c, float(values[k]), float(values[k] / p), float(vecs[j, k] * np.sqrt(max(values[k], 0.0))))
            for k in range(p) for j, c in enumerate(PROFILE_COLUMNS)]
    return spark.createDataFrame(rows, "component int, variable string, eigenvalue double, share double, "
                                       "loading double")


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the first two components per row, plus a row per class with mean scores and their covariance."""
    values, vecs = U.eigen(U.correlation_matrix(_rows(spark, data_dir), PROFILE_COLUMNS))
    z = _standard(spark, data_dir)
    scored = z.select("numero_de_cliente", "target", U.projection(PROFILE_COLUMNS, vecs[:, 0]).alias("pc1"),
                      U.projection(PROFILE_COLUMNS, vecs[:, 1]).alias("pc2"))
    rows = scored.withColumn("cov12", F.lit(None).cast("double"))
    classes = scored.where(F.col("target").isNotNull()).groupBy("target").agg(
        F.avg("pc1").alias("pc1"), F.avg("pc2").alias("pc2"), F.covar_samp("pc1", "pc2").alias("cov12"))
    return rows.unionByName(classes.select(F.lit(None).cast("long").alias("numero_de_cliente"), "target", "pc1",
                                           "pc2", "cov12"))


def robust_pca(spark: SparkSession, data_dir: str, candidates: int = 10) -> DataFrame:
    """Principal components of a minimum-volume-ellipsoid covariance of the standardised columns."""
    z = _standard(spark, data_dir)
    _, cov, inliers = U.mve_covariance(z, PROFILE_COLUMNS, KEY, candidates)
    values, vecs = U.eigen(cov)
    total = float(values.sum())
    rows = [(k + 1, c, float(values[k]), float(values[k] / total), float(vecs[j, k] * np.sqrt(max(values[k], 0.0))),
             int(inliers)) for k in range(len(values)) for j, c in enumerate(PROFILE_COLUMNS)]
    return spark.createDataFrame(rows, "component int, variable string, eigenvalue double, share double, "
                                       "loading double, inliers long")


def isolation_scores(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 7) -> DataFrame:
    return U.isolation_forest(_rows(spark, data_dir), PROFILE_COLUMNS, KEY, trees=trees, seed=seed)


def outlier_filter(spark: SparkSession, data_dir: str, max_score: float = 0.6) -> DataFrame:
    """Rows whose isolation score is at most ``max_score``; the score column is dropped."""
    scored = isolation_scores(spark, data_dir)
    return scored.where(F.col("score") <= F.lit(max_score)).drop("score")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(U.vectors(_standard(spark, data_dir), PROFILE_COLUMNS, [*KEY, "target"]))


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 11) -> DataFrame:
    vec = _vectors(spark, data_dir)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9).fit(vec)
    return model.transform(vec).select("numero_de_cliente", (F.col("prediction") + 1).cast("int").alias("cluster"))


def hierarchical_assign(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 11) -> DataFrame:
    """Bottom-up hierarchy of customers cut into k groups."""
    return U.hierarchical_groups(_vectors(spark, data_dir), k, seed=seed).select("numero_de_cliente", (F.col("prediction") + 1).cast("int").alias("cluster"))


def _silhouette(assigned: DataFrame) -> float:
    return U.silhouette(assigned, KEY)[0]


def cluster_sweep(spark: SparkSession, data_dir: str, kmax: int = 10, restarts: int = 3) -> DataFrame:
    """Within-cluster sum of squares (best of several seeded restarts) and mean silhouette for k = 2..kmax."""
    vec = _vectors(spark, data_dir)

    def run(k, s):
        def job():
            m = KMeans(k=k, seed=s, maxIter=50).fit(vec)
            return k, m.summary.trainingCost, m
        return job

    fits = MD.fit_all([run(k, s) for k in range(2, kmax + 1) for s in range(1, restarts + 1)])
    best = {}
    for k, cost, m in fits:
        if k not in best or cost < best[k][0]:
            best[k] = (cost, m)
    rows = [(k, float(cost), float(_silhouette(m.transform(vec)))) for k, (cost, m) in sorted(best.items())]
    return spark.createDataFrame(rows, "k int, wss double, silhouette double")


def best_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    sweep = cluster_sweep(spark, data_dir)
    return sweep.orderBy(F.col("silhouette").desc(), "k").limit(1).select("k", "silhouette")


LEAST_FALL = 1e-4  # share of the total distance by which a turn must lower it for another turn to follow


def kmedoids(z: DataFrame, k: int, seed: int = 1) -> tuple[DataFrame, float, list[float]]:
    """k medoids among rows: the assigned rows, their mean distance to the medoid, and the total distance after each turn.

    Free centres start at those of k-means. Each turn, one aggregation, assigns rows to the nearest centre and moves every centre
    towards the geometric median of its rows, which never raises the total distance. Once it hardly falls any more, the row nearest to
    each centre becomes the medoid.
    """
    cols = PROFILE_COLUMNS
    centres = [list(map(float, c)) for c in KMeans(k=k, seed=seed, maxIter=20).fit(U.vectors(z, cols, KEY)).clusterCenters()]
    totals: list[float] = []
    while True:
        near = _nearest(z, centres)
        moved = _pulls(near).collect()
        totals.append(sum(r["total"] for r in moved))
        if len(totals) > 1 and totals[-1] > totals[-2] * (1 - LEAST_FALL) or not totals[-1]:
            break
        for r in moved:
            centres[r["prediction"]] = [r[c] / r["pull"] for c in cols]
    # Only here, as Spark has to sort the rows to keep one for each centre.
    medoids = near.groupBy("prediction").agg(F.min_by(F.array(*cols), F.struct("_dist", *cols)).alias("row")).collect()
    final = _nearest(z, [r["row"] for r in medoids])
    return U.vectors(final, cols, [*KEY, "prediction"]), float(final.agg(F.avg("_dist")).first()[0]), totals


def _pulls(near: DataFrame) -> DataFrame:
    """For each centre the total distance of its rows and the sums from which its next place follows."""
    pull = 1 / F.greatest("_dist", F.lit(1e-9))
    return near.groupBy("prediction").agg(F.sum("_dist").alias("total"), F.sum(pull).alias("pull"), *[F.sum(pull * F.col(c)).alias(c) for c in PROFILE_COLUMNS])


def _nearest(z: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Each row's nearest centre (``prediction``) and its Euclidean distance (``_dist``)."""
    dists = F.array(*[F.sqrt(sum(((F.col(c) - v) ** 2 for c, v in zip(PROFILE_COLUMNS, m)), F.lit(0.0))) for m in centres])
    near = z.withColumn("_all", dists).withColumn("_dist", F.array_min("_all"))
    return near.withColumn("prediction", (F.array_position("_all", F.col("_dist")) - 1).cast("int")).drop("_all")


def kmedoids_sweep(spark: SparkSession, data_dir: str, kmax: int = 10) -> DataFrame:
    z = _standard(spark, data_dir)

    def run(k):
        def job():
            assigned, mean_distance, _ = kmedoids(z, k)
            return k, mean_distance, _silhouette(assigned)
        return job

    rows = MD.fit_all([run(k) for k in range(2, kmax + 1)])
    return spark.createDataFrame([(k, float(d), float(s)) for k, d, s in rows],
                                 "k int, mean_distance double, silhouette double")


def variable_clusters(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1, iters: int = 100) -> DataFrame:
    """k-means of standardised columns as points, without transposing: the squared distance of two standardised
    columns is proportional to 1 - r, so the columns are embedded from their correlation matrix (p x p) and
    clustered there. One row per cluster with its column names in table order."""
    cur = month(load_current(spark, table_path(data_dir, "monthly_snapshot")), TRAIN_MONTH)
    cols = MD.model_features(cur)
    filled = cur.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    pairs = pairwise_correlations(filled, cols).collect()
    spread = filled.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    keep = [c for c in cols if spread[c]]
    idx = {c: i for i, c in enumerate(keep)}
    r = np.eye(len(keep))
    for row in pairs:
        if row["a"] in idx and row["b"] in idx:
            r[idx[row["a"]], idx[row["b"]]] = r[idx[row["b"]], idx[row["a"]]] = row["r"] or 0.0
    values, vecs = np.linalg.eigh(r)
    points = vecs * np.sqrt(np.clip(values, 0.0, None))
    labels = _lloyd(points, min(k, len(keep)), seed, iters)
    rows = [(j + 1, ",".join(c for c in keep if labels[idx[c]] == j)) for j in range(min(k, len(keep)))]
    return spark.createDataFrame([r_ for r_ in rows if r_[1]], "cluster int, columns string")


def _lloyd(points: np.ndarray, k: int, seed: int, iters: int) -> np.ndarray:
    """k-means++ seeding and Lloyd iterations on a small in-memory point set (one point per column)."""
    rng = np.random.default_rng(seed)
    centres = [points[rng.integers(len(points))]]
    for _ in range(1, k):
        d2 = np.min([((points - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres.append(points[rng.choice(len(points), p=d2 / d2.sum())] if d2.sum() > 0 else points[0])
    centres = np.array(centres)
    labels = np.zeros(len(points), dtype=int)
    for _ in range(iters):
        labels = np.argmin(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
        new = np.array([points[labels == j].mean(axis=0) if (labels == j).any() else centres[j] for j in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    return labels
