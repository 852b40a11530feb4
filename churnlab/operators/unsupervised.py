"""Unsupervised analysis on DataFrames: standardisation, principal components, robust covariance, isolation
forests and medoid clustering.

Spark does every pass over rows (moments, distances, assignments, scores); the driver only handles objects sized
by columns, clusters, candidates or trees (a p x p matrix, k medoids, 100 trees of 256-row samples).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions import distributions as D
from churnlab.operators.profile import correlation_pairs
from churnlab.operators.ranking import hash_order

EULER = 0.5772156649015329


def zscore(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Centre each column and divide by its sample deviation (statistics from one aggregation)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_samp(c).alias(f"s_{c}") for c in columns]
                   ).first()
    exprs = []
    for c in columns:
        sd = stats[f"s_{c}"]
        scale = F.lit(float(sd)) if sd else F.lit(None).cast("double")
        exprs.append(((F.col(c).cast("double") - F.lit(float(stats[f"m_{c}"] or 0.0))) / scale).alias(c))
    return df.select(*keep, *exprs)


def vectors(df: DataFrame, columns: list[str], keep: list[str], output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol=output).transform(df).select(*keep, output)


def correlation_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    p = len(columns)
    r = np.eye(p)
    idx = {c: i for i, c in enumerate(columns)}
    for row in correlation_pairs(df, columns).collect():
        v = 0.0 if row["r"] is None else row["r"]
        r[idx[row["a"]], idx[row["b"]]] = r[idx[row["b"]], idx[row["a"]]] = v
    return r


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and eigenvectors, each signed so that its largest-magnitude entry is positive."""
    values, vecs = np.linalg.eigh(matrix)
    order = np.argsort(values)[::-1]
    values, vecs = values[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return values, vecs


def projection(columns: list[str], vec: np.ndarray) -> Column:
    return sum((F.lit(float(w)) * F.col(c) for c, w in zip(columns, vec)), F.lit(0.0))


def chi2_quantile(q: float, df: int) -> float:
    """Inverse of the chi-square CDF by bisection on the upper tail."""
    lo, hi = 0.0, max(10.0, 10.0 * df)
    for _ in range(200):
        mid = (lo + hi) / 2
        if 1 - D.chi2_sf(mid, df) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def mahalanobis(columns: list[str], centre: np.ndarray, inv: np.ndarray) -> Column:
    d = [F.col(c) - F.lit(float(m)) for c, m in zip(columns, centre)]
    return sum((F.lit(float(inv[i, j])) * d[i] * d[j] for i in range(len(d)) for j in range(len(d))), F.lit(0.0))


def moments(df: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_samp(a, b).alias(f"c{i}_{j}") for i, a in enumerate(columns) for j, b in enumerate(columns)
             if j >= i]
    row = df.agg(*aggs).first()
    p = len(columns)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return row["n"], np.array([row[f"m{i}"] for i in range(p)]), cov


def mve_covariance(df: DataFrame, columns: list[str], key: list[str], candidates: int = 10, seed: int = 1,
                   coverage: float = 0.975) -> tuple[np.ndarray, np.ndarray, int]:
    """Minimum-volume-ellipsoid style estimate: ``candidates`` elemental subsets of p + 1 rows (seeded hash
    order) each give a centre and covariance; the one whose ellipsoid holding half of all rows has the least
    volume wins; rows inside its ``coverage`` chi-square ellipsoid are the inliers whose moments are returned."""
    p = len(columns)
    picked = df.withColumn("_h", hash_order(seed, *key)).orderBy("_h").limit(candidates * (p + 1)).select(
        *columns).toPandas().to_numpy(dtype=float)
    fits = []
    for c in range(candidates):
        sub = picked[c * (p + 1):(c + 1) * (p + 1)]
        if len(sub) < p + 1:
            break
        cov = np.cov(sub, rowvar=False)
        sign, logdet = np.linalg.slogdet(cov)
        if sign > 0:
            fits.append((sub.mean(axis=0), cov, logdet))
    if not fits:
        n, centre, cov = moments(df, columns)
        return centre, cov, n
    dist = df.select(*[mahalanobis(columns, m, np.linalg.inv(s)).alias(f"d{i}") for i, (m, s, _) in enumerate(fits)])
    # A bounded quantile sketch per candidate: the median only ranks candidate ellipsoids.
    med = dist.agg(*[F.percentile_approx(f"d{i}", 0.5, 10000).alias(f"d{i}") for i in range(len(fits))]).first()
    volume = [logdet + p * math.log(max(med[f"d{i}"], 1e-300)) for i, (_, _, logdet) in enumerate(fits)]
    best = int(np.argmin(volume))
    centre, cov, _ = fits[best]
    scaled = cov * med[f"d{best}"] / chi2_quantile(0.5, p)
    cut = chi2_quantile(coverage, p)
    inliers = df.where(mahalanobis(columns, centre, np.linalg.inv(scaled)) <= F.lit(cut))
    n, centre, cov = moments(inliers, columns)
    return centre, cov, n


def harmonic_c(n: int) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def grow_isolation_tree(sample: np.ndarray, rng: np.random.Generator, limit: int):
    """Arrays (feature, threshold, left, right, size, depth) of one isolation tree; feature -1 marks a leaf."""
    feat, thr, left, right, size, depth = [], [], [], [], [], []

    def node(rows: np.ndarray, d: int) -> int:
        i = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(rows))
        depth.append(d)
        if d >= limit or len(rows) <= 1:
            return i
        spans = rows.max(axis=0) - rows.min(axis=0)
        usable = np.flatnonzero(spans > 0)
        if len(usable) == 0:
            return i
        f = int(rng.choice(usable))
        t = float(rng.uniform(rows[:, f].min(), rows[:, f].max()))
        feat[i], thr[i] = f, t
        li = node(rows[rows[:, f] < t], d + 1)
        ri = node(rows[rows[:, f] >= t], d + 1)
        left[i], right[i] = li, ri
        return i

    node(sample, 0)
    return tuple(np.array(a) for a in (feat, thr, left, right, size, depth))


def isolation_samples(df: DataFrame, columns: list[str], key: list[str], trees: int, size: int, seed: int) -> pd.DataFrame:
    """For each tree (``_tree``) the ``size`` rows whose hashes for that tree are smallest, or all rows if there are fewer.

    One pass: every task keeps the smallest hashes it has met for each tree and drops the rest, and so does the merge of what the
    tasks kept. A row costs one 64-bit hash, from which those of the trees follow by a multiplication each.
    """
    factors = np.random.default_rng(seed).integers(0, 2**63, trees, np.uint64) * np.uint64(2) + np.uint64(1)

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, rows = np.empty((trees, 0), np.uint64), np.empty((trees, 0, len(columns)))
        for pdf in batches:
            base = pdf["_hash"].to_numpy(np.int64).view(np.uint64)
            drawn = base[None, :] * factors[:, None]
            drawn ^= drawn >> np.uint64(32)
            x = pdf[columns].to_numpy(dtype=float)
            hashes = np.concatenate([hashes, drawn * np.uint64(0x9E3779B97F4A7C15)], axis=1)
            rows = np.concatenate([rows, np.broadcast_to(x, (trees, *x.shape))], axis=1)
            kept = np.argsort(hashes, axis=1, kind="stable")[:, :size]
            hashes, rows = np.take_along_axis(hashes, kept, 1), np.take_along_axis(rows, kept[..., None], 1)
        if hashes.shape[1]:
            flat = pd.DataFrame(rows.reshape(-1, len(columns)), columns=columns)
            flat.insert(0, "_tree", np.repeat(np.arange(trees), hashes.shape[1]))
            yield flat.assign(_draw=(hashes.reshape(-1) >> np.uint64(1)).astype(np.int64))

    values = ", ".join(f"{c} double" for c in columns)
    hashed = df.select(F.xxhash64(F.lit(seed), *key).alias("_hash"), *[F.col(c).cast("double").alias(c) for c in columns])
    drawn = hashed.mapInPandas(smallest, f"_tree long, {values}, _draw long")
    # Spark limits each tree's rows before the shuffle as well.
    order = Window.partitionBy("_tree").orderBy("_draw", *columns)
    return drawn.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= size).select("_tree", *columns).toPandas()


def isolation_forest(df: DataFrame, columns: list[str], key: list[str], trees: int = 100, sample_size: int = 256,
                     seed: int = 7) -> DataFrame:
    """Isolation-forest anomaly score 2^(-E[h(x)] / c(sample_size)) for every row (higher is more isolated).

    Trees are grown on the driver from bounded samples (``isolation_samples``) and applied to all rows inside tasks with
    vectorised NumPy.
    """
    samples = isolation_samples(df, columns, key, trees, sample_size, seed)
    rng = np.random.default_rng(seed)
    limit = math.ceil(math.log2(max(2, sample_size)))
    forest = []
    for t in range(trees):
        feat, thr, left, right, size, depth = grow_isolation_tree(
            samples.loc[samples["_tree"] == t, columns].to_numpy(dtype=float), rng, limit)
        # Path length credited at a node where a row stops: its depth plus the expected rest for its size.
        forest.append((feat, thr, left, right, depth + np.array([harmonic_c(int(z)) for z in size])))
    norm = harmonic_c(sample_size)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.select(*key).schema.fields]
                       + ["score double"])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            for feat, thr, left, right, credit in forest:
                at = np.zeros(len(pdf), dtype=int)
                for _ in range(limit + 1):
                    inner = feat[at] >= 0
                    if not inner.any():
                        break
                    go_left = x[np.arange(len(pdf)), np.maximum(feat[at], 0)] < thr[at]
                    at = np.where(inner, np.where(go_left, left[at], right[at]), at)
                total += credit[at]
            out = pdf[key].copy()
            out["score"] = np.power(2.0, -(total / len(forest)) / norm)
            yield out

    return df.select(*key, *columns).mapInPandas(score, schema)


PROBE_GROUPS = 8  # the probes of a cluster are split into so many groups to measure the sampling error


def silhouette(assigned: DataFrame, key: list[str], probes: int = 256, seed: int = 1) -> tuple[float, float]:
    """Mean silhouette by Euclidean distances, and its standard error, of rows with ``features`` and a cluster (``prediction``).

    Comparing all pairs of rows is replaced by comparing every row with ``probes`` rows of each cluster, drawn by a hash of ``key``. Where no
    cluster has more rows than that, the result is exact and the error 0. The error follows from how much the result differs between
    groups of probes. Rows that are alone in their cluster count as 0; with fewer than two clusters both figures are 0.
    """
    order = Window.partitionBy("prediction").orderBy("_draw", *key)
    rows = assigned.select(*key, "prediction", vector_to_array("features").alias("_x"))
    drawn = rows.withColumn("_draw", F.xxhash64(F.lit(seed), *key)).withColumn("_r", F.row_number().over(order)).where(
        F.col("_r") <= probes).collect()
    sizes = {r["prediction"]: r["count"] for r in assigned.groupBy("prediction").count().collect()}
    if len(sizes) < 2:
        return 0.0, 0.0
    clusters = sorted(sizes)
    points = {c: np.array([r["_x"] for r in drawn if r["prediction"] == c]) for c in clusters}
    group_of = {tuple(r[k] for k in key): (r["_r"] - 1) % PROBE_GROUPS for r in drawn}

    def widths(own: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Silhouettes from the sums of distances to each cluster's probes and their numbers (rows x clusters)."""
        at = np.arange(len(own))
        mean = sums / np.maximum(counts, 1)
        a = mean[at, own]
        mean[counts == 0] = np.inf
        mean[at, own] = np.inf
        b = mean.min(axis=1)
        usable = (counts[at, own] > 0) & np.isfinite(b) & (np.maximum(a, b) > 0)
        return np.where(usable, (np.where(usable, b, 0) - a) / np.where(usable, np.maximum(a, b), 1), 0.0)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(PROBE_GROUPS + 1)
        for pdf in batches:
            for at in range(0, len(pdf), 1000):
                part = pdf.iloc[at:at + 1000]
                x, own = np.stack(part["_x"].to_numpy()), np.searchsorted(clusters, part["prediction"].to_numpy())
                sums, counts = (np.zeros((PROBE_GROUPS, len(part), len(clusters))) for _ in range(2))
                for j, c in enumerate(clusters):
                    apart = np.sqrt(sum((x[:, d, None] - points[c][:, d]) ** 2 for d in range(x.shape[1])))
                    for g in range(PROBE_GROUPS):
                        sums[g, :, j] = apart[:, g::PROBE_GROUPS].sum(axis=1)
                        counts[g, :, j] = len(points[c][g::PROBE_GROUPS])
                for i, name in enumerate(part[key].itertuples(index=False, name=None)):
                    if (g := group_of.get(name)) is not None:  # a row isn't compared with itself
                        counts[g, i, own[i]] -= 1
                totals += [widths(own, sums.sum(axis=0), counts.sum(axis=0)).sum(),
                           *(widths(own, s, n).sum() for s, n in zip(sums, counts))]
        yield pd.DataFrame([totals], columns=[f"t{i}" for i in range(PROBE_GROUPS + 1)])

    parts = rows.mapInPandas(compare, ", ".join(f"t{i} double" for i in range(PROBE_GROUPS + 1)))
    means = np.array(parts.agg(*[F.sum(c) for c in parts.columns]).first()) / sum(sizes.values())
    exact = max(sizes.values()) <= probes
    return float(means[0]), 0.0 if exact else float(means[1:].std(ddof=1) / math.sqrt(PROBE_GROUPS))


def ward_merges(centres: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """The group (0 to k - 1) of each cluster summary after merging, again and again, the two groups whose union adds least to the squared
    distances from the group means."""
    centres, sizes = centres.astype(float).copy(), sizes.astype(float).copy()
    group = np.arange(len(sizes))
    cost = sizes[:, None] * sizes / (sizes[:, None] + sizes) * ((centres[:, None] - centres) ** 2).sum(axis=2)
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(sizes) - k):
        i, j = sorted(divmod(int(cost.argmin()), len(sizes)))
        centres[i] = (sizes[i] * centres[i] + sizes[j] * centres[j]) / (sizes[i] + sizes[j])
        sizes[i] += sizes[j]
        group[group == j] = i
        cost[j], cost[:, j] = np.inf, np.inf
        alive = np.isfinite(cost[i])
        cost[i, alive] = sizes[i] * sizes[alive] / (sizes[i] + sizes[alive]) * ((centres[alive] - centres[i]) ** 2).sum(axis=1)
        cost[:, i] = cost[i]
    return np.unique(group, return_inverse=True)[1]


def hierarchical_groups(vec: DataFrame, k: int, summaries: int = 500, seed: int = 1) -> DataFrame:
    """Rows with ``features`` and their group (``prediction``, from 0) in a bottom-up clustering by Ward's criterion, cut at ``k`` groups.

    Spark first condenses the rows into at most ``summaries`` small clusters, of which only sizes and means go to the driver to be merged.
    Up to that many rows stand for themselves, so the result is that of full linkage. Equal rows share a group.
    """
    if vec.limit(summaries + 1).count() <= summaries:
        point = vector_to_array("features")
        found = vec.groupBy(point.alias("_point")).count().orderBy("_point").collect()
        if not found:
            return vec.withColumn("prediction", F.lit(0))
        group = ward_merges(np.array([r["_point"] for r in found]), np.array([r["count"] for r in found]), k)
        named = vec.sparkSession.createDataFrame([(r["_point"], int(g)) for r, g in zip(found, group)], "_point array<double>, prediction int")
        return vec.withColumn("_point", point).join(F.broadcast(named), "_point").drop("_point")
    model = KMeans(k=summaries, seed=seed, maxIter=20).fit(vec)
    small = model.transform(vec)
    sizes = {r["prediction"]: r["count"] for r in small.groupBy("prediction").count().collect()}
    filled = sorted(sizes)
    group = ward_merges(np.array(model.clusterCenters())[filled], np.array([sizes[c] for c in filled]), k)
    names = dict(zip(filled, group.tolist()))
    return small.withColumn("prediction", F.element_at(F.array(*[F.lit(names.get(c, 0)) for c in range(filled[-1] + 1)]), F.col("prediction") + 1))
