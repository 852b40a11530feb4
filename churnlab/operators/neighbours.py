"""Exact k-nearest-neighbour search over a DataFrame of points, without comparing all pairs.

Points are first collapsed to distinct vectors with a multiplicity, so repeated values (however many) are one row.
A k-d tree with about ``rows / leaf_size`` leaves is built on the driver from a bounded sample and broadcast; it
cuts space into boxes. Each box's points find their nearest neighbours inside the box (NumPy inside one task per
box). That gives every point a radius that holds at least k other points; the point is then sent only to the other
boxes that come within that radius, where its candidates are completed (a cogrouped pass). The union of
candidates, cut at a cumulative multiplicity of k in (distance, id) order, is the exact answer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.session import materialize

# Distinct points per k-d leaf that the tree aims for; one leaf's pairwise distances are computed in one task.
LEAF_SIZE = 4096
# Largest sample collected to the driver to place the k-d splits.
SAMPLE_ROWS = 200_000
# Most probing points handled against one leaf in one task; a leaf probed by more is split into that many groups,
# each with its own copy of the leaf's points.
PROBES_PER_TASK = 4096
# Most leaves for which the table of per-leaf group counts is broadcast (one small row per leaf).
BROADCAST_LEAVES = 1_000_000
# Query rows per block of the in-leaf distance computation (bounds memory to block x leaf x dimensions).
_CELLS_PER_BLOCK = 4_000_000


def build_tree(sample: np.ndarray, leaves: int) -> dict:
    """A k-d tree as flat arrays: split dimension and value per node, children, box bounds and leaf number.

    Each node splits its sample at the median of its widest dimension (values below go left); splitting stops
    at the depth that gives ``leaves`` leaves or when a node's sample holds a single distinct point.
    """
    d = sample.shape[1]
    depth = max(0, math.ceil(math.log2(max(1, leaves))))
    dims, vals, left, right, lo, hi, leaf = [], [], [], [], [], [], []

    def node(rows: np.ndarray, box_lo: np.ndarray, box_hi: np.ndarray, level: int) -> int:
        i = len(dims)
        dims.append(-1), vals.append(0.0), left.append(-1), right.append(-1)
        lo.append(box_lo), hi.append(box_hi), leaf.append(-1)
        split = None
        if level < depth and len(rows) > 1:
            spread = rows.max(axis=0) - rows.min(axis=0)
            for dim in np.argsort(-spread):
                if spread[dim] <= 0:
                    break
                col = rows[:, dim]
                t = float(np.median(col))
                if not (col < t).any():
                    t = float(np.min(col[col > col.min()]))
                split = (int(dim), t)
                break
        if split is None:
            leaf[i] = sum(1 for v in leaf if v >= 0)
            return i
        dim, t = split
        dims[i], vals[i] = dim, t
        l_hi, r_lo = box_hi.copy(), box_lo.copy()
        l_hi[dim], r_lo[dim] = t, t
        left[i] = node(rows[rows[:, dim] < t], box_lo, l_hi, level + 1)
        right[i] = node(rows[rows[:, dim] >= t], r_lo, box_hi, level + 1)
        return i

    node(sample if len(sample) else np.zeros((0, d)), np.full(d, -np.inf), np.full(d, np.inf), 0)
    return {"dim": np.array(dims), "val": np.array(vals), "left": np.array(left), "right": np.array(right),
            "lo": np.array(lo), "hi": np.array(hi), "leaf": np.array(leaf)}


def leaf_of(tree: dict, x: np.ndarray) -> np.ndarray:
    """Leaf number of every row of ``x`` (descend all rows together, one tree level per step)."""
    node = np.zeros(len(x), dtype=np.int64)
    while True:
        inner = tree["leaf"][node] < 0
        if not inner.any():
            return tree["leaf"][node]
        idx = np.nonzero(inner)[0]
        n = node[idx]
        go_left = x[idx, tree["dim"][n]] < tree["val"][n]
        node[idx] = np.where(go_left, tree["left"][n], tree["right"][n])


def _box_distance(tree: dict, nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    gap = np.maximum(np.maximum(tree["lo"][nodes] - x, x - tree["hi"][nodes]), 0.0)
    return np.sqrt((gap * gap).sum(axis=1))


def leaves_within(tree: dict, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, leaf) for every leaf whose box comes within ``radius`` of the row (pruned descent)."""
    rows = np.arange(len(x))
    node = np.zeros(len(x), dtype=np.int64)
    out_rows, out_leaves = [], []
    slack = radius * (1 + 1e-9) + 1e-12
    while len(rows):
        is_leaf = tree["leaf"][node] >= 0
        out_rows.append(rows[is_leaf]), out_leaves.append(tree["leaf"][node[is_leaf]])
        rows, node = rows[~is_leaf], node[~is_leaf]
        rows = np.concatenate([rows, rows])
        node = np.concatenate([tree["left"][node], tree["right"][node]])
        keep = _box_distance(tree, node, x[rows]) <= slack[rows]
        rows, node = rows[keep], node[keep]
    return np.concatenate(out_rows), np.concatenate(out_leaves)


def _nearest_in(points: pd.DataFrame, queries: pd.DataFrame, columns: list[str], k: int, own: bool) -> list[tuple]:
    """Candidates among ``points`` for each query: in (distance, id) order until their copies reach k.

    With ``own`` the queries are the points themselves and a point's own vector counts its other copies only.
    Queries carry a ``radius`` when not ``own``; farther points are skipped.
    """
    p = points[columns].to_numpy(dtype=np.float64)
    pid = points["vid"].to_numpy()
    pw = points["w"].to_numpy()
    q = queries[columns].to_numpy(dtype=np.float64)
    qid = queries["vid"].to_numpy()
    radius = None if own else queries["radius"].to_numpy()
    out = []
    block = max(1, _CELLS_PER_BLOCK // max(1, len(p) * len(columns)))
    for start in range(0, len(q), block):
        diff = q[start:start + block, None, :] - p[None, :, :]
        dist = np.sqrt((diff * diff).sum(axis=2))
        for r in range(dist.shape[0]):
            i = start + r
            d = dist[r]
            # A point's own vector counts only its other copies.
            weights = np.where(pid == qid[i], pw - 1, pw) if own else pw
            cand = np.nonzero(weights > 0)[0] if radius is None else np.nonzero((weights > 0) & (d <= radius[i]))[0]
            if not len(cand):
                continue
            if len(cand) > k:
                kth = np.partition(d[cand], k - 1)[k - 1]
                cand = cand[d[cand] <= kth]
            order = cand[np.lexsort((pid[cand], d[cand]))]
            total = 0
            for j in order:
                out.append((int(qid[i]), int(pid[j]), float(d[j]), int(weights[j]), *p[j].tolist()))
                total += int(weights[j])
                if total >= k:
                    break
    return out


def nearest_neighbours(points: DataFrame, columns: list[str], k: int, leaf_size: int = LEAF_SIZE,
                       seed: int = 1, probes_per_task: int = PROBES_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Exact k nearest other points by Euclidean distance, on distinct vectors.

    Returns ``(vectors, neighbours)``. ``vectors`` holds one row per distinct vector: ``vid`` (a 64-bit hash of
    the values), the columns and ``w``, its number of copies. ``neighbours`` holds, per ``vid``, the neighbour
    vectors ``nid`` with the columns prefixed ``n_``, ``dist``, and ``lo``/``hi``: the 1-based ranks among the
    k nearest other points that the neighbour's copies occupy (a vector's own extra copies come first, at
    distance 0). Ties at the k-th distance are broken by ``nid``.
    """
    vectors = materialize(points.select(*[F.col(c).cast("double").alias(c) for c in columns])
                          .groupBy(*columns).agg(F.count(F.lit(1)).alias("w"))
                          .withColumn("vid", F.xxhash64(*columns)))
    stats = vectors.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("vid").alias("ids"),
                        F.sum("w").alias("m")).first()
    if stats["n"] != stats["ids"]:
        raise ValueError("two distinct vectors share a 64-bit hash; pass the points with a different scaling")
    n, m = stats["n"], stats["m"] or 0
    k = min(k, m - 1)
    spark = points.sparkSession
    schema = T.StructType([T.StructField("vid", T.LongType()), T.StructField("nid", T.LongType()),
                           T.StructField("dist", T.DoubleType()), T.StructField("cnt", T.LongType()),
                           *[T.StructField(f"n_{c}", T.DoubleType()) for c in columns]])
    if k <= 0:
        return vectors, spark.createDataFrame([], schema.add("lo", T.LongType()).add("hi", T.LongType()))
    leaves = max(1, math.ceil(n / leaf_size))
    fraction = min(1.0, SAMPLE_ROWS / max(1, n))
    sample = np.array([list(r) for r in vectors.sample(fraction=fraction, seed=seed).select(*columns).collect()],
                      dtype=np.float64).reshape(-1, len(columns))
    tree = spark.sparkContext.broadcast(build_tree(sample, leaves))

    def assign(batches):
        for b in batches:
            yield b.assign(leaf=leaf_of(tree.value, b[columns].to_numpy(dtype=np.float64)).astype(np.int32))

    placed = vectors.mapInPandas(assign, f"{', '.join(f'{c} double' for c in columns)}, w long, vid long, leaf int")
    placed = materialize(placed)

    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_nearest_in(pdf, pdf, columns, k, own=True), columns=schema.fieldNames())

    own = materialize(placed.groupBy("leaf").applyInPandas(local, schema))
    # Radius of each vector: the distance at which its own leaf already holds k other points, else unbounded.
    radius = own.groupBy("vid").agg(F.sum("cnt").alias("_c"), F.max("dist").alias("_r")).select(
        "vid", F.when(F.col("_c") >= k, F.col("_r")).otherwise(F.lit(float("inf"))).alias("radius"))
    queries = placed.join(radius, "vid", "left").fillna({"radius": float("inf")})

    def probes(batches):
        for b in batches:
            x = b[columns].to_numpy(dtype=np.float64)
            rows, hit = leaves_within(tree.value, x, b["radius"].to_numpy())
            other = hit != b["leaf"].to_numpy()[rows]
            rows, hit = rows[other], hit[other]
            part = b.iloc[rows].reset_index(drop=True)
            yield part.assign(leaf=hit.astype(np.int32))

    probe_schema = f"{', '.join(f'{c} double' for c in columns)}, w long, vid long, leaf int, radius double"
    sent = queries.select(*columns, "w", "vid", "leaf", "radius").mapInPandas(probes, probe_schema)

    def remote(pts: pd.DataFrame, qs: pd.DataFrame) -> pd.DataFrame:
        if pts.empty or qs.empty:
            return pd.DataFrame([], columns=schema.fieldNames())
        return pd.DataFrame(_nearest_in(pts, qs, columns, k, own=False), columns=schema.fieldNames())

    sent = materialize(sent)
    # Split heavily probed leaves: probing points are salted into groups of at most ``probes_per_task`` and the
    # leaf's points are copied once per group, so no task holds an unbounded number of probes.
    groups = materialize(sent.groupBy("leaf").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(probes_per_task)).cast("int").alias("_s")))
    groups = F.broadcast(groups) if leaves <= BROADCAST_LEAVES else groups
    sent = sent.join(groups, "leaf").withColumn("_salt", F.pmod(F.xxhash64("vid"), F.col("_s")).cast("int"))
    copies = placed.join(groups, "leaf").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)))
    far = copies.groupBy("leaf", "_salt").cogroup(sent.groupBy("leaf", "_salt")).applyInPandas(remote, schema)
    cands = own.unionByName(far)
    w = Window.partitionBy("vid").orderBy("dist", "nid").rowsBetween(Window.unboundedPreceding, 0)
    ranked = cands.withColumn("hi", F.sum("cnt").over(w)).withColumn("lo", F.col("hi") - F.col("cnt") + 1)
    kept = ranked.where(F.col("lo") <= k).withColumn("hi", F.least(F.col("hi"), F.lit(k)))
    return vectors, kept.select("vid", "nid", "dist", "lo", "hi", *[f"n_{c}" for c in columns])
