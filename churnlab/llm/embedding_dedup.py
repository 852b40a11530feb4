"""Near-duplicate vectors by p-stable (Euclidean) hashing in several tables and exact cosine checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.components import connected_components
from churnlab.llm.hashing import U, list_array, mix
from churnlab.llm.stored import stored
from churnlab.sources.tables import read_table

TABLES = 32
PROJECTIONS = 10
WIDTH = 2.0   # vectors of cosine 0.95 share a bucket in some table with probability 0.9999, of cosine 0.9 with 0.99
BLOCK = 1024  # vectors of a bucket that one comparison holds on each side


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places and normalised rows, in double precision, of the vectors that have a direction and only finite numbers.

    Vectors of another length than the first usable one have no cosine with it and are left out, too.
    """
    rows, places = [], []
    for i, v in enumerate(vectors.to_pylist()):
        if v and None not in v and np.isfinite(v).all() and any(v) and (not rows or len(v) == len(rows[0])):
            rows.append(v)
            places.append(i)
    x = np.array(rows, np.float64).reshape(len(rows), -1)
    x /= np.abs(x).max(axis=1, keepdims=True, initial=0)  # keeps squares of very large or small numbers in range
    return np.array(places, np.int64), x / np.linalg.norm(x, axis=1, keepdims=True)


def bucket_keys(x: np.ndarray, seed: int = 11) -> np.ndarray:
    """For each unit row one key per table: the hash of its quantised random projections.

    Rows and directions are rounded to whole multiples of small steps, whose products sum exactly in any order, so
    a vector has the same keys in every batch and on every machine.
    """
    rng = np.random.default_rng([seed, x.shape[1]])
    lines = np.rint(rng.standard_normal((x.shape[1], TABLES * PROJECTIONS)) * 2**12)
    along = np.rint(x * 2**20) @ lines / 2**32 + rng.uniform(0, WIDTH, TABLES * PROJECTIONS)
    steps = np.floor(along / WIDTH).astype(np.int64).view(np.uint64)
    keys = np.zeros((len(x), TABLES), np.uint64) + np.arange(TABLES, dtype=np.uint64)
    for p in range(PROJECTIONS):
        keys = mix(keys * U(0x9E3779B97F4A7C15) + steps[:, p::PROJECTIONS])
    return keys


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n places the smallest one that the links between ``a`` and ``b`` reach."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def compare(bucket: pd.DataFrame, cosine: float) -> pd.DataFrame | None:
    """The links within one bucket, or between two blocks of a large one.

    Per linked vector: ``id``, ``n``, the rows it links with through pairs which no earlier table brought together,
    and ``root``, a vector that the links found here connect it with.
    """
    bucket = bucket.sort_values("id")
    table, lo, hi = (int(bucket[c].iloc[0]) for c in ("table", "lo", "hi"))
    x = np.array(bucket["embedding"].tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    block = bucket["block"].to_numpy()
    left, right = np.flatnonzero(block == lo), np.flatnonzero(block == hi)
    a, b = np.nonzero(x[left] @ x[right].T >= cosine)
    a, b = left[a], right[b]
    if lo == hi:
        a, b = a[a < b], b[a < b]
    if not len(a):
        return None
    keys, ids, weight = bucket_keys(x)[:, :table], bucket["id"].to_numpy(), bucket["weight"].to_numpy()
    new = np.concatenate([~(keys[a[i:i + 65536]] == keys[b[i:i + 65536]]).any(axis=1) for i in range(0, len(a), 65536)])
    n = np.bincount(a[new], weight[b[new]], len(ids)) + np.bincount(b[new], weight[a[new]], len(ids))
    hit = np.unique(np.concatenate([a, b]))
    return pd.DataFrame({"id": ids[hit], "n": n[hit].astype(np.int64), "root": ids[smallest_reachable(len(ids), a, b)[hit]]})


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (columns ``vec_id``, ``embedding``; others are ignored): ``vec_id``, ``n_links``,
    the other vectors with at least the given cosine to it, ``component_id``, the smallest vec_id that links reach,
    and ``kept``, true for that vector itself.

    Vectors that are NULL, zero, or hold NULL or non-finite numbers link with nothing; so do rows without vec_id.
    Equal vectors are compared once and count as often as they occur. A bucket of more than ``BLOCK`` vectors is cut
    into blocks, and each pair of blocks is compared in a task of its own.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                places, x = unit_rows(part.column(1))
                keys = bucket_keys(x) if len(x) else np.empty((0, TABLES), np.uint64)
                yield pa.record_batch([part.column(0).take(pa.array(places)), part.column(1).take(pa.array(places)), list_array(
                    keys.reshape(-1), np.arange(len(x) + 1) * TABLES)], ["vec_id", "embedding", "keys"])

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows])
            place = ["key", "lo", "hi"]
            ends = rows[place].ne(rows[place].shift()).any(axis=1).to_numpy().nonzero()[0]
            rest = rows.iloc[ends[-1]:] if len(ends) else None
            found = [compare(rows.iloc[i:j], cosine) for i, j in zip(ends[:-1], ends[1:], strict=True)]
            if found := [f for f in found if f is not None]:
                yield pd.concat(found)
        if rest is not None and (found := compare(rest, cosine)) is not None:
            yield found

    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias(
        "embedding"))
    signed = stored(given.where("vec_id is not null").mapInArrow(
        sign, "vec_id long, embedding array<double>, keys array<long>").withColumn("mark", F.sha2(
            F.to_json("embedding").cast("binary"), 256)))
    classes = stored(signed.groupBy("mark").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    one = signed.join(classes, "mark").where("vec_id = id").dropDuplicates(["id", "mark"])
    keyed = one.select("id", "weight", "embedding", F.posexplode("keys").alias("table", "key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("all")).where("all > 1")
    block = keyed.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    pairs = block.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", F.least("block", "with").alias("lo"), F.greatest("block", "with").alias("hi"), "table", "block", "id", "weight",
        "embedding")
    found = stored(pairs.repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi").mapInPandas(
        compare_all, "id long, n long, root long"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    same = signed.join(classes, "mark").select("vec_id", "id", "weight")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    usable = same.join(counts, "id", "left").join(roots, "id", "left").groupBy("vec_id").agg(
        F.max(F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.min(F.coalesce("root", "id")).alias("root"))
    component = F.coalesce("root", "vec_id")
    return given.select("vec_id").join(usable, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all embeddings, whatever their labels."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
