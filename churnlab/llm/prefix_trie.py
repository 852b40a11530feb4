"""The trie of all prefixes that conversations open with, and what sharing their common turns saves.

Most prefixes belong to one conversation only. A count-min sketch of all prefix digests never counts too low, so a count
of one proves that; everything below such a prefix is written down where it stands. Only prefixes that may be
shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from churnlab.llm.stored import stored

SKETCH_ROWS = 2
LEAST_WIDTH, MOST_WIDTH = 1 << 14, 1 << 25  # counters a row of the sketch; each takes a byte on every executor
SKETCH_TASKS = 256
SEGMENT = 1 << 14
IDS_PER_PIECE = 4096
KEY = ["key1", "key2"]


def saturated(counters: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """``counters`` with one added at each of ``cells``; counting stops at two."""
    found, count = np.unique(cells, return_counts=True)
    counters[found] = np.minimum(counters[found] + np.minimum(count, 2), 2)
    return counters


def sketch_cells(key1: np.ndarray, key2: np.ndarray, width: int) -> np.ndarray:
    """The cells of prefixes in a flat sketch, one column for each of its rows."""
    return np.stack([key1 & (width - 1), (key2 & (width - 1)) + width], axis=1)


def count_min(prefixes: DataFrame, width: int) -> np.ndarray:
    """A count-min sketch of the keys in ``prefixes``, of ``SKETCH_ROWS`` times ``width`` bytes.

    At most ``SKETCH_TASKS`` tasks fill one each; their counters are added up segment by segment.
    """
    def fill(batches):
        counters = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            saturated(counters, sketch_cells(*keys, width).reshape(-1))
        parts = counters.reshape(-1, SEGMENT)
        used = np.flatnonzero(parts.any(axis=1))
        for some in np.array_split(used, len(used) // 256 + 1):
            yield pa.record_batch([pa.array(some, pa.int64()), pa.array([parts[i].tobytes() for i in some], pa.binary())], ["segment", "counters"])

    def add(key, group):
        total = np.minimum(sum(np.frombuffer(c, np.uint8).astype(np.uint16) for c in group["counters"]), 2)
        return pd.DataFrame({"segment": [key[0]], "counters": [total.astype(np.uint8).tobytes()]})

    filled = prefixes.select(*KEY).coalesce(SKETCH_TASKS).mapInArrow(fill, "segment long, counters binary")
    sketch = np.zeros((SKETCH_ROWS * width // SEGMENT, SEGMENT), np.uint8)
    for row in filled.groupBy("segment").applyInPandas(add, filled.schema).toLocalIterator():
        sketch[row["segment"]] = np.frombuffer(row["counters"], np.uint8)
    return sketch.reshape(-1)


def mark_singletons(prefixes: DataFrame, width: int) -> DataFrame:
    """Add ``alone``: the prefix one turn shorter provably belongs to this conversation only."""
    sketch = prefixes.sparkSession.sparkContext.broadcast(count_min(prefixes.where("depth > 0"), width))
    names = prefixes.columns

    def screen(batches):
        for batch in batches:
            keys = [batch.column(names.index(c)).to_numpy(zero_copy_only=False) for c in ("parent1", "parent2")]
            least = sketch.value[sketch_cells(*keys, width)].min(axis=1)
            inner = batch.column(names.index("depth")).to_numpy(zero_copy_only=False) > 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((least == 1) & inner)], [*names, "alone"])

    return prefixes.mapInArrow(screen, StructType([*prefixes.schema, StructField("alone", BooleanType())]))


def ordered_sha256(pieces: DataFrame, key: list[str]) -> DataFrame:
    """For each ``key`` the SHA-256 (``ends_sha256``) of its pieces (columns ``at``, ``piece``), joined by commas in order of ``at``.

    The hash needs its input in order, so the pieces of one key pass through one task, as a stream.
    """
    width = len(key)

    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for name, group in groupby(rows, lambda r: r[:width]):
            text = hashlib.sha256(next(group)[-1].encode())
            for row in group:
                text.update(b"," + row[-1].encode())
            out.append((*name, text.hexdigest()))
            if len(out) == 10_000:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], [*key, "ends_sha256"])
                out = []
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], [*key, "ends_sha256"])

    ordered = pieces.select(*key, "at", "piece").repartition(*key).sortWithinPartitions(*key, "at")
    return ordered.mapInArrow(run, ", ".join(f"{k} long" for k in key) + ", ends_sha256 string")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and prefix, from the empty one (``depth`` 0) on: its key, its parent's, the bytes of its last
    text, and whether the conversation ends there (``last``).

    A key is the XOR of the hashes of all turns with their places: 128 bits, so different prefixes don't share one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, F.lit(2), role).alias("h2"), role.alias("role"),
        F.substring(text, 1, 32).alias("opening"), F.octet_length(text).cast("long").alias("bytes"))
    start = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(-1).alias("kind"), *[F.lit(None).cast(hashed.schema[c].dataType).alias(c) for c in hashed.columns[1:]])
    order = Window.partitionBy("conv_id").orderBy("kind", "turn", "role", "opening", "h1", "h2")
    placed = start.unionByName(hashed.withColumn("kind", F.lit(0))).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.withColumns({k: F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64("depth", h)) for k, h in zip(KEY, ("h1", "h2"))})
    keyed = keyed.withColumns({k: F.bit_xor(k).over(so_far) for k in KEY})
    return keyed.select("conv_id", "depth", *KEY, F.lag("key1").over(order).alias("parent1"), F.lag("key2").over(order).alias("parent2"),
                        F.coalesce("bytes", F.lit(0)).alias("bytes"), F.lead("depth").over(order).isNull().alias("last")).fillna(0)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """One row for each different sequence of first turns in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; others are ignored).

    ``conv_id`` is the smallest conversation that opens with it, ``depth`` its number of turns, ``parent_conv_id`` the ``conv_id`` of the
    prefix one turn shorter. ``n_convs`` counts the conversations that open with it, ``n_children`` the prefixes one turn longer,
    ``n_leaves`` those of its continuations that nothing continues. ``saved_tokens`` are the bytes that conversations below need not repeat if
    each shared turn is stored once. ``ends_sha256`` is the hash of the conversations that end there.

    Turns follow each other by ``turn``, NULL first, then role and text; NULL roles and texts are empty; a repeated row is one
    more turn. ``conversations`` may name conversations without any turn, which end at the empty prefix. Rows without
    ``conv_id`` belong to no conversation and are left out. ``width`` sets the counters of a sketch row (a power of two), by default
    by the number of turns, up to 32 MB a row; a sketch too small only sends more prefixes to the exact grouping.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    prefixes = stored(conversation_prefixes(turns, ids))
    if width is None:
        width = min(MOST_WIDTH, max(LEAST_WIDTH, 1 << (4 * prefixes.count()).bit_length()))
    marked = stored(mark_singletons(prefixes, width))
    own_end = F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise("").cast("binary"), 256)
    one = F.lit(1).cast("long")
    tails = marked.where("alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), own_end.alias("ends_sha256"))

    shared = marked.where("not alone")
    nodes = stored(shared.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent1").alias("parent1"), F.min("parent2").alias("parent2"),
        F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), F.min("last").alias("leaf")))
    # Each prefix is told once, by its smallest conversation, to all shorter prefixes of that conversation.
    told = shared.select("conv_id", "depth", *KEY, "last").join(
        nodes.select("conv_id", "depth", F.lit(True).alias("first"), "leaf", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), ["conv_id", "depth"], "left")
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    first = F.coalesce("first", F.lit(False))
    told = told.select(
        *KEY, F.sum(F.coalesce("saved", F.lit(0))).over(up).alias("saved"),
        F.first(~F.col("last") | (first & F.coalesce("leaf", F.lit(False)))).over(up).cast("long").alias("leaf"),
        F.coalesce(F.lag(first).over(up), ~F.col("last")).cast("long").alias("child"))
    sums = told.groupBy(*KEY).agg(F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    pieces = shared.where("last").groupBy(*KEY, piece.alias("at")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("piece"))
    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    exact = nodes.join(sums, KEY).join(ordered_sha256(pieces, KEY), KEY, "left").join(parents, ["parent1", "parent2", "depth"], "left")
    # A parent that is not among the nodes was proven to belong to one conversation: this one.
    parent = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return exact.select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")).union(tails)
