"""Connected components of a distributed list of links, by contracting the graph until no link is left."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from churnlab.llm.stored import stored


FEW_LINKS = 200_000       # so many are joined by a single task
LINKS_PER_TASK = 100_000  # fewer links than this make no task of their own
JUMPS = 2                 # each doubles the way that a node goes towards the smallest hash in one step


def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each id of the links in ``batches`` but the smallest of its component (``id``), with that smallest one (``into``)."""
    links = [b for b in batches if len(b)]
    if not links:
        return
    table = pa.Table.from_batches(links)
    ids = pa.chunked_array([*table.column(0).chunks, *table.column(1).chunks]).combine_chunks()
    names = [tuple(x.values()) if isinstance(x, dict) else x for x in ids.to_pylist()]
    at = {name: i for i, name in reversed(list(enumerate(names)))}
    above = dict.fromkeys(at)

    def top(x):
        while above[x] is not None:
            if above[above[x]] is not None:
                above[x] = above[above[x]]
            x = above[x]
        return x

    for a, b in zip(names[:len(table)], names[len(table):]):
        a, b = top(a), top(b)
        if a != b:
            above[max(a, b)] = min(a, b)
    found = [(at[x], at[top(x)]) for x in at if above[x] is not None]
    yield pa.record_batch([ids.take(pa.array(side, pa.int64())) for side in zip(*found)], ["id", "into"])


def connected_components(links: DataFrame, few_links: int = FEW_LINKS) -> DataFrame:
    """For every id in ``links`` (columns ``a`` and ``b`` of any orderable type) other than the smallest of its
    component: ``id`` and ``root``, that smallest id.

    In each step every node joins the one among itself and its neighbours whose hash is smallest, follows that one further, and links between joined
    nodes vanish. The hashes change with the step, so a step removes a good part of the nodes whatever the shape of the graph; copies around one
    text are done after a step or two. All minima are combined before they are shuffled, so a node with very many links
    is no burden for one task. The last steps, with few links, need few tasks. Once at most ``few_links`` are left, one task joins them by union-find; with 0, only
    DataFrame operations are used. Self-links and rows with a NULL end are ignored.
    """
    steps = []
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    for step in count():
        left = edges.count()
        if not few_links and not left:
            if not steps:
                return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
            break
        if left <= few_links:
            kind = edges.schema["a"].dataType
            steps.append(stored(edges.coalesce(1).mapInArrow(union_find, StructType([StructField(c, kind) for c in ("id", "into")]))))
            break
        tasks = -(-left // LINKS_PER_TASK)
        both = edges.union(edges.select("b", "a")).coalesce(tasks)
        draw = lambda c: F.struct(F.xxhash64(c, F.lit(step)).alias("draw"), F.col(c).alias("id"))
        joined = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(draw("b")).alias("other")).select(
            "id", F.least(draw("id"), "other")["id"].alias("into")))
        for _ in range(JUMPS):
            onward = joined.select(F.col("id").alias("into"), F.col("into").alias("end"))
            joined = joined.join(onward, "into").select("id", F.col("end").alias("into"))
        joined = stored(joined)
        steps.append(joined)
        ends = [joined.select(F.col("id").alias(c), F.col("into").alias(f"into_{c}")) for c in ("a", "b")]
        left = edges.coalesce(tasks).join(ends[0], "a").join(ends[1], "b").where("into_a <> into_b")
        edges = stored(left.select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct())
    final = steps.pop()
    if not steps and few_links:
        return final.withColumnRenamed("into", "root")
    while steps:
        later = final.select(F.col("id").alias("into"), F.col("into").alias("end"))
        final = steps.pop().join(later, "into", "left").select("id", F.coalesce("end", "into").alias("into"))
    final = stored(final)
    smallest = final.groupBy("into").agg(F.min("id").alias("root"))
    return final.join(smallest, "into").where("id <> root").select("id", "root")
