"""Mix sources to target weights by pivotal rounding of copy numbers in a reduction tree."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.stored import stored
from churnlab.sources.tables import read_table

MAX_COPIES = 3
GROUP_ROWS = 50_000  # rows that one task rounds in one pass
TRIES, MISS = 32, 0.005
FAN_IN = 64          # groups whose leftovers meet in the next level of the tree
STATE = "source string, doc_id long, named boolean, size long, share double, copies long, slot long"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: list[float], limit: float = MAX_COPIES) -> dict[str | None, float]:
    """Share the total size among sources by weight, none above ``limit`` times its own size.

    ``weights`` repeat over the sources in code-point order, NULL last. What a full source cannot take is shared
    again among the others by weight. Works on one number per source.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = float(sum(sizes.values())), [s for s in order if sizes[s]], {s: 0.0 for s in order}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > limit * sizes[s]]
        for s in full or free:
            out[s] = float(limit * sizes[s]) if full else unit * weight[s]
            left -= out[s]
        free = [s for s in free if s not in full] if full else []
    return out


def settle(size: list[int], share: list[float], draw: list[float], last: bool) -> tuple[list[float], float]:
    """Round the fractional copies ``share`` of documents of the given sizes; also the mass that this adds.

    Two documents at a time exchange mass (copies times size) until one of them has a whole number of copies. The
    direction is drawn so that each document keeps its expected copies, and the total mass stays the same. The one
    document that may be left over keeps its fraction for the next level, or is rounded at random at the last.
    """
    share, held, added = list(share), -1, 0.0
    for i in range(len(share)):
        if not 0 < share[i] < 1:
            continue
        if held >= 0:
            up = min((1 - share[held]) * size[held], share[i] * size[i])    # mass that can go to the held one
            down = min(share[held] * size[held], (1 - share[i]) * size[i])  # or come from it
            move = up if draw[i] * (up + down) < down else -down
            for k, d in ((held, move), (i, -move)):
                share[k] += d / size[k]
                if min(share[k], 1 - share[k]) < 1e-9:
                    share[k] = float(round(share[k]))
            if 0 < share[held] < 1:
                continue
        held = i if 0 < share[i] < 1 else -1
    if last and held >= 0:
        up = float(draw[-1] < share[held])
        added, share[held] = (up - share[held]) * size[held], up
    return share, added


def settle_source(rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Round the rows of one source within a group, large documents first, so that a small one is left over.

    At the last level up to ``TRIES`` draws are made until the rounding of the leftover changes the mass by less than
    ``MISS`` of the total, and the best is kept. That matters only for sources of few documents.
    """
    rows = rows.sort_values(["size", "named", "doc_id"], ascending=[False, False, True])
    size, share, first = rows["size"].tolist(), rows["share"].tolist(), rows.iloc[0]
    rng = np.random.default_rng([seed, int(first["slot"]), int(last), *(first["source"] or "").encode()])
    allowed, best = MISS * float((rows["size"] * (rows["share"] + rows["copies"])).sum()), None
    for _ in range(TRIES):
        result = settle(size, share, rng.random(len(rows) + 1).tolist(), last)
        if best is None or abs(result[1]) < abs(best[1]):
            best = result
        if abs(best[1]) <= allowed:
            break
    rounded = np.array(best[0])
    return rows.assign(share=rounded % 1, copies=rows["copies"] + (rounded == 1))


def mix(docs: DataFrame, weights: list[float], limit: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """How often a mix takes each row of ``docs`` (columns ``doc_id``, ``source``, ``text``; others are ignored).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted of the source),
    ``copies`` and ``taken`` (copies times size). Each document expects target / source_size copies and gets that
    number rounded up or down; the words taken from a source miss its target by less than one document that was
    left over at the end. Documents without words are taken 0 times. NULL sources form one source. The result depends on the rows and the seed only, not on their order or
    partitions. Rows that repeat a document are each drawn by themselves.

    Documents are dealt to groups by hash, so a large source is spread over many tasks. Each group leaves at most
    one unrounded document per source; these meet in ever fewer groups until one is left. Only one size per source
    comes to the driver.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       word_count(F.col("text")).alias("size"))
    rows = stored(rows)
    sums = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    aims = targets({r.source: r.size for r in sums}, weights, limit)
    plan = docs.sparkSession.createDataFrame(
        [(r.source, int(r.size), aims[r.source]) for r in sums], "source string, source_size long, target double")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    each = rows.alias("r").join(F.broadcast(plan).alias("p"), F.expr("r.source <=> p.source")).select(
        "r.source", "doc_id", "size", rate.alias("rate"))
    groups = sum(r.n for r in sums) // GROUP_ROWS + 1
    kinds = len(sums) // 1000 + 1  # with very many sources, their leftovers are spread as well
    slot = F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups))
    copies = F.floor("rate")
    state = each.select(  # pandas would turn a column of ids with a NULL into floats, so NULL ids are marked instead
        "source", F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "size", (F.col("rate") - copies).alias("share"),
                        copies.alias("copies"), slot.alias("slot"))
    done = None
    while True:
        last = groups == 1

        def step(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.concat([settle_source(part, seed, last) for _, part in rows.groupby("source", dropna=False)])

        state = stored(state.groupBy("slot", F.pmod(F.xxhash64("source"), F.lit(kinds)).alias("kind")).applyInPandas(
            step, STATE))
        whole = state.where("share = 0")
        done = whole if done is None else done.union(whole)
        if last:
            break
        groups = -(-groups // FAN_IN)
        state = state.where("share > 0").withColumn("slot", F.floor(F.col("slot") / FAN_IN))
    return done.alias("r").join(F.broadcast(plan).alias("p"), F.expr("r.source <=> p.source")).select(
        F.when(F.col("named"), F.col("doc_id")).alias("doc_id"), "r.source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as many times as it is taken."""
    taken = mixed.where("copies > 0 and doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    joined = docs.join(taken.withColumnRenamed("doc_id", "__id"), docs["doc_id"] == F.col("__id"))
    many = joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
    return many.select(*[docs[c] for c in docs.columns])


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that their sources weigh 1, 2, 3, repeating, in words."""
    mixed = mix(read_table(spark, data_dir, "documents"), [1, 2, 3])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
