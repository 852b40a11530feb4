"""Shards of near-equal bytes through a fixed number of virtual slots and a versioned slot-to-shard map."""

from __future__ import annotations

from bisect import bisect_right, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.stored import stored
from churnlab.sources.tables import read_table

SLOTS = 4096


def even_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The first version of a map: slots dealt to shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalance(shard_of: list[int], weights: list[int], shards: int) -> list[int]:
    """Edit a map until no single slot can move from the fullest to the emptiest shard and narrow their gap.

    All other slots stay where they are, so few rows have to be copied. The work depends on the number of slots,
    which never changes, and not on the data.
    """
    edited, load = list(shard_of), [0] * shards
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, (shard, weight) in enumerate(zip(shard_of, weights, strict=True)):
        load[shard] += weight
        insort(held[shard], (weight, slot))
    while True:
        high, low = max(range(shards), key=lambda s: load[s]), min(range(shards), key=lambda s: load[s])
        # The best slot to move weighs about half the gap.
        half = (load[high] - load[low]) / 2
        at = bisect_right(held[high], (half, len(shard_of)))
        fits = [x for x in held[high][max(0, at - 1):at + 1] if 0 < x[0] < 2 * half]
        if not fits:
            return edited
        weight, slot = min(fits, key=lambda x: abs(x[0] - half))
        held[high].remove((weight, slot))
        insort(held[low], (weight, slot))
        load[high] -= weight
        load[low] += weight
        edited[slot] = low


def map_version(spark: SparkSession, shard_of: list[int], version: int) -> DataFrame:
    """One version of a map as rows (``version``, ``virtual_slot``, ``shard``), to be appended to the stored map."""
    return spark.createDataFrame([(version, slot, shard) for slot, shard in enumerate(shard_of)],
                                 "version int, virtual_slot int, shard int")


def assign_shards(docs: DataFrame, shards: int, map_table: str | None = None) -> DataFrame:
    """Put every row of ``docs`` (columns ``doc_id``, ``text``; others are ignored) into one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, 0 for NULL, plus 1), ``text_crc32``, ``virtual_slot``,
    ``shard``, ``slot``, the row's place within its shard, gapless from 0, and ``map_version``. Rows are hashed into
    slots by doc_id, bytes are summed per slot, and the map is edited so that the shards hold near-equal bytes.
    NULL ids are hashed by their text. Rows that repeat a doc_id share its slot.

    ``map_table`` is the folder of a stored map: its latest version is where the editing starts, and the result is
    appended as the next version. Without it a new map with the versions 1 (even) and 2 (edited) is written.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    rows = stored(rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", F.when(
        F.col("doc_id").isNull(), F.col("text_crc32"))), F.lit(SLOTS)).cast("int")))
    filled = {r.virtual_slot: (r.bytes, r.n) for r in rows.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    if map_table is None:
        version, old = 1, even_map(shards)
    else:
        stored_map = spark.read.parquet(map_table)
        version = stored_map.agg(F.max("version")).first()[0]
        old = [r.shard for r in stored_map.where(F.col("version") == version).orderBy("virtual_slot").collect()]
    edited = rebalance(old, [filled.get(s, (0, 0))[0] for s in range(SLOTS)], shards)
    new = map_version(spark, edited, version + 1)
    if map_table is None:
        stored(map_version(spark, old, version).union(new))
    else:
        new.write.mode("append").parquet(map_table)
    # Places: rows are numbered within their virtual slot, after all rows of the shard's earlier slots.
    before, offsets = [0] * shards, []
    for slot, shard in enumerate(edited):
        offsets.append((slot, shard, before[shard]))
        before[shard] += filled.get(slot, (0, 0))[1]
    places = spark.createDataFrame(offsets, "virtual_slot int, shard int, before long")
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(places), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("place")).alias("slot"),
        F.lit(version + 1).alias("map_version"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    rows = assign_shards(read_table(spark, data_dir, "documents"), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
