"""Maintain the current snapshot table from extract files arriving in a folder, with Structured Streaming.

The stream keeps, per customer-month, the latest ``(loaded_at, source_file)`` and the set of distinct row
fingerprints seen, in Spark's state store. No watermark is set, so a row arriving months late still replaces an
older version. Each micro-batch writes the changed keys to its own ``changes/batch_id=<n>`` folder, overwriting
it on replay, so a restart from the checkpoint never counts a row twice; the current table is the newest change
per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.sources.snapshot import KEY, PLACEHOLDER_CUSTOMER, SNAPSHOT_SCHEMA

SOURCE_GLOB = "monthly_snapshot*.parquet"


def fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of the whole row: equal for exact repeats, different for any changed value.

    Timestamps count in microseconds, which their JSON text would cut to milliseconds; NULL and empty text differ.
    """
    def exact(c: str) -> F.Column:
        return F.unix_micros(c).alias(c) if df.schema[c].dataType.typeName() == "timestamp" else F.col(c)

    return F.sha2(F.to_json(F.struct(*[exact(c) for c in df.columns])), 256)


def merged_state(stream: DataFrame) -> DataFrame:
    rows = stream.where(F.col("numero_de_cliente") > PLACEHOLDER_CUSTOMER).withColumn("_fp", fingerprint(stream))
    return rows.groupBy(*KEY).agg(F.max(F.struct("loaded_at", "source_file")).alias("latest"),
                                  F.collect_set("_fp").alias("_seen"))


def _write_changes(table_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*KEY, "latest.loaded_at", "latest.source_file",
                               F.size("_seen").cast("long").alias("versions"))
        changed.write.mode("overwrite").parquet(os.path.join(table_root, "changes", f"batch_id={batch_id}"))
    return write


def run_merge(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str, glob: str = SOURCE_GLOB,
              max_files_per_trigger: int | None = None, available_now: bool = True, timeout: float | None = None):
    """Start (or resume from ``checkpoint``) the merge of files matching ``glob`` in ``source_dir``.

    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps running and the
    caller owns the returned query.
    """
    # State for every customer-month lives on local disk with copies in the checkpoint, not in executor memory.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = merged_state(reader.parquet(source_dir))
    writer = (state.writeStream.outputMode("update").foreachBatch(_write_changes(table_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def current_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest change of every key across all micro-batches."""
    changes = spark.read.parquet(os.path.join(table_root, "changes"))
    w = Window.partitionBy(*KEY).orderBy(F.col("batch_id").desc())
    return (changes.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(*KEY, "loaded_at", "source_file", "versions"))
