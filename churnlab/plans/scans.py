"""Reading tables in the forms users exchange them: one month of the snapshot in its original or enriched
variant, one field of an exported document collection, and headed CSV written and read back with the declared
schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlab.plans.features import enrich
from churnlab.plans.preparation import SCORE_MONTH, TRAIN_MONTH
from churnlab.session import job_folder
from churnlab.sources.collections import collection_fields, read_documents
from churnlab.sources.csv import NO_TEXT, read_csv, write_csv
from churnlab.sources.snapshot import CURRENT_ROWS_SQL, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, load_current, month
from churnlab.sources.tables import table_path


def snapshot_scan(spark: SparkSession, data_dir: str, variant: str = "original", period: str = "train") -> DataFrame:
    """Current rows of the training month (``period="train"``) or the scoring month (``"score"``).

    The ``enriched`` variant adds the combined card features and cleans non-finite values. The month filter is a
    plain predicate on ``foto_mes``, so it reaches the Parquet scan.
    """
    if variant not in ("original", "enriched") or period not in ("train", "score"):
        raise ValueError(f"unknown variant {variant!r} or period {period!r}")
    rows = month(load_current(spark, table_path(data_dir, "monthly_snapshot")),
                 TRAIN_MONTH if period == "train" else SCORE_MONTH)
    return enrich(rows) if variant == "enriched" else rows


def collection_scan(spark: SparkSession, data_dir: str, collection: str = "cliente_edad_freq",
                    field: str = "value") -> DataFrame:
    """One field of a collection's exported documents, with the document id."""
    documents = read_documents(spark, table_path(data_dir, "value_frequencies"))
    return collection_fields(documents, collection, ["doc_id", field])


def csv_round_trip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The training month written as headed CSV (one file per task) and read back with the declared schema."""
    path = os.path.join(output or job_folder(spark, "csv_scan"), "snapshot_csv")
    write_csv(snapshot_scan(spark, data_dir), path)
    return read_csv(spark, path, schema=SNAPSHOT_SCHEMA)


def enriched_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """All current rows with the combined card features, written as headed CSV for tools outside Spark; returns the key
    and some columns of every type as the written files give them back."""
    path = os.path.join(output or job_folder(spark, "csv_sink"), "enriched_csv")
    table = enrich(load_current(spark, table_path(data_dir, "monthly_snapshot")))
    write_csv(table, path)
    return read_csv(spark, path, table.schema, NO_TEXT).select(
        "numero_de_cliente", "foto_mes", "clase_ternaria", "source_file", "loaded_at", "mrentabilidad_annual",
        "Master_Finiciomora", "mv_msaldototal", "mvr_msaldototal")


# Reference SQL (DuckDB dialect).
SNAPSHOT_SCAN_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT {", ".join(n for n, _ in SNAPSHOT_COLUMNS)} FROM cur WHERE foto_mes = {TRAIN_MONTH}"""

COLLECTION_SCAN_SQL = "SELECT doc_id, value FROM value_frequencies WHERE collection = 'cliente_edad_freq'"
