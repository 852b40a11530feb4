"""Intermediate tables written once as Parquet under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlab.session import job_folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` and return a reader of the copy: later steps scan only the columns they need, lineage ends
    there, and the loss of an executor costs no recomputation of earlier steps."""
    path = job_folder(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
