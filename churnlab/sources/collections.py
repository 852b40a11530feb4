"""Exported document collections, such as stored value-frequency tables, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One document per value of a frequency table, as exported from the document store.
FREQUENCY_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("collection", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("frequency", T.LongType(), True),
])
FREQUENCY_TABLE_SCHEMA = T.StructType([
    T.StructField("value", T.DoubleType(), True),
    T.StructField("frequency", T.LongType(), True),
])


def read_documents(spark: SparkSession, path: str, schema: T.StructType = FREQUENCY_DOCUMENT_SCHEMA,
                   fmt: str = "parquet") -> DataFrame:
    """Read exported documents with a declared schema; ``fmt`` is any Spark source (``json`` for JSON lines)."""
    return spark.read.schema(schema).format(fmt).load(path)


def collection_fields(documents: DataFrame, collection: str, fields: list[str]) -> DataFrame:
    """The given fields of one collection's documents; the collection name matches exactly."""
    return documents.where(F.col("collection") == F.lit(collection)).select(*fields)


def frequency_table(documents: DataFrame, collection: str) -> DataFrame:
    """One collection as ``(value, frequency)`` rows, document id dropped, every document kept as stored."""
    return collection_fields(documents, collection, [f.name for f in FREQUENCY_TABLE_SCHEMA.fields])


def valid_frequencies(documents: DataFrame) -> DataFrame:
    """Documents usable for weighted statistics: value and frequency present and the frequency positive."""
    return documents.where(F.col("value").isNotNull() & F.col("frequency").isNotNull() & (F.col("frequency") > 0))
