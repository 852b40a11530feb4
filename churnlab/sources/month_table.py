"""A month-partitioned Parquet table that is replaced month by month, without deleting anything.

Every commit writes the rows of the months it changes into a new data folder and a manifest listing, for every
month, the folder that holds its current rows. Readers follow the newest manifest, so a commit becomes visible at
once, a failed commit leaves the previous state readable, and untouched months are never rewritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MONTH = "foto_mes"


def _manifests(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("month int, path string, commit long").json(os.path.join(root, "_manifest"))
    except AnalysisException:
        return None


def current_manifest(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """The newest commit number and its month -> folder map (-1 and {} for a new table)."""
    m = _manifests(spark, root)
    if m is None:
        return -1, {}
    rows = m.collect()
    if not rows:
        return -1, {}
    last = max(r["commit"] for r in rows)
    return last, {r["month"]: r["path"] for r in rows if r["commit"] == last}


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All current rows of the table (``None`` when nothing was committed yet)."""
    _, months = current_manifest(spark, root)
    if not months:
        return None
    parts = []
    for month, path in sorted(months.items()):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        part = reader.parquet(path)
        parts.append(part.withColumn(MONTH, F.lit(month).cast("int")) if MONTH not in part.columns else part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def commit_months(spark: SparkSession, root: str, rows: DataFrame) -> int:
    """Replace the months present in ``rows`` by ``rows`` and keep every other month as it is."""
    last, months = current_manifest(spark, root)
    commit = last + 1
    data = os.path.join(root, "data", f"{commit:06d}-{uuid.uuid4().hex[:8]}")
    rows.write.mode("errorifexists").partitionBy(MONTH).parquet(data)
    written = [r[MONTH] for r in spark.read.parquet(data).select(MONTH).distinct().collect()]
    for m in written:
        months[int(m)] = os.path.join(data, f"{MONTH}={m}")
    manifest = spark.createDataFrame([(int(m), p, commit) for m, p in months.items()],
                                     "month int, path string, commit long")
    manifest.coalesce(1).write.mode("append").json(os.path.join(root, "_manifest"))
    return commit
