"""Session helpers: a tuned SparkSession and the shared working folder for job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing and skew-join splitting), UTC timestamps, Arrow
# transfer for the few pandas steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "churnlab", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults; extra settings in ``conf`` win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present and point at shared storage. Only a local-mode session without it
    gets a fresh private folder, so that tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="churnlab-ckpt-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "churnlab", job, uuid.uuid4().hex)


def log_folder(spark: SparkSession, job: str, *about: str) -> str:
    """The folder in which all runs of ``job`` on the same subject, such as a data folder, keep their common log."""
    name = hashlib.sha256("\n".join(about).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "churnlab", job, f"log-{name}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Later stages that read it several times scan the copy instead of recomputing its lineage, and a lost
    executor does not send the job back to the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
