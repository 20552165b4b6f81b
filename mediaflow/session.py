"""Session helpers: a tuned local session for tests, and the shared work folder for sinks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every mediaflow job relies on: UTC times, adaptive execution with skew handling, and
# Arrow batches small enough that a batch of whole HTML pages fits a Python worker's memory
# (pages run to hundreds of kilobytes; the default of 10,000 rows per batch could reach
# gigabytes).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def local_session(cores: int = 8, app: str = "mediaflow") -> SparkSession:
    """A local session for tests and benchmarks. Clusters pass their own builder settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: ``spark.checkpoint.dir``.

    All executors must reach it. A session without it is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables there")
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one job run's tables."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
