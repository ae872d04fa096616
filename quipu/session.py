"""Session construction and the shared work folder.

Jobs that must materialise intermediate tables (staged partition rewrites,
stream checkpoints, published copies) write under the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that setting points at
shared storage; the library only fills it in when it is unset, which is the
case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quipu", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE is on so joins and aggregations are re-planned from runtime sizes
    (partition coalescing, skew-join splitting); the session clock is UTC
    because every timestamp in the extracts is zone-less.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Lets a join on (mandt, vbeln, posnr) reuse the (mandt, vbeln)
        # partitioning of the de-duplicated invoice lines instead of
        # shuffling the largest table a second time.
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's materialised tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and Spark runs in local
    mode a fresh folder is created and registered; on a cluster an unset
    value is an error, because a machine-local folder is not visible to the
    executors.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name shared storage on a cluster")
    path = tempfile.mkdtemp(prefix="quipu-run-")
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, not-yet-existing path under the work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` as a Parquet table in the shared work folder and
    continue from that copy: later branches read it (with column pruning)
    instead of recomputing its plan, and a lost executor costs a re-read,
    not a recomputation of the lineage."""
    spark = df.sparkSession
    path = new_location(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
