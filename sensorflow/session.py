"""Session settings every job relies on, and where jobs keep their working files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume: UTC times, AQE, and RocksDB state for streams.

    Event times are epoch seconds, so the session time zone must be UTC for ``timestamp_seconds``
    and window boundaries to line up with the epoch. Stateful stream processors need the RocksDB
    state store. Adaptive execution re-plans joins and splits skewed shuffle partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs that must survive lost executors live
    there, never in a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df, name: str = "stage"):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return it re-read.

    Used where several later stages read the same intermediate result: it is computed once, in
    one job, and a lost executor recomputes from the written files instead of the whole lineage.
    The table stays in the checkpoint folder, which the cluster's retention policy manages.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
