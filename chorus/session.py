"""Session settings and the shared work folder.

Jobs that store intermediate tables, stream checkpoints or quarantine
rows write them below the cluster's shared checkpoint folder, the one
named by ``spark.checkpoint.dir``. Each run takes a fresh sub-folder so
that nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime settings the jobs assume; callers may override them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Set when building the session for large stream state (dedupe, live reports).
STATE_STORE_PROVIDER = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the jobs assume (AQE, UTC, Arrow)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local fallback would lose work
    when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every node can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/chorus/{name}/{uuid.uuid4().hex}"


def cut_lineage(spark: SparkSession, df, name: str):
    """Write ``df`` to the shared work folder and read it back.

    Used where a plan is reused by several later steps, so that a lost
    executor re-reads stored rows instead of recomputing the lineage.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
