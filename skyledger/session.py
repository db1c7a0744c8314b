"""Where jobs keep their intermediate and output tables.

Jobs that cut lineage or write side tables put them under the shared folder the
cluster names in ``spark.checkpoint.dir``; it is read from the session, never
invented, because a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the context)
    and registers it with the context so ``DataFrame.checkpoint`` can use it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends its own random child folder; use the parent the
        # cluster configured so that side tables live next to checkpoints.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        return (configured or current).rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/skyledger/{name}-{uuid.uuid4().hex}"
