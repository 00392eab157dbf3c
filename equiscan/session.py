"""Session helpers: the checkpoint folder that cuts lineage, and settings a screen job wants."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the folder the session names (``spark.checkpoint.dir`` or one set on the context). A
    local session without one gets a fresh folder of its own; a cluster session without one is a
    configuration error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="equiscan-checkpoint-"))
    return sc.getCheckpointDir()


def pin(df):
    """Materializes ``df`` in the checkpoint folder and returns a frame that reads it back, so
    later jobs neither recompute its lineage nor see a different partitioning of it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
