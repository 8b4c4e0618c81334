"""Where jobs keep intermediate tables and output, and how they cut lineage.

Jobs never pick a machine-local folder. Intermediate tables and streaming
checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder so runs never
overwrite one another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a shared folder (for example on HDFS or an "
            "object store) that every executor can reach"
        )
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; returns it."""
    path = shared_dir(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a job under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small intermediate tables that feed several branches or an
    iteration: it cuts the lineage, so a lost executor is recovered from the
    reliable copy instead of recomputing from the raw feeds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
