"""Where jobs keep stored tables when the caller names no folder.

Stored tables must live in a folder every executor can reach.  The session's
``spark.checkpoint.dir`` names such a shared folder on a cluster, so a job
called without an explicit root writes under it, in a fresh folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            f"no shared folder configured: set {CHECKPOINT_DIR_KEY} on the session "
            "or pass an explicit root"
        )
    return path.rstrip("/")


def run_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/epilake/{job}/{uuid.uuid4().hex}"
