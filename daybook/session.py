"""Session-level settings the jobs rely on: where shared scratch data lives."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs put their staged tables and streaming checkpoints below it, so every executor can
    reach them. When the setting is absent on a local master (tests), a fresh local folder is
    set; on a cluster its absence is an error, since a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="daybook-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below ``shared_dir`` for one run of the job ``name``."""
    return f"{shared_dir(spark)}/daybook/{name}/{uuid.uuid4().hex}"
