"""Session-level helpers: where jobs may write, and sizing decisions."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("reelrank")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs, stream checkpoints and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    (tests, a laptop) without that setting gets a fresh temporary folder; a
    cluster session without it is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reelrank jobs")
    path = tempfile.mkdtemp(prefix="reelrank-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a (shared) folder to write to."""
    path = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unique output folder below the work folder for one run of ``name``."""
    return os.path.join(work_dir(spark), name, uuid.uuid4().hex)


def default_parallelism(spark: SparkSession) -> int:
    """Number of task slots, used to size blocked kernels."""
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return 8
