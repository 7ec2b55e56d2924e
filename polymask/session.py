"""Session setup shared by every job: geometry functions and a reliable checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from polymask import jvm


def ensure(spark: SparkSession) -> SparkSession:
    """Registers the geometry functions in ``spark`` (idempotent) and returns it."""
    jvm.register(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage (iterative connected components, run outputs) need it. On a cluster it
    must be set to shared storage; only a local-mode session without one gets a fresh local
    folder, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for this cluster")
    local = tempfile.mkdtemp(prefix="polymask-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_root(spark: SparkSession) -> str:
    """Base folder for job outputs: ``polymask.output.root`` if set, else under the checkpoint
    folder. Each call of a job that writes takes a fresh sub-folder of it."""
    root = spark.conf.get("polymask.output.root", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/polymask-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
