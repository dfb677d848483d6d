"""Session settings and the shared work folder the jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC; every day and hour in this library is a UTC one."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local
    session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    root = configured or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="powerlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
