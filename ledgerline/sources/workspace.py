"""Scratch space for jobs that must write intermediate results.

Jobs write shared intermediates, model-call results and streaming state into
a fresh folder under the cluster's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster is a shared file system every
executor can reach.  A session without that setting gets a private temporary
folder only when it runs in local mode; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for local sessions when missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local_root = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path no other run uses: ``<checkpoint dir>/ledgerline/<purpose>-<uuid>``."""
    return f"{checkpoint_root(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex}"
