"""Where jobs write their outputs.

Jobs write report folders, state tables and checkpoints under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only on a single machine (a laptop or a test) may that setting
be absent: a fresh temporary folder is then made and registered as the checkpoint folder. On a
cluster each executor would write to its own disk, so there a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint folder.

    Raises ``ValueError`` on a cluster that names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="floorline-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing is ever written there twice."""
    return f"{work_root(spark)}/floorline/{job}/{uuid.uuid4().hex}"
