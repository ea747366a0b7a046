"""Where jobs keep their outputs when the caller names no location.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(reachable from every executor, so written tables survive the loss of any
executor).  Only on a local master with the setting unset does a session get a
fresh local folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from ripewatch.sources.records import scratch_folder


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a fresh local one only on local masters."""
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ripewatch-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return scratch_folder(shared_root(spark), name)
