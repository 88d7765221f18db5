"""Where jobs keep the tables they write when the caller names no location.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder:
on a cluster every executor must see the same files.  Each run takes a new,
uniquely named sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can read"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of job ``label``."""
    return f"{shared_root(spark)}/touchline-{label}-{uuid.uuid4().hex[:12]}"
