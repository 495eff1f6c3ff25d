"""Where jobs put the datasets they write when the caller gives no location.

Jobs write to a fresh folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never to a machine-local temporary folder, so that every executor and a restarted driver see the
same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this call, under the shared root for a job's outputs."""
    return f"{shared_root(spark)}/laborpanel/{label}-{uuid.uuid4().hex[:12]}"
