"""Where jobs write intermediate and landed tables when the caller names no location.

The location is the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or the context's checkpoint directory). Each call
returns a new, unique sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for a table called ``name``."""
    return f"{checkpoint_root(spark)}/rxforms/{name}-{uuid.uuid4().hex}"
