"""Where jobs keep what they write: the shared folder the cluster names for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` (or the context's checkpoint directory) names.

    A session in one process may leave it unset and then uses its SQL warehouse folder. On a
    cluster that folder can be local to each machine, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run's tables; never reused."""
    return f"{shared_root(spark)}/closepass/{purpose}-{uuid.uuid4().hex}"
