"""Where jobs write their stores.

Jobs never pick a machine-local folder: they write under the shared folder the cluster
names in ``spark.checkpoint.dir``. Each call that needs fresh output takes a new,
uniquely named sub-folder, so a job never overwrites or removes another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    ``spark.checkpoint.dir`` is read first; a folder given to
    ``SparkContext.setCheckpointDir`` at run time serves when that setting is absent.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def store_root(spark: SparkSession, name: str) -> str:
    """A stable folder for a named store that later runs may reuse."""
    return f"{shared_root(spark)}/panelcast/stores/{name}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{shared_root(spark)}/panelcast/runs/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` usable: reuse the configured folder as the RDD checkpoint dir."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/panelcast/lineage")
