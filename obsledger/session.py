"""Session helpers: time zone and the shared folder for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in the store are UTC; day and hour boundaries are taken in UTC.

    Also makes sure ``checkpoint()`` has a folder to write to (see ``checkpoint_root``).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, also registered with the SparkContext.

    On a cluster the setting must name a folder every executor can reach. Only a session
    running in local mode without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="obsledger-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written state (action log appends, commits, stream checkpoints) lives below it so that
    every executor sees it and a lost executor can recompute from it.
    """
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/obsledger/{label}-{uuid.uuid4().hex[:12]}"
