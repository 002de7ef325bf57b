"""Session settings shared by the command-line jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "revlens", master: str | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset so the launcher decides; the shared
    checkpoint folder comes from the cluster's ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    folder = checkpoint_folder(spark)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    return value or None
