"""Parquet tables addressed by folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which driver and executors share.

    A local session without that setting gets a new temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="revlens-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def new_path(spark: SparkSession, name: str) -> str:
    """A path for a new table or model in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def reusable(df: DataFrame) -> DataFrame:
    """Store a table that several jobs read, so that none repeats the work before it.

    It is checkpointed in the shared folder: a lost executor reloads it from
    there. Set ``spark.cleaner.referenceTracking.cleanCheckpoints`` to have
    Spark remove the files once the table is out of use.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as a URI, resolved against the cluster's default file system as Spark does."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset, keeping its own schema."""
    return spark.read.parquet(path)


def rebalance(df: DataFrame, n: int = 100) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (and so ``n`` output files).

    Round-robin repartitioning changes no content. Spark sorts rows locally
    before assigning them, so a retried task sends every row to the same
    partition as before and a rerun after a lost executor gives the same files.
    """
    return df.repartition(n)


def write_parquet(df: DataFrame, path: str, n_files: int | None = None) -> None:
    """Replace the whole dataset at ``path`` with ``df``, optionally as ``n_files`` files."""
    out = rebalance(df, n_files) if n_files else df
    out.write.mode("overwrite").parquet(path)
