"""Session helpers: the shared checkpoint folder and tables kept in it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the directory the session already names (``spark.checkpoint.dir`` or one set on the
    context). Only a local-mode session without one gets a fresh folder under the system
    temporary directory, since there the local disk is the only disk; a cluster session
    without a shared folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master == "local" or sc.master.startswith("local["):
        folder = tempfile.mkdtemp(prefix="riskscope-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    root = checkpoint_root(spark).rstrip("/")
    leaf = "-".join(parts + (uuid.uuid4().hex[:12],))
    return f"{root}/riskscope/{leaf}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once, written to the shared folder and read back.

    What builds on them neither repeats the work nor depends on an executor that may be lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"
