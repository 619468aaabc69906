"""Locating named Parquet tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run under the session's checkpoint directory.

    The checkpoint directory is the shared folder the cluster names for
    intermediate state; it must be set on the session.
    """
    import uuid

    base = checkpoint_root(spark)
    return f"{base.rstrip('/')}/starmart-{label}-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    return d
