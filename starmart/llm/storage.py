"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.sources.tables import scratch_root


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written as Parquet and read again.

    Later steps start from the files, so they neither repeat the work nor lose it
    with an executor, and each reads only the columns it needs.
    """
    path = scratch_root(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
