"""Session settings for large inputs.

Shuffle partitions are sized so each holds about ``target_partition_bytes``
of shuffled data, file splits so each scan task reads about as much, and
adaptive execution is left to coalesce small partitions and split skewed
ones at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (one listing through Hadoop)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def recommended_conf(total_input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a job reading ``total_input_bytes``."""
    partitions = max(200, math.ceil(total_input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def apply_recommended(spark: SparkSession, path: str) -> dict[str, str]:
    """Apply :func:`recommended_conf` for the input at ``path``; returns what was set."""
    conf = recommended_conf(input_bytes(spark, path))
    for k, v in conf.items():
        spark.conf.set(k, v)
    return conf
