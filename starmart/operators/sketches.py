"""Mergeable frequency summaries for heavy hitters.

Each partition keeps a Misra-Gries summary of at most ``m`` counters,
updated one Arrow batch at a time (the batch's exact counts are merged in
and, past ``m`` counters, the (m+1)-th largest value is subtracted from all
and recorded as the partition's decrement).  A counter therefore never
exceeds its item's true count in the partition, and falls short of it by
at most the partition's decrement, which is at most rows/(m+1).

Across partitions, an item's upper estimate is the sum of its counters plus
the sum of all decrements: never below the true count and at most
N/(m+1) above it.  Only summaries (at most ``m`` rows per partition) are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summaries_fn(column: str, m: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        delta = 0
        seen = False
        for b in batches:
            seen = True
            vc = b[column].value_counts()
            counters = counters.add(vc, fill_value=0).astype("int64")
            if len(counters) > m:
                cut = int(counters.nlargest(m + 1).iloc[-1])
                counters = counters - cut
                counters = counters[counters > 0]
                delta += cut
        if not seen:
            return
        out = pd.DataFrame({"item": counters.index.astype("int64"), "count": counters.values.astype("int64")})
        out["delta"] = 0
        yield out
        yield pd.DataFrame({"item": [None], "count": [0], "delta": [delta]}).astype(
            {"count": "int64", "delta": "int64"}
        )

    return summarise


def heavy_hitters(df: DataFrame, column: str, k: int = 10, m: int = 1000) -> DataFrame:
    """Up to ``k`` items with the largest upper estimates of their counts (nulls ignored)."""
    items = df.select(F.col(column).cast("long").alias(column)).where(F.col(column).isNotNull())
    summaries = items.mapInPandas(_summaries_fn(column, m), "item long, count long, delta long")
    total_delta = summaries.select(F.sum("delta")).scalar()
    est = (
        summaries.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.sum("count").alias("__c"))
        .withColumn("estimated_count", (F.col("__c") + total_delta).cast("long"))
    )
    return est.orderBy(F.col("estimated_count").desc(), F.col("item").asc()).limit(k).select(
        F.col("item").alias(column), "estimated_count"
    )
