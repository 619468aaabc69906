"""Joins of rows in time with values that hold for a while.

``latest_value`` gives each key and day the latest value known up to that day.
``covering_entry`` gives each point the entry whose period covers it.  Both work on
the distinct keys and days of the rows, so a busy key costs no more than a quiet
one, and neither ever drops or multiplies a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_value(rows: DataFrame, known: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """``rows`` with ``value`` of ``known`` on that day or, without one, on the latest earlier day.

    ``known`` has the columns ``key``, ``day`` and ``value``.  A null key or day, and
    days before the first known one, give null.
    """
    asked = rows.select(key, day).distinct()
    both = known.select(key, day, value, F.lit(False).alias("__asked")).unionByName(asked.select(key, day, F.lit(None).cast(known.schema[value].dataType).alias(value), F.lit(True).alias("__asked")))
    # A day's own value stands before the question for it.
    before = Window.partitionBy(key).orderBy(day, "__asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn(value, F.last(value, ignorenulls=True).over(before)).where("__asked")
    found = found.select(F.col(key).alias("__key"), F.col(day).alias("__day"), value)
    return rows.join(found, (F.col(key) == F.col("__key")) & (F.col(day) == F.col("__day")), "left").drop("__key", "__day")


def covering_entry(rows: DataFrame, entries: DataFrame, key: str, day: str, start: str, end: str, entry: str) -> DataFrame:
    """``rows`` with ``entry`` of the row of ``entries`` of the same key whose period covers the day.

    Periods include both ends; a null ``start`` or ``end`` leaves that side open.
    Where several cover a day, the latest start counts (null being the earliest), then
    the largest ``entry``.  A day that none covers gives null.
    """
    asked = rows.select(F.col(key).alias("__key"), F.col(day).alias("__day")).distinct()
    open_or = lambda c, test: F.col(c).isNull() | test
    covers = open_or(start, F.col(start) <= F.col("__day")) & open_or(end, F.col("__day") <= F.col(end))
    order: Column = F.struct(F.col(start).isNotNull(), start, entry)
    found = asked.join(entries.select(key, start, end, entry), F.col("__key") == F.col(key)).where(covers)
    best = found.groupBy("__key", "__day").agg(F.max_by(entry, order).alias(entry))
    return rows.join(best, (F.col(key) == F.col("__key")) & (F.col(day) == F.col("__day")), "left").drop("__key", "__day")
