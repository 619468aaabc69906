"""The model's core questions answered from the star tables.

Once the star is built and published, its fact already holds one row per
distinct feed record, so these analyses skip the record-wide de-duplication
that the feed-based versions in :mod:`starmart.plans.atm.analytics` need:
they read the fact's few needed columns, join small dimensions (broadcast
after a size check) and aggregate.  Results equal the feed-based versions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_number
from starmart.operators.lookup import lookup_key

SITE = ["location", "streetname", "street_number", "zipcode", "lat", "lon"]


def _with(fact: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    return lookup_key(fact, dim, [key], key=key, carry={c: c for c in cols})


def atm_activity(star: Mapping[str, DataFrame]) -> DataFrame:
    f = star["fact"].select("atm_id", "location_id", "atm_status", "message_code")
    f = _with(f, star["atm"], "atm_id", ["atm_number", "atm_manufacturer"])
    f = _with(f, star["location"], "location_id", SITE)
    return f.groupBy("atm_number", "atm_manufacturer", *SITE).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("atm_status") == "Inactive").alias("inactive"),
        F.count_if(F.col("message_code").isNotNull()).alias("errors"),
    )


def location_demand(star: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    f = star["fact"].select("location_id", "atm_id")
    f = _with(f, star["atm"], "atm_id", ["atm_number"])
    per = f.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("atm_number").alias("machines")
    )
    per = _with(per, star["location"], "location_id", SITE)
    order = [F.col("transactions").desc()] + [F.col(c).asc_nulls_first() for c in SITE]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SITE, "transactions", "machines"
    )


def weather_demand(star: Mapping[str, DataFrame]) -> DataFrame:
    g = star["fact"].groupBy("location_id", "weather_main").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("date_id").alias("hours")
    )
    g = _with(g, star["location"], "location_id", SITE)
    return g.select(*SITE, "weather_main", "transactions", "hours").withColumn(
        "per_hour", F.col("transactions") / F.col("hours")
    )


def time_profile(star: Mapping[str, DataFrame]) -> DataFrame:
    f = star["fact"].select("date_id", "currency", "transaction_amount")
    f = _with(f, star["date"], "date_id", ["year", "month", "hour"])
    return f.groupBy("year", month_number("month").alias("month_number"), "hour", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("transaction_amount").cast("decimal(20,3)")).cast("decimal(20,3)").alias("amount"),
    )


def weekday_weekend(star: Mapping[str, DataFrame]) -> DataFrame:
    f = _with(star["fact"].select("date_id"), star["date"], "date_id", ["year", "month", "day", "weekday"])
    f = f.where(F.col("weekday").isNotNull())
    kind = F.when(F.lower(F.trim("weekday")).isin("saturday", "sunday"), "weekend").otherwise("weekday")
    return (
        f.groupBy(kind.alias("day_type"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_distinct(F.struct("year", "month", "day")).alias("days"))
        .withColumn("per_day", F.col("transactions") / F.col("days"))
    )


def card_type_usage(star: Mapping[str, DataFrame]) -> DataFrame:
    fact = star["fact"]
    total = fact.select(F.count(F.lit(1))).scalar()
    g = fact.groupBy("card_type_id").agg(F.count(F.lit(1)).alias("transactions"))
    g = _with(g, star["card_type"], "card_type_id", ["card_type"])
    return g.select("card_type", "transactions", (F.col("transactions") / total).alias("share"))
