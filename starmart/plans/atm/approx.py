"""One-pass approximate answers for live boards and very large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sketches import heavy_hitters
from starmart.plans.atm.analytics import withdrawal_values
from starmart.plans.atm.star_jobs import feed_table


def approx_distinct_atms_by_city(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ counts of machines and active machine-days per weather city."""
    day = F.when(
        F.col("atm_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull(),
        F.struct("atm_id", "year", "month", "day"),
    )
    return (
        landed.where(F.col("weather_city_id").isNotNull())
        .groupBy("weather_city_id")
        .agg(
            F.approx_count_distinct("atm_id", rsd).alias("machines"),
            F.approx_count_distinct(day, rsd).alias("machine_days"),
        )
    )


def approx_amount_quantiles(landed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile of withdrawal amounts per currency (rank error 1/accuracy)."""
    v = withdrawal_values(landed)
    q = F.percentile_approx("transaction_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return v.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "currency",
        "n",
        *[F.col("__q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )


def heavy_hitter_atms(landed: DataFrame, k: int = 10, counters: int = 1000) -> DataFrame:
    """Busiest machines by rows (repeats counted) from mergeable summaries."""
    return heavy_hitters(landed, "atm_id", k, counters).select(
        F.col("atm_id").cast("int").alias("atm_id"), "estimated_count"
    )


def run_approx_distinct_atms_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_atms_by_city(feed_table(spark, tables_dir))


def run_approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_amount_quantiles(feed_table(spark, tables_dir))


def run_heavy_hitter_atms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_atms(feed_table(spark, tables_dir))
