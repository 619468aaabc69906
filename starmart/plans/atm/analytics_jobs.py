"""Table-level entry points for the demand analyses.

Each ``run_*`` function takes a Spark session and a folder holding
``atm_txn.parquet`` and returns the analysis as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.atm import analytics as a
from starmart.plans.atm.star_jobs import feed_table


def run_atm_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.atm_activity(feed_table(spark, tables_dir))


def run_location_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.location_demand(feed_table(spark, tables_dir))


def run_weather_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.weather_demand(feed_table(spark, tables_dir))


def run_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.time_profile(feed_table(spark, tables_dir))


def run_weekday_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.weekday_weekend(feed_table(spark, tables_dir))


def run_card_type_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.card_type_usage(feed_table(spark, tables_dir))


def run_hourly_atm_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.hourly_atm_demand(feed_table(spark, tables_dir))


def run_daily_cash_withdrawn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.daily_cash_withdrawn(feed_table(spark, tables_dir))


def run_error_rate_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.error_rate_by_manufacturer(feed_table(spark, tables_dir))


def run_message_code_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.message_code_catalog(feed_table(spark, tables_dir))


def run_top_error_atms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.top_error_atms(feed_table(spark, tables_dir))


def run_atm_status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.atm_status_intervals(feed_table(spark, tables_dir))


def run_atm_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.atm_idle_gaps(feed_table(spark, tables_dir))


def run_rolling_7day_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.rolling_7day_demand(feed_table(spark, tables_dir))


def run_demand_rank_in_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.demand_rank_in_city(feed_table(spark, tables_dir))


def run_month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.month_over_month_change(feed_table(spark, tables_dir))


def run_currency_mix_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.currency_mix_by_location(feed_table(spark, tables_dir))


def run_temperature_band_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.temperature_band_demand(feed_table(spark, tables_dir))


def run_rain_effect_on_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.rain_effect_on_demand(feed_table(spark, tables_dir))


def run_demand_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.demand_cube(feed_table(spark, tables_dir))


def run_hour_weekday_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.hour_weekday_pivot(feed_table(spark, tables_dir))


def run_amount_percentiles_by_atm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.amount_percentiles_by_atm(feed_table(spark, tables_dir))


def run_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.amount_outliers(feed_table(spark, tables_dir))


def run_atm_weather_station_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.atm_weather_station_distance(feed_table(spark, tables_dir))


def run_demand_anomaly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.demand_anomaly_hours(feed_table(spark, tables_dir))


def run_machine_outage_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return a.machine_outage_hours(feed_table(spark, tables_dir))
