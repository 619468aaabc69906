"""Table-level entry points for the data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.atm import quality as q
from starmart.plans.atm.star_jobs import feed_table


def run_feed_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.feed_rule_report(feed_table(spark, tables_dir))


def run_invalid_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.invalid_date_rows(feed_table(spark, tables_dir))


def run_duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_rows_report(feed_table(spark, tables_dir))


def run_hidden_difference_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.hidden_difference_groups(feed_table(spark, tables_dir))


def run_location_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.location_conflicts(feed_table(spark, tables_dir))


def run_text_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.text_variant_groups(feed_table(spark, tables_dir))


def run_feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.feed_profile(feed_table(spark, tables_dir))


def run_late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.late_arrival_report(feed_table(spark, tables_dir))


def run_redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.redelivered_rows(feed_table(spark, tables_dir))


def run_file_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.file_arrival_summary(feed_table(spark, tables_dir))


def run_dim_weather_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.dim_weather_station(feed_table(spark, tables_dir))


def run_atm_site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.atm_site_history(feed_table(spark, tables_dir))


def run_weather_station_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.weather_station_drift(feed_table(spark, tables_dir))
