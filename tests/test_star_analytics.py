"""Analyses answered from the star equal those answered from the raw feed."""

from __future__ import annotations

import os

import pytest

from compare import rows_of_spark, same_rows
from starmart.plans.atm import analytics, star_analytics
from starmart.plans.atm.star_jobs import star_tables

NAMES = ["atm_activity", "location_demand", "weather_demand", "time_profile", "weekday_weekend", "card_type_usage"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_answers_match_feed_answers(spark, data_root, folder):
    feed = spark.read.parquet(os.path.join(data_root, folder, "atm_txn.parquet"))
    star = star_tables(feed)
    for name in NAMES:
        from_star = getattr(star_analytics, name)(star)
        from_feed = getattr(analytics, name)(feed)
        assert from_star.columns == from_feed.columns, name
        ok, msg = same_rows(rows_of_spark(from_star), rows_of_spark(from_feed))
        assert ok, (name, msg)
