"""Shuffles of the feed carry what a job reads, not whole records."""

from __future__ import annotations

import datetime as dt

from rows import landed, row
from starmart.plans.atm import key_repair
from starmart.plans.atm.backfill import LOADED_UNTIL
from starmart.plans.atm.refresh import new_records
from starmart.plans.atm.statements import cash_statement_corrections
from starmart.sources.feed import record_digest


def shuffled(frame) -> list[str]:
    """What each shuffle of a plan carries."""
    plan = frame._jdf.queryExecution().executedPlan()
    found, left = [], [plan]
    while left:
        node = left.pop()
        if node.nodeName() == "Exchange":
            found.append(node.output().mkString(" "))
        inner = [node.executedPlan()] if node.nodeName() == "AdaptiveSparkPlan" else []
        if node.nodeName() == "InMemoryTableScan":
            inner = [node.relation().cachedPlan()]
        children = node.children()
        left += inner + [children.apply(i) for i in range(children.size())]
    return found


def test_digests_take_16_bytes(spark):
    sizes = landed(spark, [row(), row(temp=None)]).select(record_digest().alias("d")).selectExpr("octet_length(d)")
    assert [r[0] for r in sizes.collect()] == [16, 16]


def test_corrections_shuffle_only_what_statements_read(spark):
    rates = spark.createDataFrame([(dt.date(2017, 1, 1), "EUR", 7.4)], "rate_date date, currency string, dkk_per_unit double")
    carried = shuffled(cash_statement_corrections(landed(spark, [row()]), rates))
    assert carried and not any("atm_location#" in columns for columns in carried)


def test_key_repair_shuffles_only_what_keys_need(spark):
    feed = landed(spark, [row()])
    carried = shuffled(key_repair._records({"date": feed, "card_type": feed}, feed, LOADED_UNTIL))
    assert carried and not any("weather_lat#" in columns for columns in carried)


def test_refresh_shuffles_rows_loaded_before_by_digest(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        carried = shuffled(new_records(landed(spark, [row()]), LOADED_UNTIL))
    finally:
        spark.conf.set(setting, before)
    assert sorted("weather_lat#" in columns for columns in carried) == [False, True]
