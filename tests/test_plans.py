"""Plan shape: native expressions, broadcast lookups, pruned and pushed scans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.plans.atm.analytics import location_demand
from starmart.plans.atm.star_jobs import dim_location, star_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _feed(spark, sf_small):
    return spark.read.parquet(os.path.join(sf_small, "atm_txn.parquet"))


def test_fact_plan_has_no_python_and_no_cartesian(spark, sf_small):
    plan = _plan(star_tables(_feed(spark, sf_small))["fact"])
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 4


def test_dimension_scan_reads_only_its_columns(spark, sf_small):
    plan = _plan(dim_location(_feed(spark, sf_small)))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas
    for s in schemas:
        assert "transaction_amount" not in s and "message_text" not in s


def test_filters_reach_the_scan(spark, sf_small):
    df = _feed(spark, sf_small).where(F.col("atm_id") == 7).select("atm_id", "hour")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(atm_id), EqualTo(atm_id,7)]" in plan


def test_top_k_does_not_sort_globally(spark, sf_small):
    plan = _plan(location_demand(_feed(spark, sf_small)))
    assert "TakeOrderedAndProject" in plan


def test_fact_dedupe_combines_before_its_shuffle(spark, sf_small):
    """The shuffle over the fact's grain receives partially aggregated rows,
    so a record repeated many times is collapsed inside each input task."""
    lines = _plan(star_tables(_feed(spark, sf_small))["fact"]).split("\n")
    grain_exchanges = [
        i for i, line in enumerate(lines)
        if "Exchange hashpartitioning(" in line and line.count("#") > 10
    ]
    assert grain_exchanges
    for i in grain_exchanges:
        assert "HashAggregate" in lines[i + 1], lines[i + 1][:200]
        assert "HashAggregate" in lines[i - 1], lines[i - 1][:200]


def test_fact_rows_never_pass_through_one_partition(spark, sf_small):
    """Single-partition sorts occur only inside the (count-bounded) dimension
    subplans, never on the fact's own path above its scan and lookups."""
    lines = _plan(star_tables(_feed(spark, sf_small))["fact"]).split("\n")
    own = []
    for line in lines:
        if "InMemoryTableScan" in line or "BroadcastExchange" in line:
            break
        own.append(line)
    assert any("Window" in line for line in own)
    assert not any("SinglePartition" in line for line in own)
