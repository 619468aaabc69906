"""Records told apart by digest are those that grouping by all columns finds."""

from __future__ import annotations

from rows import landed, row
from starmart.plans.atm.quality import duplicate_rows_report
from starmart.sources.feed import distinct_record_values, distinct_records


def test_digest_tells_records_apart_as_grouping_does(spark):
    feed = landed(
        spark,
        [
            row(), row(), row(temp=0.0), row(temp=-0.0), row(temp=None), row(temp=float("nan")), row(temp=float("nan")),
            row(service=None, currency="x"), row(service="x", currency=None), row(card_type=""), row(card_type=None),
            row(card_type='a","b'), row(card_type="null"),
        ],
    )
    found = distinct_record_values(feed, "atm_id")
    assert found.columns == ["atm_id"] and found.count() == distinct_records(feed).count() == 10
    assert sorted(r.copies for r in duplicate_rows_report(feed).collect()) == [2, 2, 2]


def test_counting_records_does_not_shuffle_them_whole(spark):
    plan = distinct_record_values(landed(spark, [row()]), "atm_id")._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.splitlines() if "Exchange" in line)
    assert "atm_id" in exchange and "weather_description" not in exchange
