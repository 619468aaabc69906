"""Publishing months one after another into the same star."""

from __future__ import annotations

import os

from rows import landed, row
from starmart.plans.atm.star_jobs import publish_partitioned


def _facts(spark, root):
    """Every published fact row with the values that its keys stand for."""
    fact, date, atm, site = (spark.read.parquet(os.path.join(root, n)) for n in ("fact", "date", "atm", "location"))
    rows = (
        fact.select("trans_id", "date_id", "atm_id", "location_id", "currency")
        .join(date.select("date_id", "month", "day"), "date_id", "left")
        .join(atm.select("atm_id", "atm_number"), "atm_id", "left")
        .join(site.select("location_id", "lat"), "location_id", "left")
        .collect()
    )
    assert len({r.trans_id for r in rows}) == len(rows)
    return sorted((r.month, r.day, r.atm_number, r.lat, r.currency) for r in rows)


def test_republished_month_leaves_other_months_right(spark, scratch):
    root = os.path.join(scratch, "published")
    january = [row(day=d, atm_id=d, atm_lat=50.0 + d) for d in (1, 2, 3)]
    february = [row(month="February", day=d, atm_id=d, atm_lat=50.0 + d) for d in (2, 3, 4)]
    publish_partitioned(spark, landed(spark, january + february), root)
    changed = [row(day=d, atm_id=d, atm_lat=50.0 + d, currency="EUR") for d in (3, 9)]
    counts = publish_partitioned(spark, landed(spark, changed), root).collect()
    assert _facts(spark, root) == sorted(
        [("February", d, d, 50.0 + d, "DKK") for d in (2, 3, 4)] + [("January", d, d, 50.0 + d, "EUR") for d in (3, 9)]
    )
    assert {(r.month_number, r.row_count) for r in counts if r.table_name == "fact"} == {(1, 2), (2, 3)}
