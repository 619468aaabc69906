"""Property test: for any small feed drawn from a pool of values (nulls,
repeats, case and spacing variants included), the lossless star keeps one
fact row per distinct record, unique keys and no orphans."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import landed, row
from starmart.plans.atm.star_jobs import star_tables
from starmart.sources.feed import FEED_COLUMNS

VALUES = {
    "month": st.sampled_from(["January", "JANUARY", "Jan", None, "February"]),
    "day": st.sampled_from([1, 2, 30, None]),
    "hour": st.sampled_from([0, 5, 24, None]),
    "atm_id": st.sampled_from([1, 2, None]),
    "atm_manufacturer": st.sampled_from(["Maker A", "maker a", None]),
    "atm_location": st.sampled_from(["Site A", "Site A ", "Site B", None]),
    "atm_street_number": st.sampled_from([1, 3, None]),
    "atm_zipcode": st.sampled_from([9000, None]),
    "atm_lat": st.sampled_from([57.0, 57.001, None]),
    "card_type": st.sampled_from(["Card 0", " Card 0", None]),
    "temp": st.sampled_from([280.0, 281.0, None]),
    "transaction_amount": st.sampled_from([100.0, 200.0, None]),
}

records = st.lists(st.fixed_dictionaries(VALUES), min_size=1, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(records)
def test_lossless_star_properties(spark, recs):
    feed = landed(spark, [row(**r) for r in recs])
    t = star_tables(feed)
    fact = t["fact"]
    n_distinct = feed.select(*FEED_COLUMNS).distinct().count()
    assert fact.count() == n_distinct
    assert fact.select("trans_id").distinct().count() == n_distinct
    for key, dim in [("atm_id", "atm"), ("location_id", "location"), ("card_type_id", "card_type"), ("date_id", "date")]:
        assert fact.where(F.col(key).isNull()).count() == 0
        assert fact.join(t[dim], key, "left_anti").count() == 0
        assert t[dim].select(key).distinct().count() == t[dim].count()
