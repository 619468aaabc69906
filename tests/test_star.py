"""Star builder: edge cases in both presets and properties of the lossless star."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rows import landed, row
from starmart.plans.atm.star_jobs import star_tables
from starmart.sources.feed import DROPPED_WEATHER_COLUMNS, FEED_COLUMNS

# (case, rows, compat counts, lossless counts) as location / atm / fact rows.
CASES = [
    ("plain", [row()], (1, 1, 1), (1, 1, 1)),
    ("shared coordinates", [row(), row(atm_id=2, atm_location="Site B")], (2, 4, 2), (2, 2, 2)),
    ("renamed site", [row(), row(atm_location="Site B")], (2, 4, 4), (2, 2, 2)),
    ("street number only", [row(), row(atm_id=2, atm_street_number=3)], (2, 4, 4), (2, 2, 2)),
    ("null zip code", [row(atm_zipcode=None)], (1, 1, 0), (1, 1, 1)),
    ("null latitude", [row(atm_lat=None)], (1, 1, 0), (1, 1, 1)),
    ("null street number", [row(atm_street_number=None)], (1, 1, 1), (1, 1, 1)),
    ("null card type", [row(card_type=None)], (1, 1, 1), (1, 1, 1)),
    ("null manufacturer", [row(atm_manufacturer=None)], (1, 1, 1), (1, 1, 1)),
    ("null hour on two days", [row(hour=None), row(hour=None, day=2)], (1, 1, 1), (1, 1, 2)),
    ("exact duplicate", [row(), row()], (1, 1, 1), (1, 1, 1)),
    ("hidden difference", [row(), row(temp=281.0)], (1, 1, 2), (1, 1, 2)),
    ("month in capitals", [row(), row(month="JANUARY")], (1, 1, 2), (1, 1, 2)),
]


@pytest.mark.parametrize("case,rows,compat,lossless", CASES, ids=[c[0] for c in CASES])
def test_edge_cases(spark, case, rows, compat, lossless):
    feed = landed(spark, rows)
    for preset, want in (("compat", compat), ("lossless", lossless)):
        t = star_tables(feed, preset)
        got = (t["location"].count(), t["atm"].count(), t["fact"].count())
        assert got == want, (case, preset, got)


def test_compat_null_keys(spark):
    t = star_tables(landed(spark, [row(card_type=None)]), "compat")
    assert t["fact"].collect()[0]["card_type_id"] is None
    t = star_tables(landed(spark, [row(atm_lat=None)]), "compat")
    assert t["atm"].collect()[0]["location_id"] is None
    t = star_tables(landed(spark, [row(hour=None), row(hour=None, day=2)]), "compat")
    assert t["fact"].collect()[0]["date_id"] is None


def test_lossless_keys_set_for_nulls(spark):
    t = star_tables(landed(spark, [row(card_type=None, atm_manufacturer=None, hour=None, atm_zipcode=None)]))
    f = t["fact"].collect()[0]
    assert None not in (f["card_type_id"], f["atm_id"], f["date_id"], f["location_id"])


def test_month_in_capitals_has_one_full_date(spark):
    t = star_tables(landed(spark, [row(), row(month="JANUARY")]))
    dates = t["date"].collect()
    assert len(dates) == 2
    assert {d["full_date"] for d in dates} == {"2017-01-01 00:00:00"}


def _odd_rows():
    return [
        row(),
        row(),
        row(temp=281.0),
        row(atm_id=2, atm_location="Site B"),
        row(atm_street_number=None, card_type=None),
        row(month="FEBRUARY", day=30, hour=5),
        row(hour=None),
        row(atm_location="Site A ", atm_lat=None),
        row(currency="dkk", transaction_amount=None, message_code=4001, message_text="Declined, reason 1"),
        row(atm_manufacturer=None, weather_city_id=None),
    ]


def test_lossless_properties(spark):
    feed = landed(spark, _odd_rows())
    t = star_tables(feed)
    fact = t["fact"]
    # Keys unique and non-negative in every table.
    for name, key in [("location", "location_id"), ("atm", "atm_id"), ("card_type", "card_type_id"),
                      ("date", "date_id"), ("fact", "trans_id")]:
        df = t[name]
        assert df.select(key).distinct().count() == df.count()
        assert df.where(F.col(key).isNull() | (F.col(key) < 0)).count() == 0
    # The fact holds one row per distinct record.
    assert fact.count() == feed.select(*FEED_COLUMNS).distinct().count()
    # No orphans: every key resolves.
    for key, dim in [("atm_id", "atm"), ("location_id", "location"), ("card_type_id", "card_type"), ("date_id", "date")]:
        assert fact.join(t[dim], key, "left_anti").count() == 0
    # Joining back restores the retained input columns.
    back = (
        fact.join(t["date"], "date_id")
        .join(t["card_type"], "card_type_id")
        .join(t["location"], "location_id")
        .join(t["atm"].drop("location_id"), "atm_id")
        .select(
            "year", "month", "day", "weekday", "hour", "atm_status",
            F.col("atm_number").alias("atm_id"), "atm_manufacturer",
            F.col("location").alias("atm_location"), F.col("streetname").alias("atm_streetname"),
            F.col("street_number").alias("atm_street_number"), F.col("zipcode").alias("atm_zipcode"),
            F.col("lat").alias("atm_lat"), F.col("lon").alias("atm_lon"),
            "currency", "card_type", "service", "message_code", "message_text", "rain_3h", "clouds_all",
            "weather_id", "weather_main", "weather_description", "transaction_amount",
        )
    )
    kept = [c for c in FEED_COLUMNS if c not in DROPPED_WEATHER_COLUMNS]
    want = feed.select(*kept).distinct()
    # Rows differing only in dropped weather columns rejoin as equal rows.
    assert back.select(*kept).distinct().exceptAll(want).count() == 0
    assert want.exceptAll(back.select(*kept).distinct()).count() == 0


def test_keys_do_not_depend_on_partitioning(spark):
    feed = landed(spark, _odd_rows())
    a = star_tables(feed)
    b = star_tables(feed.repartition(7))
    for name in ("location", "atm", "card_type", "date", "fact"):
        assert sorted(a[name].collect()) == sorted(b[name].collect()), name


def test_same_rows_counts_repeats(spark):
    from starmart.sources.files import same_rows

    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    assert same_rows(a, a.select("k", "v"))
    assert not same_rows(a, a.dropDuplicates())
    assert not same_rows(a, a.where("k = 1"))


def test_same_rows_shuffles_no_rows(spark):
    from starmart.sources.files import row_sums, same_rows

    a = spark.createDataFrame([("x", None), ("y", "z")], "k string, v string")
    assert not same_rows(a, spark.createDataFrame([(None, "x"), ("y", "z")], a.schema))
    assert "hashpartitioning" not in row_sums(a)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keyed", [True, False])
def test_rows_are_repeated_for_machines_after_distinct(spark, keyed):
    # Three spellings of one site: each record matches three members of its machine.
    feed = landed(spark, [row(atm_location=f"Site {s}", day=d) for s in "ABC" for d in (1, 2)])
    fact = star_tables(feed, "compat", keyed_fact=keyed)["fact"]
    rows = fact.collect()
    assert len(rows) == len(set(rows)) == 18 and len({r.atm_id for r in rows}) == 9
    if keyed:
        assert len({r.trans_id for r in rows}) == 18
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    # The plan reads from the result down to the feed.
    assert plan.index("Join") < min(plan.index(s) for s in ("Aggregate", "Window") if s in plan)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compat_fact_count_matches_statement(spark, data_root, folder):
    import os

    from compare import duck
    from starmart.plans.atm.star_jobs import COMPAT_FACT_COUNT_SQL, fact_transactions

    tables = os.path.join(data_root, folder)
    feed = spark.read.parquet(os.path.join(tables, "atm_txn.parquet"))
    want = duck(tables).sql(COMPAT_FACT_COUNT_SQL).fetchall()[0][0]
    assert fact_transactions(feed, "compat").count() == want
