"""Calendar expressions: valid hours, roll-over and the zone shift."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import full_date, lenient_local_time, month_number, shift_zone, format_hour
from starmart.plans.atm.star_jobs import full_date_compat
from rows import landed, row

CASES = [
    (2017, "January", 1, 0, "2017-01-01 00:00:00", "2016-12-31 18:30:00"),
    (2016, "fEbRuArY", 29, 23, "2016-02-29 23:00:00", "2016-02-29 17:30:00"),
    (2017, "February", 30, 0, None, "2017-03-01 18:30:00"),
    (2017, "December", 31, 24, None, "2017-12-31 18:30:00"),
    (2017, "March", 0, 5, None, "2017-02-27 23:30:00"),
    (2017, "January", 1, None, None, None),
]


@pytest.mark.parametrize("y,m,d,h,lossless,compat", CASES)
def test_full_date(spark, y, m, d, h, lossless, compat):
    df = spark.createDataFrame([(y, m, d, h)], "year int, month string, day int, hour int")
    got = df.select(full_date()).collect()[0][0]
    assert got == lossless
    mn = month_number("month")
    shifted = df.select(
        F.when(F.col("hour").isNotNull(), format_hour(shift_zone(lenient_local_time("year", mn, "day", "hour"), "Asia/Kolkata", "UTC")))
    ).collect()[0][0]
    assert shifted == compat


def test_lenient_without_shift(spark):
    df = spark.createDataFrame([(2017, "February", 30, 0), (2017, "December", 31, 24), (2017, "March", 0, 5)],
                               "year int, month string, day int, hour int")
    got = [r[0] for r in df.select(format_hour(lenient_local_time("year", month_number("month"), "day", "hour"))).collect()]
    assert got == ["2017-03-02 00:00:00", "2018-01-01 00:00:00", "2017-02-28 05:00:00"]


@pytest.mark.parametrize("bad", ["Jan", None, "Foo"])
def test_month_number_rejects(spark, bad):
    df = spark.createDataFrame([(bad,)], "month string")
    assert df.select(month_number("month")).collect()[0][0] is None


def test_full_date_ignores_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Copenhagen")
    try:
        df = spark.createDataFrame([(2017, "March", 26, 2)], "year int, month string, day int, hour int")
        assert df.select(full_date()).collect()[0][0] == "2017-03-26 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_full_date_compat_marks_what_aborts_a_load(spark):
    rows = [row(), row(day=31, month="APRIL"), row(month="Jan", day=2), row(month=None), row(month="Jan", hour=None)]
    out = {(r.month, r.day, r.hour): (r.full_date, r.aborts_load) for r in full_date_compat(landed(spark, rows)).collect()}
    assert out == {
        ("January", 1, 0): ("2016-12-31 18:30:00", False),
        ("APRIL", 31, 0): ("2017-04-30 18:30:00", False),
        ("Jan", 2, 0): (None, True),
        (None, 1, 0): (None, True),
        ("Jan", 1, None): (None, False),  # a null hour hides the bad month
    }
    assert full_date_compat(landed(spark, rows[:2]), strict=True).count() == 2
    with pytest.raises(Exception, match="unknown month name"):
        full_date_compat(landed(spark, rows), strict=True).collect()
