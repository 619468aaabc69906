"""One spelling per value, and corrections of statements that were issued before late records came."""

from __future__ import annotations

import datetime as dt

from compare import rows_of_spark, same_rows
from rows import landed, row
from starmart.plans.atm.standardise import standardise, standardise_feed
from starmart.plans.atm.statements import cash_statement_corrections, monthly_cash_statement


def test_variants_become_one_record(spark, scratch):
    base = row(message_text=None)
    variants = [
        base,
        row(month="jan", weekday="Friday", currency="dkk"),
        row(month=" JANUARY\t", message_text="  ", atm_streetname="Söndergade".replace("ö", "ø") + "\n"),
    ]
    accents = [row(atm_location="Café"), row(atm_location="Café ")]
    bad = [row(month="Janu"), row(month="aprıl"), row(month=None), row(hour=24), row(month="Feb", day=30), row(year=None)]
    feed = landed(spark, variants + accents + bad)
    records, aside = standardise(feed)
    assert sorted((r.atm_location, r.month, r.weekday, r.currency, r.message_text, r.copies) for r in records.collect()) == [
        ("Café", "January", "Sunday", "DKK", None, 2), ("Site A", "January", "Sunday", "DKK", None, 3)]
    assert same_rows(rows_of_spark(aside), rows_of_spark(landed(spark, bad)))[0]
    again, none = standardise(records)
    assert none.isEmpty() and same_rows(rows_of_spark(again.drop("copies")), rows_of_spark(records.drop("copies")))[0]
    written = standardise_feed(spark, feed, f"{scratch}/records", f"{scratch}/aside")
    assert written.count() == 2 and spark.read.parquet(f"{scratch}/aside").count() == len(bad)


def test_issued_statement_and_correction_make_the_statement(spark):
    issued = dt.datetime(2017, 2, 3, tzinfo=dt.UTC)
    late = issued + dt.timedelta(seconds=1)
    feed = landed(spark, [
        row(received_at=issued), row(received_at=late), row(hour=1, received_at=late, currency="EUR"), row(hour=2, received_at=late, service="Deposit"),
        row(hour=3, received_at=late, currency="XXX"), row(month="February", received_at=late),
    ])
    rates = spark.createDataFrame([(dt.date(2016, 12, 31), "EUR", 7.5)], "rate_date date, currency string, dkk_per_unit double")
    table = lambda frame: {(r.atm_id, r.month_start): tuple(r)[2:] for r in frame.collect()}
    first = table(monthly_cash_statement(feed.where(feed.received_at <= issued), rates))
    added = table(cash_statement_corrections(feed, rates))
    january = (1, dt.date(2017, 1, 1))
    assert added == {january: (1, 1, 750.0, 100.0, 1)}
    assert tuple(a + b for a, b in zip(first[january], added[january])) == table(monthly_cash_statement(feed, rates))[january]
