"""A warehouse refresh: keys kept, all tables switched at once, nothing added twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rows import landed, row
from starmart.plans.atm import backfill, key_repair, refresh
from starmart.sources.versions import commit_version, current_version

UTC = dt.UTC


def _warehouse(spark, root):
    site = "location_id long, location string, streetname string, street_number int, zipcode int, lat decimal(10,3), lon decimal(10,3)"
    tables = {
        "location": ([(10, "Site A", "Søndergade", 1, 9000, Decimal("57"), Decimal("10"))], site),
        "atm": ([(5, "1", "Maker A", 10)], "atm_id long, atm_number string, atm_manufacturer string, atm_location_id long"),
        "card_type": ([(1, "Card 0", None, True)], "card_type_id long, card_type string, end_dt timestamp, act_ind boolean"),
        "date": ([(7, dt.datetime(2017, 1, 1), 2017, "January", 1, 0, "Sunday")], "date_id long, full_date_time timestamp_ntz, year int, month string, day int, hour int, weekday string"),
        "fact": ([], ", ".join(f"{c.name} {c.sql_type}" for c in refresh.FACT.columns)),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/old/{name}")
    refresh.adopt_warehouse(spark, f"{root}/store", {t: f"{root}/old/{t}" for t in tables}, dt.datetime(2017, 7, 1, tzinfo=UTC))
    return f"{root}/store"


def _feed(spark):
    old, new = dt.datetime(2017, 6, 1, tzinfo=UTC), dt.datetime(2017, 8, 1, tzinfo=UTC)
    early = row(received_at=old)
    return landed(spark, [early, row(received_at=new), row(hour=1, received_at=new), row(hour=1, received_at=new), row(atm_location="Site B", card_type="Card 1", received_at=new), row(card_type=None, hour=1, received_at=new)])


def test_refresh_keeps_keys_and_adds_once(spark, scratch):
    store = _warehouse(spark, scratch)
    count = lambda: {r.table_name: (r.rows_before, r.rows_added) for r in refresh.refresh_warehouse(spark, store, _feed(spark)).collect()}
    # The first record had landed before July, so its later copy adds nothing.
    assert count() == {"location": (1, 1), "atm": (1, 1), "card_type": (1, 1), "date": (1, 1), "fact": (0, 3)}
    now = current_version(spark, store)
    facts = {(r.date_id, r.atm_id, r.weather_loc_id, r.card_type_id) for r in now.read(spark, "fact").collect()}
    assert facts == {(8, 5, 10, 1), (7, 6, 11, 2), (8, 5, 10, None)}
    assert count() == {"location": (2, 0), "atm": (2, 0), "card_type": (2, 0), "date": (2, 0), "fact": (3, 0)}


def test_stopped_refresh_leaves_the_old_warehouse(spark, scratch, monkeypatch):
    store = _warehouse(spark, scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "keyed_facts", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_warehouse(spark, store, _feed(spark))
    now = current_version(spark, store)
    assert now.number == 1 and {t: now.read(spark, t).count() for t in refresh.TABLES} == {"location": 1, "atm": 1, "card_type": 1, "date": 1, "fact": 0}


def test_only_one_load_can_follow_a_version(spark, scratch):
    first = commit_version(spark, scratch, None, {"t": ["a"]}, {})
    commit_version(spark, scratch, first, {"t": ["a", "b"]}, {})
    with pytest.raises(RuntimeError):
        commit_version(spark, scratch, first, {"t": ["a", "c"]}, {})
    assert current_version(spark, scratch).tables == {"t": ["a", "b"]}


def test_backfill_loads_what_was_lost_once(spark, scratch):
    store = _warehouse(spark, scratch)
    early, late = dt.datetime(2017, 6, 1, tzinfo=UTC), dt.datetime(2017, 8, 1, tzinfo=UTC)
    records = [row(), row(transaction_amount=7.0), row(temp=1.0), row(atm_location="Site B"), row(card_type="Card 9"), row(hour=3)]
    feed = landed(spark, [r | {"received_at": early} for r in records] + [row(hour=4, received_at=late)])
    first, added = backfill.backfill_warehouse(spark, store, feed.where("transaction_amount = 7"))
    assert added == {"location": 0, "atm": 0, "fact": 1}
    # Of three equal records one is loaded, the one with its amount.
    lost = backfill.lost_transactions({t: first.read(spark, t) for t in refresh.TABLES}, feed)
    assert {(r.location, r.hour, r.card_type, r.records, r.facts, r.lost) for r in lost.collect()} == {
        ("Site A", 0, None, 1, 0, 1), ("Site A", None, "Card 0", 1, 0, 1), ("Site A", 0, "Card 0", 3, 1, 2), ("Site B", 0, "Card 0", 1, 0, 1)}
    second, added = backfill.backfill_warehouse(spark, store, feed)
    assert added == {"location": 1, "atm": 1, "fact": 5}
    facts = second.read(spark, "fact").collect()
    assert len({r.trans_id for r in facts}) == 6 and sorted(r.transaction_amount for r in facts) == [7, 100, 100, 100, 100, 100]
    assert backfill.backfill_warehouse(spark, store, feed)[1] == {"location": 0, "atm": 0, "fact": 0}


def test_missing_keys_are_filled_where_records_agree(spark, scratch):
    store = _warehouse(spark, scratch)
    old = current_version(spark, store)
    own = ("Active", "DKK", "Withdrawal")
    rest = (None, None, None, 20, 800, "Clear", "clear sky")
    keys = [(None, 7, 1, 1), (5, None, 1, 2), (5, 7, None, 3), (5, 7, None, 4), (5, None, None, 5), (5, 7, 1, 6), (5, 7, None, 9)]
    facts = [(i, atm, 10, date, card, *own, Decimal(amount), *rest) for i, (atm, date, card, amount) in enumerate(keys)]
    spark.createDataFrame(facts, old.read(spark, "fact").schema).write.parquet(f"{scratch}/facts")
    commit_version(spark, store, old, {**old.tables, "fact": [f"{scratch}/facts"]}, old.notes)
    record = lambda amount, **changes: row(transaction_amount=float(amount), received_at=dt.datetime(2017, 6, 1, tzinfo=UTC), **changes)
    feed = landed(spark, [
        record(1, atm_id=2), record(2, hour=5), record(2), record(3, card_type="Card 7"), record(4, card_type="Card 7"), record(4, card_type="Card 8"),
        record(5, hour=6, card_type=None), record(9, card_type="Card 7", atm_id=3),
    ])
    report = key_repair.missing_keys({t: current_version(spark, store).read(spark, t) for t in refresh.TABLES}, feed).collect()
    got = {(r.trans_id, r.key_name): (r.found, r.atm_number or r.card_type or r.hour) for r in report}
    assert got == {
        (0, "atm_id"): (True, "2"), (1, "date_id"): (True, 5), (2, "card_type_id"): (True, "Card 7"), (3, "card_type_id"): (False, None),
        (4, "date_id"): (True, 6), (4, "card_type_id"): (True, None), (6, "card_type_id"): (False, None)}
    new = key_repair.repair_keys(spark, store, feed)
    filled = {r.trans_id: (r.atm_id, r.date_id, r.card_type_id) for r in new.read(spark, "fact").collect()}
    dates = {r.hour: r.date_id for r in new.read(spark, "date").collect()}
    assert filled == {0: (6, 7, 1), 1: (5, dates[5], 1), 2: (5, 7, 2), 3: (5, 7, None), 4: (5, dates[6], None), 5: (5, 7, 1), 6: (5, 7, None)}
