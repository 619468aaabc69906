"""Upserts into an earlier warehouse keep keys and add exactly the new members."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rows import landed, row
from starmart.plans.atm.merges import merge_atms, merge_card_types, merge_locations, write_back


def _wh_location(spark):
    return spark.createDataFrame(
        [(10, "Site A", "Søndergade", 1, 9000, Decimal("57.000"), Decimal("10.000")),
         (20, "Closed", "Vej", 2, None, Decimal("55.000"), Decimal("9.000"))],
        "location_id long, location string, streetname string, street_number int, zipcode int, lat decimal(10,3), lon decimal(10,3)",
    )


def test_location_merge(spark):
    feed = landed(spark, [row(), row(atm_lat=57.0004), row(atm_location="Site B"), row(atm_zipcode=None)])
    out = {(r.location, r.zipcode): (r.location_id, r.is_new) for r in merge_locations(_wh_location(spark), feed).collect()}
    assert out[("Site A", 9000)] == (10, False)  # 57.0004 rounds to 57.000 and matches
    assert out[("Closed", None)] == (20, False)
    new_ids = sorted(v[0] for k, v in out.items() if v[1])
    assert len(new_ids) == 2 and new_ids == [21, 22]


def test_atm_merge_moved_machine_gains_row(spark):
    wh_atm = spark.createDataFrame([(500, "1", "Maker A", 10)], "atm_id long, atm_number string, atm_manufacturer string, atm_location_id long")
    feed = landed(spark, [row(), row(atm_location="Site B")])
    out = merge_atms(wh_atm, _wh_location(spark), feed).collect()
    assert len(out) == 2
    kept = [r for r in out if not r.is_new][0]
    new = [r for r in out if r.is_new][0]
    assert kept.atm_id == 500 and new.atm_id == 501 and new.atm_number == "1" and new.atm_location_id > 20


def test_card_type_history(spark):
    wh = spark.createDataFrame(
        [(1, "Card 0", None, True), (2, "Card 1", dt.datetime(2015, 1, 1), False)],
        "card_type_id long, card_type string, end_dt timestamp, act_ind boolean",
    )
    feed = landed(spark, [row(), row(card_type="Card 1"), row(card_type=" Card 0"), row(card_type=None)])
    out = merge_card_types(wh, feed).collect()
    by_id = {r.card_type_id: r for r in out}
    assert set(by_id) == {1, 2, 3, 4}
    added = {by_id[3].card_type, by_id[4].card_type}
    assert added == {"Card 1", " Card 0"}
    assert all(by_id[i].end_dt is None and by_id[i].act_ind for i in (3, 4))


def test_write_back_in_place(spark, scratch):
    path = f"{scratch}/wh_location"
    _wh_location(spark).write.parquet(path)
    merged = merge_locations(spark.read.parquet(path), landed(spark, [row(atm_location="Site B")]))
    write_back(merged, path)
    assert spark.read.parquet(path).count() == 3
