"""Small feed rows built by the tests.

The base row is invented for the tests; ``row(**changes)`` returns it with
some columns changed.  Landing columns are added by ``landed``.
"""

from __future__ import annotations

import datetime as dt

from starmart.sources.feed import FEED_COLUMNS, LANDED_SCHEMA

BASE = {
    "year": 2017,
    "month": "January",
    "day": 1,
    "weekday": "Sunday",
    "hour": 0,
    "atm_status": "Active",
    "atm_id": 1,
    "atm_manufacturer": "Maker A",
    "atm_location": "Site A",
    "atm_streetname": "Søndergade",
    "atm_street_number": 1,
    "atm_zipcode": 9000,
    "atm_lat": 57.0,
    "atm_lon": 10.0,
    "currency": "DKK",
    "card_type": "Card 0",
    "service": "Withdrawal",
    "message_code": None,
    "message_text": None,
    "weather_lat": 57.1,
    "weather_lon": 9.9,
    "weather_city_id": 1000,
    "weather_city_name": "City 0",
    "temp": 280.0,
    "pressure": 1010,
    "humidity": 80,
    "wind_speed": 5,
    "wind_deg": 270,
    "rain_3h": None,
    "clouds_all": 20,
    "weather_id": 800,
    "weather_main": "Clear",
    "weather_description": "clear sky",
    "transaction_amount": 100.0,
}


def row(**changes) -> dict:
    r = dict(BASE)
    r.update(changes)
    return r


def landed(spark, rows: list[dict], src_file: str = "landing/test.csv", received_at: dt.datetime | None = None):
    recv = received_at or dt.datetime(2017, 1, 2, 2, 0, 0)
    data = []
    for r in rows:
        vals = [r[c] for c in FEED_COLUMNS]
        data.append(tuple(vals) + (r.get("src_file", src_file), r.get("received_at", recv)))
    return spark.createDataFrame(data, LANDED_SCHEMA)
