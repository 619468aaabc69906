"""Specifications of the cash-machine star in two presets.

``lossless`` (the default) matches every lookup on the member's full natural
key with null-safe left joins, so no join drops or multiplies a feed record;
exact repeats of a record still collapse into one fact row.

``compat`` keeps the narrower join keys and join kinds of earlier loads of
this feed, for parity checks with their outputs: machines find their site by coordinates alone (shared coordinates
multiply machine rows), the fact finds its site on five columns without the
street number through an inner join (a null in any of them drops the row),
and the other lookups use plain equality, so a null part gives a null key.
"""

from __future__ import annotations

from starmart.functions.dates import full_date
from starmart.plans.star import Dimension, Fact, Lookup, StarModel
from starmart.sources.feed import FEED_COLUMNS

LOCATION_MEMBERS = {
    "location": "atm_location",
    "streetname": "atm_streetname",
    "street_number": "atm_street_number",
    "zipcode": "atm_zipcode",
    "lat": "atm_lat",
    "lon": "atm_lon",
}
SITE_FIELDS = list(LOCATION_MEMBERS)

ATM_MEMBERS = {
    "atm_number": "atm_id",
    "atm_manufacturer": "atm_manufacturer",
    **LOCATION_MEMBERS,
}

DATE_MEMBERS = {c: c for c in ["year", "month", "day", "weekday", "hour"]}

FACT_COLUMNS = (
    "trans_id",
    "atm_id",
    "date_id",
    "card_type_id",
    "location_id",
    "atm_status",
    "currency",
    "service",
    "transaction_amount",
    "message_code",
    "message_text",
    "rain_3h",
    "clouds_all",
    "weather_id",
    "weather_main",
    "weather_description",
)

TABLE_NAMES = ("location", "atm", "card_type", "date", "fact")

LOCATION = Dimension(
    name="location",
    key="location_id",
    members=LOCATION_MEMBERS,
    columns=("location_id", *SITE_FIELDS),
)

CARD_TYPE = Dimension(
    name="card_type",
    key="card_type_id",
    members={"card_type": "card_type"},
    columns=("card_type_id", "card_type"),
)

DATE = Dimension(
    name="date",
    key="date_id",
    members=DATE_MEMBERS,
    derived={"full_date": lambda: full_date("year", "month", "day", "hour")},
    columns=("date_id", "full_date", "year", "month", "day", "weekday", "hour"),
    order=tuple(DATE_MEMBERS),
)


def _atm(preset: str) -> Dimension:
    if preset == "lossless":
        parent = Lookup("location", {f: f for f in SITE_FIELDS}, key_as="location_id")
        order = None
    else:
        parent = Lookup("location", {"lat": "lat", "lon": "lon"}, key_as="location_id", null_safe=False)
        order = (*ATM_MEMBERS, "location_id")
    return Dimension(
        name="atm",
        key="atm_id",
        members=ATM_MEMBERS,
        parents=(parent,),
        columns=("atm_id", "atm_number", "atm_manufacturer", "location_id"),
        order=order,
    )


def _fact(preset: str) -> Fact:
    date_on = {c: c for c in DATE_MEMBERS}
    if preset == "lossless":
        lookups = (
            Lookup("date", date_on, key_as="date_id"),
            Lookup("card_type", {"card_type": "card_type"}, key_as="card_type_id"),
            Lookup("location", {v: k for k, v in LOCATION_MEMBERS.items()}, key_as="location_id"),
            Lookup(
                "atm",
                {"atm_id": "atm_number", "atm_manufacturer": "atm_manufacturer", "location_id": "location_id"},
                key_as="atm_id",
                drops=("atm_manufacturer",),
            ),
        )
    else:
        site_on = {v: k for k, v in LOCATION_MEMBERS.items() if k != "street_number"}
        lookups = (
            Lookup("date", date_on, key_as="date_id", null_safe=False),
            Lookup("card_type", {"card_type": "card_type"}, key_as="card_type_id", null_safe=False),
            Lookup(
                "location",
                site_on,
                key_as="location_id",
                how="inner",
                null_safe=False,
                drops=tuple(LOCATION_MEMBERS.values()),
            ),
            Lookup(
                "atm",
                {"atm_id": "atm_number", "atm_manufacturer": "atm_manufacturer", "location_id": "location_id"},
                key_as="atm_id",
                null_safe=False,
                drops=("atm_manufacturer",),
                many=True,
            ),
        )
    return Fact(
        name="fact",
        key="trans_id",
        source_columns=tuple(FEED_COLUMNS),
        lookups=lookups,
        columns=FACT_COLUMNS,
    )


def atm_model(preset: str = "lossless") -> StarModel:
    """The cash-machine star in the ``lossless`` or ``compat`` preset."""
    if preset not in ("lossless", "compat"):
        raise ValueError("preset must be 'lossless' or 'compat'")
    return StarModel(dimensions=(LOCATION, CARD_TYPE, _atm(preset), DATE), fact=_fact(preset))
