"""Data-quality reports over the raw feed and its landing files.

These run before (or beside) the star load to show what the feed holds:
broken rules, unusable hours, repeated and re-delivered records, records
that differ only in dropped weather columns, site conflicts, text variants,
a column profile and landing-file monitoring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import event_hour, month_number, weekday_of
from starmart.functions.text import normal_form_udf
from starmart.operators.lookup import fits_broadcast
from starmart.sources.feed import (
    DROPPED_WEATHER_COLUMNS,
    FEED_COLUMNS,
    FEED_FIELDS,
    LANDING_FIELDS,
    SITE_COLUMNS,
    TEXT_COLUMNS,
    distinct_record_values,
    record_digest,
)


def _count() -> Column:
    return F.count(F.lit(1))


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


# White space as a regular expression's \s: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"

RULES = [
    "null_date_part",
    "bad_month",
    "bad_date",
    "weekday_mismatch",
    "null_site",
    "null_card_type",
    "null_amount",
    "bad_currency",
    "weather_missing",
    "untrimmed_text",
]


def rule_columns() -> dict[str, Column]:
    """Per input rule, a boolean column that is true when a row breaks it."""
    eh = event_hour()
    parts_present = ~_any_null(["year", "month", "day", "hour"])
    month_ok = month_number("month").isNotNull()
    untrimmed = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.length(c) != F.length(F.trim(F.col(c), F.lit(WHITE_SPACE))), F.lit(False)) for c in TEXT_COLUMNS],
    )
    return {
        "null_date_part": _any_null(["year", "month", "day", "hour"]),
        "bad_month": F.col("month").isNotNull() & ~month_ok,
        "bad_date": parts_present & month_ok & eh.isNull(),
        "weekday_mismatch": eh.isNotNull() & ~F.lower(F.col("weekday")).eqNullSafe(weekday_of(eh)),
        "null_site": _any_null(SITE_COLUMNS),
        "null_card_type": F.col("card_type").isNull(),
        "null_amount": F.col("transaction_amount").isNull(),
        "bad_currency": ~F.coalesce(F.col("currency").isin("DKK", "EUR"), F.lit(False)),
        "weather_missing": F.col("weather_city_id").isNull(),
        "untrimmed_text": untrimmed,
    }


def feed_rule_report(landed: DataFrame) -> DataFrame:
    """How many feed rows (repeats counted) break each input rule; every rule listed."""
    rules = rule_columns()
    wide = landed.agg(*[F.count_if(rules[r]).alias(r) for r in RULES])
    return wide.unpivot([], RULES, "rule", "failing_rows").select(
        "rule", F.col("failing_rows").cast("long")
    )


def invalid_date_rows(landed: DataFrame) -> DataFrame:
    """Rows whose date parts name no real hour, with the first reason."""
    eh = event_hour()
    reason = (
        F.when(_any_null(["year", "month", "day", "hour"]), "null_part")
        .when(month_number("month").isNull(), "bad_month")
        .otherwise("bad_day_or_hour")
    )
    cols = FEED_COLUMNS + [n for n, _ in LANDING_FIELDS]
    return landed.where(eh.isNull()).select(*cols, reason.alias("reason"))


def _per_record_and_file(landed: DataFrame, *columns: str) -> DataFrame:
    """Rows per (record, landing file) with that file's first and last arrival.

    A record is named by its digest, ``record``; ``columns`` of it come along.

    Grouping by record and file first, then by record, counts files exactly
    without the row expansion a distinct count inside a wider aggregation
    needs; both levels combine on the map side.
    """
    return landed.groupBy(record_digest().alias("record"), *columns, "src_file").agg(
        _count().alias("__n"), F.min("received_at").alias("__lo"), F.max("received_at").alias("__hi")
    )


def duplicate_rows_report(landed: DataFrame) -> DataFrame:
    """Records delivered more than once: copies and the number of files they came in."""
    shown = ["atm_id", "year", "month", "day", "hour", "transaction_amount"]
    g = _per_record_and_file(landed, *shown).groupBy("record", *shown).agg(
        F.sum("__n").cast("long").alias("copies"), _count().alias("files")
    )
    return g.where(F.col("copies") > 1).select(*shown, "copies", "files")


def hidden_difference_groups(landed: DataFrame) -> DataFrame:
    """Distinct records that agree on every kept column and differ only in dropped weather."""
    kept = [c for c in FEED_COLUMNS if c not in DROPPED_WEATHER_COLUMNS]
    shown = ["atm_id", "year", "month", "day", "hour"]
    d = distinct_record_values(landed, record_digest(kept).alias("kept"), *shown, "temp")
    g = d.groupBy("kept", *shown).agg(_count().alias("variants"), F.count_distinct("temp").alias("temp_values"))
    return g.where(F.col("variants") > 1).select(*shown, "variants", "temp_values")


def location_conflicts(landed: DataFrame) -> DataFrame:
    """Coordinates shared by different sites, and sites differing only in street number."""
    tuples = landed.groupBy(*SITE_COLUMNS).agg(_count().alias("__rows"))
    shared = (
        tuples.where(F.col("atm_lat").isNotNull() & F.col("atm_lon").isNotNull())
        .groupBy("atm_lat", "atm_lon")
        .agg(
            F.min("atm_location").alias("any_location"),
            _count().alias("tuples"),
            F.sum("__rows").cast("long").alias("rows"),
        )
        .where(F.col("tuples") > 1)
        .select(
            F.lit("shared_coordinates").alias("kind"),
            F.col("atm_lat").alias("lat"),
            F.col("atm_lon").alias("lon"),
            "any_location",
            "tuples",
            "rows",
        )
    )
    number_only = (
        tuples.groupBy("atm_location", "atm_streetname", "atm_zipcode", "atm_lat", "atm_lon")
        .agg(_count().alias("tuples"), F.sum("__rows").cast("long").alias("rows"))
        .where(F.col("tuples") > 1)
        .select(
            F.lit("street_number_only").alias("kind"),
            F.col("atm_lat").alias("lat"),
            F.col("atm_lon").alias("lon"),
            F.col("atm_location").alias("any_location"),
            "tuples",
            "rows",
        )
    )
    return shared.unionByName(number_only)


VARIANT_COLUMNS = ["atm_location", "atm_streetname", "card_type", "atm_manufacturer", "message_text", "currency"]


def text_variant_groups(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw texts that become equal after NFC, trimming and lower-casing."""
    columns = columns or VARIANT_COLUMNS
    longf = landed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
        ).alias("__v")
    ).select("__v.column_name", "__v.raw")
    raw_counts = longf.where(F.col("raw").isNotNull()).groupBy("column_name", "raw").agg(_count().alias("n"))
    # The Python normal form runs once per distinct raw text, not per row.
    forms = raw_counts.select("raw").distinct().withColumn("normal_form", normal_form_udf()(F.col("raw"))).cache()
    if fits_broadcast(forms):
        forms = F.broadcast(forms)
    j = raw_counts.join(forms, "raw", "inner")
    return (
        j.groupBy("column_name", "normal_form")
        .agg(_count().alias("raw_variants"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("raw_variants") > 1)
    )


def _as_text(c: str, dtype: T.DataType) -> Column:
    col = F.col(c)
    if isinstance(dtype, T.DoubleType):
        # Ordinary decimal form without exponent: 57.0, 10.167, 12345678.5.
        plain = F.regexp_replace(F.regexp_replace(col.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ".0")
        return F.when((F.abs(col) >= 1e-3) & (F.abs(col) < 1e7) | (col == 0), col.cast("string")).otherwise(plain)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(col, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def feed_profile(landed: DataFrame) -> DataFrame:
    """Per column of the landed feed: nulls, distinct values and range (as text)."""
    fields = FEED_FIELDS + LANDING_FIELDS
    names = [n for n, _ in fields]
    wide = landed.agg(
        *[F.count_if(F.col(n).isNull()).alias(f"n{i}") for i, n in enumerate(names)],
        *[F.min(n).alias(f"lo{i}") for i, n in enumerate(names)],
        *[F.max(n).alias(f"hi{i}") for i, n in enumerate(names)],
    )
    rows = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.lit(n).alias("column_name"),
                        F.col(f"n{i}").cast("long").alias("null_count"),
                        _as_text(f"lo{i}", t).alias("min_value"),
                        _as_text(f"hi{i}", t).alias("max_value"),
                    )
                    for i, (n, t) in enumerate(fields)
                ]
            )
        ).alias("p")
    ).select("p.*")
    # Distinct counts in long form: (column, value) pairs are pre-aggregated
    # on the map side before the shuffle.
    longf = landed.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("v")) for n in names])
        ).alias("__v")
    ).select("__v.column_name", "__v.v")
    distinct = (
        longf.where(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(F.lit(1).alias("__one"))
        .groupBy("column_name")
        .agg(_count().alias("distinct_count"))
    )
    return (
        rows.join(distinct, "column_name", "left")
        .select(
            "column_name",
            "null_count",
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
            "min_value",
            "max_value",
        )
    )


HOUR_US = 3_600_000_000


def _event_hour_us(eh: Column) -> Column:
    """Microseconds since the epoch of an hour read as UTC (zone-free arithmetic)."""
    return (F.unix_date(F.to_date(eh)).cast("long") * 24 + F.hour(eh).cast("long")) * F.lit(HOUR_US)


def late_arrival_report(landed: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Per event date: rows, rows landing more than ``late_after_hours`` after their hour ended, worst delay."""
    eh = event_hour()
    d = landed.select(eh.alias("eh"), "received_at").where(F.col("eh").isNotNull())
    delay = F.unix_micros("received_at") - (_event_hour_us(F.col("eh")) + F.lit(HOUR_US))
    d = d.withColumn("__delay", delay)
    return d.groupBy(F.to_date("eh").alias("event_date")).agg(
        _count().alias("rows"),
        F.count_if(F.col("__delay") > late_after_hours * HOUR_US).alias("late_rows"),
        F.floor(F.max("__delay") / F.lit(float(HOUR_US))).cast("long").alias("max_delay_hours"),
    )


def redelivered_rows(landed: DataFrame) -> DataFrame:
    """Records found in two or more landing files, with first and last file and the gap."""
    g = _per_record_and_file(landed, "atm_id").groupBy("record", "atm_id").agg(
        _count().alias("files"),
        F.min(F.struct("__lo", "src_file")).alias("__first"),
        F.max(F.struct("__hi", "src_file")).alias("__last"),
    )
    gap = F.floor(
        (F.unix_micros(F.col("__last.__hi")) - F.unix_micros(F.col("__first.__lo"))) / F.lit(1e6)
    ).cast("long")
    return g.where(F.col("files") >= 2).select(
        "atm_id",
        F.col("__first.src_file").alias("first_file"),
        F.col("__last.src_file").alias("last_file"),
        "files",
        gap.alias("gap_seconds"),
    )


def file_arrival_summary(landed: DataFrame) -> DataFrame:
    """One line per landing file: rows, machines, event span, arrival window, invalid rows."""
    eh = event_hour()
    return landed.withColumn("__eh", eh).groupBy("src_file").agg(
        _count().alias("rows"),
        F.count_distinct("atm_id").alias("machines"),
        F.min("__eh").alias("first_event"),
        F.max("__eh").alias("last_event"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count_if(F.col("__eh").isNull()).alias("invalid_rows"),
    )


def dim_weather_station(landed: DataFrame) -> DataFrame:
    """Weather stations seen in the feed, with machines and rows seen with each."""
    return (
        landed.where(F.col("weather_city_id").isNotNull())
        .groupBy("weather_city_id", "weather_city_name", "weather_lat", "weather_lon")
        .agg(F.count_distinct("atm_id").alias("atm_count"), _count().alias("row_count"))
    )


def atm_site_history(landed: DataFrame) -> DataFrame:
    """Where each machine stood: first and last hour per machine and site, and the current site."""
    eh = event_hour()
    d = landed.withColumn("__eh", eh).where(F.col("atm_id").isNotNull() & F.col("__eh").isNotNull())
    g = d.groupBy("atm_id", *SITE_COLUMNS).agg(
        F.min("__eh").alias("valid_from"), F.max("__eh").alias("valid_to"), _count().alias("row_count")
    )
    # One row per machine and site reaches this window.
    latest = F.max("valid_to").over(Window.partitionBy("atm_id"))
    return g.withColumn("is_current", F.col("valid_to") == latest)


def weather_station_drift(landed: DataFrame) -> DataFrame:
    """City-hours whose rows report more than one temperature reading.

    One station serves a city, so within an event hour its readings should
    agree; several distinct non-null temperatures point at a faulty or
    mis-keyed reading.  One row per such city and hour: readings (distinct
    temperatures), temp_min, temp_max and rows (feed rows, repeats counted).
    """
    d = landed.withColumn("__eh", event_hour()).where(
        F.col("weather_city_id").isNotNull() & F.col("__eh").isNotNull()
    )
    g = d.groupBy("weather_city_id", F.col("__eh").alias("event_hour")).agg(
        F.count_distinct("temp").alias("readings"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        _count().alias("rows"),
    )
    return g.where(F.col("readings") > 1)
