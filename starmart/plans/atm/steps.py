"""The load job's individual steps, each runnable on its own.

The star builder composes these; exposing them separately lets a data team
inspect one join or one expression on real data.  The lookups here use the
``compat`` preset's join keys and kinds (plain equality, so a null part matches
nothing), as the ``compat`` preset does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import event_hour, format_hour, full_date, lenient_local_time, month_number, shift_zone
from starmart.operators.keys import add_surrogate_key
from starmart.operators.lookup import lookup_key
from starmart.plans.atm.model import LOCATION_MEMBERS, atm_model
from starmart.plans.star import attach_keys, build_dimensions, distinct_keyed_rows
from starmart.sources.feed import FEED_COLUMNS
from starmart.sources.files import write_table
from starmart.plans.atm.star_jobs import feed_table
from starmart.sources.tables import scratch_root

DATE_PARTS = ["year", "month", "day", "hour"]


def join_atm_location(landed: DataFrame) -> DataFrame:
    """Distinct machine tuples given the location key of every site with equal coordinates."""
    feed = landed.select(*FEED_COLUMNS)
    dims = build_dimensions(feed, atm_model("compat"), ["location"])
    atms = feed.select(
        F.col("atm_id").alias("atm_number"), "atm_manufacturer",
        *[F.col(src).alias(dst) for dst, src in LOCATION_MEMBERS.items()],
    ).distinct()
    return lookup_key(atms, dims["location"], ["lat", "lon"], key="location_id", null_safe=False).select(
        "atm_number", "atm_manufacturer", "location_id"
    )


def _compat_lookups(landed: DataFrame, upto: int, attach: Callable[..., DataFrame] = attach_keys) -> DataFrame:
    model = atm_model("compat")
    feed = landed.select(*FEED_COLUMNS)
    lookups = model.fact.lookups[:upto]
    dims = build_dimensions(feed, model, [lk.dimension for lk in lookups])
    return attach(feed, lookups, dims)


def lookup_date_key(landed: DataFrame) -> DataFrame:
    """Feed rows with the five date parts replaced by date_id (null when any part is null)."""
    return _compat_lookups(landed, 1)


def lookup_card_key(landed: DataFrame) -> DataFrame:
    """Then the card type replaced by card_type_id."""
    return _compat_lookups(landed, 2)


def lookup_location_key(landed: DataFrame) -> DataFrame:
    """Then the six site columns replaced by location_id, matched on five (inner join)."""
    return _compat_lookups(landed, 3)


def lookup_atm_key(landed: DataFrame) -> DataFrame:
    """Then machine number and maker replaced by atm_id, matched with location_id."""
    return _compat_lookups(landed, 4)


def dedupe_facts(landed: DataFrame) -> DataFrame:
    """Distinct keyed rows over the 24 remaining columns, before the fact key."""
    return _compat_lookups(landed, 4, distinct_keyed_rows)


def distinct_members(landed: DataFrame) -> DataFrame:
    """Distinct site tuples, exact, null equal to null: the location dimension's members."""
    return landed.select(*[F.col(src).alias(dst) for dst, src in LOCATION_MEMBERS.items()]).distinct()


def surrogate_key(landed: DataFrame) -> DataFrame:
    """Card type members with a deterministic dense key."""
    members = landed.select("card_type").distinct().cache()
    return add_surrogate_key(members, "card_type_id", ["card_type"]).select("card_type_id", "card_type")


def date_tuples(landed: DataFrame) -> DataFrame:
    return landed.select(*DATE_PARTS).distinct()


def month_numbers(landed: DataFrame) -> DataFrame:
    """Each distinct month text with its month number (null when not a full English name)."""
    return landed.select("month").distinct().select("month", month_number("month").alias("month_number"))


def timestamp_from_parts(landed: DataFrame) -> DataFrame:
    """Per date tuple: the strict hour (null when not a real hour) and the lenient roll-over."""
    d = date_tuples(landed)
    mn = month_number("month")
    lenient = F.when(mn.isNotNull(), lenient_local_time("year", mn, "day", "hour"))
    return d.select(*DATE_PARTS, event_hour().alias("strict_hour"), lenient.alias("lenient_hour"))


def shift_timezone(landed: DataFrame, source_tz: str = "Asia/Kolkata", target_tz: str = "UTC") -> DataFrame:
    """Per date tuple: the lenient local time read in ``source_tz`` and shown in ``target_tz``."""
    d = date_tuples(landed)
    mn = month_number("month")
    lenient = F.when(mn.isNotNull(), lenient_local_time("year", mn, "day", "hour"))
    return d.select(*DATE_PARTS, shift_zone(lenient, source_tz, target_tz).alias("shifted_hour"))


def format_timestamp(landed: DataFrame) -> DataFrame:
    """Per date tuple: the strict hour as 'yyyy-MM-dd HH:mm:ss' text."""
    return date_tuples(landed).select(*DATE_PARTS, format_hour(event_hour()).alias("text"))


def full_date_text(landed: DataFrame) -> DataFrame:
    """Per date tuple: full_date as the date dimension computes it."""
    return date_tuples(landed).select(*DATE_PARTS, full_date().alias("full_date"))


def csv_sink(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """Write the location dimension as one headerless CSV part and read it back."""
    loc = build_dimensions(landed.select(*FEED_COLUMNS), atm_model(), ["location"])["location"]
    write_table(loc, path, "csv", "error", single_file=True, options={"header": "false"})
    return (
        spark.read.schema(loc.schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def run_join_atm_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_atm_location(feed_table(spark, tables_dir))


def run_lookup_date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_date_key(feed_table(spark, tables_dir))


def run_lookup_card_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_card_key(feed_table(spark, tables_dir))


def run_lookup_location_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_location_key(feed_table(spark, tables_dir))


def run_lookup_atm_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_atm_key(feed_table(spark, tables_dir))


def run_dedupe_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_facts(feed_table(spark, tables_dir))


def run_distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_members(feed_table(spark, tables_dir))


def run_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surrogate_key(feed_table(spark, tables_dir))


def run_month_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_numbers(feed_table(spark, tables_dir))


def run_timestamp_from_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timestamp_from_parts(feed_table(spark, tables_dir))


def run_shift_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shift_timezone(feed_table(spark, tables_dir))


def run_format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_timestamp(feed_table(spark, tables_dir))


def run_full_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_date_text(feed_table(spark, tables_dir))


def run_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_sink(spark, feed_table(spark, tables_dir), scratch_root(spark, "csv-sink"))


_MONTHS = (
    "CASE upper(month) WHEN 'JANUARY' THEN 1 WHEN 'FEBRUARY' THEN 2 WHEN 'MARCH' THEN 3 "
    "WHEN 'APRIL' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUNE' THEN 6 WHEN 'JULY' THEN 7 "
    "WHEN 'AUGUST' THEN 8 WHEN 'SEPTEMBER' THEN 9 WHEN 'OCTOBER' THEN 10 "
    "WHEN 'NOVEMBER' THEN 11 WHEN 'DECEMBER' THEN 12 END"
)

# What the expression steps return, stated over the raw feed.
MONTH_NUMBER_SQL = f"SELECT month, CAST({_MONTHS} AS INTEGER) AS month_number FROM (SELECT DISTINCT month FROM atm_txn)"

_STRICT = f"""CASE WHEN year IS NOT NULL AND m IS NOT NULL AND day IS NOT NULL AND hour BETWEEN 0 AND 23
    AND day BETWEEN 1 AND day(last_day(make_date(year, m, 1))) THEN make_timestamp(year, m, day, hour, 0, 0) END"""

FULL_DATE_SQL = f"""SELECT year, month, day, hour, strftime({_STRICT}, '%Y-%m-%d %H:%M:%S') AS full_date
FROM (SELECT *, {_MONTHS} AS m FROM (SELECT DISTINCT year, month, day, hour FROM atm_txn))"""

FORMAT_TIMESTAMP_SQL = FULL_DATE_SQL.replace("AS full_date", "AS text")

DISTINCT_MEMBERS_SQL = """SELECT DISTINCT atm_location AS location, atm_streetname AS streetname,
  atm_street_number AS street_number, atm_zipcode AS zipcode, atm_lat AS lat, atm_lon AS lon FROM atm_txn"""

STATEMENTS = {
    "month_number": MONTH_NUMBER_SQL,
    "full_date": FULL_DATE_SQL,
    "format_timestamp": FORMAT_TIMESTAMP_SQL,
    "distinct_members": DISTINCT_MEMBERS_SQL,
}
