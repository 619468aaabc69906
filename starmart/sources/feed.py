"""The cash-machine feed: its fixed 34-column layout and readers.

The feed is a flat table, one row per delivered transaction record, with the
hour split into five parts, the machine and its site, the card, the outcome
and the weather at the nearest city.  Every column is nullable.  Records that
land through the ingest area also carry ``src_file`` and ``received_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The feed's columns in their delivered order, with their types.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.StringType()),
    ("day", T.IntegerType()),
    ("weekday", T.StringType()),
    ("hour", T.IntegerType()),
    ("atm_status", T.StringType()),
    ("atm_id", T.IntegerType()),
    ("atm_manufacturer", T.StringType()),
    ("atm_location", T.StringType()),
    ("atm_streetname", T.StringType()),
    ("atm_street_number", T.IntegerType()),
    ("atm_zipcode", T.IntegerType()),
    ("atm_lat", T.DoubleType()),
    ("atm_lon", T.DoubleType()),
    ("currency", T.StringType()),
    ("card_type", T.StringType()),
    ("service", T.StringType()),
    ("message_code", T.IntegerType()),
    ("message_text", T.StringType()),
    ("weather_lat", T.DoubleType()),
    ("weather_lon", T.DoubleType()),
    ("weather_city_id", T.IntegerType()),
    ("weather_city_name", T.StringType()),
    ("temp", T.DoubleType()),
    ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()),
    ("wind_speed", T.IntegerType()),
    ("wind_deg", T.IntegerType()),
    ("rain_3h", T.DoubleType()),
    ("clouds_all", T.IntegerType()),
    ("weather_id", T.IntegerType()),
    ("weather_main", T.StringType()),
    ("weather_description", T.StringType()),
    ("transaction_amount", T.DoubleType()),
]

FEED_COLUMNS: list[str] = [name for name, _ in FEED_FIELDS]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# Landing columns added by the ingest area.
LANDING_FIELDS: list[tuple[str, T.DataType]] = [
    ("src_file", T.StringType()),
    ("received_at", T.TimestampType()),
]
LANDING_COLUMNS: list[str] = [name for name, _ in LANDING_FIELDS]

LANDED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_FIELDS + LANDING_FIELDS]
)

INT_COLUMNS = [n for n, t in FEED_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in FEED_FIELDS if isinstance(t, T.DoubleType)]
TEXT_COLUMNS = [n for n, t in FEED_FIELDS if isinstance(t, T.StringType)]

# Nine weather columns that the star drops; they still take part in the
# fact's de-duplication grain.
DROPPED_WEATHER_COLUMNS = [
    "weather_lat",
    "weather_lon",
    "weather_city_id",
    "weather_city_name",
    "temp",
    "pressure",
    "humidity",
    "wind_speed",
    "wind_deg",
]

SITE_COLUMNS = [
    "atm_location",
    "atm_streetname",
    "atm_street_number",
    "atm_zipcode",
    "atm_lat",
    "atm_lon",
]

DATE_COLUMNS = ["year", "month", "day", "weekday", "hour"]


def feed_records(landed: DataFrame) -> DataFrame:
    """Project landed records onto the 34 feed columns, in order."""
    return landed.select(*FEED_COLUMNS)


def distinct_records(landed: DataFrame) -> DataFrame:
    """Distinct feed records over the 34 feed columns.

    Null equals null and nothing is trimmed.  The aggregation runs partially
    on the map side, so a record delivered many times is collapsed inside
    each input task before anything is shuffled.
    """
    return feed_records(landed).distinct()


def record_digest(columns: Sequence[str] = FEED_COLUMNS) -> Column:
    """A digest of a record's values, equal for records that grouping by ``columns`` takes as one.

    It is the first half of their SHA-256: 16 bytes, so that shuffles of many records stay small.
    """
    # Adding zero turns a negative zero into zero, as grouping does.
    values = [(F.col(n) + F.lit(0.0) if n in DOUBLE_COLUMNS else F.col(n)).alias(str(i)) for i, n in enumerate(columns)]
    return F.unhex(F.left(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256), F.lit(32)))


def distinct_record_values(landed: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of each distinct record, one row per record.

    Records are told apart by their digest, so that tasks hold and shuffle it and
    ``columns`` instead of all 34 values.
    """
    return landed.select(record_digest().alias("__record"), *columns).distinct().drop("__record")


def read_feed_csv(
    spark: SparkSession,
    path: str,
    mode: str = "PERMISSIVE",
    header: bool = True,
) -> DataFrame:
    """Read the CSV feed with the fixed 34-column schema (never inferred).

    Fields bind by position, the header row is skipped, text keeps its
    surrounding spaces and a doubled quote inside a quoted field is one quote.
    """
    return (
        spark.read.schema(FEED_SCHEMA)
        .option("header", header)
        .option("mode", mode)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )
