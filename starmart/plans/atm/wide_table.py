"""The warehouse's transactions with all that their keys point at, in one table.

Analysts read it without joins.  Every transaction has exactly one row; a key that is
null or has no parent row leaves that table's columns null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.atm.refresh import TABLES
from starmart.sources.files import check_targets
from starmart.sources.tables import read_table, scratch_root

# Per dimension: its key, the fact's reference to it and the columns it gives.
PARENTS = {
    "date": ("date_id", "date_id", ["full_date_time", "year", "month", "day", "weekday", "hour"]),
    "atm": ("atm_id", "atm_id", ["atm_number", "atm_manufacturer"]),
    # The place of the transaction; the machine's own site may be another one.
    "location": ("location_id", "weather_loc_id", ["location", "streetname", "street_number", "zipcode", "lat", "lon"]),
    "card_type": ("card_type_id", "card_type_id", ["card_type"]),
}
OWN = ["atm_status", "currency", "service", "transaction_amount", "message_code", "message_text", "rain_3h", "clouds_all", "weather_id", "weather_main", "weather_description"]


def wide_transactions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per fact of the warehouse ``tables``; Spark broadcasts the parents that are small enough."""
    rows = tables["fact"]
    for table, (key, reference, columns) in PARENTS.items():
        parent = tables[table].select(F.col(key).alias(f"__{table}"), *columns)
        rows = rows.join(parent, F.col(reference) == F.col(f"__{table}"), "left")
    return rows.select("trans_id", *[c for _, _, columns in PARENTS.values() for c in columns], *OWN)


def publish_wide_table(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the wide table as Parquet and return it as written."""
    check_targets(spark, [path], "error")
    wide_transactions(tables).write.parquet(path)
    return spark.read.parquet(path)


def run_warehouse_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_wide_table(spark, {t: read_table(spark, tables_dir, f"wh_{t}") for t in TABLES}, scratch_root(spark, "wide"))


WAREHOUSE_WIDE_TABLE_SQL = f"""SELECT trans_id, {", ".join(f"{t[0]}.{c}" for t, (_, _, columns) in PARENTS.items() for c in columns)}, {", ".join(f"f.{c}" for c in OWN)}
FROM wh_fact f LEFT JOIN wh_date d ON f.date_id = d.date_id LEFT JOIN wh_atm a ON f.atm_id = a.atm_id
LEFT JOIN wh_location l ON weather_loc_id = l.location_id LEFT JOIN wh_card_type c ON f.card_type_id = c.card_type_id"""

STATEMENTS = {"warehouse_wide_table": WAREHOUSE_WIDE_TABLE_SQL}
