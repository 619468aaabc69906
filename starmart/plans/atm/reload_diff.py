"""What a reload of the star would change, before it replaces the published one.

Surrogate keys differ between builds, so rows are compared by their values: each key is
replaced by the values of the row it points at.  Both versions are then counted in one
aggregation, the new one with +1 and the old one with -1 a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup_key
from starmart.plans.atm.model import SITE_FIELDS
from starmart.plans.atm.star_jobs import feed_table, star_tables
from starmart.plans.atm.warehouse import DATE, FACT, LOCATION, conformed_tables
from starmart.sources.feed import DATE_COLUMNS
from starmart.sources.tables import read_table

TABLES = ("location", "atm", "card_type", "date", "fact")
FACT_VALUES = [c.name for c in FACT.columns if not c.name.endswith("_id") or c.name == "weather_id"]
MACHINE = ["atm_number", "atm_manufacturer"]
COLUMNS = [*DATE_COLUMNS, *MACHINE, *SITE_FIELDS, "card_type", *FACT_VALUES]
TYPES = {c.name: c.sql_type for c in (*DATE.columns, *LOCATION.columns, *FACT.columns)}


def _values(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """One table in values only; columns it is not compared on are null."""

    def parents(rows: DataFrame, key: str, parent: str, parent_key: str, columns: list[str]) -> DataFrame:
        found = lookup_key(rows, tables[parent], {key: parent_key}, parent_key, key_as="__parent", null_safe=False, carry={c: c for c in columns})
        return found.drop("__parent")

    rows = tables[name]
    if name == "atm":
        rows = parents(rows, "atm_location_id", "location", "location_id", SITE_FIELDS)
    if name == "fact":
        rows = parents(rows, "date_id", "date", "date_id", DATE_COLUMNS)
        rows = parents(rows, "card_type_id", "card_type", "card_type_id", ["card_type"])
        rows = parents(rows, "atm_id", "atm", "atm_id", MACHINE)
        rows = parents(rows, "weather_loc_id", "location", "location_id", SITE_FIELDS)
    own = {"location": SITE_FIELDS, "atm": [*MACHINE, *SITE_FIELDS], "card_type": ["card_type"], "date": DATE_COLUMNS, "fact": COLUMNS}[name]
    rows = rows.select(*[(F.col(c) if c in own else F.lit(None)).cast(TYPES.get(c, "string")).alias(c) for c in COLUMNS])
    return rows if name == "fact" else rows.distinct()


def reload_diff(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that one version of the star holds more often than the other.

    Both map location, atm, card_type, date and fact to tables in the warehouse's form.
    ``change`` is ``added`` where the new version has more and ``missing`` where the old one
    has, and ``copies`` is the difference.  Members count once for each set of values,
    facts every time.
    """
    parts = []
    for name in TABLES:
        signed = _values(new, name).withColumn("__sign", F.lit(1)).unionByName(_values(old, name).withColumn("__sign", F.lit(-1)))
        parts.append(signed.groupBy(*COLUMNS).agg(F.sum("__sign").alias("__more")).where("__more != 0").withColumn("table_name", F.lit(name)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    change = F.when(F.col("__more") > 0, "added").otherwise("missing")
    return out.select("table_name", change.alias("change"), F.abs("__more").alias("copies"), *COLUMNS)


def run_star_reload_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    old = {t: read_table(spark, tables_dir, f"wh_{t}") for t in TABLES}
    return reload_diff(old, conformed_tables(star_tables(feed_table(spark, tables_dir))))


STAR_RELOAD_DIFF_SQL = """WITH
feed AS (SELECT DISTINCT * EXCLUDE (src_file, received_at) FROM atm_txn),
new_site AS (SELECT DISTINCT atm_location AS location, atm_streetname AS streetname, atm_street_number AS street_number, atm_zipcode AS zipcode,
  CAST(atm_lat AS DECIMAL(10,3)) AS lat, CAST(atm_lon AS DECIMAL(10,3)) AS lon FROM feed),
new_fact AS (SELECT year, month, day, weekday, hour, CAST(atm_id AS VARCHAR) AS atm_number, atm_manufacturer, atm_location AS location, atm_streetname AS streetname,
  atm_street_number AS street_number, atm_zipcode AS zipcode, CAST(atm_lat AS DECIMAL(10,3)) AS lat, CAST(atm_lon AS DECIMAL(10,3)) AS lon, card_type, atm_status, currency, service,
  TRY_CAST(transaction_amount AS DECIMAL(10,3)) AS transaction_amount, CAST(message_code AS VARCHAR) AS message_code, message_text, TRY_CAST(rain_3h AS DECIMAL(10,3)) AS rain_3h,
  clouds_all, CAST(weather_id AS BIGINT) AS weather_id, weather_main, weather_description FROM feed),
old_fact AS (SELECT d.year, month, day, weekday, hour, atm_number, atm_manufacturer, location, streetname, street_number, zipcode, lat, lon, card_type, atm_status, currency, service,
  transaction_amount, message_code, message_text, rain_3h, clouds_all, weather_id, weather_main, weather_description FROM wh_fact f LEFT JOIN wh_date d ON f.date_id = d.date_id
  LEFT JOIN wh_card_type c ON f.card_type_id = c.card_type_id LEFT JOIN wh_atm a ON f.atm_id = a.atm_id LEFT JOIN wh_location l ON f.weather_loc_id = l.location_id),
old_atm AS (SELECT DISTINCT atm_number, atm_manufacturer, l.* EXCLUDE (location_id) FROM wh_atm LEFT JOIN wh_location l ON atm_location_id = location_id),
both_sides AS (
  SELECT 'fact' AS table_name, 1 AS sign, * FROM new_fact UNION ALL SELECT 'fact', -1, * FROM old_fact
  UNION ALL BY NAME SELECT DISTINCT 'atm' AS table_name, 1 AS sign, atm_number, atm_manufacturer, location, streetname, street_number, zipcode, lat, lon FROM new_fact
  UNION ALL BY NAME SELECT 'atm' AS table_name, -1 AS sign, * FROM old_atm
  UNION ALL BY NAME SELECT 'location' AS table_name, 1 AS sign, * FROM new_site
  UNION ALL BY NAME SELECT DISTINCT 'location' AS table_name, -1 AS sign, * EXCLUDE (location_id) FROM wh_location
  UNION ALL BY NAME SELECT DISTINCT 'card_type' AS table_name, 1 AS sign, card_type FROM feed
  UNION ALL BY NAME SELECT DISTINCT 'card_type' AS table_name, -1 AS sign, card_type FROM wh_card_type
  UNION ALL BY NAME SELECT DISTINCT 'date' AS table_name, 1 AS sign, year, month, day, weekday, hour FROM feed
  UNION ALL BY NAME SELECT DISTINCT 'date' AS table_name, -1 AS sign, year, month, day, weekday, hour FROM wh_date)
SELECT table_name, CASE WHEN sum(sign) > 0 THEN 'added' ELSE 'missing' END AS change, CAST(abs(sum(sign)) AS BIGINT) AS copies, * EXCLUDE (table_name, sign)
FROM both_sides GROUP BY ALL HAVING sum(sign) <> 0"""

STATEMENTS = {"star_reload_diff": STAR_RELOAD_DIFF_SQL}
