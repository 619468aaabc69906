"""Bringing an earlier warehouse up to date from the feed, all five tables at once.

The warehouse is a store of versions (:mod:`starmart.sources.versions`): existing rows
and keys stay as they are, only new members and transactions are added, and all tables
switch to the new state together.  The store notes up to when records have landed, so
a second run on the same feed adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import event_hour
from starmart.operators.keys import add_surrogate_key
from starmart.operators.lookup import lookup_key
from starmart.plans.atm.merges import LOCATION_COLS, add_new_members, merge_atms, merge_card_types, merge_locations
from starmart.plans.atm.model import LOCATION_MEMBERS
from starmart.plans.atm.star_jobs import feed_table
from starmart.plans.atm.warehouse import FACT
from starmart.plans.warehouse import conform
from starmart.sources.feed import DATE_COLUMNS, FEED_COLUMNS, record_digest
from starmart.sources.tables import scratch_root
from starmart.sources.versions import Version, append_rows, commit_version, current_version

TABLES = ("location", "atm", "card_type", "date", "fact")
LOADED_BEFORE = "records_landed_before"
COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_before", T.LongType()), T.StructField("rows_added", T.LongType())])


def new_dates(existing: DataFrame, landed: DataFrame) -> DataFrame:
    """Date members of the feed that the warehouse lacks, keyed above its own."""
    seen = landed.select(*DATE_COLUMNS).distinct()
    added = add_new_members(seen, existing, "date_id", DATE_COLUMNS)
    return added.select("date_id", event_hour().alias("full_date_time"), "year", "month", "day", "hour", "weekday")


def new_records(landed: DataFrame, since: dt.datetime) -> DataFrame:
    """Distinct feed records none of whose copies landed before ``since``.

    Only rows landed since then are shuffled whole; earlier ones are known by their digest.
    """
    rows = landed.select(*FEED_COLUMNS, "received_at", record_digest().alias("__record"))
    old = F.col("received_at") < F.lit(since)
    fresh = rows.where(~old).drop("received_at").join(rows.where(old).select("__record"), "__record", "left_anti")
    return fresh.dropDuplicates(["__record"]).select(*FEED_COLUMNS)


def keyed_facts(records: DataFrame, members: Mapping[str, DataFrame], first_key: int, complete: bool = True) -> DataFrame:
    """Facts in the warehouse's form for distinct feed records, pointing at members with the record's values.

    Where several members hold the same values, the one with the smallest key counts.
    With ``complete=False`` a date or card type without a member gives a null key instead of an error.
    """

    def one_each(name: str, key: str, columns: list[str]) -> DataFrame:
        return members[name].groupBy(*columns).agg(F.min(key).alias(key))

    rows = add_surrogate_key(records, "trans_id", FEED_COLUMNS).withColumn("trans_id", F.col("trans_id") + F.lit(first_key))
    for c in ("atm_lat", "atm_lon"):
        rows = rows.withColumn(c, F.col(c).try_cast("decimal(10,3)"))
    sites = {source: target for target, source in LOCATION_MEMBERS.items()}
    rows = lookup_key(rows, one_each("location", "location_id", LOCATION_COLS), sites, "location_id")
    rows = lookup_key(rows, one_each("date", "date_id", DATE_COLUMNS), DATE_COLUMNS, "date_id")
    current = members["card_type"].where("end_dt is null and card_type is not null").groupBy("card_type").agg(F.min("card_type_id").alias("card_type_id"))
    rows = lookup_key(rows, current, ["card_type"], "card_type_id")
    atm_columns = ["atm_number", "atm_manufacturer", "atm_location_id"]
    rows = rows.withColumn("atm_number", F.col("atm_id").cast("string")).drop("atm_id")
    rows = lookup_key(rows, one_each("atm", "atm_id", atm_columns), {"atm_number": "atm_number", "atm_manufacturer": "atm_manufacturer", "location_id": "atm_location_id"}, "atm_id")
    lost = F.col("atm_id").isNull() | F.col("location_id").isNull()
    if complete:
        lost = lost | F.col("date_id").isNull() | (F.col("card_type").isNotNull() & F.col("card_type_id").isNull())
    checked = F.when(lost, F.raise_error(F.lit("a record has no member in the warehouse"))).otherwise(F.col("trans_id"))
    return conform(rows.withColumn("trans_id", checked.cast("long")), FACT)


def refresh_warehouse(spark: SparkSession, root: str, landed: DataFrame) -> DataFrame:
    """Add what ``landed`` brings to the warehouse at ``root``: (table_name, rows_before, rows_added)."""
    old = current_version(spark, root)
    if old is None:
        raise ValueError(f"no warehouse at {root}; put an earlier load in force with adopt_warehouse")
    tables = {t: old.read(spark, t) for t in TABLES}
    before = {t: tables[t].count() for t in TABLES}
    since = dt.datetime.fromisoformat(old.notes[LOADED_BEFORE])
    # New members are written first: the facts then take their keys from what is stored.
    staged = scratch_root(spark, "refresh")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{staged}/{name}")
        return spark.read.parquet(f"{staged}/{name}")

    fresh = lambda merged: merged.where("is_new").drop("is_new")
    added = {"location": stored("location", fresh(merge_locations(tables["location"], landed)))}
    sites = tables["location"].unionByName(added["location"])
    added["atm"] = stored("atm", fresh(merge_atms(tables["atm"], sites, landed)))
    added["card_type"] = stored("card_type", merge_card_types(tables["card_type"], landed).join(tables["card_type"].select("card_type_id"), "card_type_id", "left_anti"))
    added["date"] = stored("date", new_dates(tables["date"], landed))
    members = {t: tables[t].unionByName(added[t]) for t in added}
    top = tables["fact"].agg(F.max("trans_id")).head()[0]
    added["fact"] = keyed_facts(stored("records", new_records(landed, since)), members, 0 if top is None else top + 1)
    last = landed.agg(F.max("received_at")).head()[0]
    until = since if last is None else max(since, last.astimezone(dt.UTC) + dt.timedelta(microseconds=1))
    _, counts = append_rows(spark, root, old, added, {LOADED_BEFORE: until.isoformat()})
    return spark.createDataFrame([(t, before[t], counts[t]) for t in TABLES], COUNTS_SCHEMA)


def adopt_warehouse(spark: SparkSession, root: str, folders: Mapping[str, str], landed_before: dt.datetime) -> Version:
    """Put tables loaded earlier in force as the first version of a warehouse; their files stay where they are."""
    return commit_version(spark, root, None, {t: [folders[t]] for t in TABLES}, {LOADED_BEFORE: landed_before.isoformat()})


def run_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the folder's earlier warehouse, loaded from what had landed before July 2017, in a store of its own."""
    root = scratch_root(spark, "warehouse")
    adopt_warehouse(spark, root, {t: f"{tables_dir.rstrip('/')}/wh_{t}.parquet" for t in TABLES}, dt.datetime(2017, 7, 1, tzinfo=dt.UTC))
    return refresh_warehouse(spark, root, feed_table(spark, tables_dir))


_SITE = "atm_location, atm_streetname, atm_street_number, atm_zipcode, CAST(atm_lat AS DECIMAL(10,3)), CAST(atm_lon AS DECIMAL(10,3))"
WAREHOUSE_REFRESH_SQL = f"""WITH
location AS (SELECT {_SITE} FROM atm_txn EXCEPT SELECT * EXCLUDE (location_id) FROM wh_location),
atm AS (SELECT CAST(atm_id AS VARCHAR), atm_manufacturer, {_SITE} FROM atm_txn
  EXCEPT SELECT atm_number, atm_manufacturer, l.* EXCLUDE (location_id) FROM wh_atm JOIN wh_location l ON atm_location_id = location_id),
card_type AS (SELECT card_type FROM atm_txn WHERE card_type IS NOT NULL EXCEPT SELECT card_type FROM wh_card_type WHERE end_dt IS NULL),
date AS (SELECT {", ".join(DATE_COLUMNS)} FROM atm_txn EXCEPT SELECT {", ".join(DATE_COLUMNS)} FROM wh_date),
fact AS (SELECT 1 FROM atm_txn GROUP BY {", ".join(FEED_COLUMNS)} HAVING min(received_at) >= TIMESTAMPTZ '2017-07-01 00:00:00+00')
{" UNION ALL ".join(f"SELECT '{t}' AS table_name, (SELECT count(*) FROM wh_{t}) AS rows_before, (SELECT count(*) FROM {t}) AS rows_added" for t in TABLES)}"""

STATEMENTS = {"warehouse_refresh": WAREHOUSE_REFRESH_SQL}
