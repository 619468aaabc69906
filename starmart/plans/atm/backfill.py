"""Transactions that an earlier warehouse load lost without notice, found and loaded after all.

Feed records and warehouse transactions are counted per place, date, card type and own
values.  Where the feed has more, the difference was lost.  Street numbers and amounts
take no part: the old load ignored the first, and the bank may have corrected the second.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup_key
from starmart.plans.atm.merges import merge_atms, merge_locations
from starmart.plans.atm.model import LOCATION_MEMBERS
from starmart.plans.atm.refresh import TABLES, keyed_facts
from starmart.plans.atm.star_jobs import feed_table
from starmart.plans.atm.warehouse import FACT, LOCATION
from starmart.plans.atm.wide_table import OWN, wide_transactions
from starmart.sources.feed import DATE_COLUMNS, FEED_COLUMNS
from starmart.sources.tables import read_table, scratch_root
from starmart.sources.versions import Version, append_rows, current_version

LOADED_UNTIL = dt.datetime(2017, 7, 1, tzinfo=dt.UTC)
PLACE = ["location", "streetname", "zipcode", "lat", "lon"]
COUNTED = [*PLACE, *DATE_COLUMNS, "card_type", *[c for c in OWN if c != "transaction_amount"]]


def warehouse_form(records: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``records`` with ``counted``, their values as the old load stored them.

    It left the date and the card type null where the warehouse had no such row.
    """
    dates = tables["date"].select(*DATE_COLUMNS, F.struct(*DATE_COLUMNS).alias("known_date")).distinct()
    cards = tables["card_type"].select("card_type", F.col("card_type").alias("known_card")).distinct()
    rows = lookup_key(lookup_key(records, dates, DATE_COLUMNS, "known_date"), cards, ["card_type"], "known_card")
    values: dict[str, Column] = {c: F.col(LOCATION_MEMBERS[c]).try_cast(LOCATION.column(c).sql_type) for c in PLACE}
    values |= {c: F.col(f"known_date.{c}") for c in DATE_COLUMNS} | {"card_type": F.col("known_card")}
    values |= {c: F.col(c).try_cast(FACT.column(c).sql_type) for c in OWN}
    return rows.withColumn("counted", F.struct(*[values[c].alias(c) for c in COUNTED])).drop("known_date", "known_card")


def early_records(landed: DataFrame, until: dt.datetime) -> DataFrame:
    """Distinct feed records first delivered before ``until``."""
    return early_deliveries(landed, until).distinct()


def early_deliveries(landed: DataFrame, until: dt.datetime) -> DataFrame:
    """Every copy of a feed record that was delivered before ``until``."""
    return landed.where(F.col("received_at") < F.lit(until)).select(*FEED_COLUMNS)


def _counts(records: DataFrame, facts: DataFrame) -> DataFrame:
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = records.select("counted", one.alias("r"), none.alias("f")).unionByName(facts.select("counted", none.alias("r"), one.alias("f")))
    return both.groupBy("counted").agg(F.sum("r").alias("records"), F.sum("f").alias("facts")).where("records > facts")


def _facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return wide_transactions(tables).withColumn("counted", F.struct(*COUNTED))


def lost_transactions(tables: Mapping[str, DataFrame], landed: DataFrame, until: dt.datetime = LOADED_UNTIL) -> DataFrame:
    """Values with more feed records than transactions in the warehouse ``tables``, and how many are ``lost``."""
    counts = _counts(warehouse_form(early_records(landed, until), tables), _facts(tables))
    return counts.select("counted.*", "records", "facts", (F.col("records") - F.col("facts")).alias("lost"))


def backfill_warehouse(spark: SparkSession, root: str, landed: DataFrame, until: dt.datetime = LOADED_UNTIL) -> tuple[Version, dict[str, int]]:
    """Append what was lost to the warehouse at ``root``; returns its new version and the rows added to each table.

    Missing sites and machines are added with it, in the same step.  Dates and card types
    stay as the old load left them, so a second run finds nothing lost.  Where a part of equal records was
    loaded, those whose machine and amount a transaction holds count as loaded.
    """
    old = current_version(spark, root)
    if old is None:
        raise ValueError(f"no warehouse at {root}")
    tables = {t: old.read(spark, t) for t in TABLES}
    staged = scratch_root(spark, "backfill")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{staged}/{name}")
        return spark.read.parquet(f"{staged}/{name}")

    digest = F.sha2(F.to_json("counted"), 256)
    records = warehouse_form(early_records(landed, until), tables)
    facts = _facts(tables)
    short = stored("short", _counts(records, facts).select(digest.alias("same"), (F.col("records") - F.col("facts")).alias("lost")))
    # Only records and transactions with a shortfall are ranked.
    detail = ["same", "number", "amount"]
    number, amount = F.coalesce(F.col("atm_number"), F.lit("")), F.coalesce(F.col("transaction_amount").try_cast("decimal(10,3)").cast("string"), F.lit(""))
    held = facts.select(digest.alias("same"), number.alias("number"), amount.alias("amount")).join(short, "same", "left_semi").groupBy(*detail).agg(F.count(F.lit(1)).alias("held"))
    asked = records.withColumn("atm_number", F.col("atm_id").cast("string")).select(*FEED_COLUMNS, digest.alias("same"), number.alias("number"), amount.alias("amount")).join(short, "same")
    order = F.xxhash64(*FEED_COLUMNS)
    nth = F.row_number().over(Window.partitionBy(*detail).orderBy(order, *FEED_COLUMNS))
    loaded = asked.join(held, detail, "left").withColumn("loaded", nth <= F.coalesce("held", F.lit(0)))
    place = F.row_number().over(Window.partitionBy("same").orderBy("loaded", order, *FEED_COLUMNS))
    lost = stored("lost", loaded.withColumn("place", place).where("place <= lost").select(*FEED_COLUMNS))

    added = {"location": stored("location", merge_locations(tables["location"], lost).where("is_new").drop("is_new"))}
    sites = tables["location"].unionByName(added["location"])
    added["atm"] = stored("atm", merge_atms(tables["atm"], sites, lost).where("is_new").drop("is_new"))
    # A card type that has ended still names the card of an old transaction.
    version = F.min_by("card_type_id", F.struct(F.col("end_dt").isNotNull(), "card_type_id")).alias("card_type_id")
    cards = tables["card_type"].groupBy("card_type").agg(version).withColumn("end_dt", F.lit(None).cast("timestamp"))
    members = {"location": sites, "atm": tables["atm"].unionByName(added["atm"]), "card_type": cards, "date": tables["date"]}
    top = tables["fact"].agg(F.max("trans_id")).head()[0]
    added["fact"] = keyed_facts(lost, members, 0 if top is None else top + 1, complete=False)
    return append_rows(spark, root, old, added, old.notes)


def run_warehouse_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost_transactions({t: read_table(spark, tables_dir, f"wh_{t}") for t in TABLES}, feed_table(spark, tables_dir))


_VALUE = {c: f"CAST(r.{LOCATION_MEMBERS[c]} AS {LOCATION.column(c).sql_type.replace('string', 'VARCHAR')})" for c in PLACE}
_VALUE |= {c: f"d.{c}" for c in DATE_COLUMNS} | {"card_type": "c.card_type", "message_code": "CAST(r.message_code AS VARCHAR)", "rain_3h": "TRY_CAST(r.rain_3h AS DECIMAL(10,3))"}
_FROM = dict.fromkeys(PLACE, "l") | dict.fromkeys(DATE_COLUMNS, "d") | {"card_type": "c"}
WAREHOUSE_BACKFILL_SQL = f"""WITH records AS (SELECT {", ".join(FEED_COLUMNS)} FROM atm_txn GROUP BY ALL HAVING min(received_at) < TIMESTAMPTZ '2017-07-01 00:00:00+00'),
counted AS (SELECT {", ".join(f"{_VALUE.get(c, 'r.' + c)} AS {c}" for c in COUNTED)}, 1 AS r, 0 AS f FROM records r
  LEFT JOIN (SELECT DISTINCT {", ".join(DATE_COLUMNS)} FROM wh_date) d ON {" AND ".join(f"r.{c} IS NOT DISTINCT FROM d.{c}" for c in DATE_COLUMNS)}
  LEFT JOIN (SELECT DISTINCT card_type FROM wh_card_type) c ON r.card_type = c.card_type
  UNION ALL SELECT {", ".join(f"{_FROM.get(c, 'f')}.{c}" for c in COUNTED)}, 0, 1 FROM wh_fact f LEFT JOIN wh_location l ON weather_loc_id = l.location_id
  LEFT JOIN wh_date d ON f.date_id = d.date_id LEFT JOIN wh_card_type c ON f.card_type_id = c.card_type_id)
SELECT {", ".join(COUNTED)}, sum(r) AS records, sum(f) AS facts, sum(r) - sum(f) AS lost FROM counted GROUP BY ALL HAVING sum(r) > sum(f)"""

STATEMENTS = {"warehouse_backfill": WAREHOUSE_BACKFILL_SQL}
