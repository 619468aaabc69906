"""Keys that warehouse transactions lack, filled in wherever the feed leaves no doubt.

A transaction loaded before its machine, date or card type was known has a null key.  The
feed records that agree with everything else it holds tell what the key should point at.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup_key
from starmart.plans.atm.backfill import LOADED_UNTIL, PLACE, early_deliveries
from starmart.plans.atm.merges import add_new_members, merge_card_types
from starmart.plans.atm.model import LOCATION_MEMBERS
from starmart.plans.atm.refresh import TABLES, new_dates
from starmart.plans.atm.star_jobs import feed_table
from starmart.plans.atm.warehouse import FACT, LOCATION
from starmart.plans.atm.wide_table import OWN, wide_transactions
from starmart.sources.feed import DATE_COLUMNS
from starmart.sources.files import join_path
from starmart.sources.tables import read_table
from starmart.sources.versions import Version, commit_version, current_version

# Each key with the values it stands for.
KEYS = {"atm_id": ["atm_number", "atm_manufacturer"], "date_id": DATE_COLUMNS, "card_type_id": ["card_type"]}
VALUES = ["atm_number", "atm_manufacturer", "card_type", *DATE_COLUMNS]


def _same() -> Column:
    """What a record and a transaction must share; a null date or card stands for one the warehouse lacks."""
    return F.sha2(F.to_json(F.struct(*PLACE, *OWN, "date", "card")), 256).alias("same")


def _records(tables: Mapping[str, DataFrame], landed: DataFrame, until: dt.datetime) -> DataFrame:
    """The values of early records: once as they are, and once more for each way the warehouse may lack them."""
    # Copies of a record give equal rows, which the distinct at the end makes one.
    rows = early_deliveries(landed, until)
    for table, columns, flag in (("date", DATE_COLUMNS, "has_date"), ("card_type", ["card_type"], "has_card")):
        rows = lookup_key(rows, tables[table].select(*columns, F.lit(True).alias(flag)).distinct(), columns, flag)
    place = [F.col(LOCATION_MEMBERS[c]).try_cast(LOCATION.column(c).sql_type).alias(c) for c in PLACE]
    own = [F.col(c).try_cast(FACT.column(c).sql_type).alias(c) for c in OWN]
    rows = rows.select(*place, *own, F.col("atm_id").cast("string").alias("atm_number"), "atm_manufacturer", "card_type", *DATE_COLUMNS, "has_date", "has_card")
    for name, columns in (("date", DATE_COLUMNS), ("card", ["card_type"])):
        value = F.struct(*columns)
        lacking = F.array(value, F.lit(None).cast("struct<" + ",".join(f"{c}:{rows.schema[c].dataType.simpleString()}" for c in columns) + ">"))
        rows = rows.withColumn(name, F.explode(F.when(F.col(f"has_{name}"), F.array(value)).otherwise(lacking)))
    return rows.select(_same(), *VALUES).distinct()


def missing_keys(tables: Mapping[str, DataFrame], landed: DataFrame, until: dt.datetime = LOADED_UNTIL) -> DataFrame:
    """One row per transaction and null key: whether all fitting records agree on its values, and those values."""
    broken = tables["fact"].where(" or ".join(f"{k} is null" for k in KEYS))
    date, card = (F.when(F.col(k).isNotNull(), F.struct(*KEYS[k])) for k in ("date_id", "card_type_id"))
    facts = wide_transactions({**tables, "fact": broken}).join(broken.select("trans_id", *KEYS), "trans_id").withColumn("date", date).withColumn("card", card)
    asked = facts.select("trans_id", *KEYS, F.col("atm_number").alias("own_number"), _same())
    records = _records(tables, landed, until).withColumn("fits", F.lit(True))
    machine = F.col("atm_id").isNull() | F.col("own_number").eqNullSafe(F.col("atm_number"))
    fitting = asked.join(records, "same", "left").withColumn("fits", F.coalesce(F.col("fits") & machine, F.lit(False)))
    ends = [f(F.when(F.col("fits"), F.struct(*columns))).alias(f"{end}_{key}") for key, columns in KEYS.items() for end, f in (("least", F.min), ("most", F.max))]
    agreed = fitting.groupBy("trans_id", *KEYS).agg(*ends)
    rows = []
    for key, columns in KEYS.items():
        found = F.col(f"least_{key}").isNotNull() & F.col(f"least_{key}").eqNullSafe(F.col(f"most_{key}"))
        values = [(F.when(found, F.col(f"least_{key}.{c}")) if c in columns else F.lit(None).cast("int" if c in ("year", "day", "hour") else "string")).alias(c) for c in VALUES]
        rows.append(F.when(F.col(key).isNull(), F.struct(F.lit(key).alias("key_name"), found.alias("found"), *values)))
    return agreed.select("trans_id", F.explode(F.array_compact(F.array(*rows))).alias("row")).select("trans_id", "row.*")


def repair_keys(spark: SparkSession, root: str, landed: DataFrame, until: dt.datetime = LOADED_UNTIL) -> Version:
    """Fill in the keys found by :func:`missing_keys` in the warehouse at ``root``, in one step.

    Members that the warehouse lacks are added with them.  A card type found to be null
    keeps its null key, and nothing else in the transactions changes.
    """
    old = current_version(spark, root)
    if old is None:
        raise ValueError(f"no warehouse at {root}")
    tables, folder = {t: old.read(spark, t) for t in TABLES}, join_path(root, "rows", uuid.uuid4().hex)

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(join_path(folder, name))
        return spark.read.parquet(join_path(folder, name))

    found = missing_keys(tables, landed, until).where("found and not (key_name = 'card_type_id' and card_type is null)")
    found = stored("found", found.join(tables["fact"].select("trans_id", F.col("weather_loc_id").alias("atm_location_id")), "trans_id"))
    of = lambda key: found.where(F.col("key_name") == key)
    machine = [*KEYS["atm_id"], "atm_location_id"]
    cards = merge_card_types(tables["card_type"], of("card_type_id"))
    added = {
        "atm": add_new_members(of("atm_id").select(*machine).distinct(), tables["atm"], "atm_id", machine).select(tables["atm"].columns),
        "date": new_dates(tables["date"], of("date_id")).select(tables["date"].columns),
        "card_type": cards.join(tables["card_type"].select("card_type_id"), "card_type_id", "left_anti").select(tables["card_type"].columns),
    }
    fact = tables["fact"]
    for (table, rows), (key, columns) in zip(added.items(), (("atm_id", machine), ("date_id", DATE_COLUMNS), ("card_type_id", ["card_type"]))):
        members = tables[table].unionByName(stored(table, rows)).groupBy(*columns).agg(F.min(key).alias(key))
        filled = lookup_key(of(key), members, columns, key, key_as="filled").select("trans_id", "filled")
        fact = fact.join(filled, "trans_id", "left").withColumn(key, F.coalesce(key, "filled")).drop("filled")
    stored("fact", fact.select(tables["fact"].columns))
    folders = {t: [*old.tables[t], join_path(folder, t)] if t in added else old.tables[t] for t in TABLES}
    return commit_version(spark, root, old, folders | {"fact": [join_path(folder, "fact")]}, old.notes)


def run_warehouse_key_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_keys({t: read_table(spark, tables_dir, f"wh_{t}") for t in TABLES}, feed_table(spark, tables_dir))


def _equal(columns: list[str]) -> str:
    return " AND ".join(f"f.{c} IS NOT DISTINCT FROM r.{c}" for c in columns)


def _report_sql(key: str, columns: list[str]) -> str:
    agree = f"(count(m.fits) > 0 AND count(DISTINCT ({', '.join('m.' + c for c in columns)}, 1)) = 1)"
    values = ", ".join(f"CASE WHEN {agree} THEN min(m.{c}) END AS {c}" if c in columns else f"NULL AS {c}" for c in VALUES)
    return f"SELECT f.trans_id, '{key}' AS key_name, {agree} AS found, {values} FROM f LEFT JOIN m USING (trans_id) WHERE f.{key} IS NULL GROUP BY f.trans_id"


_SQL_TYPES = {"lat": "DECIMAL(10,3)", "lon": "DECIMAL(10,3)", "transaction_amount": "DECIMAL(10,3)", "rain_3h": "DECIMAL(10,3)", "message_code": "VARCHAR"}
_SQL_VALUES = ", ".join(f"TRY_CAST({s} AS {_SQL_TYPES[c]}) AS {c}" if c in _SQL_TYPES else f"{s} AS {c}" for c, s in ({c: LOCATION_MEMBERS[c] for c in PLACE} | {c: c for c in OWN}).items())
WAREHOUSE_KEY_REPAIR_SQL = f"""WITH early AS (SELECT * EXCLUDE (src_file, received_at) FROM atm_txn GROUP BY ALL HAVING min(received_at) < TIMESTAMPTZ '2017-07-01 00:00:00+00'),
r AS (SELECT DISTINCT {_SQL_VALUES}, CAST(atm_id AS VARCHAR) AS atm_number, atm_manufacturer, card_type, {", ".join(DATE_COLUMNS)},
  EXISTS (SELECT 1 FROM wh_date f WHERE {_equal(DATE_COLUMNS)}) AS has_date, EXISTS (SELECT 1 FROM wh_card_type f WHERE {_equal(["card_type"])}) AS has_card FROM early r),
f AS (SELECT f.*, {", ".join("l." + c for c in PLACE)}, a.atm_number, {", ".join("d." + c for c in DATE_COLUMNS)}, c.card_type FROM wh_fact f
  LEFT JOIN wh_location l ON weather_loc_id = l.location_id LEFT JOIN wh_atm a ON f.atm_id = a.atm_id LEFT JOIN wh_date d ON f.date_id = d.date_id
  LEFT JOIN wh_card_type c ON f.card_type_id = c.card_type_id WHERE f.atm_id IS NULL OR f.date_id IS NULL OR f.card_type_id IS NULL),
m AS (SELECT f.trans_id, true AS fits, {", ".join("r." + c for c in VALUES)} FROM f JOIN r ON {_equal([*PLACE, *OWN])}
  WHERE (f.atm_id IS NULL OR {_equal(["atm_number"])}) AND CASE WHEN f.date_id IS NULL THEN NOT has_date ELSE {_equal(DATE_COLUMNS)} END
  AND CASE WHEN f.card_type_id IS NULL THEN NOT has_card ELSE {_equal(["card_type"])} END)
{" UNION ALL ".join(_report_sql(k, c) for k, c in KEYS.items())}"""

STATEMENTS = {"warehouse_key_repair": WAREHOUSE_KEY_REPAIR_SQL}
