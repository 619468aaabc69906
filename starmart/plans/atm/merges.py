"""Upserts of the feed's members into warehouse dimensions loaded earlier.

Existing rows keep their keys and values; feed members with no exact match
(null equals null, text compared byte for byte) are appended with new keys
above the table's current maximum, assigned in a deterministic order so a
rerun gives the same keys.  Matching is a null-safe anti-join against the
existing table, which is broadcast only after a size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import add_surrogate_key
from starmart.operators.lookup import fits_broadcast, lookup_key
from starmart.plans.atm.star_jobs import feed_table
from starmart.sources.tables import read_table

LOCATION_COLS = ["location", "streetname", "street_number", "zipcode", "lat", "lon"]


def _match(cols: list[str], right_prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{right_prefix}{c}")) for c in cols])


def _unmatched(candidates: DataFrame, existing: DataFrame, cols: list[str]) -> DataFrame:
    right = existing.select(*[F.col(c).alias(f"__e_{c}") for c in cols])
    if fits_broadcast(right):
        right = F.broadcast(right)
    return candidates.join(right, _match(cols, "__e_"), "left_anti")


def _new_keys(new: DataFrame, existing: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keys max(existing)+1, +2, ... for new members, in ``order``."""
    top = existing.select(F.coalesce(F.max(key), F.lit(-1)).cast("long")).scalar()
    keyed = add_surrogate_key(new, "__rank", order)
    return keyed.withColumn(key, top + F.lit(1) + F.col("__rank")).drop("__rank")


def add_new_members(seen: DataFrame, existing: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Rows of ``seen`` that ``existing`` lacks, with keys above its own."""
    return _new_keys(_unmatched(seen, existing, cols), existing, key, cols)


def feed_sites(landed: DataFrame) -> DataFrame:
    """Distinct feed sites in warehouse form (coordinates rounded half up to 3 decimals)."""
    return landed.select(
        F.col("atm_location").alias("location"),
        F.col("atm_streetname").alias("streetname"),
        F.col("atm_street_number").alias("street_number"),
        F.col("atm_zipcode").alias("zipcode"),
        F.col("atm_lat").cast("decimal(10,3)").alias("lat"),
        F.col("atm_lon").cast("decimal(10,3)").alias("lon"),
    ).distinct()


def merge_locations(existing: DataFrame, landed: DataFrame) -> DataFrame:
    """Existing location rows (is_new false) plus new feed sites (is_new true)."""
    new = _unmatched(feed_sites(landed), existing, LOCATION_COLS)
    added = _new_keys(new, existing, "location_id", LOCATION_COLS)
    cols = ["location_id", *LOCATION_COLS]
    return existing.select(*cols, F.lit(False).alias("is_new")).unionByName(
        added.select(*cols, F.lit(True).alias("is_new"))
    )


def merge_atms(existing_atm: DataFrame, existing_location: DataFrame, landed: DataFrame) -> DataFrame:
    """Existing machine rows plus new (number, maker, site) triples; a moved machine gains a row."""
    sites = merge_locations(existing_location, landed).drop("is_new")
    rows = landed.select(
        F.col("atm_id").cast("string").alias("atm_number"),
        "atm_manufacturer",
        F.col("atm_location").alias("location"),
        F.col("atm_streetname").alias("streetname"),
        F.col("atm_street_number").alias("street_number"),
        F.col("atm_zipcode").alias("zipcode"),
        F.col("atm_lat").cast("decimal(10,3)").alias("lat"),
        F.col("atm_lon").cast("decimal(10,3)").alias("lon"),
    ).distinct()
    machines = (
        lookup_key(rows, sites, LOCATION_COLS, key="location_id", key_as="atm_location_id")
        .select("atm_number", "atm_manufacturer", "atm_location_id")
        .distinct()
    )
    cols = ["atm_number", "atm_manufacturer", "atm_location_id"]
    new = _unmatched(machines, existing_atm, cols)
    added = _new_keys(new, existing_atm, "atm_id", cols)
    out = ["atm_id", *cols]
    return existing_atm.select(*out, F.lit(False).alias("is_new")).unionByName(
        added.select(*out, F.lit(True).alias("is_new"))
    )


def merge_card_types(existing: DataFrame, landed: DataFrame) -> DataFrame:
    """Card type history plus current rows for products first seen in the feed."""
    seen = landed.select("card_type").where(F.col("card_type").isNotNull()).distinct()
    current = existing.where(F.col("end_dt").isNull()).select("card_type")
    new = _unmatched(seen, current, ["card_type"])
    added = _new_keys(new, existing, "card_type_id", ["card_type"])
    cols = ["card_type_id", "card_type", "end_dt", "act_ind"]
    return existing.select(*cols).unionByName(
        added.select(
            "card_type_id",
            "card_type",
            F.lit(None).cast(existing.schema["end_dt"].dataType).alias("end_dt"),
            F.lit(True).alias("act_ind"),
        )
    )


def write_back(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``, which may have been read from it.

    The merged rows are first checkpointed to the session's checkpoint
    directory, which cuts their lineage to the old files; only then is the
    table overwritten.
    """
    stable = df.checkpoint(eager=True)
    stable.write.mode("overwrite").parquet(path)
    return stable


def run_location_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_locations(read_table(spark, tables_dir, "wh_location"), feed_table(spark, tables_dir))


def run_atm_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_atms(
        read_table(spark, tables_dir, "wh_atm"),
        read_table(spark, tables_dir, "wh_location"),
        feed_table(spark, tables_dir),
    )


def run_card_type_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_card_types(read_table(spark, tables_dir, "wh_card_type"), feed_table(spark, tables_dir))
