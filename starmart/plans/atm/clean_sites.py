"""The star on real sites: spelling variants of a site are one location.

Two site texts are one when they agree after Unicode composition (NFC) and without
white space at their ends.  The star is built on the raw texts first, so no transaction
is lost or merged, and its keys are then pointed at the clean sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import with_clean_text
from starmart.operators.keys import add_surrogate_key
from starmart.operators.lookup import lookup_key
from starmart.plans.atm.model import LOCATION_MEMBERS, SITE_FIELDS, TABLE_NAMES
from starmart.plans.atm.star_jobs import feed_table, star_tables
from starmart.sources.files import check_targets, join_path
from starmart.sources.tables import scratch_root

SITE_KEY = ["location", "streetname", "lat", "lon"]
SITE_MAP = "site_map"


def site_map(location: DataFrame, landed: DataFrame) -> DataFrame:
    """Each raw location member with its clean site.

    Columns: raw_location_id, the six raw columns as ``raw_*``, location_id and the clean
    site's columns.  A site takes the street number and the postcode that most of its
    feed rows report, the smallest on a tie; nulls do not vote.
    """
    rows = landed.select(*[F.col(source).alias(target) for target, source in LOCATION_MEMBERS.items()]).groupBy(*SITE_FIELDS).agg(F.count(F.lit(1)).alias("votes"))
    raw = lookup_key(rows, location, SITE_FIELDS, "location_id", key_as="raw_location_id")
    named = raw.select("raw_location_id", "votes", *[F.col(c).alias(f"raw_{c}") for c in SITE_FIELDS], *SITE_FIELDS)
    for c in ("location", "streetname"):
        named = with_clean_text(named.drop(c), f"raw_{c}", c)
    sites = add_surrogate_key(named.select(*SITE_KEY).distinct(), "location_id", SITE_KEY)
    for c in ("street_number", "zipcode"):
        counted = named.where(F.col(c).isNotNull()).groupBy(*SITE_KEY, c).agg(F.sum("votes").alias("votes"))
        winner = counted.groupBy(*SITE_KEY).agg(F.max_by(c, F.struct("votes", -F.col(c))).alias(c))
        sites = lookup_key(sites, winner, SITE_KEY, c)
    return lookup_key(named.drop("votes", "street_number", "zipcode"), sites, SITE_KEY, "location_id", carry={"street_number": "street_number", "zipcode": "zipcode"})


def clean_site_tables(landed: DataFrame) -> dict[str, DataFrame]:
    """The five star tables on clean sites, and the map from raw to clean ones."""
    star = star_tables(landed)
    sites = site_map(star["location"], landed).cache()
    to_clean = sites.select("raw_location_id", F.col("location_id").alias("clean_id"))
    location = sites.select("location_id", *SITE_FIELDS).distinct()

    def on_clean(rows: DataFrame) -> DataFrame:
        return lookup_key(rows, to_clean, {"location_id": "raw_location_id"}, "clean_id").drop("location_id").withColumnRenamed("clean_id", "location_id")

    # Machines that differed only in the spelling of their site are one.
    machine = ["atm_number", "atm_manufacturer", "location_id"]
    raw_atm = on_clean(star["atm"])
    atm = raw_atm.groupBy(*machine).agg(F.min("atm_id").alias("atm_id")).select("atm_id", *machine)
    same_atm = lookup_key(raw_atm.withColumnRenamed("atm_id", "raw_atm_id"), atm, machine, "atm_id").select("raw_atm_id", F.col("atm_id").alias("clean_atm"))
    fact = lookup_key(on_clean(star["fact"]), same_atm, {"atm_id": "raw_atm_id"}, "clean_atm").drop("atm_id").withColumnRenamed("clean_atm", "atm_id")
    return star | {"location": location, "atm": atm, "fact": fact.select(star["fact"].columns), SITE_MAP: sites}


def publish_clean_sites(spark: SparkSession, landed: DataFrame, output_root: str) -> DataFrame:
    """Write the clean star and its site map; one row per site with what was merged into it."""
    targets = {n: join_path(output_root, n) for n in (*TABLE_NAMES, SITE_MAP)}
    check_targets(spark, list(targets.values()), "error")
    tables = clean_site_tables(landed)
    for name in (SITE_MAP, *TABLE_NAMES):  # the fact last
        tables[name].write.parquet(targets[name])
    tables[SITE_MAP].unpersist()
    merged = spark.read.parquet(targets[SITE_MAP]).groupBy("location_id").agg(F.count(F.lit(1)).alias("raw_members"))
    counts = spark.read.parquet(targets["fact"]).groupBy("location_id").agg(F.count(F.lit(1)).alias("transactions"))
    sites = spark.read.parquet(targets["location"]).join(merged, "location_id").join(counts, "location_id", "left")
    return sites.select(*SITE_FIELDS, "raw_members", F.coalesce("transactions", F.lit(0)).alias("transactions"))


def run_clean_site_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_clean_sites(spark, feed_table(spark, tables_dir), scratch_root(spark, "clean-sites"))


CLEAN_SITE_STAR_SQL = r"""WITH
raw AS (SELECT regexp_replace(nfc_normalize(atm_location), '^\s+|\s+$', '', 'g') AS location, regexp_replace(nfc_normalize(atm_streetname), '^\s+|\s+$', '', 'g') AS streetname,
  atm_lat AS lat, atm_lon AS lon, * EXCLUDE (src_file, received_at) FROM atm_txn),
votes AS (SELECT location, streetname, lat, lon, atm_street_number AS n, NULL AS z, count(*) AS votes FROM raw GROUP BY ALL
  UNION ALL SELECT location, streetname, lat, lon, NULL, atm_zipcode, count(*) FROM raw GROUP BY ALL),
won AS (SELECT location, streetname, lat, lon, first(n ORDER BY votes DESC, n) FILTER (WHERE n IS NOT NULL) AS street_number,
  first(z ORDER BY votes DESC, z) FILTER (WHERE z IS NOT NULL) AS zipcode FROM votes GROUP BY ALL),
members AS (SELECT location, streetname, lat, lon, count(*) AS raw_members FROM
  (SELECT DISTINCT location, streetname, lat, lon, atm_location, atm_streetname, atm_street_number, atm_zipcode FROM raw) GROUP BY ALL),
records AS (SELECT location, streetname, lat, lon, count(*) AS transactions FROM (SELECT DISTINCT * FROM raw) GROUP BY ALL)
SELECT w.location, w.streetname, street_number, zipcode, w.lat, w.lon, raw_members, transactions FROM won w
JOIN members m ON (w.location, w.streetname, w.lat, w.lon) IS NOT DISTINCT FROM (m.location, m.streetname, m.lat, m.lon)
JOIN records r ON (w.location, w.streetname, w.lat, w.lon) IS NOT DISTINCT FROM (r.location, r.streetname, r.lat, r.lon)"""

STATEMENTS = {"clean_site_star": CLEAN_SITE_STAR_SQL}
