"""Building, loading and publishing the cash-machine star.

DataFrame-level builders take landed feed records; the ``run_*`` functions
take a Spark session and a folder of Parquet tables (``atm_txn.parquet``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import format_hour, lenient_local_time, month_number, shift_zone
from starmart.plans.atm.model import TABLE_NAMES, atm_model
from starmart.operators.keys import add_surrogate_key
from starmart.operators.lookup import lookup_key
from starmart.plans.star import build_dimensions, build_fact, build_star, new_members
from starmart.sources.feed import FEED_COLUMNS, read_feed_csv
from starmart.sources.files import check_targets, join_path, path_exists, same_rows, write_table
from starmart.sources.tables import read_table, scratch_root

FEED_TABLE = "atm_txn"


def feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed records from a folder of Parquet tables."""
    return read_table(spark, tables_dir, FEED_TABLE)


def star_tables(landed: DataFrame, preset: str = "lossless", keyed_fact: bool = True) -> dict[str, DataFrame]:
    """The five star tables built from feed records (landing columns ignored).

    ``keyed_fact=False`` builds the fact without ``trans_id``, for checks
    that do not read it."""
    return build_star(landed.select(*FEED_COLUMNS), atm_model(preset), keyed_fact=keyed_fact)


def dimension(landed: DataFrame, name: str, preset: str = "lossless") -> DataFrame:
    """One dimension of the star, built with only the parents it needs."""
    return build_dimensions(landed.select(*FEED_COLUMNS), atm_model(preset), [name])[name]


def dim_location(landed: DataFrame) -> DataFrame:
    return dimension(landed, "location")


def dim_card_type(landed: DataFrame) -> DataFrame:
    return dimension(landed, "card_type")


def dim_atm(landed: DataFrame, preset: str = "lossless") -> DataFrame:
    return dimension(landed, "atm", preset)


def dim_date(landed: DataFrame) -> DataFrame:
    return dimension(landed, "date")


def fact_transactions(landed: DataFrame, preset: str = "lossless") -> DataFrame:
    return star_tables(landed, preset)["fact"]


def compat_full_date(source_tz: str = "Asia/Kolkata", target_tz: str = "UTC") -> tuple[Column, Column]:
    """Timestamp text of the feed's date parts as earlier loads made it, and whether the parts stopped those loads.

    Out-of-range days and hours roll over, and the local time is read in ``source_tz``
    and rendered in ``target_tz``.  A null year, day or hour gives null.  With all three, a
    month that is null or not a full English name made a load fail; its text is null here.
    """
    month = month_number("month")
    complete = F.col("year").isNotNull() & F.col("day").isNotNull() & F.col("hour").isNotNull()
    text = format_hour(shift_zone(lenient_local_time("year", month, "day", "hour"), source_tz, target_tz))
    return F.when(complete & month.isNotNull(), text).cast("string"), complete & month.isNull()


def full_date_compat(landed: DataFrame, source_tz: str = "Asia/Kolkata", target_tz: str = "UTC", strict: bool = False) -> DataFrame:
    """:func:`compat_full_date` per distinct (year, month, day, hour), as full_date and aborts_load.

    With ``strict`` the query fails, as those loads did, if any tuple aborts the load.
    """
    text, aborts = compat_full_date(source_tz, target_tz)
    if strict:
        text = F.when(aborts, F.raise_error(F.lit("unknown month name in a complete date tuple"))).otherwise(text).cast("string")
    parts = landed.select("year", "month", "day", "hour").distinct()
    return parts.select("*", text.alias("full_date"), aborts.alias("aborts_load"))


LOAD_COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def load_star(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    preset: str = "lossless",
    fmt: str = "parquet",
    mode: str = "overwrite",
    single_file: bool = False,
) -> DataFrame:
    """The whole batch job: CSV feed in, five star tables out.

    Checks all five targets before anything is written, reads the header CSV
    with the fixed schema (landing it once as Parquet under the session's
    checkpoint directory), builds the star, writes the dimensions and then
    the fact last, and returns one row per table with the rows written.  Keys are
    deterministic, so the fact's keys agree with the written dimensions and a
    rerun after a stop (``mode='overwrite'``) replaces all five tables with
    the same content.
    """
    targets = {name: join_path(output_root, name) for name in TABLE_NAMES}
    check_targets(spark, list(targets.values()), mode, forbidden=[input_path])
    # Parse the CSV once and land it as Parquet in the shared checkpoint
    # folder: the dimensions then read only their own columns, and the
    # parsed rows survive a lost executor without re-reading the CSV.
    landed_path = scratch_root(spark, "feed-parsed")
    write_table(read_feed_csv(spark, input_path), landed_path, "parquet", "error")
    feed = spark.read.parquet(landed_path)
    tables = build_star(feed, atm_model(preset))
    counts = []
    for name in TABLE_NAMES:  # dimensions first, the fact last
        counts.append((name, write_table(tables[name], targets[name], fmt, mode, single_file=single_file)))
    return spark.createDataFrame(counts, LOAD_COUNTS_SCHEMA)


def publish_partitioned(
    spark: SparkSession,
    landed: DataFrame,
    output_root: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Publish the star as Parquet, the fact partitioned by year and month number.

    The fact takes ``year`` and ``month_number`` from its date member; nulls
    go to Hive's default null partition.  With ``mode='overwrite'`` an existing
    star is updated: only the fact partitions that ``landed`` has rows for are
    replaced.  Dimension members keep their keys and new ones are appended, so
    the partitions that stay still find their members.  ``trans_id`` goes on
    after the largest one in use.  What was written is read back and compared
    (both ways, with multiplicities); the result lists rows per table and
    partition.
    """
    model, source = atm_model("lossless"), landed.select(*FEED_COLUMNS)
    targets = {n: join_path(output_root, n) for n in TABLE_NAMES}
    check_targets(spark, list(targets.values()), mode)
    staging = scratch_root(spark, "star-staged")

    def stage(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(join_path(staging, name))
        return spark.read.parquet(join_path(staging, name))

    def published(name: str) -> DataFrame | None:
        return spark.read.parquet(targets[name]) if path_exists(spark, targets[name]) else None

    dims = {}
    for spec in model.dimensions:
        existing = published(spec.name)
        top = None if existing is None else existing.agg(F.max(spec.key)).head()[0]
        added = stage(spec.name, new_members(source, spec, dims, existing))
        write_table(added, targets[spec.name], "parquet", "append")
        dims[spec.name] = published(spec.name)
        # Earlier files stay as they are, and new keys lie above theirs.
        if not same_rows(added, dims[spec.name] if top is None else dims[spec.name].where(F.col(spec.key) > top)):
            raise RuntimeError(f"read-back of {spec.name} differs from what was written")

    months = dims["date"].select("date_id", "year", month_number("month").alias("month_number"))
    unkeyed = stage("fact-unkeyed", build_fact(source, model.fact, dims, keyed=False))
    existing = published("fact")
    top = existing.agg(F.max("trans_id")).collect()[0][0] if existing is not None else None
    fact = add_surrogate_key(unkeyed, "trans_id", unkeyed.columns).withColumn(
        "trans_id", F.col("trans_id") + F.lit(0 if top is None else top + 1)
    )
    fact = stage(
        "fact",
        lookup_key(
            fact.select(*model.fact.columns),
            months,
            ["date_id"],
            key="date_id",
            carry={"year": "year", "month_number": "month_number"},
        ),
    )
    # Rows of one month go to few tasks, so a month gets few files; large months are split.
    write_table(
        fact.hint("rebalance", "year", "month_number"),
        targets["fact"],
        "parquet",
        mode,
        partition_by=("year", "month_number"),
        options={"partitionOverwriteMode": "dynamic"},
    )
    written = fact.select(F.col("year").alias("__y"), F.col("month_number").alias("__m")).distinct()
    in_written = F.col("year").eqNullSafe(F.col("__y")) & F.col("month_number").eqNullSafe(F.col("__m"))
    back = published("fact").join(F.broadcast(written), in_written, "left_semi")  # one row per month
    if not same_rows(fact, back.select(*fact.columns)):
        raise RuntimeError("read-back of fact differs from what was written")
    parts = []
    for n in TABLE_NAMES:
        back = published(n)
        if n == "fact":
            parts.append(
                back.groupBy("year", "month_number")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(n).alias("table_name"), "year", "month_number", "row_count")
            )
        else:
            parts.append(
                back.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(n).alias("table_name"),
                    F.lit(None).cast("int").alias("year"),
                    F.lit(None).cast("int").alias("month_number"),
                    "row_count",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", F.col("year").cast("int"), F.col("month_number").cast("int"), F.col("row_count").cast("long")
    )


def write_compat_csv(spark: SparkSession, landed: DataFrame, output_root: str, mode: str = "overwrite") -> DataFrame:
    """Build with the ``compat`` preset and write five headerless CSV tables.

    Returns the fact as read back from its CSV files with the fact's types.
    """
    tables = star_tables(landed, "compat")
    targets = {n: join_path(output_root, n) for n in TABLE_NAMES}
    check_targets(spark, list(targets.values()), mode)
    for n in TABLE_NAMES:
        write_table(tables[n], targets[n], "csv", mode, options={"header": "false"})
    fact_schema = tables["fact"].schema
    return (
        spark.read.schema(fact_schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(targets["fact"])
    )


# Table-level entry points: (spark, folder of Parquet tables) -> DataFrame.


def run_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_location(feed_table(spark, tables_dir))


def run_dim_card_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_card_type(feed_table(spark, tables_dir))


def run_dim_atm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_atm(feed_table(spark, tables_dir))


def run_dim_atm_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_atm(feed_table(spark, tables_dir), "compat")


def run_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_date(feed_table(spark, tables_dir))


def run_full_date_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_date_compat(feed_table(spark, tables_dir))


def run_fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_transactions(feed_table(spark, tables_dir))


def run_star_schema_load_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``compat`` preset's join keys and kinds; five headerless CSV tables; the fact read back."""
    return write_compat_csv(spark, feed_table(spark, tables_dir), scratch_root(spark, "star-compat"))


def run_star_publish_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_partitioned(spark, feed_table(spark, tables_dir), scratch_root(spark, "star-published"))


# Row count of the compat fact, stated over the raw feed with plain-equality
# joins (null matches nothing), the coordinate-only machine-to-site match and
# the five-column inner site join; key values are arbitrary, so only the
# count is stated.
COMPAT_FACT_COUNT_SQL = """WITH raw AS (SELECT * EXCLUDE (src_file, received_at) FROM atm_txn),
loc AS (SELECT *, row_number() OVER () AS location_id FROM (SELECT DISTINCT atm_location AS location,
  atm_streetname AS streetname, atm_street_number AS street_number, atm_zipcode AS zipcode,
  atm_lat AS lat, atm_lon AS lon FROM raw)),
card AS (SELECT card_type, row_number() OVER () AS card_type_id FROM (SELECT DISTINCT card_type FROM raw)),
dt AS (SELECT *, row_number() OVER () AS date_id FROM (SELECT DISTINCT year, month, day, weekday, hour FROM raw)),
atm0 AS (SELECT DISTINCT atm_id AS atm_number, atm_manufacturer, atm_location, atm_streetname,
  atm_street_number, atm_zipcode, atm_lat AS lat, atm_lon AS lon FROM raw),
atm AS (SELECT a.atm_number, a.atm_manufacturer, l.location_id, row_number() OVER () AS atm_id
  FROM atm0 a LEFT JOIN loc l ON a.lat = l.lat AND a.lon = l.lon),
f1 AS (SELECT r.* EXCLUDE (year, month, day, weekday, hour), d.date_id FROM raw r LEFT JOIN dt d
  ON r.year = d.year AND r.month = d.month AND r.day = d.day AND r.weekday = d.weekday AND r.hour = d.hour),
f2 AS (SELECT f.* EXCLUDE (card_type), c.card_type_id FROM f1 f LEFT JOIN card c ON f.card_type = c.card_type),
f3 AS (SELECT f.* EXCLUDE (atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon),
  l.location_id FROM f2 f JOIN loc l ON f.atm_location = l.location AND f.atm_streetname = l.streetname
  AND f.atm_zipcode = l.zipcode AND f.atm_lat = l.lat AND f.atm_lon = l.lon),
f4 AS (SELECT f.* EXCLUDE (atm_id, atm_manufacturer), a.atm_id FROM f3 f LEFT JOIN atm a
  ON f.atm_id = a.atm_number AND f.atm_manufacturer = a.atm_manufacturer AND f.location_id = a.location_id)
SELECT count(*) AS n FROM (SELECT DISTINCT * FROM f4)"""
