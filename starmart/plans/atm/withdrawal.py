"""Taking a landing file back out of a star.

A star row belongs to a file alone when every delivery of its values came in that
file.  Those rows go when the file is withdrawn; what other files delivered too stays.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup_key
from starmart.plans.atm.model import ATM_MEMBERS, LOCATION_MEMBERS, TABLE_NAMES, atm_model
from starmart.plans.atm.star_jobs import feed_table
from starmart.plans.star import build_fact
from starmart.sources.feed import DATE_COLUMNS, FEED_COLUMNS
from starmart.sources.files import join_path
from starmart.sources.versions import Version, commit_version, current_version

# The feed columns that make up a row of each star table.
ROW_COLUMNS = {
    "location": list(LOCATION_MEMBERS.values()),
    "atm": list(ATM_MEMBERS.values()),
    "card_type": ["card_type"],
    "date": DATE_COLUMNS,
    "fact": FEED_COLUMNS,
}
# The fact's reference to each dimension.
REFERENCES = {"location": "location_id", "atm": "atm_id", "card_type": "card_type_id", "date": "date_id"}


def _holders(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` with the first and the last file, by name, that holds them."""
    return rows.groupBy(*columns).agg(F.min("first_file").alias("first_file"), F.max("last_file").alias("last_file"))


def _records(landed: DataFrame) -> DataFrame:
    return _holders(landed.select("*", F.col("src_file").alias("first_file"), F.col("src_file").alias("last_file")), FEED_COLUMNS)


def withdrawal_report(landed: DataFrame) -> DataFrame:
    """Per landing file, how many rows of each star table would go if it alone were withdrawn."""
    # The full records are grouped once; members are grouped from what is left of them.
    records = _records(landed).cache()
    sole = [
        _holders(records, columns).where("first_file = last_file").groupBy(F.col("first_file").alias("src_file")).agg(F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(table))
        for table, columns in ROW_COLUMNS.items()
    ]
    files = landed.select("src_file").distinct().select("src_file", F.lit(0).cast("long").alias("n"), F.lit("").alias("table"))
    counts = [F.sum(F.when(F.col("table") == t, F.col("n")).otherwise(0)).alias(f"{t}s_removed") for t in ROW_COLUMNS]
    return reduce(DataFrame.unionByName, sole, files).groupBy("src_file").agg(*counts)


def withdraw_file(spark: SparkSession, root: str, landed: DataFrame, src_file: str) -> Version:
    """Remove what only ``src_file`` brought from the star kept at ``root``, in one step.

    ``root`` is a store of versions that holds the star of ``landed``.  Remaining rows keep
    their keys.  The star with the file stays in force until all tables without it are
    written.  Withdrawing a file that is not in ``landed`` fails.
    """
    old = current_version(spark, root)
    if old is None:
        raise ValueError(f"no star at {root}")
    if landed.where(F.col("src_file") == src_file).isEmpty():
        raise ValueError(f"no rows came from {src_file}")
    star = {t: old.read(spark, t) for t in TABLE_NAMES}
    gone = _records(landed).where((F.col("first_file") == src_file) & (F.col("last_file") == src_file))
    # Records that differ only in columns the fact does not keep are equal there; as many of them go as the file brought.
    facts = build_fact(gone, atm_model().fact, star, keyed=False)
    counted = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("gone"))
    touched = lookup_key(star["fact"], counted, facts.columns, "gone").where("gone is not null")
    nth = F.row_number().over(Window.partitionBy(*facts.columns).orderBy("trans_id"))
    removed = touched.withColumn("nth", nth).where("nth <= gone").select("trans_id")
    folder = join_path(root, "rows", uuid.uuid4().hex)
    star["fact"].join(removed, "trans_id", "left_anti").select(star["fact"].columns).write.parquet(join_path(folder, "fact"))
    left = spark.read.parquet(join_path(folder, "fact"))
    for table, key in REFERENCES.items():
        # Every member came with a record, so one without a fact has lost its last record.
        star[table].join(left.select(key).distinct(), key, "left_semi").select(star[table].columns).write.parquet(join_path(folder, table))
    return commit_version(spark, root, old, {t: [join_path(folder, t)] for t in TABLE_NAMES}, old.notes)


def run_landing_file_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return withdrawal_report(feed_table(spark, tables_dir))


LANDING_FILE_WITHDRAWAL_SQL = f"""WITH sole AS ({" UNION ALL ".join(
    f"SELECT '{t}' AS t, min(src_file) AS src_file FROM atm_txn GROUP BY {', '.join(c)} HAVING count(DISTINCT src_file) = 1" for t, c in ROW_COLUMNS.items())})
SELECT src_file, {", ".join(f"count(*) FILTER (WHERE t = '{t}') AS {t}s_removed" for t in ROW_COLUMNS)}
FROM (SELECT DISTINCT src_file FROM atm_txn) LEFT JOIN sole USING (src_file) GROUP BY src_file"""

STATEMENTS = {"landing_file_withdrawal": LANDING_FILE_WITHDRAWAL_SQL}
