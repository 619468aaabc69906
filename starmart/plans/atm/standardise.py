"""The feed brought to one spelling per value before it is loaded.

Otherwise an abbreviated month name makes a date unreadable, and a stray space or a
decomposed letter makes a second site out of one.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import MONTH_NUMBERS, event_hour, weekday_of
from starmart.plans.atm.star_jobs import feed_table
from starmart.sources.feed import FEED_COLUMNS, TEXT_COLUMNS
from starmart.sources.files import check_targets
from starmart.sources.tables import scratch_root

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Texts that are worked out from others or from ASCII letters alone, and so need no composition.
_DERIVED = ("month", "weekday")
COMPOSED = [c for c in TEXT_COLUMNS if c not in _DERIVED]


def _trimmed(text: Column) -> Column:
    """Without white space of any Unicode kind at the ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", ""), F.lit(""))


def month_name(month: Column) -> Column:
    """The full English name for such a name or its first three letters, in any ASCII case; null for all else."""
    letters = F.translate(_trimmed(month), _LOWER, _UPPER)
    names = F.create_map(*[F.lit(v) for name in MONTH_NUMBERS for pair in {name: name, name[:3]: name}.items() for v in pair])
    return F.initcap(F.try_element_at(names, letters))


def _composed(text: pa.Array) -> pa.Array:
    """Unicode composition (NFC), for which Spark has no function; once per distinct value of a batch."""
    coded = text.dictionary_encode()
    return pa.array([unicodedata.normalize("NFC", v) for v in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def standardise(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct standardised records with their ``copies``, and the rows set aside as they came.

    Texts are composed (NFC), trimmed, and null when empty.  Months get their full
    English name, weekdays follow the calendar, currencies are in capitals.  Rows that
    name no real hour are set aside.  Standardising the records again changes nothing.
    """
    month = month_name(F.col("month"))
    hour = event_hour(month=month)
    fit = landed.where(hour.isNotNull())
    compose = F.arrow_udf(_composed, "string")
    texts = fit.select(*[compose(c).alias(c) if c in COMPOSED else c for c in FEED_COLUMNS])
    clean = {c: _trimmed(F.col(c)) for c in COMPOSED}
    clean |= {"month": month, "weekday": F.initcap(weekday_of(hour)), "currency": F.translate(clean["currency"], _LOWER, _UPPER)}
    records = texts.select(*[clean.get(c, F.col(c)).alias(c) for c in FEED_COLUMNS])
    return records.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies")), landed.where(hour.isNull())


def standardise_feed(spark: SparkSession, landed: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """Write the standardised records and the rows set aside; returns the records."""
    check_targets(spark, [records_path, quarantine_path], "error")
    records, aside = standardise(landed)
    aside.write.parquet(quarantine_path)
    records.write.parquet(records_path)
    return spark.read.parquet(records_path)


def run_feed_standardise(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_root(spark, "standard")
    return standardise_feed(spark, feed_table(spark, tables_dir), f"{root}/records", f"{root}/quarantine")


_SPACE = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CLEAN = lambda c: f"nullif(regexp_replace(nfc_normalize({c}), '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"
_VALUE = {"month": "name", "weekday": "dayname(day_of)", "currency": f"upper({_CLEAN('currency')})"}
FEED_STANDARDISE_SQL = f"""WITH months AS (SELECT strftime(make_date(2017, m::INT, 1), '%B') AS name, m::INT AS number FROM range(1, 13) r(m)),
named AS (SELECT t.*, name, try_cast(format('{{:04d}}-{{:02d}}-{{:02d}}', year, number, day) AS DATE) AS day_of
  FROM atm_txn t JOIN months ON upper({_CLEAN("month")}) IN (upper(name), upper(name[:3])) WHERE hour BETWEEN 0 AND 23 AND day > 0)
SELECT {", ".join(f"{_VALUE.get(c) or (_CLEAN(c) if c in TEXT_COLUMNS else c)} AS {c}" for c in FEED_COLUMNS)}, count(*) AS copies
FROM named WHERE day_of IS NOT NULL GROUP BY ALL"""

STATEMENTS = {"feed_standardise": FEED_STANDARDISE_SQL}
