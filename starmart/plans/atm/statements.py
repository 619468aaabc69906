"""Statements per machine that need tables beside the feed: exchange rates and the register of machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import event_hour
from starmart.operators.asof import covering_entry, latest_value
from starmart.plans.atm.star_jobs import feed_table
from starmart.sources.feed import distinct_record_values, record_digest
from starmart.sources.tables import read_table

HOME_CURRENCY = "DKK"
CASH = ["atm_id", "event_date", "service", "transaction_amount", "currency"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def monthly_cash_statement(landed: DataFrame, rates: DataFrame) -> DataFrame:
    """Cash paid out and taken in per machine and month, all in the home currency.

    ``rates`` has rate_date, currency and dkk_per_unit.  A foreign amount takes its
    currency's rate of the event date, or the latest earlier one.  A transaction
    without a finite amount, a currency or a rate is counted as ``unconverted``, so the
    three counts sum to the machine's successful transactions of the month.
    """
    return _statement(distinct_record_values(_cash_rows(landed), *CASH), rates)


def cash_statement_corrections(landed: DataFrame, rates: DataFrame, issued_after_hours: int = 48) -> DataFrame:
    """What late records add to the machines' statements of closed months.

    A month's statement is issued ``issued_after_hours`` after the month ends, in UTC.
    Records first known later than that are summed as in :func:`monthly_cash_statement`,
    so the statement as issued plus its correction is the statement of today.  A
    re-delivery of a record that was known in time corrects nothing.
    """
    known = _cash_rows(landed).groupBy(record_digest().alias("record"), *CASH).agg(F.min("received_at").alias("__known"))
    closed = F.add_months(F.trunc("event_date", "month"), 1)
    issued = F.make_timestamp(F.year(closed), F.month(closed), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.col("__known") > issued + F.make_dt_interval(F.lit(0), F.lit(issued_after_hours))
    return _statement(known.where(late), rates)


def _cash_rows(landed: DataFrame) -> DataFrame:
    """The feed's rows of successful withdrawals and deposits with their ``event_date``."""
    rows = landed.withColumn("event_date", event_hour().cast("date"))
    return rows.where("atm_id is not null and event_date is not null and message_code is null and service in ('Withdrawal', 'Deposit')")


def _statement(records: DataFrame, rates: DataFrame) -> DataFrame:
    """The statement of distinct records, of which only the columns ``CASH`` are read."""
    cash = records.withColumn("currency", F.translate("currency", _LOWER, _UPPER))
    # One row per day, currency and kind of sum is left before any rate is looked up.
    amount = F.col("transaction_amount")
    fit = amount.isNotNull() & (F.abs(amount) < float("inf"))
    daily = cash.groupBy("atm_id", "event_date", "service", "currency").agg(
        F.count_if(fit).alias("fit"), F.count_if(~fit).alias("unfit"), F.sum(F.when(fit, amount)).alias("amount")
    ).cache()  # read twice by the lookup of rates
    known = rates.select("currency", F.col("rate_date").alias("event_date"), F.col("dkk_per_unit").cast("double").alias("rate")).distinct()
    priced = latest_value(daily, known, "currency", "event_date", "rate").withColumn("rate", F.when(F.col("currency") == HOME_CURRENCY, 1.0).otherwise(F.col("rate")))
    has_rate = F.col("rate").isNotNull()

    def count(service: str):
        return F.sum(F.when(has_rate & (F.col("service") == service), F.col("fit")).otherwise(0))

    def paid(service: str):
        return F.coalesce(F.sum(F.when(F.col("service") == service, F.col("amount") * F.col("rate"))), F.lit(0.0))

    return priced.groupBy("atm_id", F.trunc("event_date", "month").alias("month_start")).agg(
        count("Withdrawal").alias("withdrawals"),
        count("Deposit").alias("deposits"),
        paid("Withdrawal").alias("paid_out_dkk"),
        paid("Deposit").alias("taken_in_dkk"),
        F.sum(F.col("unfit") + F.when(has_rate, 0).otherwise(F.col("fit"))).alias("unconverted"),
    )


def moved_or_reused_machines(landed: DataFrame, register: DataFrame) -> DataFrame:
    """Whether a machine number moved, or passed to another machine, or both.

    ``register`` lists physical machines with the number they carried and when.  A
    number is reused if its records fall to more than one machine, and moved if those of
    one machine show more than one place.
    """
    days = (
        landed.select("atm_id", event_hour().cast("date").alias("event_date"), "atm_lat", "atm_lon")
        .where("atm_id is not null and event_date is not null")
        .groupBy("atm_id", "event_date", "atm_lat", "atm_lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    entries = register.select(F.col("atm_number").alias("__number"), "installed_on", "retired_on", "register_id")
    named = covering_entry(days, entries.withColumnRenamed("__number", "atm_id"), "atm_id", "event_date", "installed_on", "retired_on", "register_id")
    place = F.when(F.col("atm_lat").isNotNull() & F.col("atm_lon").isNotNull(), F.struct("atm_lat", "atm_lon"))
    spots = named.groupBy("atm_id", "register_id", place.alias("place")).agg(F.sum("n").alias("n"))
    of_entry = spots.groupBy("atm_id", "register_id").agg(F.count("place").alias("places"), F.sum("n").alias("n"))
    machines = of_entry.groupBy("atm_id").agg(
        F.count("register_id").alias("machines"),
        F.coalesce(F.max(F.when(F.col("register_id").isNotNull(), F.col("places") > 1)), F.lit(False)).alias("moved"),
        F.coalesce(F.sum(F.when(F.col("register_id").isNull(), F.col("n"))), F.lit(0)).alias("unregistered_rows"),
    )
    places = spots.select("atm_id", "place").distinct().groupBy("atm_id").agg(F.count("place").alias("places"))
    return machines.join(places, "atm_id").select(
        "atm_id", "machines", "places", "moved", (F.col("machines") > 1).alias("reused"), "unregistered_rows"
    )


def run_monthly_cash_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_cash_statement(feed_table(spark, tables_dir), read_table(spark, tables_dir, "fx_rate"))


def run_cash_statement_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash_statement_corrections(feed_table(spark, tables_dir), read_table(spark, tables_dir, "fx_rate"))


def run_moved_or_reused_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moved_or_reused_machines(feed_table(spark, tables_dir), read_table(spark, tables_dir, "machine_register"))


# The feed's real hours: a full English month name in any case and an existing day and hour.
EVENTS = """months AS (SELECT upper(strftime(make_date(2017, m::INT, 1), '%B')) AS name, m::INT AS number FROM range(1, 13) r(m)),
events AS (SELECT t.*, try_cast(format('{:04d}-{:02d}-{:02d}', year, number, day) AS DATE) AS event_date
  FROM atm_txn t JOIN months ON upper(month) = name WHERE hour BETWEEN 0 AND 23 AND day > 0 AND atm_id IS NOT NULL)"""

_STATEMENT_SQL = """cash AS (SELECT *, upper(currency) AS cur FROM records
  WHERE event_date IS NOT NULL AND message_code IS NULL AND service IN ('Withdrawal', 'Deposit')),
priced AS (SELECT c.*, CASE WHEN transaction_amount IS NULL OR NOT isfinite(transaction_amount) THEN NULL
    WHEN cur = 'DKK' THEN 1.0 ELSE CAST(dkk_per_unit AS DOUBLE) END AS rate
  FROM cash c ASOF LEFT JOIN (SELECT DISTINCT * FROM fx_rate) f ON c.cur = f.currency AND c.event_date >= f.rate_date)
SELECT atm_id, CAST(date_trunc('month', event_date) AS DATE) AS month_start,
  count(*) FILTER (WHERE rate IS NOT NULL AND service = 'Withdrawal') AS withdrawals,
  count(*) FILTER (WHERE rate IS NOT NULL AND service = 'Deposit') AS deposits,
  coalesce(sum(transaction_amount * rate) FILTER (WHERE service = 'Withdrawal'), 0) AS paid_out_dkk,
  coalesce(sum(transaction_amount * rate) FILTER (WHERE service = 'Deposit'), 0) AS taken_in_dkk,
  count(*) FILTER (WHERE rate IS NULL) AS unconverted
FROM priced GROUP BY ALL"""

MONTHLY_CASH_STATEMENT_SQL = f"""WITH {EVENTS},
records AS (SELECT DISTINCT * EXCLUDE (src_file, received_at) FROM events),
{_STATEMENT_SQL}"""

CASH_STATEMENT_CORRECTIONS_SQL = f"""WITH {EVENTS},
records AS (SELECT * EXCLUDE (src_file, received_at) FROM events GROUP BY ALL
  HAVING min(received_at) > CAST(date_trunc('month', event_date) + INTERVAL 1 MONTH + INTERVAL 48 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC'),
{_STATEMENT_SQL}"""

MOVED_OR_REUSED_MACHINES_SQL = f"""WITH {EVENTS},
numbered AS (SELECT row_number() OVER () AS n, atm_id, event_date,
  CASE WHEN atm_lat IS NOT NULL AND atm_lon IS NOT NULL THEN (atm_lat, atm_lon) END AS place FROM events WHERE event_date IS NOT NULL),
named AS (SELECT e.*, register_id FROM numbered e LEFT JOIN machine_register r ON atm_number = atm_id
  AND event_date >= coalesce(installed_on, DATE '0001-01-01') AND event_date <= coalesce(retired_on, DATE '9999-12-31')
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY installed_on DESC NULLS LAST, register_id DESC) = 1),
entries AS (SELECT atm_id, register_id, count(DISTINCT place) > 1 AS moved FROM named WHERE register_id IS NOT NULL GROUP BY ALL)
SELECT atm_id, count(DISTINCT register_id) AS machines, count(DISTINCT place) AS places,
  coalesce((SELECT bool_or(moved) FROM entries e WHERE e.atm_id = n.atm_id), false) AS moved,
  count(DISTINCT register_id) > 1 AS reused, count(*) FILTER (WHERE register_id IS NULL) AS unregistered_rows
FROM named n GROUP BY atm_id"""

STATEMENTS = {
    "monthly_cash_statement": MONTHLY_CASH_STATEMENT_SQL,
    "cash_statement_corrections": CASH_STATEMENT_CORRECTIONS_SQL,
    "moved_or_reused_machines": MOVED_OR_REUSED_MACHINES_SQL,
}
