"""DuckDB statements that state what the data-quality reports return."""

from __future__ import annotations

from starmart.plans.atm.reference_sql import MONTH_CASE, _with_hour
from starmart.sources.feed import FEED_COLUMNS, FEED_FIELDS, LANDING_FIELDS, TEXT_COLUMNS
from pyspark.sql import types as T

_ROWS_HOUR = f"WITH r AS ({_with_hour('SELECT * FROM atm_txn')})"
_FEED = ", ".join(FEED_COLUMNS)
_UNTRIMMED = " OR ".join(
    f"coalesce(regexp_matches({c}, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$'), false)" for c in TEXT_COLUMNS
)

FEED_RULE_REPORT_SQL = f"""{_ROWS_HOUR},
w AS (SELECT
  count(*) FILTER (WHERE year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL) AS null_date_part,
  count(*) FILTER (WHERE month IS NOT NULL AND mnum IS NULL) AS bad_month,
  count(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
                   AND mnum IS NOT NULL AND event_hour IS NULL) AS bad_date,
  count(*) FILTER (WHERE event_hour IS NOT NULL AND lower(weekday) IS DISTINCT FROM lower(dayname(event_hour))) AS weekday_mismatch,
  count(*) FILTER (WHERE atm_location IS NULL OR atm_streetname IS NULL OR atm_street_number IS NULL
                   OR atm_zipcode IS NULL OR atm_lat IS NULL OR atm_lon IS NULL) AS null_site,
  count(*) FILTER (WHERE card_type IS NULL) AS null_card_type,
  count(*) FILTER (WHERE transaction_amount IS NULL) AS null_amount,
  count(*) FILTER (WHERE coalesce(currency NOT IN ('DKK', 'EUR'), true)) AS bad_currency,
  count(*) FILTER (WHERE weather_city_id IS NULL) AS weather_missing,
  count(*) FILTER (WHERE {_UNTRIMMED}) AS untrimmed_text
FROM r)
SELECT rule, failing_rows FROM w UNPIVOT (failing_rows FOR rule IN (null_date_part, bad_month, bad_date,
  weekday_mismatch, null_site, null_card_type, null_amount, bad_currency, weather_missing, untrimmed_text))"""

INVALID_DATE_ROWS_SQL = f"""{_ROWS_HOUR}
SELECT {_FEED}, src_file, received_at,
  CASE WHEN year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL THEN 'null_part'
       WHEN mnum IS NULL THEN 'bad_month' ELSE 'bad_day_or_hour' END AS reason
FROM r WHERE event_hour IS NULL"""

DUPLICATE_ROWS_REPORT_SQL = f"""SELECT atm_id, year, month, day, hour, transaction_amount, count(*) AS copies,
  count(DISTINCT src_file) AS files
FROM atm_txn GROUP BY {_FEED} HAVING count(*) > 1"""

_KEPT = ", ".join(
    c
    for c in FEED_COLUMNS
    if c
    not in (
        "weather_lat",
        "weather_lon",
        "weather_city_id",
        "weather_city_name",
        "temp",
        "pressure",
        "humidity",
        "wind_speed",
        "wind_deg",
    )
)

HIDDEN_DIFFERENCE_GROUPS_SQL = f"""WITH d AS (SELECT DISTINCT {_FEED} FROM atm_txn)
SELECT atm_id, year, month, day, hour, count(*) AS variants, count(DISTINCT temp) AS temp_values
FROM d GROUP BY {_KEPT} HAVING count(*) > 1"""

LOCATION_CONFLICTS_SQL = """WITH t AS (SELECT atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon,
    count(*) AS n FROM atm_txn GROUP BY ALL)
SELECT 'shared_coordinates' AS kind, atm_lat AS lat, atm_lon AS lon, min(atm_location) AS any_location,
       count(*) AS tuples, CAST(sum(n) AS BIGINT) AS rows
FROM t WHERE atm_lat IS NOT NULL AND atm_lon IS NOT NULL GROUP BY atm_lat, atm_lon HAVING count(*) > 1
UNION ALL
SELECT 'street_number_only', atm_lat, atm_lon, atm_location, count(*), CAST(sum(n) AS BIGINT)
FROM t GROUP BY atm_location, atm_streetname, atm_zipcode, atm_lat, atm_lon HAVING count(*) > 1"""

_VARIANTS = ["atm_location", "atm_streetname", "card_type", "atm_manufacturer", "message_text", "currency"]
TEXT_VARIANT_GROUPS_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw FROM atm_txn" for c in _VARIANTS)
    + """), c AS (SELECT column_name, raw, count(*) AS n FROM l WHERE raw IS NOT NULL GROUP BY ALL)
SELECT column_name, lower(trim(nfc_normalize(raw), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS normal_form,
       count(*) AS raw_variants, CAST(sum(n) AS BIGINT) AS rows
FROM c GROUP BY ALL HAVING count(*) > 1"""
)


def _text_of(c: str, t) -> str:
    if isinstance(t, T.TimestampType):
        return f"strftime(({c}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({c} AS VARCHAR)"


_PROFILE_FIELDS = FEED_FIELDS + LANDING_FIELDS
FEED_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS null_count, "
    f"count(DISTINCT {n}) AS distinct_count, {_text_of(f'min({n})', t)} AS min_value, "
    f"{_text_of(f'max({n})', t)} AS max_value FROM atm_txn"
    for n, t in _PROFILE_FIELDS
)

LATE_ARRIVAL_REPORT_SQL = f"""{_ROWS_HOUR},
d AS (SELECT CAST(event_hour AS DATE) AS event_date,
        epoch_us(received_at) - (epoch_us(event_hour) + 3600000000) AS delay
      FROM r WHERE event_hour IS NOT NULL)
SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE delay > 48 * 3600000000) AS late_rows,
       CAST(floor(max(delay) / 3600000000) AS BIGINT) AS max_delay_hours
FROM d GROUP BY event_date"""

REDELIVERED_ROWS_SQL = f"""SELECT atm_id, arg_min(src_file, (received_at, src_file)) AS first_file,
  arg_max(src_file, (received_at, src_file)) AS last_file, count(DISTINCT src_file) AS files,
  CAST(floor((epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1000000) AS BIGINT) AS gap_seconds
FROM atm_txn GROUP BY {_FEED} HAVING count(DISTINCT src_file) >= 2"""

FILE_ARRIVAL_SUMMARY_SQL = f"""{_ROWS_HOUR}
SELECT src_file, count(*) AS rows, count(DISTINCT atm_id) AS machines, min(event_hour) AS first_event,
  max(event_hour) AS last_event, min(received_at) AS first_received, max(received_at) AS last_received,
  count(*) FILTER (WHERE event_hour IS NULL) AS invalid_rows
FROM r GROUP BY src_file"""

DIM_WEATHER_STATION_SQL = """SELECT weather_city_id, weather_city_name, weather_lat, weather_lon,
  count(DISTINCT atm_id) AS atm_count, count(*) AS row_count
FROM atm_txn WHERE weather_city_id IS NOT NULL GROUP BY ALL"""

ATM_SITE_HISTORY_SQL = f"""{_ROWS_HOUR},
g AS (SELECT atm_id, atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon,
        min(event_hour) AS valid_from, max(event_hour) AS valid_to, count(*) AS row_count
      FROM r WHERE atm_id IS NOT NULL AND event_hour IS NOT NULL GROUP BY ALL)
SELECT *, valid_to = max(valid_to) OVER (PARTITION BY atm_id) AS is_current FROM g"""

WEATHER_STATION_DRIFT_SQL = f"""{_ROWS_HOUR}
SELECT weather_city_id, event_hour, count(DISTINCT temp) AS readings, min(temp) AS temp_min,
  max(temp) AS temp_max, count(*) AS rows
FROM r WHERE weather_city_id IS NOT NULL AND event_hour IS NOT NULL
GROUP BY weather_city_id, event_hour HAVING count(DISTINCT temp) > 1"""

STATEMENTS: dict[str, str] = {
    "feed_rule_report": FEED_RULE_REPORT_SQL,
    "invalid_date_rows": INVALID_DATE_ROWS_SQL,
    "duplicate_rows_report": DUPLICATE_ROWS_REPORT_SQL,
    "hidden_difference_groups": HIDDEN_DIFFERENCE_GROUPS_SQL,
    "location_conflicts": LOCATION_CONFLICTS_SQL,
    "text_variant_groups": TEXT_VARIANT_GROUPS_SQL,
    "feed_profile": FEED_PROFILE_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "redelivered_rows": REDELIVERED_ROWS_SQL,
    "file_arrival_summary": FILE_ARRIVAL_SUMMARY_SQL,
    "dim_weather_station": DIM_WEATHER_STATION_SQL,
    "atm_site_history": ATM_SITE_HISTORY_SQL,
    "weather_station_drift": WEATHER_STATION_DRIFT_SQL,
}
