"""DuckDB statements that state what the cash-machine queries return.

They run over the same Parquet tables registered as views under their table
names (``atm_txn`` and so on) and serve as an independent check of the
Spark plans: the tests run both and compare the rows.
"""

from __future__ import annotations

# Full English month names and their numbers, as a SQL CASE over upper(month).
MONTH_CASE = (
    "CASE upper(month) WHEN 'JANUARY' THEN 1 WHEN 'FEBRUARY' THEN 2 WHEN 'MARCH' THEN 3 "
    "WHEN 'APRIL' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUNE' THEN 6 WHEN 'JULY' THEN 7 "
    "WHEN 'AUGUST' THEN 8 WHEN 'SEPTEMBER' THEN 9 WHEN 'OCTOBER' THEN 10 "
    "WHEN 'NOVEMBER' THEN 11 WHEN 'DECEMBER' THEN 12 END"
)

# Distinct feed records over the 34 feed columns.
DISTINCT = "SELECT DISTINCT * EXCLUDE (src_file, received_at) FROM atm_txn"


def _with_hour(src: str) -> str:
    """Rows of ``src`` plus mnum and event_hour (null unless a real hour)."""
    return f"""SELECT *, CASE WHEN year IS NOT NULL AND mnum IS NOT NULL AND day IS NOT NULL
            AND hour BETWEEN 0 AND 23
            AND day BETWEEN 1 AND day(last_day(make_date(year, mnum, 1)))
          THEN make_timestamp(year, mnum, day, hour, 0, 0) END AS event_hour
        FROM (SELECT *, {MONTH_CASE} AS mnum FROM ({src}))"""


TXN = f"WITH t AS ({DISTINCT})"
TXN_HOUR = f"WITH t AS ({_with_hour(DISTINCT)})"
SITE = (
    "atm_location AS location, atm_streetname AS streetname, atm_street_number AS street_number, "
    "atm_zipcode AS zipcode, atm_lat AS lat, atm_lon AS lon"
)
SITE_GROUP = "atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon"

ATM_ACTIVITY_SQL = f"""{TXN}
SELECT atm_id AS atm_number, atm_manufacturer, {SITE},
       count(*) AS transactions,
       count(*) FILTER (WHERE atm_status = 'Inactive') AS inactive,
       count(*) FILTER (WHERE message_code IS NOT NULL) AS errors
FROM t GROUP BY atm_id, atm_manufacturer, {SITE_GROUP}"""

LOCATION_DEMAND_SQL = f"""{TXN},
s AS (SELECT {SITE}, count(*) AS transactions, count(DISTINCT atm_id) AS machines
      FROM t GROUP BY {SITE_GROUP})
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, location ASC NULLS FIRST,
         streetname ASC NULLS FIRST, street_number ASC NULLS FIRST, zipcode ASC NULLS FIRST,
         lat ASC NULLS FIRST, lon ASC NULLS FIRST) AS INTEGER) AS rank,
       location, streetname, street_number, zipcode, lat, lon, transactions, machines
FROM s QUALIFY rank <= 10"""

WEATHER_DEMAND_SQL = f"""{TXN}
SELECT {SITE}, weather_main, count(*) AS transactions,
       count(DISTINCT (year, month, day, weekday, hour)) AS hours,
       count(*) / count(DISTINCT (year, month, day, weekday, hour)) AS per_hour
FROM t GROUP BY {SITE_GROUP}, weather_main"""

TIME_PROFILE_SQL = f"""{TXN}
SELECT year, CAST({MONTH_CASE} AS INTEGER) AS month_number, hour, currency, count(*) AS transactions,
       CAST(sum(CAST(transaction_amount AS DECIMAL(20,3))) AS DECIMAL(20,3)) AS amount
FROM t GROUP BY ALL"""

WEEKDAY_WEEKEND_SQL = f"""{TXN}
SELECT CASE WHEN lower(trim(weekday)) IN ('saturday', 'sunday') THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(*) AS transactions, count(DISTINCT (year, month, day)) AS days,
       count(*) / count(DISTINCT (year, month, day)) AS per_day
FROM t WHERE weekday IS NOT NULL GROUP BY 1"""

CARD_TYPE_USAGE_SQL = f"""{TXN}
SELECT card_type, count(*) AS transactions, count(*) / (SELECT count(*) FROM t) AS share
FROM t GROUP BY card_type"""

HOURLY_ATM_DEMAND_SQL = f"""{TXN_HOUR}
SELECT atm_id, event_hour, count(*) AS transactions,
  coalesce(sum(transaction_amount) FILTER (WHERE service = 'Withdrawal' AND currency = 'DKK'), 0.0) AS dkk_amount,
  coalesce(sum(transaction_amount) FILTER (WHERE service = 'Withdrawal' AND currency = 'EUR'), 0.0) AS eur_amount
FROM t WHERE atm_id IS NOT NULL AND event_hour IS NOT NULL GROUP BY atm_id, event_hour"""

DAILY_CASH_WITHDRAWN_SQL = f"""{TXN_HOUR}
SELECT atm_id, CAST(event_hour AS DATE) AS event_date, currency, count(*) AS withdrawals,
       CAST(sum(CAST(transaction_amount AS DECIMAL(20,3))) AS DECIMAL(20,3)) AS amount
FROM t WHERE atm_id IS NOT NULL AND event_hour IS NOT NULL AND service = 'Withdrawal'
  AND message_code IS NULL AND transaction_amount IS NOT NULL
GROUP BY ALL"""

ERROR_RATE_BY_MANUFACTURER_SQL = f"""{TXN},
m AS (SELECT atm_manufacturer, count(*) AS transactions FROM t GROUP BY atm_manufacturer),
e AS (SELECT atm_manufacturer, message_code, count(*) AS errors FROM t
      WHERE message_code IS NOT NULL GROUP BY ALL)
SELECT e.atm_manufacturer, e.message_code, m.transactions, e.errors, e.errors / m.transactions AS error_rate
FROM e JOIN m ON e.atm_manufacturer IS NOT DISTINCT FROM m.atm_manufacturer"""

MESSAGE_CODE_CATALOG_SQL = """WITH c AS (
  SELECT message_code, message_text,
         CASE WHEN length(trim(message_text)) > 100 AND strpos(trim(message_text), ';') > 0
              THEN split_part(trim(message_text), ';', 1) ELSE trim(message_text) END AS canon
  FROM atm_txn)
SELECT message_code, lower(canon) AS text_key, count(*) AS rows,
       count(DISTINCT message_text) AS raw_forms, min(message_text) AS example
FROM c GROUP BY message_code, lower(canon)"""

TOP_ERROR_ATMS_SQL = f"""{TXN},
g AS (SELECT atm_id, count(*) AS transactions, count(*) FILTER (WHERE message_code IS NOT NULL) AS errors
      FROM t WHERE atm_id IS NOT NULL GROUP BY atm_id HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY errors / transactions DESC, atm_id) AS INTEGER) AS rank,
       atm_id, transactions, errors, errors / transactions AS error_rate
FROM g QUALIFY rank <= 20"""

_MACHINE_HOURS = f"""WITH r AS ({_with_hour("SELECT * FROM atm_txn")})"""

ATM_STATUS_INTERVALS_SQL = f"""{_MACHINE_HOURS},
h AS (SELECT DISTINCT atm_id, event_hour FROM r
      WHERE atm_id IS NOT NULL AND event_hour IS NOT NULL AND atm_status = 'Inactive'),
g AS (SELECT *, epoch(event_hour) // 3600 - row_number() OVER (PARTITION BY atm_id ORDER BY event_hour) AS grp FROM h)
SELECT atm_id, min(event_hour) AS start_hour, max(event_hour) AS end_hour, count(*) AS hours
FROM g GROUP BY atm_id, grp"""

ATM_IDLE_GAPS_SQL = f"""{_MACHINE_HOURS},
h AS (SELECT DISTINCT atm_id, event_hour FROM r WHERE atm_id IS NOT NULL AND event_hour IS NOT NULL),
g AS (SELECT atm_id, event_hour, lag(event_hour) OVER (PARTITION BY atm_id ORDER BY event_hour) AS prev FROM h),
x AS (SELECT *, CAST((epoch(event_hour) - epoch(prev)) // 3600 AS BIGINT) AS gap FROM g)
SELECT atm_id, max(gap) AS longest_gap_hours, arg_min(prev, (-gap, prev)) FILTER (WHERE gap IS NOT NULL) AS gap_start,
       count(*) AS active_hours
FROM x GROUP BY atm_id HAVING count(*) >= 2"""

ROLLING_7DAY_DEMAND_SQL = f"""{TXN_HOUR},
d AS (SELECT atm_id, CAST(event_hour AS DATE) AS event_date, count(*) AS day_count FROM t
      WHERE atm_id IS NOT NULL AND event_hour IS NOT NULL GROUP BY ALL)
SELECT atm_id, event_date, day_count,
       CAST(sum(day_count) OVER (PARTITION BY atm_id ORDER BY event_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS week_count
FROM d"""

DEMAND_RANK_IN_CITY_SQL = f"""{TXN},
g AS (SELECT weather_city_id, atm_id, count(*) AS transactions FROM t
      WHERE atm_id IS NOT NULL AND weather_city_id IS NOT NULL GROUP BY ALL)
SELECT weather_city_id, atm_id, transactions,
       CAST(dense_rank() OVER (PARTITION BY weather_city_id ORDER BY transactions DESC) AS INTEGER) AS rank,
       transactions / sum(transactions) OVER (PARTITION BY weather_city_id) AS city_share
FROM g"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""{TXN_HOUR},
m AS (SELECT lower(trim(nfc_normalize(atm_location))) AS site, CAST(year(event_hour) AS INTEGER) AS year,
             CAST(month(event_hour) AS INTEGER) AS month_number, count(*) AS transactions
      FROM t WHERE event_hour IS NOT NULL AND atm_location IS NOT NULL GROUP BY ALL)
SELECT a.site, a.year, a.month_number, a.transactions, coalesce(p.transactions, 0) AS previous,
       CASE WHEN coalesce(p.transactions, 0) <> 0
            THEN 100.0 * (a.transactions - p.transactions) / p.transactions END AS change_pct
FROM m a LEFT JOIN m p ON p.site = a.site
  AND p.year * 12 + p.month_number = a.year * 12 + a.month_number - 1"""

CURRENCY_MIX_BY_LOCATION_SQL = f"""{TXN},
g AS (SELECT {SITE}, upper(trim(currency)) AS currency, count(*) AS transactions FROM t
      GROUP BY {SITE_GROUP}, upper(trim(currency)))
SELECT *, transactions / sum(transactions) OVER (PARTITION BY location, streetname, street_number,
          zipcode, lat, lon) AS share
FROM g"""

TEMPERATURE_BAND_DEMAND_SQL = f"""{TXN_HOUR},
mh AS (SELECT atm_id, event_hour, count(*) AS n, min(temp) AS temp FROM t
       WHERE atm_id IS NOT NULL AND event_hour IS NOT NULL GROUP BY ALL)
SELECT CAST(floor((temp - 273.15) / 5) * 5 AS INTEGER) AS band_celsius, count(*) AS machine_hours,
       CAST(sum(n) AS BIGINT) AS transactions, sum(n) / count(*) AS per_hour
FROM mh WHERE temp IS NOT NULL GROUP BY 1"""

RAIN_EFFECT_ON_DEMAND_SQL = f"""{TXN_HOUR},
sh AS (SELECT {SITE}, event_hour, count(*) AS n, bool_or(coalesce(rain_3h > 0, false)) AS wet,
              count(weather_id) AS obs
       FROM t WHERE event_hour IS NOT NULL GROUP BY {SITE_GROUP}, event_hour),
c AS (SELECT *, CASE WHEN wet THEN 'wet' WHEN obs > 0 THEN 'dry' END AS condition FROM sh)
SELECT location, streetname, street_number, zipcode, lat, lon, condition, count(*) AS hours,
       CAST(sum(n) AS BIGINT) AS transactions, sum(n) / count(*) AS per_hour
FROM c WHERE condition IS NOT NULL GROUP BY ALL"""

DEMAND_CUBE_SQL = f"""{TXN}
SELECT atm_manufacturer, weather_city_name, weekday,
       CAST(grouping(atm_manufacturer, weather_city_name, weekday) AS INTEGER) AS grouping_level,
       count(*) AS transactions, sum(transaction_amount) AS amount
FROM t GROUP BY CUBE (atm_manufacturer, weather_city_name, weekday)"""

HOUR_WEEKDAY_PIVOT_SQL = f"""{TXN_HOUR},
v AS (SELECT hour(event_hour) AS h, isodow(event_hour) AS dow FROM t WHERE event_hour IS NOT NULL),
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
SELECT hours.hour,
  count(v.h) FILTER (WHERE dow = 1) AS monday, count(v.h) FILTER (WHERE dow = 2) AS tuesday,
  count(v.h) FILTER (WHERE dow = 3) AS wednesday, count(v.h) FILTER (WHERE dow = 4) AS thursday,
  count(v.h) FILTER (WHERE dow = 5) AS friday, count(v.h) FILTER (WHERE dow = 6) AS saturday,
  count(v.h) FILTER (WHERE dow = 7) AS sunday
FROM hours LEFT JOIN v ON v.h = hours.hour GROUP BY hours.hour"""

_WITHDRAWALS = f"""{TXN_HOUR},
w AS (SELECT * FROM t WHERE atm_id IS NOT NULL AND currency IS NOT NULL
      AND transaction_amount IS NOT NULL AND service = 'Withdrawal')"""

AMOUNT_PERCENTILES_BY_ATM_SQL = f"""{_WITHDRAWALS},
r AS (SELECT atm_id, currency, transaction_amount AS x,
             row_number() OVER (PARTITION BY atm_id, currency ORDER BY transaction_amount) AS rn,
             count(*) OVER (PARTITION BY atm_id, currency) AS n FROM w)
SELECT atm_id, currency, any_value(n) AS n,
       min(x) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(x) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(x) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM r GROUP BY atm_id, currency"""

AMOUNT_OUTLIERS_SQL = f"""{_WITHDRAWALS},
s AS (SELECT atm_id, currency, avg(transaction_amount) AS mu, stddev_pop(transaction_amount) AS sd
      FROM w GROUP BY ALL)
SELECT w.atm_id, w.currency, w.event_hour, w.transaction_amount, (w.transaction_amount - s.mu) / s.sd AS z
FROM w JOIN s USING (atm_id, currency)
WHERE s.sd > 0 AND w.transaction_amount > s.mu + 4 * s.sd"""

ATM_WEATHER_STATION_DISTANCE_SQL = """SELECT atm_lat, atm_lon, weather_city_id, weather_lat, weather_lon,
  2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(weather_lat - atm_lat) / 2), 2)
    + cos(radians(atm_lat)) * cos(radians(weather_lat)) * pow(sin(radians(weather_lon - atm_lon) / 2), 2)))) AS distance_km,
  count(*) AS rows
FROM atm_txn WHERE atm_lat IS NOT NULL AND atm_lon IS NOT NULL AND weather_city_id IS NOT NULL
  AND weather_lat IS NOT NULL AND weather_lon IS NOT NULL
GROUP BY atm_lat, atm_lon, weather_city_id, weather_lat, weather_lon"""

DEMAND_ANOMALY_HOURS_SQL = f"""{TXN_HOUR},
h AS (SELECT atm_id, event_hour, count(*) AS transactions FROM t
      WHERE atm_id IS NOT NULL AND event_hour IS NOT NULL GROUP BY ALL),
b AS (SELECT atm_id, dayofweek(event_hour) AS wd, hour(event_hour) AS hod, avg(transactions) AS mu,
             stddev_pop(transactions) AS sd, count(*) AS n FROM h GROUP BY ALL)
SELECT h.atm_id, h.event_hour, h.transactions, b.mu AS baseline_mean, (h.transactions - b.mu) / b.sd AS z
FROM h JOIN b ON h.atm_id = b.atm_id AND dayofweek(h.event_hour) = b.wd AND hour(h.event_hour) = b.hod
WHERE b.n >= 4 AND b.sd > 0 AND h.transactions > b.mu + 3 * b.sd"""

MACHINE_OUTAGE_HOURS_SQL = f"""{_MACHINE_HOURS},
h AS (SELECT DISTINCT atm_id, event_hour FROM r WHERE atm_id IS NOT NULL AND event_hour IS NOT NULL),
s AS (SELECT atm_id, min(event_hour) AS lo, max(event_hour) AS hi FROM h GROUP BY atm_id),
cal AS (SELECT s.atm_id, unnest(generate_series(s.lo, s.hi, INTERVAL 1 HOUR)) AS event_hour FROM s),
c AS (SELECT cal.atm_id, cal.event_hour, dayofweek(cal.event_hour) AS wd, hour(cal.event_hour) AS hod,
        h.atm_id IS NOT NULL AS on_
      FROM cal LEFT JOIN h ON h.atm_id = cal.atm_id AND h.event_hour = cal.event_hour),
slots AS (SELECT atm_id, wd, hod, count(*) AS n, count(*) FILTER (WHERE on_) AS on_n FROM c GROUP BY ALL)
SELECT c.atm_id, c.event_hour, slots.on_n / slots.n AS usual_share
FROM c JOIN slots USING (atm_id, wd, hod)
WHERE NOT c.on_ AND slots.n >= 4 AND slots.on_n / slots.n >= 0.9"""

# Query name -> statement.
STATEMENTS: dict[str, str] = {
    "atm_activity": ATM_ACTIVITY_SQL,
    "location_demand": LOCATION_DEMAND_SQL,
    "weather_demand": WEATHER_DEMAND_SQL,
    "time_profile": TIME_PROFILE_SQL,
    "weekday_weekend": WEEKDAY_WEEKEND_SQL,
    "card_type_usage": CARD_TYPE_USAGE_SQL,
    "hourly_atm_demand": HOURLY_ATM_DEMAND_SQL,
    "daily_cash_withdrawn": DAILY_CASH_WITHDRAWN_SQL,
    "error_rate_by_manufacturer": ERROR_RATE_BY_MANUFACTURER_SQL,
    "message_code_catalog": MESSAGE_CODE_CATALOG_SQL,
    "top_error_atms": TOP_ERROR_ATMS_SQL,
    "atm_status_intervals": ATM_STATUS_INTERVALS_SQL,
    "atm_idle_gaps": ATM_IDLE_GAPS_SQL,
    "rolling_7day_demand": ROLLING_7DAY_DEMAND_SQL,
    "demand_rank_in_city": DEMAND_RANK_IN_CITY_SQL,
    "month_over_month_change": MONTH_OVER_MONTH_CHANGE_SQL,
    "currency_mix_by_location": CURRENCY_MIX_BY_LOCATION_SQL,
    "temperature_band_demand": TEMPERATURE_BAND_DEMAND_SQL,
    "rain_effect_on_demand": RAIN_EFFECT_ON_DEMAND_SQL,
    "demand_cube": DEMAND_CUBE_SQL,
    "hour_weekday_pivot": HOUR_WEEKDAY_PIVOT_SQL,
    "amount_percentiles_by_atm": AMOUNT_PERCENTILES_BY_ATM_SQL,
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "atm_weather_station_distance": ATM_WEATHER_STATION_DISTANCE_SQL,
    "demand_anomaly_hours": DEMAND_ANOMALY_HOURS_SQL,
    "machine_outage_hours": MACHINE_OUTAGE_HOURS_SQL,
}
