"""Calendar expressions for the feed's five date parts.

The feed carries an hour as separate parts: year, an English month name,
day, a weekday name and hour.  These helpers turn them into proper
timestamps with native Spark expressions, so they stay inside whole-stage
code generation instead of calling out to Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, upper case, and their month numbers.
MONTH_NUMBERS: dict[str, int] = {
    "JANUARY": 1,
    "FEBRUARY": 2,
    "MARCH": 3,
    "APRIL": 4,
    "MAY": 5,
    "JUNE": 6,
    "JULY": 7,
    "AUGUST": 8,
    "SEPTEMBER": 9,
    "OCTOBER": 10,
    "NOVEMBER": 11,
    "DECEMBER": 12,
}

# English weekday names in calendar order, Monday first.
WEEKDAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_map() -> Column:
    pairs = []
    for name, number in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def month_number(month) -> Column:
    """1-12 for a full English month name in any case; null for anything else."""
    return F.try_element_at(_month_map(), F.upper(_col(month))).cast("int")


def event_hour(year="year", month="month", day="day", hour="hour") -> Column:
    """The hour the parts name, as a timestamp without time zone.

    Null when any part is null, the month is not a full English name, the
    hour is outside 0-23 or the day does not exist in that month and year.
    """
    return F.try_make_timestamp_ntz(
        _col(year), month_number(month), _col(day), _col(hour), F.lit(0), F.lit(0)
    )


def format_hour(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a whole-second timestamp without time zone.

    A plain cast is used rather than ``date_format``, which would pass the
    value through the session time zone.
    """
    return _col(ts).cast("string")


def full_date(year="year", month="month", day="day", hour="hour") -> Column:
    """Text of the named hour, or null when the parts do not name a real hour."""
    return format_hour(event_hour(year, month, day, hour))


def lenient_local_time(year="year", month_num=None, day="day", hour="hour") -> Column:
    """First of the month plus (day - 1) days and ``hour`` hours.

    Out-of-range parts roll over the way a lenient calendar does: 30 February
    becomes 2 March, hour 24 becomes the next day, day 0 the month's eve.
    """
    first = F.make_timestamp_ntz(_col(year), _col(month_num), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return first + F.make_dt_interval(_col(day) - F.lit(1), _col(hour), F.lit(0), F.lit(0))


def shift_zone(ts, source_tz: str, target_tz: str) -> Column:
    """Read a wall-clock time in ``source_tz`` and render it in ``target_tz``."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), _col(ts))


def weekday_of(ts) -> Column:
    """Lower-case English weekday name of a timestamp, computed from the calendar."""
    # dayofweek: 1 = Sunday ... 7 = Saturday; rotate to Monday = 0.
    idx = (F.dayofweek(_col(ts)) + F.lit(5)) % F.lit(7)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, (idx + F.lit(1)).cast("int"))
