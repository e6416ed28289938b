"""Calendar expressions over epoch-millisecond times, in UTC.

Parts are derived from integer arithmetic on the millisecond value and from a
``DATE``, so they do not depend on the session time zone and stay inside
whole-stage code generation (no Python). A null time gives null parts.

Conventions: hour 0-23; day of month; ISO 8601 week 1-53; month 1-12;
calendar year (2018-12-31 is year 2018 but ISO week 1); weekday Monday 0 to
Sunday 6.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, n: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_seconds_to_timestamp(c) -> Column:
    """A number read as epoch seconds (for values that really are seconds)."""
    return F.timestamp_seconds(_col(c))


def utc_date(c) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(c, MS_PER_DAY).cast("int"))


def utc_hour(c) -> Column:
    return (F.pmod(_col(c), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def utc_minute(c) -> Column:
    return (F.pmod(_col(c), F.lit(MS_PER_HOUR)) / F.lit(60_000)).cast("int")


def utc_second(c) -> Column:
    return (F.pmod(_col(c), F.lit(60_000)) / F.lit(1000)).cast("int")


def hour_start_ms(c) -> Column:
    """Epoch milliseconds truncated to the start of the UTC clock hour."""
    c = _col(c)
    return c - F.pmod(c, F.lit(MS_PER_HOUR))


def calendar_parts(c, prefix: str = "") -> list[Column]:
    """hour, day, week, month, year, weekday of epoch milliseconds (all int)."""
    d = utc_date(c)
    return [
        utc_hour(c).alias(f"{prefix}hour"),
        F.dayofmonth(d).alias(f"{prefix}day"),
        F.weekofyear(d).alias(f"{prefix}week"),
        F.month(d).alias(f"{prefix}month"),
        F.year(d).alias(f"{prefix}year"),
        F.weekday(d).alias(f"{prefix}weekday"),
    ]


def week_start(c) -> Column:
    """Monday (UTC) of the ISO week holding epoch milliseconds, as a date."""
    d = utc_date(c)
    return F.date_sub(d, F.weekday(d))


def format_date(c) -> Column:
    """UTC date of epoch milliseconds as 'yyyy-MM-dd'."""
    return F.date_format(utc_date(c), "yyyy-MM-dd")


def format_month_first(c) -> Column:
    """UTC time of epoch milliseconds as 'MM-dd-yyyy HH:mm:ss', fraction dropped."""
    return F.concat(
        F.date_format(utc_date(c), "MM-dd-yyyy"),
        F.format_string(" %02d:%02d:%02d", utc_hour(c), utc_minute(c), utc_second(c)),
    )


def format_as_seconds_date(c) -> Column:
    """The number read as epoch seconds, formatted 'yyyy-MM-dd'.

    Reading milliseconds as seconds lands tens of thousands of years ahead,
    so the year is written with as many digits as needed (no sign).
    """
    days = floor_div(c, SECONDS_PER_DAY).cast("int")
    return F.regexp_replace(
        F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"), r"^\+", ""
    )
