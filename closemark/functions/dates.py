"""Calendar arithmetic in UTC."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_hour_of_day(instant: Column | str) -> Column:
    """Return the fractional hours since UTC midnight."""
    return F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def month_number(date: Column | str) -> Column:
    """Return a date's month as a ``yyyyMM`` integer, or 0 for null."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def utc_month_number(instant: Column | str) -> Column:
    return month_number(utc_date(instant))


def month_numbers_from(unix_date: int) -> range:
    """Return a range covering all ``yyyyMM`` values from the month of ``unix_date`` onwards."""
    years, month = divmod(
        int(np.datetime64(unix_date, "D").astype("datetime64[M]").astype(int)), 12
    )
    return range((1970 + years) * 100 + month + 1, 2**31)


def date_key(date: Column | str) -> Column:
    """Format a date as ``yyyyMMdd`` for download requests and file names."""
    return F.date_format(date, "yyyyMMdd")
