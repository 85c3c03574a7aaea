"""Parse strings into typed values, returning null for malformed input.

Each cast is guarded by a regex. The regex defines the accepted formats and avoids the cost of Spark
throwing and catching an exception for every malformed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|infinity|inf))\s*+\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_COMPACT_DATE_PATTERN = r"^(?!0000)\d{8}\z"
_TIMESTAMP_NTZ_PATTERN = rf"^\s*+{_DATE_PATTERN}(?:[ T][\d:.]++)?\s*+\z"
_TIMESTAMP_PREFIX_PATTERN = rf"^\s*+{_DATE_PATTERN}[ T]\d++:\d++"
_TIMESTAMP_TZ_PATTERN = rf"{_TIMESTAMP_PREFIX_PATTERN}[\d:.]*+ ?[A-Z+-]"


def parse_whole_number(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer. Values such as ``'12.0'`` and ``'2e3'`` return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a double with an optional sign and exponent. Also accepts NaN and infinity (case-insensitive)."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date with no surrounding characters. Month and day may have one digit."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid date in ``yyyyMMdd`` format."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a date with optional time, fractional seconds and zone. The zone defaults to UTC in any session."""
    # Spark only recognises a time zone after the seconds field, so add seconds if they are missing.
    with_seconds = F.regexp_replace(
        text, rf"({_TIMESTAMP_PREFIX_PATTERN})(?!:)", "$1:00"
    )
    zoned_timestamp = F.when(
        text.rlike(_TIMESTAMP_TZ_PATTERN), with_seconds.try_cast("timestamp")
    )
    return F.when(text.rlike(_TIMESTAMP_NTZ_PATTERN), _cast_as_utc(text)).otherwise(
        zoned_timestamp
    )


def _cast_as_utc(text: Column) -> Column:
    """Cast a naive timestamp string as UTC. In a UTC session, constant folding reduces this to a plain cast."""
    with_utc_suffix = F.concat(
        text.try_cast("timestamp_ntz").cast("string"), F.lit("Z")
    )
    return (
        F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text)
        .otherwise(with_utc_suffix)
        .try_cast("timestamp")
    )
