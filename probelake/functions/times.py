"""Strict date and timestamp parsing that never raises or depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    regexp_extract,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
    year,
)

# Casts accept missing zero padding and trailing text, so the exact format is validated first.
# Year 0000 is rejected because it is not a valid calendar year.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_LENIENT_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_LENIENT_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](?:\.[0-9]+)?Z?"

HOUR_SECONDS = 3600


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), timestamp)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (24 * HOUR_SECONDS)).cast("int")
    )


def parse_utc_day_lenient(text: Column) -> Column:
    """Parse the UTC date from an unambiguous timestamp string, returning null otherwise.

    Accepts Unix epoch seconds, or a date with or without a time. Zero padding, the T separator,
    fractional seconds and a trailing Z are optional.
    """
    date_text = regexp_extract(
        text, rf"\A({_LENIENT_DATE_PATTERN})(?:[ T]{_LENIENT_TIME_PATTERN})?\z", 1
    )
    epoch_date = utc_day(timestamp_seconds(text.try_cast("bigint")))
    return when(text.rlike(r"\A[0-9]{10}\z"), epoch_date).otherwise(
        date_text.try_cast("date")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def month_start(day: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return year(day) * 12 + month(day)
