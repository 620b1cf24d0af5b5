"""UTC timestamp arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from changefold.functions.numbers import floor_to

_SECONDS_PER_DAY = 86_400
_ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def read_instant(text: Column) -> Column:
    """Parse an ISO 8601 datetime as a timestamp, or null if invalid. Defaults to UTC if there is no offset."""
    text_with_zone = F.when(
        text.rlike(rf"{_ISO_DATETIME_PATTERN}{_ISO_ZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_ISO_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return text_with_zone.try_cast("timestamp")


def format_iso_timestamp(instant: Column, fraction_digits: int = 3) -> Column:
    """Format a timestamp in UTC, e.g. ``2025-03-01T08:05:09.120Z``. Fractional seconds are truncated, not rounded."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(_SECONDS_PER_DAY))
    fraction = F.floor(
        F.pmod(F.unix_micros(instant), F.lit(1_000_000)) / 10 ** (6 - fraction_digits)
    )
    time_part = F.format_string(
        f"T%02d:%02d:%02d.%0{fraction_digits}dZ",
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
        fraction,
    )
    return F.concat(utc_date(instant).cast("string"), time_part)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def bucket_start(instant: Column, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned time bucket."""
    return F.timestamp_micros(floor_to(F.unix_micros(instant), to_micros(bucket_size)))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def shift_timestamp(instant: Column, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))
