"""Timestamp parsing and truncation, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Date, `T` or a space, hours and minutes, optional seconds, optional time zone.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?(Z|[+-]\d\d:\d\d)?\z"
)
_MINUTES_END = len("2026-01-10T15:00")
_SECONDS_END = len("2026-01-10T15:00:00")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone. Invalid input yields null."""
    has_seconds = F.substring(text, _MINUTES_END + 1, 1) == ":"
    with_seconds = F.overlay(
        text, F.when(has_seconds, "").otherwise(":00"), _MINUTES_END + 1, 0
    )
    with_timezone = F.concat(
        with_seconds,
        F.when(F.length(text).isin(_MINUTES_END, _SECONDS_END), "Z").otherwise(""),
    )
    return F.when(
        F.rlike(text, F.lit(ISO_TIMESTAMP_PATTERN)), with_timezone.try_cast("timestamp")
    )


def as_timestamp(column: Column) -> Column:
    """Cast a date or `timestamp_ntz` to a timestamp, assuming UTC. Timestamps are returned unchanged."""
    utc_string = F.concat(column.cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return F.when(F.typeof(column) == "timestamp", column.cast("timestamp")).otherwise(
        utc_string.cast("timestamp")
    )


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)


def utc_hour(instant: Column | str) -> Column:
    return F.timestamp_seconds(epoch_hour(instant) * SECONDS_PER_HOUR)


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_period(column: Column, unit: str) -> Column:
    """Truncate a date or timestamp to the hour, day, week, month or year, as an integer like 20260309 or 2026030915."""
    instant = as_timestamp(column)
    start_date = (
        utc_date(instant)
        if unit in ("hour", "day")
        else F.trunc(utc_date(instant), unit)
    )
    date_key = (
        F.year(start_date).cast("bigint") * 10_000
        + F.month(start_date) * 100
        + F.dayofmonth(start_date)
    )
    return (
        date_key * 100 + F.pmod(epoch_hour(instant), 24) if unit == "hour" else date_key
    )


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of seconds from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of hours from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def count_hour_boundaries(first: Column | str, second: Column | str) -> Column:
    """Count the hour boundaries between two timestamps: 12 from 02:01 to 14:59, but 13 from 02:59 to 15:00."""
    return F.abs(epoch_hour(second) - epoch_hour(first)).cast("int")
