"""Wall-clock timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, timestamp_add, unix_timestamp


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal usable in scan filters."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_month(timestamp: Column, month: date) -> Column:
    """Return whether ``timestamp`` falls in the calendar month of ``month``."""
    start = month.replace(day=1)
    end = date(start.year + start.month // 12, start.month % 12 + 1, 1)
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end)
    )


def _floor_epoch_seconds(timestamp: Column) -> Column:
    # unix_timestamp truncates towards the epoch, which rounds pre-1970 timestamps up.
    rounds_up = (timestamp < timestamp_ntz_literal(date(1970, 1, 1))) & (
        extract(lit("second"), timestamp) % 1 != 0
    )
    return unix_timestamp(timestamp) - rounds_up.cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, each floored to whole seconds; may be negative."""
    return _floor_epoch_seconds(end) - _floor_epoch_seconds(start)


def format_epoch_seconds(seconds: Column) -> Column:
    """Format whole epoch seconds as a ``yyyy-MM-dd HH:mm:ss`` string in UTC."""
    return timestamp_add(
        "second", seconds, timestamp_ntz_literal(date(1970, 1, 1))
    ).cast("string")
