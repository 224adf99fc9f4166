"""Helpers for as-of dates, validity periods and UTC timestamp arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def resolve_as_of_date(value: date | str | None = None) -> date:
    """Return the as-of date, defaulting to today.

    Jobs call this once so that a run spanning midnight uses a single date.
    """
    if value is None:
        return date.today()
    return date.fromisoformat(value) if isinstance(value, str) else value


def is_valid_on(day: date | Column) -> Column:
    """Check whether a row is valid on `day`. Bounds are inclusive; a null bound never matches."""
    return (F.col("startdate") <= F.lit(day)) & (F.col("enddate") >= F.lit(day))


def floor_time(moment: Column, micros: int) -> Column:
    """Floor a timestamp to a UTC interval of `micros`, regardless of the session time zone."""
    epoch_micros = F.unix_micros(moment)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros)))


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    midnight_micros = F.unix_micros(floor_time(moment, DAY_MICROS))
    return F.date_from_unix_date(
        F.call_function("div", midnight_micros, F.lit(DAY_MICROS)).cast("int")
    )
