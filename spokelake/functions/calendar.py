"""Calendar arithmetic on dates and wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    current_timestamp,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    sequence,
    timestamp_seconds,
    to_date,
    transform,
    trunc,
    weekday,
    year,
)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would make the value time zone dependent."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(datetime(1970, 1, 1)) + (
        timestamp - timestamp_seconds(lit(0))
    )


def now() -> Column:
    """Return the query start time in UTC, so that DST transitions cannot reorder load timestamps."""
    return to_utc(current_timestamp())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def day_of(time: Column | str) -> Column:
    return to_date(time)


def month_of(time: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(time), "month")


def month_label(time: Column | str) -> Column:
    """Format the month as ``yyyyMM``."""
    return (year(time) * 100 + month(time)).cast("string")


def month_number(time: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return year(time) * 12 + month(time) - 1


def is_weekend(time: Column | str) -> Column:
    return weekday(time) >= 5


def slot_start(time: Column | str, minutes: int) -> Column:
    """Floor ``time`` to the start of its time bucket. Buckets are ``minutes`` long and restart at midnight."""
    minute_of_day = hour(time) * 60 + minute(time)
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def month_labels(first_month: str, last_month: str) -> Column:
    """Return an array of the ``yyyyMM`` months in the inclusive range; empty if the range is reversed."""
    start, end = (
        datetime.strptime(label, "%Y%m").date() for label in (first_month, last_month)
    )
    if end < start:
        return array().cast("array<string>")
    return transform(
        sequence(lit(start), lit(end), expr("INTERVAL 1 MONTH")), month_label
    )
