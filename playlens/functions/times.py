"""Timestamp expressions that are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, unix_date, weekday

SATURDAY = 5


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal; plain `lit` would apply the system time zone."""
    return lit(None if timestamp is None else timestamp.isoformat()).cast(
        "timestamp_ntz"
    )


def days(count: int) -> Column:
    """Return an interval of `count` days."""
    return lit(count).cast("interval day")


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= SATURDAY


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours from the Unix epoch to the timestamp."""
    return unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(timestamp)
