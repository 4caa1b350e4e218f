"""Column expressions for calendar periods."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date or timestamp falls in ``year``.

    A half-open range on the raw column allows predicate pushdown and includes all of
    31 December when the column is a timestamp.
    """
    return (date_col >= F.lit(date(year, 1, 1))) & (
        date_col < F.lit(date(year + 1, 1, 1))
    )


def utc_timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal, converting timezone-aware values to UTC."""
    timestamp = datetime.fromisoformat(str(timestamp))
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_index(date_col: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in
    the daylight saving time gap.
    """
    day_and_hour = (
        F.year(timestamp),
        F.month(timestamp),
        F.dayofmonth(timestamp),
        F.hour(timestamp),
    )
    return F.make_timestamp_ntz(*day_and_hour, F.lit(0), F.lit(0))
