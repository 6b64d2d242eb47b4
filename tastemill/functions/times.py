"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. A plain literal would be interpreted in the system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def span(duration: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def calendar_date(time_column: str) -> Column:
    """Cast a timestamp to a date."""
    return F.col(time_column).cast("date")


def truncate_to_hour(time_column: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return calendar_date(time_column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_column)
    )


def truncate_to_week(time_column: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(calendar_date(time_column), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")
