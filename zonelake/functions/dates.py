"""Date and timestamp expressions that do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def first_of_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def month_bucket(timestamp: ColumnOrName) -> Column:
    """Return midnight on the first day of the month as a ``timestamp_ntz``."""
    return first_of_month(timestamp).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from one ``timestamp_ntz`` to another."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per date in the inclusive range; none if it is empty or a bound is null."""
    return F.explode(F.when(as_column(start) <= as_column(end), F.sequence(start, end)))


def explode_month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per month between two first-of-month dates, inclusive."""
    months = F.months_between(end, start).cast("int")
    offsets = F.when(months >= 0, F.sequence(F.lit(0), months))
    return F.explode(F.transform(offsets, lambda offset: F.add_months(start, offset)))


def is_weekend(date: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= 5
