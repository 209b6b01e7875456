"""Calendar arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    floor,
    to_date,
    trunc,
    unix_date,
    weekofyear,
    year,
)

from shiftline.functions.columns import ColumnOrName, as_column
from shiftline.schemas import TIMESTAMP

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# A Monday midnight before any real date, so buckets align with weeks and indices are non-negative.
_BUCKET_ORIGIN = datetime(1, 1, 1)


def timestamp(moment: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; ``lit`` would attach the local time zone."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def week_start_date(moment: ColumnOrName) -> Column:
    """Return the start date of the week containing ``moment``."""
    return trunc(moment, "week")


def week_start(moment: ColumnOrName) -> Column:
    """Return Monday 00:00 of the week containing ``moment``."""
    return week_start_date(moment).cast(TIMESTAMP)


def iso_year(moment: ColumnOrName) -> Column:
    """Return the ISO week-numbering year of ``moment``, i.e. the year of that week's Thursday."""
    return year(date_add(week_start_date(moment), 3))


def iso_week(moment: ColumnOrName) -> Column:
    """Return the ISO week number, from 1 to 53."""
    return weekofyear(moment)


def day_number(moment: ColumnOrName) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(to_date(moment))


def time_bucket(moment: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the bucket containing ``moment``; ``width`` must be whole seconds."""
    seconds = (as_column(moment) - timestamp(_BUCKET_ORIGIN)).cast("bigint")
    return floor(seconds / width.total_seconds())


def time_bucket_start(bucket: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a bucket produced by :func:`time_bucket`."""
    return timestamp(_BUCKET_ORIGIN) + as_column(bucket) * width


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from ``start`` to ``end`` as a double."""
    return seconds_between(start, end) / HOUR.total_seconds()
