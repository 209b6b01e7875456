"""High-water mark helpers for incremental processing."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftline.functions.times import timestamp


def high_water_mark(df: DataFrame, column: str) -> datetime | None:
    """Return the latest timestamp in ``column``, or None if ``df`` is empty."""
    return df.agg(F.max(column)).first()[0]


def incremental_filter(
    df: DataFrame,
    column: str,
    after: datetime | None = None,
    up_to: datetime | None = None,
) -> DataFrame:
    """Filter to rows with ``after < column <= up_to``. A bound of None is ignored."""
    if after is not None:
        df = df.filter(col(column) > timestamp(after))
    if up_to is not None:
        df = df.filter(col(column) <= timestamp(up_to))
    return df
