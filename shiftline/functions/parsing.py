"""Strict timestamp and number parsers; malformed input yields null instead of raising.

Spark's built-in casts are too lenient (``1.5d`` as a double, a bare year as a timestamp), so each
cast is guarded by a regex for the accepted source formats.
"""

import math
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    replace,
    substring,
    substring_index,
    trim,
    when,
)

from shiftline.functions.columns import ColumnOrName, as_column
from shiftline.schemas import TIMESTAMP

# Accepted timestamp and number formats.
_YEAR = r"(?!0000)\d{4}"
_MONTH_FIRST = rf"\d\d?/\d\d?/{_YEAR} (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
_YEAR_FIRST = _YEAR + r"-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_INTEGER = r"[+-]?\d+"
_DOUBLE = r"(?i)[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|infinity)"


def parse(text: ColumnOrName, data_type: str) -> Column:
    """Trim ``text`` and parse it as a timestamp_ntz, int, bigint or double."""
    return parse_trimmed(trim(text), data_type)


def parse_trimmed(trimmed: Column, data_type: str) -> Column:
    """Parse text that is already trimmed; see :func:`parse`."""
    parsed = trimmed.try_cast(data_type)
    if data_type == TIMESTAMP:
        month_first = when(trimmed.contains("/"), parse_month_first(trimmed))
        return month_first.when(_matches_pattern(trimmed, _YEAR_FIRST), parsed)
    if data_type in ("int", "bigint"):
        return when(_matches_pattern(trimmed, _INTEGER), parsed)
    if data_type == "double":
        # Signed NaN is the only accepted format that the cast rejects.
        return when(_matches_pattern(trimmed, _DOUBLE), coalesce(parsed, lit(math.nan)))
    raise ValueError(f"text cannot be read as {data_type}")


def parse_month_first(text: ColumnOrName) -> Column:
    """Strictly parse ``M/D/YYYY h:mm:ss AM`` or ``PM``; case-insensitive, zero padding optional.

    Spark's format-based parsers either raise on a date like 30 February or apply the session time
    zone, so the text is rearranged for a plain cast and the AM/PM offset is applied afterwards.
    """
    text = as_column(text)
    year = substring_index(substring_index(text, " ", 1), "/", -1)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    time_part = substring_index(substring_index(text, " ", 2), " ", -1)
    base_ts = concat(year, lit("-"), month_and_day, lit(" "), time_part).try_cast(
        TIMESTAMP
    )
    is_pm = substring(text, -2, 1).isin("P", "p")
    is_twelve = text.contains(" 12:")
    half_days = is_pm.cast("int") - is_twelve.cast("int")
    return when(
        _matches_pattern(text, _MONTH_FIRST), base_ts + half_days * timedelta(hours=12)
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
