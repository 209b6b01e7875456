"""Numeric functions that handle nulls, NaN and infinities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    when,
)

from shiftline.functions.columns import ColumnOrName, all_of, as_column

_BUCKETS_PER_LOG_UNIT = 16


def is_finite(*values: ColumnOrName) -> Column:
    """Return whether all ``values`` are neither NaN nor infinite; a null value yields null."""
    return all_of(F.abs(value) < math.inf for value in values)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to cents so that comparisons do not depend on floating-point summation order."""
    return F.round(amount, 2)


def zero_if_null(value: ColumnOrName) -> Column:
    """Return ``value``, or 0 if it is null."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that satisfy ``where``; return 0 if there is nothing to sum."""
    return zero_if_null(
        F.sum(value if where is None else when(where, as_column(value)))
    )


def clamp_min(value: ColumnOrName, lower: float) -> Column:
    """Clamp ``value`` to a minimum of ``lower``; null becomes ``lower``."""
    return greatest(value, lit(lower))


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the bounds, as a double; null becomes ``lower`` and NaN ``upper``."""
    return least(clamp_min(value, float(lower)), lit(float(upper)))


def log_bucket(value: ColumnOrName) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``value``; each bucket spans about 6%."""
    signed_log = clamp(signum(value) * log1p(F.abs(value)), -1000, 1000)
    return floor(signed_log * _BUCKETS_PER_LOG_UNIT)
