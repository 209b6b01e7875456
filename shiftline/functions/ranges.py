"""Half-open time ranges ``[lo, hi)``, each represented as a pair of timestamp columns."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, sequence

from shiftline.functions.columns import ColumnOrName, as_column
from shiftline.functions.times import day_number

Range = tuple[ColumnOrName, ColumnOrName]


def overlaps(left: Range, right: Range) -> Column:
    """Return whether two ranges overlap; adjacent ranges do not."""
    left_lo, left_hi, right_lo, right_hi = map(as_column, (*left, *right))
    return (left_lo < right_hi) & (right_lo < left_hi)


def range_contains(bounds: Range, ts: ColumnOrName) -> Column:
    """Return whether ``ts`` falls within the range."""
    lo, hi, ts = map(as_column, (*bounds, ts))
    return (lo <= ts) & (ts < hi)


def range_union(left: Range, right: Range) -> tuple[Column, Column]:
    """Return the bounds of the smallest range that covers both; a null range is ignored."""
    return least(left[0], right[0]), greatest(left[1], right[1])


def days_spanned(bounds: Range) -> Column:
    """Return an array of epoch days from the lower bound to the upper bound, inclusive."""
    return sequence(day_number(bounds[0]), day_number(bounds[1]))
