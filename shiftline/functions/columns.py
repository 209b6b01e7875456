"""Helpers for aliasing and combining columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first true condition's name, or null; chain ``.otherwise(...)`` for a default."""
    (first_name, first_condition), *remaining = conditions.items()
    case_expr = when(first_condition, first_name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters and joins do not re-evaluate it.

    Predicate pushdown inlines a projection's expressions into the filter, but stops at a generator.
    """
    return explode(array(expr))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))
