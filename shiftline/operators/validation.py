"""Validate rows, cast string columns, and split valid rows from rejects."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    isnotnull,
    isnull,
    raise_error,
    transform,
    trim,
)

from shiftline.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_name,
    is_true,
)
from shiftline.functions.parsing import parse_trimmed


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column in ``columns``; empty strings are not null."""
    return first_matching_name({name: isnull(name) for name in columns})


def is_inverted_interval(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whether ``end`` is before ``start``; the result is never null."""
    return is_true(as_column(end) < as_column(start))


def cast_with_errors(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns in ``types`` and add ``unreadable_column``.

    Unparseable values become null, and ``unreadable_column`` names the first column that failed.
    Predicate pushdown duplicates the cast expressions in downstream filters, so write the result
    out before filtering it.
    """
    array_exprs, column_exprs = _build_cast_expressions(tuple(types.items()))
    return df.withColumns(array_exprs).withColumns(column_exprs).drop(*array_exprs)


@cache
def _build_cast_expressions(
    types: tuple[tuple[str, str], ...],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build casts using one array per data type, to keep query plans and generated code small."""
    names_by_type, values = defaultdict(list), {}
    for name, dtype in types:
        values[name] = get(f"_as_{dtype}", len(names_by_type[dtype]))
        names_by_type[dtype].append(name)
    array_exprs = {
        f"_as_{dtype}": _parse_columns(names, dtype)
        for dtype, names in names_by_type.items()
    }
    cast_failures = {
        name: isnotnull(name) & isnull(value) for name, value in values.items()
    }
    return array_exprs, {
        **values,
        "unreadable_column": first_matching_name(cast_failures),
    }


def _parse_columns(names: Sequence[str], dtype: str) -> Column:
    return transform(array(*map(trim, names)), lambda text: parse_trimmed(text, dtype))


def split_valid_rejects(
    df: DataFrame, is_invalid: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (valid, rejected); rows where ``is_invalid`` is null count as valid."""
    return df.filter(~is_true(is_invalid)), df.filter(is_invalid)


def assert_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy not-null check that fails any job that reads a null from ``columns``."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in columns
        }
    )
