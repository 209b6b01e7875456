"""Validation rules for staged rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, isnotnull

from shiftline.functions.columns import first_matching_name
from shiftline.functions.parsing import parse
from shiftline.functions.times import week_start
from shiftline.operators.validation import (
    cast_with_errors,
    is_inverted_interval,
    first_null_column,
    split_valid_rejects,
)
from shiftline.schemas import REQUIRED_FIELDS, TIMESTAMP, TYPED_FIELDS
from shiftline.sources.scratch import materialize

# Deduplication keys. A trip ID is unique within its start week, unless a load uses the global key.
WEEKLY_KEY = ("trip_id", "trip_week")
GLOBAL_KEY = ("trip_id",)

# Uniquely identifies a staged row. Also the sort key for batches with no arrival time.
STAGED_ROW_KEY = ("batch_id", "row_no")


def is_reject() -> Column:
    """Check whether a raw row is missing a required ID or timestamp, or ends before it starts."""
    is_inverted = is_inverted_interval(
        parse("trip_start", TIMESTAMP), parse("trip_end", TIMESTAMP)
    )
    return first_null_column(REQUIRED_FIELDS).isNotNull() | is_inverted


def validate_rows(
    staged: DataFrame, fields: Mapping[str, str] = TYPED_FIELDS
) -> DataFrame:
    """Cast ``fields``, which must include both trip timestamps, and validate the staged rows.

    Adds ``trip_week`` and the validation results ``missing_column``, ``unreadable_column`` and
    ``inverted``. ``rejected`` equals :func:`is_reject`. ``reason`` is the first of 'missing',
    'unreadable' and 'inverted' that applies, or null for a valid row, and ``bad_column`` is
    the first missing field or, if there is none, the first unparseable one.
    """
    has_missing_field = isnotnull("missing_column")
    is_inverted = col("inverted")
    has_cast_error = isnotnull("unreadable_column")
    typed = cast_with_errors(
        staged.withColumn("missing_column", first_null_column(REQUIRED_FIELDS)), fields
    )
    return typed.withColumn(
        "inverted", is_inverted_interval("trip_start", "trip_end")
    ).withColumns(
        {
            "trip_week": week_start("trip_start"),
            "rejected": has_missing_field | is_inverted,
            "reason": first_matching_name(
                {
                    "missing": has_missing_field,
                    "unreadable": has_cast_error,
                    "inverted": is_inverted,
                }
            ),
            "bad_column": coalesce("missing_column", "unreadable_column"),
        }
    )


def check_once(staged: DataFrame) -> DataFrame:
    """Materialize :func:`validate_rows` in a scratch table, as rereading is cheaper than reparsing.

    Invalid rows keep their original strings in ``raw`` for :func:`restore_raw_fields`.
    """
    validated = validate_rows(staged.withColumn("raw", array(*TYPED_FIELDS)))
    return materialize(
        validated.withColumn("raw", expr("IF(reason IS NULL, NULL, raw)"))
    )


def restore_raw_fields(invalid_rows: DataFrame) -> DataFrame:
    """Restore the original string values of invalid rows from :func:`check_once`."""
    raw_exprs = (f"raw[{index}] AS {name}" for index, name in enumerate(TYPED_FIELDS))
    return invalid_rows.drop(*TYPED_FIELDS).selectExpr("*", *raw_exprs).drop("raw")


def split_valid_invalid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`check_once` into typed valid rows and raw invalid rows."""
    valid_rows, invalid_rows = split_valid_rejects(validated, isnotnull("reason"))
    return valid_rows, restore_raw_fields(invalid_rows)
