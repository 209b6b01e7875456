"""Audit files and staged rows before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    equal_null,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullifzero,
    struct,
    transform,
    when,
    zip_with,
)

from shiftline.functions.columns import first_matching_name, alias_columns
from shiftline.functions.numbers import is_finite, sum_or_zero
from shiftline.functions.parsing import parse
from shiftline.functions.times import week_start
from shiftline.operators.intervals import measure_aggregates
from shiftline.operators.keyed import find_match_candidates
from shiftline.plans.ingest.layout import (
    HEADER_LINE,
    header_names,
    is_ragged,
    names_every_field,
)
from shiftline.plans.ingest.rules import (
    STAGED_ROW_KEY,
    WEEKLY_KEY,
    check_once,
    validate_rows,
    split_valid_invalid,
)
from shiftline.schemas import RIDE_FIELDS, TIME_FIELDS, TIMESTAMP
from shiftline.sources.scratch import materialize

_NUMBER_TYPES = ("int", "bigint", "double")


def _fields_of_type(data_type: str) -> list[str]:
    return [name for name, field_type in RIDE_FIELDS.items() if field_type == data_type]


def cast_errors(staged: DataFrame) -> DataFrame:
    """Return one row per staged value that cannot be cast to its target type."""
    errors = concat(
        *(_cast_error_array(data_type) for data_type in (TIMESTAMP, *_NUMBER_TYPES))
    )
    exploded = staged.select(*STAGED_ROW_KEY, "source", inline(array_compact(errors)))
    return exploded.select(
        *STAGED_ROW_KEY, "column_name", "source", "wanted_type", "raw_value"
    )


def _cast_error_array(data_type: str) -> Column:
    """Build an array with one entry per field of ``data_type``: its cast error, or null if none."""
    names = _fields_of_type(data_type)

    def build_error(raw_value: Column, index: Column) -> Column:
        details = struct(
            get(lit(names), index).alias("column_name"),
            lit(data_type.removesuffix("_ntz")).alias("wanted_type"),
            raw_value.alias("raw_value"),
        )
        return when(
            raw_value.isNotNull() & parse(raw_value, data_type).isNull(), details
        )

    return transform(array(*names), build_error)


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile nulls, cast errors, cardinality and range per field, parsing distinct values once."""
    name = col("column_name")
    raw_value = col("text")
    numeric_casts = (
        when(name.isin(_fields_of_type(data_type)), parse(raw_value, data_type))
        for data_type in _NUMBER_TYPES
    )
    is_parseable = (
        when(name.isin(_fields_of_type("string")), True)
        .when(name.isin(*TIME_FIELDS), parse(raw_value, TIMESTAMP).isNotNull())
        .otherwise(isnotnull("number"))
    )
    finite_value = when(is_finite("number"), col("number"))
    counts = {
        "n_null": sum_or_zero("count", raw_value.isNull()),
        "n_empty": sum_or_zero("count", raw_value == ""),
        "n_unreadable": sum_or_zero("count", raw_value.isNotNull() & ~is_parseable),
        "n_distinct": count(raw_value),
    }
    profile = (
        staged.unpivot([], [*RIDE_FIELDS], "column_name", "text")
        .groupBy(name, raw_value)
        .count()
        .withColumn("number", coalesce(*numeric_casts))
        .groupBy(name)
        .agg(
            *alias_columns(counts),
            F.max(length(raw_value)).alias("max_length"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    all_fields = staged.sparkSession.tvf.explode(lit([*RIDE_FIELDS])).toDF(
        "column_name"
    )
    return all_fields.join(profile, "column_name", "left").fillna(0, [*counts])


def count_reject_reasons(staged: DataFrame) -> DataFrame:
    """Count the rows failing each validation rule per source file; a row may fail several."""
    null_checks = {
        "no_trip_id": isnull("trip_id"),
        "no_taxi_id": isnull("taxi_id"),
        "no_start": isnull("trip_start"),
        "no_end": isnull("trip_end"),
    }
    counts = {
        "n_rows": count("*"),
        **{rule: count_if(rule) for rule in (*null_checks, "inverted")},
        "n_bad": count_if("rejected"),
    }
    return (
        validate_rows(staged.withColumns(null_checks), TIME_FIELDS)
        .groupBy("source", "batch_id")
        .agg(*alias_columns(counts))
        .groupBy("source")
        .agg(
            count("*").alias("n_batches"),
            *measure_aggregates(dict.fromkeys(counts, "sum")),
        )
        .withColumn("bad_share", expr("n_bad / n_rows"))
    )


def detect_header_drift(notifications: DataFrame, lines: DataFrame) -> DataFrame:
    """Check each file's header and field counts against the schema, since loading does not."""
    expected = lit([*RIDE_FIELDS])
    actual = col("names")
    header_checks = {
        "match": actual == expected,
        "reordered": names_every_field(actual),
    }
    first_mismatch = array_position(zip_with(actual, expected, equal_null), False)
    is_header = col("line_no") == HEADER_LINE
    headers = (
        lines.filter(is_header)
        .withColumn("names", header_names())
        .select(
            "file_id",
            first_matching_name(header_checks).otherwise("foreign").alias("verdict"),
            nullifzero(first_mismatch).cast("int").alias("first_difference"),
        )
    )
    line_stats = (
        lines.filter(~is_header)
        .withColumn("ragged_no", when(is_ragged(), col("line_no")))
        .groupBy("file_id")
        .agg(
            count("*").alias("n_data_lines"),
            count("ragged_no").alias("n_ragged"),
            F.min("ragged_no").alias("first_ragged"),
        )
    )
    return (
        notifications.select("file_id", "path")
        .distinct()
        .join(headers, "file_id", "left")
        .join(line_stats, "file_id", "left")
        .fillna({"verdict": "empty", "n_data_lines": 0, "n_ragged": 0})
    )


def find_lost_corrections(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Find valid staged rows that would be skipped as duplicates but differ from the stored trip."""
    trip_struct = struct(*RIDE_FIELDS)
    staged_candidates, stored_candidates = find_match_candidates(
        staged, trips, ["trip_id"]
    )
    valid_rows, _ = split_valid_invalid(check_once(staged_candidates))
    stored = stored_candidates.select(
        "trip_id", week_start("trip_start").alias("trip_week"), trip_struct.alias("old")
    )
    changed_fields = (
        when(~equal_null(name, f"old.{name}"), name) for name in RIDE_FIELDS
    )
    return (
        valid_rows.join(stored, list(WEEKLY_KEY))
        .filter(trip_struct != col("old"))
        .select(
            *STAGED_ROW_KEY,
            "trip_id",
            col("old.trip_start").alias("stored_start"),
            concat_ws(",", *changed_fields).alias("changed"),
            col("old.trip_total").alias("stored_total"),
            col("trip_total").alias("staged_total"),
        )
    )


def recovery_status(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Classify each trip id that has an invalid staged row as stored, resent or missing."""
    is_invalid = isnotnull("reason")
    rejected_trips = materialize(
        validate_rows(staged.filter("trip_id != ''"))
        .groupBy("trip_id")
        .agg(
            count_if(is_invalid).alias("n_bad"),
            bool_or(~is_invalid).alias("was_resent"),
            F.min(when(is_invalid, struct(*STAGED_ROW_KEY, "source"))).alias(
                "first_bad"
            ),
        )
        .filter("n_bad > 0")
    )
    stored_counts = (
        trips.join(rejected_trips, "trip_id", "left_semi").groupBy("trip_id").count()
    )
    status = first_matching_name(
        {"stored": isnotnull("count"), "resent": col("was_resent")}
    )
    return rejected_trips.join(stored_counts, "trip_id", "left").select(
        "trip_id",
        "n_bad",
        col("first_bad.batch_id").alias("first_batch_id"),
        col("first_bad.source").alias("first_source"),
        status.otherwise("missing").alias("status"),
    )
