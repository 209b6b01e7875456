"""Edge-case tests for column functions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import lit, struct
from shiftline.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from shiftline.functions.numbers import log_bucket
from shiftline.functions.parsing import parse
from shiftline.functions.times import (
    HOUR,
    time_bucket_start,
    iso_week,
    iso_year,
    time_bucket,
    week_start,
)
from shiftline.schemas import TIMESTAMP
from tests.rows import create_df

PARSE_CASES = {
    TIMESTAMP: {
        "12/30/2024 12:00:00 AM": datetime(2024, 12, 30),
        "12/30/2024 12:12:12 PM": datetime(2024, 12, 30, 12, 12, 12),
        " 1/5/2024 1:12:03 pm ": datetime(2024, 1, 5, 13, 12, 3),
        "03/10/2024 02:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.000001": datetime(2024, 2, 29, 23, 59, 59, 1),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        **dict.fromkeys(["", "n/a", "2024", "2024-01-01", "2024-1-1 00:00:00"]),
        **dict.fromkeys(
            ["2/30/2024 1:00:00 AM", "1/1/2024 0:00:00 AM", "1/1/2024 13:00:00 PM"]
        ),
        **dict.fromkeys(
            ["2024-01-01 24:00:00", "2024-01-01 00:00:00Z", "2024-01-01 00:00:00\n"]
        ),
    },
    "int": {
        " +007 ": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["", "12.5", "2147483648", "1e3", "\t1", "\N{ARABIC-INDIC DIGIT ONE}"]
        ),
    },
    "bigint": {"2147483648": 2**31, "9223372036854775808": None},
    "double": {
        ".5": 0.5,
        "7.": 7.0,
        "1.2E+01": 12.0,
        "-INFINITY": -math.inf,
        "+nan": math.nan,
        **dict.fromkeys(["", ".", "1.5d", "0x1p3", "inf", "1,204.50", "$14.25", "1e"]),
    },
}


def evaluate(spark, expression: Column, values, data_type: str = "string") -> list:
    """Evaluate ``expression`` over a ``value`` column and return the results in input order."""
    df = create_df(spark, enumerate(values), {"no": "int", "value": data_type})
    return [result for _, result in sorted(df.select("no", expression).collect())]


def reference_csv_split(line: str) -> list[str | None] | None:
    """Split a CSV line character by character; return ``None`` for an unterminated quote."""
    fields, in_quotes, previous = [None], False, ""
    for character in line:
        if character == '"':
            is_escaped_quote = previous == '"' and not in_quotes
            fields[-1] = (fields[-1] or "") + ('"' if is_escaped_quote else "")
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            fields.append(None)
        else:
            fields[-1] = (fields[-1] or "") + character
        previous = character
    return None if in_quotes else fields


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_accepts_only_supported_formats(spark, kind):
    actual = evaluate(spark, parse("value", kind), PARSE_CASES[kind])
    assert repr(dict(zip(PARSE_CASES[kind], actual))) == repr(PARSE_CASES[kind])


def test_weeks_follow_the_iso_calendar(spark):
    timestamps = [
        datetime(2024, 12, 29, 23, 59),
        datetime(2024, 12, 30),
        datetime(2021, 1, 3),
    ]
    week = struct(iso_year("value"), iso_week("value"), week_start("value"))
    assert evaluate(spark, week, timestamps, TIMESTAMP) == [
        (2024, 52, datetime(2024, 12, 23)),
        (2025, 1, datetime(2024, 12, 30)),
        (2020, 53, datetime(2020, 12, 28)),
    ]


def test_time_buckets_align_to_the_hour_for_edge_case_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2),
        datetime.max,
    ]
    hours = evaluate(
        spark,
        time_bucket_start(time_bucket("value", HOUR), HOUR),
        timestamps,
        TIMESTAMP,
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_log_buckets_are_non_decreasing(spark):
    sorted_values = [
        -math.inf,
        -1e300,
        -3.0,
        -0.0,
        0.0,
        1e-9,
        5.0,
        1e300,
        math.inf,
        math.nan,
    ]
    buckets = evaluate(spark, log_bucket("value"), sorted_values, "double")
    assert buckets == sorted(buckets)


def test_distances_along_the_equator(spark):
    zero = lit(0.0)
    miles = great_circle_miles((zero, zero), (zero, "value"))
    half_circumference = math.pi * EARTH_RADIUS_MILES
    expected = [0, half_circumference / 2, half_circumference]
    assert evaluate(spark, miles, [0.0, -90.0, 180.0], "double") == pytest.approx(
        expected
    )
