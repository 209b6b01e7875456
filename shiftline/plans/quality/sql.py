"""Expected results of the data quality audits, as DuckDB SQL over the input datasets."""

from shiftline.plans.ingest.sql import (
    FILE_LEDGER,
    HEADER_NAMES,
    HAS_WRONG_FIELD_COUNT,
    TYPED_RIDE_COLUMNS_SQL,
    validated_rows_sql,
)
from shiftline.plans.reports.sql import top_shifts_sql
from shiftline.plans.shifts.sql import QUALIFIES, week
from shiftline.schemas import RIDE_FIELDS, TIME_FIELDS, TYPED_FIELDS


def _column_profile_sql(name: str) -> str:
    value_col = f"t_{name}" if name in TYPED_FIELDS else name
    numeric_expr = f"{value_col if name in TYPED_FIELDS and name not in TIME_FIELDS else 'NULL'}::DOUBLE"
    return f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
    count(*) FILTER ({name} = '') AS n_empty, count({name}) - count({value_col}) AS n_unreadable,
    count(DISTINCT {name}) AS n_distinct, max(length({name}))::INT AS max_length,
    min({numeric_expr}) FILTER (isfinite({numeric_expr})) AS min_value,
    max({numeric_expr}) FILTER (isfinite({numeric_expr})) AS max_value
FROM staged"""


_WITH_STAGED = f"WITH staged AS MATERIALIZED {validated_rows_sql()}"

CAST_ERRORS = _WITH_STAGED + " UNION ALL ".join(
    f"""
SELECT batch_id, row_no, '{name}' AS column_name, source,
    '{data_type.removesuffix("_ntz")}' AS wanted_type, {name} AS raw_value
FROM staged WHERE {name} IS NOT NULL AND t_{name} IS NULL"""
    for name, data_type in TYPED_FIELDS.items()
)

COLUMN_PROFILE = _WITH_STAGED + " UNION ALL ".join(
    map(_column_profile_sql, RIDE_FIELDS)
)

REJECT_REASONS = f"""
SELECT source, count(DISTINCT batch_id) AS n_batches, count(*) AS n_rows,
    n_rows - count(trip_id) AS no_trip_id, n_rows - count(taxi_id) AS no_taxi_id,
    n_rows - count(trip_start) AS no_start, n_rows - count(trip_end) AS no_end,
    count(*) FILTER (inverted) AS inverted, count(*) FILTER (rejected) AS n_bad,
    n_bad / n_rows AS bad_share
FROM {validated_rows_sql()} GROUP BY source"""

HEADER_DRIFT = f"""
WITH headers AS (
    SELECT file_id, {list(RIDE_FIELDS)} AS wanted, {HEADER_NAMES} AS found
    FROM intake_lines WHERE line_no = 1),
shapes AS (
    SELECT f.file_id, path, count(line) AS n_data_lines, count(*) FILTER {HAS_WRONG_FIELD_COUNT} AS n_ragged,
        min(line_no) FILTER {HAS_WRONG_FIELD_COUNT} AS first_ragged
    FROM (SELECT DISTINCT * FROM intake_files) f
    LEFT JOIN intake_lines l ON l.file_id = f.file_id AND line_no != 1
    GROUP BY ALL)
SELECT file_id, path,
    CASE WHEN found IS NULL THEN 'empty' WHEN found = wanted THEN 'match'
         WHEN list_sort(found) = list_sort(wanted) THEN 'reordered' ELSE 'foreign' END AS verdict,
    [i FOR i IN range(1, 25) IF found[i] IS DISTINCT FROM wanted[i]][1]::INT AS first_difference,
    n_data_lines, n_ragged, first_ragged
FROM shapes LEFT JOIN headers USING (file_id)"""

_CHANGED_FIELDS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)" for name in RIDE_FIELDS
)

LOST_CORRECTIONS = f"""
SELECT batch_id, row_no, s.trip_id, t.trip_start AS stored_start,
    concat_ws(',', {_CHANGED_FIELDS}) AS changed, t.trip_total AS stored_total,
    s.trip_total AS staged_total
FROM (SELECT batch_id, row_no, trip_week, {TYPED_RIDE_COLUMNS_SQL} FROM {validated_rows_sql()} WHERE sound) s
JOIN trips t ON t.trip_id = s.trip_id AND {week("t.trip_start")} = trip_week
WHERE changed != ''"""

RECOVERY_STATUS = f"""
{_WITH_STAGED}
SELECT trip_id, count(*) AS n_bad, min(batch_id) AS first_batch_id,
    first(source ORDER BY batch_id, row_no) AS first_source,
    CASE WHEN trip_id IN (SELECT trip_id FROM trips) THEN 'stored'
         WHEN trip_id IN (SELECT trip_id FROM staged WHERE sound) THEN 'resent'
         ELSE 'missing' END AS status
FROM staged WHERE NOT sound AND trip_id != '' GROUP BY trip_id"""

IDS_IN_SEVERAL_WEEKS = f"""
SELECT trip_id, count(*) AS n_rows, count(DISTINCT taxi_id) AS n_taxis,
    min(trip_start) AS first_start, max(trip_start) AS last_start,
    first(trip_start ORDER BY created_at, trip_start) AS original_start,
    coalesce(list_sum(list(trip_total ORDER BY created_at, trip_start)[2:]), 0) AS extra_total
FROM trips GROUP BY trip_id HAVING count(DISTINCT {week("trip_start")}) > 1"""

REKEYED_DUPLICATES = f"""
SELECT trip_id, trip_start, taxi_id, trip_total,
    first(trip_id) OVER (ride ORDER BY created_at, trip_id) AS original_trip_id,
    count(*) OVER ride AS n_copies
FROM trips WHERE {QUALIFIES}
WINDOW ride AS (PARTITION BY taxi_id, trip_start, trip_end, trip_seconds, trip_miles, trip_total)
QUALIFY row_number() OVER (ride ORDER BY created_at, trip_id) > 1"""

OVERLAP_COUNTS = """
WITH rides AS (FROM trips WHERE trip_start < trip_end)
SELECT a.trip_id, a.trip_start, a.trip_end, a.taxi_id, count(*) - 1 AS n_overlaps
FROM rides a JOIN rides b
    ON a.taxi_id = b.taxi_id AND a.trip_start < b.trip_end AND b.trip_start < a.trip_end
GROUP BY ALL HAVING count(*) > 1"""

INCONSISTENT_TRIPS = """
SELECT trip_id, trip_start, taxi_id,
    coalesce(abs(trip_total - (fare + coalesce(tips, 0) + coalesce(tolls, 0) + coalesce(extras, 0)))
             > 0.005, false) AS bad_total,
    coalesce(trip_seconds < 0 OR abs(trip_seconds - epoch(trip_end - trip_start)) > 900, false)
        AS bad_seconds,
    coalesce(trip_seconds > 0 AND trip_miles * 3600 / trip_seconds > 100, false) AS bad_speed
FROM trips WHERE bad_total OR bad_seconds OR bad_speed"""

TOP_VETTED_SHIFTS = f"""
WITH suspects AS (
    SELECT trip_id, trip_start, true AS is_suspect FROM ({REKEYED_DUPLICATES})
    UNION SELECT trip_id, trip_start, true FROM ({INCONSISTENT_TRIPS})),
vetted AS (
    SELECT * REPLACE (if(is_suspect, NULL, trip_total) AS trip_total)
    FROM trips LEFT JOIN suspects USING (trip_id, trip_start))
{top_shifts_sql("vetted")}"""

ARRIVAL_PROFILE = f"""
SELECT *, sum(n_trips) OVER (PARTITION BY trip_week ORDER BY weeks_late)
    / sum(n_trips) OVER (PARTITION BY trip_week) AS arrived_share
FROM (
    SELECT {week("trip_start")} AS trip_week,
        (date_diff('day', {week("trip_start")}, {week("created_at")}) // 7)::INT AS weeks_late,
        count(*) AS n_trips, count(DISTINCT created_at) AS n_loads, sum(trip_total) AS total
    FROM trips GROUP BY ALL)"""

LINKED_TAXI_IDS = """
WITH RECURSIVE reports AS (
    FROM (SELECT trip_id, taxi_id FROM trips UNION SELECT trip_id, taxi_id FROM staged_trips)
    WHERE trip_id != '' AND taxi_id != ''),
links AS (
    SELECT DISTINCT a.taxi_id, b.taxi_id AS other
    FROM reports a JOIN reports b ON a.trip_id = b.trip_id AND a.taxi_id != b.taxi_id),
reached AS (
    FROM links UNION SELECT r.taxi_id, l.other FROM reached r JOIN links l ON l.taxi_id = r.other)
SELECT taxi_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY taxi_id"""

WEEKLY_COVERAGE = rf"""
WITH named AS (
    SELECT *, regexp_extract(path,
        '(?s)^(.*/|)trips-([1-9]\d{{3}})-week-([1-9]\d?)(?:\.staged|\.failed)?\.csv$',
        ['folder', 'year', 'week']) AS name
    FROM ({FILE_LEDGER})
    JOIN (SELECT DISTINCT file_id, arrived_at FROM intake_files) USING (file_id)),
weekly AS MATERIALIZED (
    SELECT *, name.folder AS folder, {week("make_date(try_cast(name.year AS INT), 1, 4)")}
        + to_weeks(try_cast(name.week AS INT) - 1) AS week_start
    FROM named WHERE week(week_start) = try_cast(name.week AS INT)),
due AS (
    SELECT folder, unnest(generate_series(
        min(week_start), (SELECT max(week_start) FROM weekly), INTERVAL 7 DAYS)) AS week_start
    FROM weekly GROUP BY folder)
SELECT folder, week_start, count(file_id) AS n_files, min(arrived_at) AS first_arrival, CASE
        WHEN bool_or(status = 'loaded') THEN 'loaded'
        WHEN bool_or(path LIKE '%.staged.csv') THEN 'marked'
        WHEN n_files > 0 THEN 'failed' ELSE 'missing' END AS status
FROM due LEFT JOIN weekly USING (folder, week_start) GROUP BY folder, week_start"""
