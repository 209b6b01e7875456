"""DuckDB SQL that computes the final result of each streaming query from the full input."""

from shiftline.plans.ingest.sql import (
    INTAKE_LOAD_CTES,
    HAS_STATUS_SUFFIX,
    HAS_WRONG_FIELD_COUNT,
    RIDE_COLUMNS_SQL,
    validated_rows_sql,
)
from shiftline.plans.reports.sql import WEEKLY_TOP_SHIFTS
from shiftline.plans.shifts.sql import sessionized_trips_sql, shifts_subquery

TRIPS_FROM_INTAKE = f"""
WITH {INTAKE_LOAD_CTES} SELECT {RIDE_COLUMNS_SQL}, trip_week, batch_id AS file_id, row_no AS line_no FROM inserted"""

MARKED_ATTEMPTS = f"""
WITH files AS (
    SELECT file_id, path, arrived_at,
        if(bool_or(line_no != 1 AND {HAS_WRONG_FIELD_COUNT}), 'failed', 'staged') AS status,
        count(*) FILTER (line_no != 1) AS n_records, n_records + sign(count(line)) AS n_lines
    FROM (SELECT DISTINCT * FROM intake_files) LEFT JOIN intake_lines USING (file_id)
    WHERE NOT {HAS_STATUS_SUFFIX} GROUP BY file_id, path, arrived_at),
attempts AS (
    SELECT *, 1 AS attempt FROM files
    UNION ALL
    SELECT *, 2 FROM files WHERE path LIKE '%.csv'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) = 1)
SELECT file_id, attempt, path,
    if(path LIKE '%.csv', path[:-4] || status || '.csv', path) AS marked_path, status, n_lines,
    if(status = 'staged', n_records, 0) AS n_staged
FROM attempts"""

CLOSED_SHIFTS = f"""
WITH on_time AS (
    FROM trips
    QUALIFY (trip_start < max(trip_start) OVER (
        ORDER BY created_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) - INTERVAL 14 DAYS) IS NOT TRUE)
SELECT taxi_id, lo, hi, trip_count, shift_total FROM {shifts_subquery("on_time")}
WHERE hi < (SELECT max(trip_start) FROM trips) - INTERVAL 14 DAYS"""

LIVE_TOP_SHIFTS = f"""
SELECT shift_week, row_num, taxi_id, lo, trip_count::BIGINT AS trip_count, shift_total
FROM ({WEEKLY_TOP_SHIFTS})"""

TAXI_STATUS = f"""
WITH rides AS (
    SELECT *, qualifies AND lo = max(lo) OVER taxi AS counts,
        row_number() OVER (taxi ORDER BY trip_end DESC, trip_start DESC, trip_id DESC) AS age
    FROM {sessionized_trips_sql()} WINDOW taxi AS (PARTITION BY taxi_id))
SELECT taxi_id, count(*) AS n_trips, first(trip_id ORDER BY age) AS last_trip_id,
    max(trip_end) AS last_end, first(dropoff_community_area ORDER BY age) AS last_area,
    max(lo) AS current_lo, count(*) FILTER (counts) AS current_trips,
    coalesce(sum(trip_total) FILTER (counts), 0) AS current_total
FROM rides GROUP BY taxi_id"""

AREA_DEMAND = """
SELECT pickup_community_area AS pickup_area,
    time_bucket(INTERVAL 15 MINUTES, trip_start) - to_minutes(back) AS window_start,
    count(*) AS pickups, sum(trip_total) AS total
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM trips)
WHERE pickup_area IS NOT NULL GROUP BY ALL"""

FIRST_VALID_VERSIONS = f"""
SELECT trip_id, trip_week, taxi_id, t_trip_start AS trip_start, t_trip_end AS trip_end,
    t_trip_total AS trip_total, batch_id, row_no
FROM {validated_rows_sql()} WHERE sound
QUALIFY row_number() OVER (PARTITION BY trip_id, trip_week ORDER BY batch_id, row_no) = 1"""

BATCH_ALERTS = f"""
SELECT *, sum(n_bad) OVER recent / sum(n_rows) OVER recent AS recent_share,
    coalesce(n_bad >= 3 AND n_bad * sum(n_rows) OVER recent > 2 * n_rows * sum(n_bad) OVER recent,
             false) AS alert
FROM (SELECT batch_id, count(*) AS n_rows, count(*) FILTER (NOT sound) AS n_bad
      FROM {validated_rows_sql()} GROUP BY batch_id)
WINDOW recent AS (ORDER BY batch_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""
