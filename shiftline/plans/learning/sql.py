"""DuckDB reference SQL for the rows each ML query returns, excluding the predictions."""

from shiftline.plans.shifts.sql import sessionized_trips_sql, shifts_subquery
from shiftline.schemas import DROPOFF_COORDINATES, PICKUP_COORDINATES

_IS_HOLDOUT = "trip_start >= TIMESTAMP '2025-01-06'"
_HAS_COORDINATES = " AND ".join(
    f"isfinite({name})" for name in (*PICKUP_COORDINATES, *DROPOFF_COORDINATES)
)

TOTALS_TO_PREDICT = f"""
SELECT trip_id, trip_start, trip_total FROM trips
WHERE trip_seconds > 0 AND trip_miles > 0 AND isfinite(trip_miles)
    AND ({_IS_HOLDOUT} OR isfinite(trip_total) IS NOT TRUE)"""

SECONDS_TO_PREDICT = f"""
SELECT trip_id, trip_start, trip_seconds FROM trips
WHERE trip_seconds > 0 AND {_HAS_COORDINATES} AND {_IS_HOLDOUT}"""

TIPS_TO_PREDICT = f"""
SELECT trip_id, trip_start, tips > 0 AS tipped FROM trips WHERE isfinite(tips) AND {_IS_HOLDOUT}"""

SHIFT_ENDS_TO_PREDICT = f"""
SELECT trip_id, trip_start, taxi_id,
    lead(trip_id) OVER (PARTITION BY taxi_id, lo ORDER BY trip_start, trip_end, trip_id) IS NULL
        AS is_last
FROM {sessionized_trips_sql()} QUALIFY {_IS_HOLDOUT}"""

SHIFTS_TO_CLUSTER = f"""
SELECT taxi_id, lo, trip_count, shift_total FROM {shifts_subquery()} WHERE isfinite(shift_total)"""

SHIFTS_TO_SCORE = f"""
SELECT taxi_id, lo, hi, trip_count, shift_seconds, shift_miles, shift_total FROM {shifts_subquery()}"""

PICKUPS_TO_FORECAST = """
WITH areas AS (
    SELECT DISTINCT pickup_community_area AS pickup_area FROM trips
    WHERE pickup_area IS NOT NULL AND trip_start < TIMESTAMP '2025-01-20'),
hours AS (
    SELECT pickup_area, TIMESTAMP '2025-01-20' + to_hours(unnest(range(168))) AS hour_start
    FROM areas)
SELECT pickup_area, hour_start, count(trip_id) AS pickups
FROM hours LEFT JOIN trips
    ON pickup_community_area = pickup_area AND date_trunc('hour', trip_start) = hour_start
GROUP BY ALL"""
