"""Exact reference queries for the sketch estimates, in DuckDB SQL over the input datasets."""

from shiftline.plans.ingest.sql import validated_rows_sql
from shiftline.plans.shifts.sql import week

ACTIVE_TAXIS = f"""
SELECT ['week_area', 'week', 'area', 'all'][grouping(trip_week, pickup_area) + 1] AS grain,
    trip_week, pickup_area, count(*) AS n_trips, count(DISTINCT taxi_id) AS n_taxis
FROM (SELECT *, {week("trip_start")} AS trip_week, pickup_community_area AS pickup_area FROM trips)
WHERE pickup_area IS NOT NULL GROUP BY CUBE (trip_week, pickup_area) HAVING count(*) > 0"""

ROLLING_FLEET = """
SELECT d.company, trip_day, count(*) AS trips_28d, count(DISTINCT taxi_id) AS taxis_28d
FROM (SELECT DISTINCT company, trip_start::DATE AS trip_day FROM trips) d
JOIN trips t ON t.company = d.company AND trip_start::DATE BETWEEN trip_day - 27 AND trip_day
GROUP BY ALL"""

STAGED_KEYS_STORED = f"""
SELECT batch_id, row_no, s.trip_id, trip_week, t.trip_id IS NOT NULL AS is_stored
FROM {validated_rows_sql()} s
LEFT JOIN trips t ON t.trip_id = s.trip_id AND {week("t.trip_start")} = trip_week
WHERE s.trip_id IS NOT NULL AND trip_week IS NOT NULL"""
