"""DuckDB reference queries for the fleet analyses, run against the input datasets."""

from string import ascii_lowercase, ascii_uppercase

from shiftline.plans.shifts.sql import (
    QUALIFIES,
    sessionized_trips_sql,
    shifts_subquery,
    week,
)

_POSITIVE_DURATION_TRIPS = "(FROM trips WHERE trip_start < trip_end)"
_SHIFT_SPANS = f"(SELECT *, hi - INTERVAL 1 HOUR AS work_end FROM {shifts_subquery()})"


def great_circle_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return a SQL expression for the great-circle distance in miles between two points."""
    return f"""2 * 3958.8 * asin(sqrt(least(1, sin(radians({lat2} - {lat1}) / 2) ^ 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ^ 2)))"""


OCCUPIED_RANGES = f"""
SELECT *, epoch(lo - lag(hi) OVER (PARTITION BY taxi_id ORDER BY lo)) AS idle_seconds
FROM (SELECT taxi_id, lo, hi, count(*) AS n_trips FROM {sessionized_trips_sql(_POSITIVE_DURATION_TRIPS, "INTERVAL 0 HOUR")}
      GROUP BY ALL)"""

UTILIZATION = f"""
WITH parts AS (
    SELECT s.taxi_id, s.lo, s.hi, work_end, shift_total, b.lo AS busy_lo, b.hi AS busy_hi,
        lag(b.hi, 1, s.lo) OVER (PARTITION BY s.taxi_id, s.lo ORDER BY b.lo) AS free_since
    FROM {_SHIFT_SPANS} s LEFT JOIN ({OCCUPIED_RANGES}) b
        ON b.taxi_id = s.taxi_id AND s.lo <= b.lo AND b.lo < s.hi)
SELECT taxi_id, lo, hi, epoch(work_end - lo) AS span_seconds,
    coalesce(sum(epoch(busy_hi - busy_lo)), 0) AS occupied_seconds,
    greatest(max(epoch(busy_lo - free_since)), epoch(work_end - coalesce(max(busy_hi), lo)))
        AS longest_idle_seconds,
    occupied_seconds / nullif(span_seconds, 0) AS utilization,
    shift_total * 3600 / nullif(span_seconds, 0) AS total_per_hour
FROM parts GROUP BY taxi_id, lo, hi, work_end, shift_total"""

RESTS = f"""
WITH rested AS (
    SELECT taxi_id, lo, work_end,
        epoch(lo - lag(work_end) OVER (PARTITION BY taxi_id ORDER BY lo)) / 3600 AS rest_hours
    FROM {_SHIFT_SPANS}),
runs AS (
    SELECT *, count(*) FILTER (rest_hours >= 8) OVER (PARTITION BY taxi_id ORDER BY lo) AS run
    FROM rested)
SELECT * EXCLUDE run, row_number() OVER (PARTITION BY taxi_id, run ORDER BY lo) AS run_length
FROM runs"""

DUTY_HOURS = f"""
WITH parts AS (
    SELECT *, unnest(generate_series(lo::DATE::TIMESTAMP, work_end, INTERVAL 1 DAY)) AS midnight
    FROM {_SHIFT_SPANS}),
duty AS (
    SELECT taxi_id, midnight::DATE AS duty_day,
        sum(epoch(least(work_end, midnight + INTERVAL 1 DAY) - greatest(lo, midnight))) / 3600
            AS duty_hours
    FROM parts GROUP BY ALL HAVING duty_hours > 0)
SELECT *, sum(duty_hours) OVER recent AS hours_7d, (count(*) OVER recent)::INT AS days_7d
FROM duty
WINDOW recent AS (PARTITION BY taxi_id ORDER BY duty_day RANGE INTERVAL 6 DAYS PRECEDING)"""

SUPPLY_AND_DEMAND = f"""
WITH spans AS (
    SELECT *, unnest(generate_series(date_trunc('hour', lo), work_end, INTERVAL 1 HOUR))
        AS hour_start
    FROM {_SHIFT_SPANS}),
supply AS (
    SELECT hour_start, count(DISTINCT taxi_id) AS n_taxis,
        count(*) FILTER (lo >= hour_start) AS shifts_started
    FROM spans GROUP BY ALL),
demand AS (
    SELECT date_trunc('hour', trip_start) AS hour_start, count(*) AS n
    FROM trips WHERE {QUALIFIES} GROUP BY ALL)
SELECT supply.*, coalesce(n, 0) AS pickups, pickups / n_taxis AS pickups_per_taxi
FROM supply LEFT JOIN demand USING (hour_start)"""

DAILY_PEAKS = f"""
WITH spans AS {_SHIFT_SPANS},
instants AS (
    SELECT lo AS instant FROM spans
    UNION SELECT unnest(generate_series(lo::DATE::TIMESTAMP, work_end, INTERVAL 1 DAY)) FROM spans),
levels AS (
    SELECT instant, count(*) AS n FROM instants JOIN spans ON lo <= instant AND instant < work_end
    GROUP BY ALL)
SELECT instant::DATE AS peak_day, max(n) AS peak_shifts,
    first(instant ORDER BY n DESC, instant) AS peak_at
FROM levels GROUP BY ALL"""

GAP_SENSITIVITY = " UNION ALL ".join(
    f"""
SELECT {gap} AS gap_minutes, count(*) AS n_shifts,
    count(*) FILTER (trip_count = 1) AS single_trip_shifts, avg(trip_count) AS mean_trips,
    avg(epoch(hi - lo) - {gap * 60}) / 3600 AS mean_hours,
    max(epoch(hi - lo) - {gap * 60}) / 3600 AS max_hours, max(shift_total) AS max_total
FROM {shifts_subquery(gap=f"INTERVAL {gap} MINUTES")}"""
    for gap in (15, 30, 60, 120, 240)
)

DEADHEAD = f"""
WITH ends AS (
    SELECT taxi_id, lo, trip_miles, lag(dropoff_centroid_latitude) OVER along AS a,
        lag(dropoff_centroid_longitude) OVER along AS b, pickup_centroid_latitude AS c,
        pickup_centroid_longitude AS d
    FROM {sessionized_trips_sql()} WHERE qualifies
    WINDOW along AS (PARTITION BY taxi_id, lo ORDER BY trip_start, trip_end, trip_id)),
legs AS (SELECT *, CASE WHEN isfinite(a + b + c + d) THEN {great_circle_miles(*"abcd")} END AS leg FROM ends)
SELECT taxi_id, lo, count(*) - 1 AS n_legs, count(leg) AS n_known,
    coalesce(sum(leg), 0) AS empty_miles, coalesce(sum(trip_miles), 0) AS paid_miles
FROM legs GROUP BY ALL"""

COMPANY_HISTORY = f"""
WITH named AS (
    SELECT *, translate(trim(company, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS name,
        row_number() OVER (PARTITION BY taxi_id ORDER BY trip_start, trip_end, trip_id) AS turn
    FROM trips WHERE trim(company, ' ') != ''),
runs AS (
    SELECT taxi_id, name, count(*) AS n_trips, min(trip_start) AS valid_from, min(turn) AS head
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY taxi_id, name ORDER BY turn) AS run
          FROM named)
    GROUP BY taxi_id, name, run)
SELECT taxi_id, row_number() OVER along AS run_no, name AS company, n_trips, valid_from,
    lead(valid_from) OVER along AS valid_to
FROM runs WINDOW along AS (PARTITION BY taxi_id ORDER BY head)"""

WEEKLY_EARNINGS = f"""
WITH weekly AS (
    SELECT taxi_id, {week("lo")} AS shift_week, count(*) AS n_shifts,
        sum(trip_count)::BIGINT AS trip_count, sum(shift_total) AS week_total,
        max(shift_total) AS best_total
    FROM {shifts_subquery()} GROUP BY ALL)
SELECT w.*, rank() OVER (PARTITION BY w.shift_week ORDER BY round(w.week_total, 2) DESC)
    AS week_rank, p.week_total AS previous_total
FROM weekly w LEFT JOIN weekly p
    ON p.taxi_id = w.taxi_id AND p.shift_week = w.shift_week - INTERVAL 7 DAYS"""

EARNINGS_BY_START = f"""
SELECT isodow(lo)::INT AS start_weekday, hour(lo)::INT AS start_hour, count(*) AS n_shifts,
    avg(shift_total) AS mean_total, quantile_cont(shift_total, 0.25) AS p25,
    quantile_cont(shift_total, 0.5) AS p50, quantile_cont(shift_total, 0.75) AS p75,
    quantile_cont(shift_total, 0.95) AS p95
FROM {shifts_subquery()} WHERE isfinite(shift_total) GROUP BY ALL"""

PAYMENT_ROLLUP = f"""
SELECT (3 - bit_count(grouping(trip_week, company, payment_type)))::INT AS depth, trip_week,
    company, payment_type, count(*) AS n_trips, count(DISTINCT taxi_id) AS n_taxis,
    sum(fare) AS fares, sum(tips) AS tips, sum(trip_total) AS total,
    sum(tips) / nullif(sum(fare), 0) AS tip_rate
FROM (SELECT *, {week("trip_start")} AS trip_week FROM trips WHERE {QUALIFIES})
GROUP BY ROLLUP (trip_week, company, payment_type) HAVING count(*) > 0"""

REVENUE_RECONCILIATION = f"""
WITH rides AS (SELECT *, {week("trip_start")} AS own, {week("lo")} AS host FROM {sessionized_trips_sql()})
SELECT w AS week_start, count(*) FILTER (own = w) AS n_trips,
    count(*) FILTER (own = w AND NOT qualifies) AS n_excluded,
    coalesce(sum(trip_total) FILTER (own = w), 0) AS trips_total,
    coalesce(sum(trip_total) FILTER (own = w AND NOT qualifies), 0) AS excluded_total,
    coalesce(sum(trip_total) FILTER (qualifies AND host < w), 0) AS carried_out,
    coalesce(sum(trip_total) FILTER (qualifies AND own > w), 0) AS carried_in,
    coalesce(sum(trip_total) FILTER (qualifies AND host = w), 0) AS shifts_total
FROM (SELECT DISTINCT own AS w FROM rides) JOIN rides ON w IN (own, host) GROUP BY w"""
