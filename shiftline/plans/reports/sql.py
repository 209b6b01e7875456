"""Expected results of the report queries, as DuckDB SQL over the input datasets."""

from shiftline.plans.ingest.sql import (
    INTAKE_LOAD_CTES,
    RIDE_COLUMNS_SQL,
    WEEKLY_EXPORT_LINES,
    load_ctes,
    staged_rows_sql,
)
from shiftline.plans.shifts.sql import (
    EARLY_TRIPS,
    sessionized_trips_sql,
    shift_id,
    shifts_subquery,
    week,
)

_RANK_ORDER = "ORDER BY round(shift_total, 2) DESC, taxi_id, lo"
_INSERTED = f"SELECT {RIDE_COLUMNS_SQL}, NULL::TIMESTAMP AS created_at FROM inserted"


def top_shifts_sql(trips_relation: str) -> str:
    """Return SQL for the weekly report over the shifts built from ``trips_relation``."""
    return f"""
SELECT {week("lo")} AS shift_week,
    row_number() OVER (PARTITION BY {week("lo")} {_RANK_ORDER})::INT AS row_num,
    {shift_id()} AS shift_id, taxi_id, lo, shift_total, shift_fare, shift_tolls, shift_tips,
    shift_extras, shift_miles, shift_seconds::DOUBLE AS shift_seconds,
    trip_count::DOUBLE AS trip_count
FROM {shifts_subquery(trips_relation)} QUALIFY row_num <= 10"""


WEEKLY_TOP_SHIFTS = top_shifts_sql("trips")

# Exclude shift_id, which depends on a shift's start time before the intake extended it.
TOP_SHIFTS_AFTER_INTAKE = f"""
WITH {INTAKE_LOAD_CTES}, grown AS (FROM trips UNION ALL {_INSERTED})
SELECT * EXCLUDE shift_id FROM ({top_shifts_sql("grown")})"""

_EXPORT_ROWS = staged_rows_sql(f"""(
    SELECT [export_id] || regexp_extract_all(file_name, '[0-9]+')::BIGINT[] AS batch_id,
        position AS row_no, line
    FROM ({WEEKLY_EXPORT_LINES}) WHERE position > 1)""")

TOP_SHIFTS_OF_EXPORTS = f"""
WITH {load_ctes(_EXPORT_ROWS, "batch_id", stored="(FROM trips LIMIT 0)")}, loaded AS ({_INSERTED})
{top_shifts_sql("loaded")}"""

DISPLAYED_REPORT = f"""
SELECT shift_week, row_num,
    taxi_id[:6] || '...' || right(taxi_id, if(length(taxi_id) < 6, 6 - length(taxi_id), 6)) AS taxi,
    trip_count, shift_fare AS fares, shift_tips AS tips, shift_tolls AS tolls,
    shift_extras AS extras, shift_total AS total, shift_miles AS total_miles,
    shift_seconds AS total_seconds
FROM ({WEEKLY_TOP_SHIFTS})"""

COMPANY_TOP_SHIFTS = f"""
WITH owners AS (
    SELECT taxi_id, lo, company FROM {sessionized_trips_sql()} WHERE qualifies AND company IS NOT NULL
    GROUP BY taxi_id, lo, company
    QUALIFY row_number() OVER (PARTITION BY taxi_id, lo ORDER BY count(*) DESC, company) = 1)
SELECT company, {week("lo")} AS shift_week,
    row_number() OVER (PARTITION BY company, {week("lo")} {_RANK_ORDER})::INT AS row_num,
    taxi_id, lo, trip_count, shift_total
FROM {shifts_subquery()} JOIN owners USING (taxi_id, lo) QUALIFY row_num <= 10"""

REVISED_RANKS = f"""
WITH o AS ({top_shifts_sql(EARLY_TRIPS)}), n AS ({WEEKLY_TOP_SHIFTS})
SELECT shift_week, row_num, o.taxi_id AS old_taxi_id, o.lo AS old_lo, o.shift_total AS old_total,
    n.taxi_id AS new_taxi_id, n.lo AS new_lo, n.shift_total AS new_total
FROM o FULL JOIN n USING (shift_week, row_num)
WHERE shift_week IN (SELECT shift_week FROM o)
    AND (o.shift_id IS DISTINCT FROM n.shift_id
         OR round(o.shift_total, 2) IS DISTINCT FROM round(n.shift_total, 2))"""
