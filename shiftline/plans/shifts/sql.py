"""Reference implementations of the shift queries in DuckDB SQL over the input datasets."""

QUALIFIES = """(trip_total IS NOT NULL
    AND NOT (coalesce(trip_seconds, 0) = 0 AND coalesce(trip_miles, 0) = 0))"""
EARLY_TRIPS = "(FROM trips WHERE created_at < TIMESTAMP '2025-01-01')"
LATER_TRIPS = "(FROM trips WHERE created_at >= TIMESTAMP '2025-01-01')"

SHIFT_AGGREGATES = """
    count(*) AS trip_count, sum(trip_seconds)::BIGINT AS shift_seconds,
    sum(trip_miles) AS shift_miles, sum(fare) AS shift_fare, sum(tips) AS shift_tips,
    sum(tolls) AS shift_tolls, sum(extras) AS shift_extras, sum(trip_total) AS shift_total,
    max(created_at) AS updated_at"""


def week(timestamp_expr: str) -> str:
    """Return SQL that truncates ``timestamp_expr`` to Monday 00:00 of its week."""
    return f"date_trunc('week', {timestamp_expr})::TIMESTAMP"


def sessionized_trips_sql(trips: str = "trips", gap: str = "INTERVAL 1 HOUR") -> str:
    """Return a subquery that adds ``qualifies`` and the session bounds to ``trips``."""
    return f"""(
        SELECT *, {QUALIFIES} AS qualifies,
            min(trip_start) OVER (PARTITION BY taxi_id, chain) AS lo,
            max(trip_end) OVER (PARTITION BY taxi_id, chain) + {gap} AS hi
        FROM (
            SELECT *, count(*) FILTER (trip_start > reach + {gap})
                OVER (PARTITION BY taxi_id ORDER BY trip_start, trip_end, trip_id) AS chain
            FROM (
                SELECT *, max(trip_end) OVER (
                    PARTITION BY taxi_id ORDER BY trip_start, trip_end, trip_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
                FROM {trips})))"""


def shifts_subquery(trips: str = "trips", gap: str = "INTERVAL 1 HOUR") -> str:
    """Return a subquery that aggregates ``trips`` into shifts, without shift IDs."""
    return f"""(SELECT taxi_id, lo, hi, {SHIFT_AGGREGATES}
        FROM {sessionized_trips_sql(trips, gap)} WHERE qualifies GROUP BY ALL)"""


def shift_id(lo: str = "lo") -> str:
    """Return SQL for the ID of a shift that was first written with the lower bound ``lo``."""
    return f"md5({lo}::VARCHAR || '|' || taxi_id)"


SHIFTS = f"FROM {shifts_subquery()}"

SHIFTS_WITH_IDS = f"SELECT {shift_id()} AS shift_id, * FROM {shifts_subquery()}"

TRIPS_IN_SHIFTS = f"""
SELECT trip_id, trip_start, taxi_id, qualifies, s.lo, s.hi,
    CASE WHEN s.lo IS NOT NULL THEN
        row_number() OVER (PARTITION BY taxi_id, s.lo ORDER BY trip_start, trip_end, trip_id)
    END AS trip_no
FROM {sessionized_trips_sql()} t LEFT JOIN {shifts_subquery()} s USING (taxi_id, lo)"""

_SUM_SUFFIXES = ("seconds", "miles", "fare", "tips", "tolls", "extras", "total")
_MERGED_SUMS = ", ".join(
    f"coalesce(s.shift_{suffix}, 0) + n.shift_{suffix}" for suffix in _SUM_SUFFIXES
)

ADDITIVE_SHIFTS = f"""
WITH kept AS {shifts_subquery(EARLY_TRIPS)},
fresh AS (
    FROM trips
    WHERE created_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01') FROM kept)),
measured AS (
    SELECT r.taxi_id, lo, hi, {SHIFT_AGGREGATES}
    FROM (SELECT DISTINCT taxi_id, lo, hi FROM {sessionized_trips_sql("fresh")}) r
    JOIN trips t ON t.taxi_id = r.taxi_id AND trip_start < hi AND lo < trip_end + INTERVAL 1 HOUR
    WHERE {QUALIFIES} GROUP BY ALL),
counted AS (
    SELECT *, (SELECT count(*) FROM measured n
               WHERE n.taxi_id = s.taxi_id AND n.lo < s.hi AND s.lo < n.hi) AS hits
    FROM kept s),
merged AS (
    SELECT * EXCLUDE hits, lo AS first_lo, if(hits = 0, 'kept', 'conflict') AS action
    FROM counted WHERE hits != 1
    UNION ALL
    SELECT s.taxi_id, least(s.lo, n.lo), greatest(s.hi, n.hi), s.trip_count + n.trip_count,
        {_MERGED_SUMS}, n.updated_at, s.lo, 'updated'
    FROM counted s JOIN measured n ON n.taxi_id = s.taxi_id AND n.lo < s.hi AND s.lo < n.hi
    WHERE hits = 1
    UNION ALL
    SELECT *, lo, 'inserted'
    FROM measured n ANTI JOIN kept s ON n.taxi_id = s.taxi_id AND n.lo < s.hi AND s.lo < n.hi)
SELECT {shift_id("first_lo")} AS shift_id, * FROM merged"""

ADDITIVE_DRIFT = f"""
WITH rebuilt AS {shifts_subquery()},
added AS (
    SELECT *, NOT EXISTS (
        FROM rebuilt f
        WHERE f.taxi_id = a.taxi_id AND f.lo = a.lo AND f.hi = a.hi AND f.trip_count = a.trip_count
    ) AS wrong
    FROM ({ADDITIVE_SHIFTS}) a),
f AS (SELECT taxi_id, count(*) n, sum(trip_count) c, sum(shift_total) t FROM rebuilt GROUP BY 1),
a AS (SELECT taxi_id, count(*) n, sum(trip_count) c, sum(shift_total) t, count(*) FILTER (wrong) w
      FROM added GROUP BY 1)
SELECT taxi_id, coalesce(f.n, 0) AS full_shifts, coalesce(a.n, 0) AS additive_shifts,
    coalesce(w, 0) AS wrong_shifts, coalesce(f.c, 0)::BIGINT AS full_trips,
    coalesce(a.c, 0)::BIGINT AS additive_trips, coalesce(f.t, 0) AS full_total,
    coalesce(a.t, 0) AS additive_total
FROM f FULL JOIN a USING (taxi_id)"""

NEW_RANGE_MATCHES = f"""
SELECT n.taxi_id, n.lo, n.hi,
    if(s.lo IS NULL, 0, row_number() OVER (PARTITION BY n.taxi_id, n.lo ORDER BY s.lo)) AS match_no,
    count(s.lo) OVER (PARTITION BY n.taxi_id, n.lo) AS n_matches,
    s.lo AS stored_lo, s.hi AS stored_hi
FROM (SELECT DISTINCT taxi_id, lo, hi FROM {sessionized_trips_sql(LATER_TRIPS)}) n
LEFT JOIN {shifts_subquery(EARLY_TRIPS)} s ON s.taxi_id = n.taxi_id AND s.lo < n.hi AND n.lo < s.hi"""

TRIPS_AFTER_HIGH_WATER_MARK = f"""
FROM (
    SELECT trip_id, trip_start, taxi_id, created_at,
        (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01')
         FROM {shifts_subquery(EARLY_TRIPS)}) AS mark,
        created_at < TIMESTAMP '2025-01-01' AS seen_before
    FROM trips)
WHERE created_at > mark"""

SHIFT_CHANGES = f"""
WITH now AS (
    SELECT taxi_id, lo, hi, count(*) AS trip_count, sum(trip_total) AS shift_total,
        count(*) FILTER (created_at >= TIMESTAMP '2025-01-01') AS trips_added,
        coalesce(sum(trip_total) FILTER (created_at >= TIMESTAMP '2025-01-01'), 0) AS total_added
    FROM {sessionized_trips_sql()} WHERE qualifies GROUP BY ALL),
compared AS (
    SELECT n.*, count(o.lo) AS n_old,
        bool_or(o.lo = n.lo AND o.hi = n.hi AND o.trip_count = n.trip_count) AS same
    FROM now n LEFT JOIN {shifts_subquery(EARLY_TRIPS)} o
        ON o.taxi_id = n.taxi_id AND n.lo <= o.lo AND o.hi <= n.hi
    GROUP BY ALL)
SELECT taxi_id, lo, hi, CASE n_old WHEN 0 THEN 'inserted' WHEN 1 THEN 'updated' ELSE 'fused' END
    AS change, n_old, trip_count, trips_added, shift_total, total_added
FROM compared WHERE same IS NOT TRUE"""

WEEKLY_METRICS_BY_VERSION = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', created_at)::DATE AS month FROM trips),
copies AS (
    SELECT t.* REPLACE ({{'month': month, 'id': taxi_id}} AS taxi_id)
    FROM trips t JOIN months ON created_at < month + INTERVAL 1 MONTH)
SELECT taxi_id.month AS version_month, {week("lo")} AS shift_week, count(*) AS n_shifts,
    sum(trip_count)::BIGINT AS trip_count, sum(shift_total) AS shift_total,
    max(updated_at) AS updated_at
FROM {shifts_subquery("copies")} GROUP BY ALL"""

SHIFTS_AFTER_RETRACTION = f"""
WITH faulty AS (SELECT created_at FROM trips GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
remaining AS (FROM trips ANTI JOIN faulty USING (created_at)),
touched AS (SELECT taxi_id, lo, hi FROM {sessionized_trips_sql()} SEMI JOIN faulty USING (created_at))
SELECT *, EXISTS (FROM touched t WHERE t.taxi_id = s.taxi_id AND t.lo <= s.lo AND s.hi <= t.hi)
    AS repaired
FROM {shifts_subquery("remaining")} s"""

SHIFTS_OVERLAPPING_WEEK = f"""
FROM {shifts_subquery()} WHERE lo < TIMESTAMP '2025-01-06' AND hi > TIMESTAMP '2024-12-30'"""
