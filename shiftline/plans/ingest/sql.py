"""DuckDB SQL reference implementations of the ingest queries over the input datasets."""

from string import ascii_lowercase, ascii_uppercase

from shiftline.plans.shifts.sql import sessionized_trips_sql, shifts_subquery, week
from shiftline.schemas import REQUIRED_FIELDS, RIDE_FIELDS, TIMESTAMP, TYPED_FIELDS

RIDE_COLUMNS_SQL = ", ".join(RIDE_FIELDS)
TYPED_RIDE_COLUMNS_SQL = ", ".join(
    f"t_{name} AS {name}" if name in TYPED_FIELDS else name for name in RIDE_FIELDS
)
HAS_STATUS_SUFFIX = "(path LIKE '%.staged.csv' OR path LIKE '%.failed.csv')"
HAS_WRONG_FIELD_COUNT = (
    """(regexp_replace(line, '"[^"]*"|[^,"]', '', 'g') != repeat(',', 22))"""
)
HEADER_NAMES = f"""[
    translate(trim(name, ' '), '{ascii_uppercase} ', '{ascii_lowercase}_')
    FOR name IN string_split(replace(if(unicode(line) = 65279, line[2:], line), '"', ''), ',')]"""

_CSV_FIELDS = """regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)"""


def parse_month_first_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a month-first, 12-hour timestamp, or null on failure."""
    pattern = r"\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d:[0-5]\d [AaPp][Mm]"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN try_strptime(upper({expr}), '%m/%d/%Y %I:%M:%S %p') END"""


def try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts ``expr`` to ``data_type``, or null on failure."""
    trimmed = f"trim({expr}, ' ')"
    if data_type == TIMESTAMP:
        pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"
        return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS TIMESTAMP)
            ELSE {parse_month_first_sql(trimmed)} END"""
    pattern = (
        r"((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)"
        if data_type == "double"
        else r"\d+"
    )
    return f"""CASE WHEN regexp_full_match(lower({trimmed}), '[+-]?{pattern}')
        THEN try_cast({trimmed} AS {data_type}) END"""


def validated_rows_sql(staged: str = "staged_trips") -> str:
    """Build a subquery that adds typed columns (t_...) and validation results to ``staged``."""
    typed_columns = ", ".join(
        f"{try_cast_sql(name, data_type)} AS t_{name}"
        for name, data_type in TYPED_FIELDS.items()
    )
    missing_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in REQUIRED_FIELDS
    )
    cast_error_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND t_{name} IS NULL THEN '{name}'"
        for name in TYPED_FIELDS
    )
    return f"""(
        SELECT *, CASE {missing_cases} END AS missing, CASE {cast_error_cases} END AS unreadable,
            coalesce(t_trip_end < t_trip_start, false) AS inverted,
            missing IS NOT NULL OR inverted AS rejected,
            NOT rejected AND unreadable IS NULL AS sound, {week("t_trip_start")} AS trip_week
        FROM (SELECT *, {typed_columns} FROM {staged}))"""


def load_ctes(
    staged: str, order_by: str, stored: str = "trips", key: str = "trip_id, trip_week"
) -> str:
    """Build the CTEs ``judged`` (validated rows with their batch status) and ``inserted``."""
    return f"""
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN bool_or(missing IS NULL AND (t_trip_start IS NULL OR t_trip_end IS NULL)) OVER batch
            THEN 'clean_failed'
        WHEN bool_or(NOT rejected AND NOT sound) OVER batch THEN 'load_failed'
        ELSE 'loaded' END AS status
    FROM {validated_rows_sql(staged)} WINDOW batch AS (PARTITION BY batch_id)),
inserted AS (
    SELECT {TYPED_RIDE_COLUMNS_SQL}, trip_week, t_trip_end + INTERVAL 1 HOUR AS hi, batch_id, row_no
    FROM judged ANTI JOIN (SELECT trip_id, {week("trip_start")} AS trip_week FROM {stored})
        USING ({key})
    WHERE status = 'loaded' AND NOT rejected
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}, row_no) = 1)"""


def staged_rows_sql(lines: str) -> str:
    """Build a subquery that parses CSV ``lines`` (batch_id, line, ...), skipping malformed files."""
    fields = ", ".join(
        f"""replace(regexp_replace(nullif(fields[{index}], ''), '"((?:[^"]|"")*)"', '\\1', 'g'),
            '""', '"') AS {name}"""
        for index, name in enumerate(RIDE_FIELDS, 1)
    )
    return f"""(
        SELECT * EXCLUDE (line, fields), {fields}
        FROM (SELECT *, {_CSV_FIELDS} AS fields
              FROM {lines} QUALIFY NOT bool_or({HAS_WRONG_FIELD_COUNT}) OVER (PARTITION BY batch_id)))"""


def _intake_rows_sql(lines: str) -> str:
    return staged_rows_sql(f"""(
        SELECT file_id AS batch_id, line_no AS row_no, line, path AS source, arrived_at
        FROM (SELECT DISTINCT * FROM intake_files) JOIN {lines} USING (file_id)
        WHERE line_no != 1 AND NOT {HAS_STATUS_SUFFIX})""")


def _ledger_sql(lines: str) -> str:
    return f"""
WITH {load_ctes(_intake_rows_sql(lines), "arrived_at, batch_id")},
batches AS (
    SELECT batch_id AS file_id, status AS reached, count(*) AS n,
        count(*) FILTER (rejected AND status != 'clean_failed') AS bad
    FROM judged GROUP BY ALL),
gains AS (SELECT batch_id AS file_id, count(*) AS gained FROM inserted GROUP BY ALL)
SELECT file_id, path, CASE
        WHEN {HAS_STATUS_SUFFIX} THEN 'ignored'
        WHEN file_id IN (SELECT file_id FROM {lines} WHERE line_no != 1 AND {HAS_WRONG_FIELD_COUNT})
            THEN 'stage_failed'
        ELSE coalesce(reached, 'loaded') END AS status,
    coalesce(n, 0) AS n_staged, coalesce(bad, 0) AS n_rejected, coalesce(gained, 0) AS n_inserted,
    if(reached = 'loaded', n_staged - n_rejected - n_inserted, 0) AS n_duplicate
FROM (SELECT DISTINCT * FROM intake_files)
LEFT JOIN batches USING (file_id) LEFT JOIN gains USING (file_id)"""


_INTAKE_ROWS = _intake_rows_sql("intake_lines")

STAGED_LOAD_CTES = load_ctes("staged_trips", "batch_id")
INTAKE_LOAD_CTES = load_ctes(_INTAKE_ROWS, "arrived_at, batch_id")

WEEKLY_EXPORT_LINES = f"""
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY export_id) AS is_header,
        {parse_month_first_sql("split_part(line, ',', 3)")} AS began
    FROM export_lines),
rides AS (
    SELECT *, format('trips-{{}}-week-{{}}.csv', isoyear(began), week(began)) AS file_name
    FROM lines WHERE NOT is_header
    QUALIFY bool_and(began IS NOT NULL) OVER (PARTITION BY export_id))
SELECT export_id, file_name,
    1 + row_number() OVER (PARTITION BY export_id, file_name ORDER BY line_no) AS position, line
FROM rides
UNION ALL
SELECT DISTINCT export_id, file_name, 1, lines.line
FROM rides JOIN lines USING (export_id) WHERE lines.is_header"""

STAGED_FILES = f"SELECT batch_id AS file_id, row_no AS line_no, {RIDE_COLUMNS_SQL}, source FROM {_INTAKE_ROWS}"

TRIPS_AFTER_INTAKE = f"""
WITH {INTAKE_LOAD_CTES}
SELECT {RIDE_COLUMNS_SQL}, trip_week, hi, batch_id AS file_id FROM inserted
UNION ALL
SELECT {RIDE_COLUMNS_SQL}, {week("trip_start")}, trip_end + INTERVAL 1 HOUR, NULL FROM trips"""

FILE_LEDGER = _ledger_sql("intake_lines")

FILE_STEP_LOG = f"""
SELECT file_id, step, status != step || '_failed' AS ok,
    if(ok, [n_staged, n_rejected, n_staged - n_rejected][least(step_no, 3)], 0) AS n_rows
FROM ({FILE_LEDGER})
JOIN (VALUES ('stage_failed', 1), ('clean_failed', 2), ('load_failed', 3), ('loaded', 4))
    AS reach(status, n_steps) USING (status)
JOIN (VALUES ('stage', 1), ('clean', 2), ('load', 3), ('drop', 4)) AS steps(step, step_no)
    ON step_no <= n_steps"""

REALIGNED_FILE_LEDGER = f"""
WITH heads AS (
    SELECT file_id, ltrim(line, chr(65279)) AS head, {HEADER_NAMES} AS names,
        NOT {HAS_WRONG_FIELD_COUNT} AND {try_cast_sql(f"trim({_CSV_FIELDS}[3], chr(34))", TIMESTAMP)} IS NOT NULL
            AS is_ride
    FROM intake_lines WHERE line_no = 1),
mended AS (
    SELECT file_id, if(line_no = 1 AND is_ride, 0, line_no) AS line_no,
        if(list_sort(names) = {sorted(RIDE_FIELDS)} AND NOT {HAS_WRONG_FIELD_COUNT},
           array_to_string(
               [{_CSV_FIELDS}[list_position(names, name)] FOR name IN {list(RIDE_FIELDS)}], ','),
           line) AS line
    FROM intake_lines LEFT JOIN heads USING (file_id)
    WHERE line_no = 1 OR is_ride OR ltrim(intake_lines.line, chr(65279)) IS DISTINCT FROM head)
FROM ({_ledger_sql("mended")})"""

REPEATED_ATTEMPTS = f"""
SELECT path, count(*) AS attempts, first(status ORDER BY arrived_at, file_id) AS first_status,
    last(status ORDER BY arrived_at, file_id) AS last_status,
    first(n_inserted ORDER BY arrived_at, file_id) AS first_inserted,
    (sum(n_inserted) - first_inserted)::BIGINT AS later_inserted,
    sum(n_rejected)::BIGINT AS n_rejected
FROM ({FILE_LEDGER}) JOIN (SELECT DISTINCT file_id, arrived_at FROM intake_files) USING (file_id)
WHERE status != 'ignored' GROUP BY path HAVING count(*) > 1"""

REJECTED_ROWS = f"""
WITH {STAGED_LOAD_CTES}
SELECT batch_id, row_no, {RIDE_COLUMNS_SQL}, source FROM judged WHERE rejected AND status != 'clean_failed'"""

ROWS_OF_FAILED_BATCHES = f"""
WITH {STAGED_LOAD_CTES}
SELECT batch_id, row_no, {RIDE_COLUMNS_SQL}, source, status FROM judged
WHERE status = 'clean_failed' OR status = 'load_failed' AND NOT rejected"""

NEW_TRIPS_BY_WEEKLY_KEY = (
    f"WITH {STAGED_LOAD_CTES} SELECT * EXCLUDE row_no FROM inserted"
)

NEW_TRIPS_BY_GLOBAL_KEY = f"""
WITH {load_ctes("staged_trips", "batch_id", key="trip_id")}
SELECT trip_id, taxi_id, trip_start, trip_end, trip_total, trip_week, batch_id, row_no
FROM inserted"""

INSERT_CANDIDATES = f"""
WITH {STAGED_LOAD_CTES}
SELECT trip_id, trip_week, batch_id, min(row_no) AS row_no
FROM judged SEMI JOIN inserted USING (trip_id, trip_week)
WHERE status = 'loaded' AND NOT rejected GROUP BY ALL"""

BATCH_OUTCOMES = f"""
WITH {STAGED_LOAD_CTES}
SELECT batch_id, status, count(*) FILTER (rejected AND status != 'clean_failed') AS n_rejected,
    count(inserted.row_no) AS n_inserted,
    count(*) FILTER (status = 'clean_failed' OR status = 'load_failed' AND NOT rejected) AS n_left
FROM judged LEFT JOIN inserted USING (batch_id, row_no) GROUP BY ALL"""

ROW_OUTCOMES = f"""
SELECT batch_id, row_no, s.trip_id, CASE
        WHEN missing IS NOT NULL THEN 'missing'
        WHEN unreadable IS NOT NULL THEN 'unreadable'
        WHEN inverted THEN 'inverted'
        WHEN t.trip_id IS NOT NULL OR row_number() OVER (
            PARTITION BY s.trip_id, trip_week, sound ORDER BY batch_id, row_no) > 1 THEN 'duplicate'
        ELSE 'inserted' END AS outcome,
    coalesce(missing, unreadable) AS bad_column
FROM {validated_rows_sql()} s
LEFT JOIN trips t ON t.trip_id = s.trip_id AND {week("t.trip_start")} = trip_week"""

SALVAGED_BATCHES = f"""
WITH {STAGED_LOAD_CTES},
held AS (
    SELECT trip_id, {week("trip_start")} AS trip_week, true AS is_held FROM trips
    UNION SELECT trip_id, trip_week, true FROM inserted),
retried AS (
    SELECT *, sound AND is_held IS NULL AND row_number() OVER (
        PARTITION BY trip_id, trip_week, sound ORDER BY batch_id, row_no) = 1 AS is_new
    FROM judged LEFT JOIN held USING (trip_id, trip_week) WHERE status != 'loaded')
SELECT batch_id, max(source) AS source, count(*) AS n_staged,
    count(*) FILTER (NOT sound) AS n_rejected, count(*) FILTER (is_new) AS n_inserted,
    n_staged - n_rejected - n_inserted AS n_duplicate
FROM retried GROUP BY batch_id"""

_ANY_FIELD_CHANGED = " OR ".join(
    f"s.{name} IS DISTINCT FROM t.{name}" for name in RIDE_FIELDS
)

CORRECTED_TRIPS = f"""
WITH kept AS (SELECT {RIDE_COLUMNS_SQL}, {week("trip_start")} AS trip_week FROM trips),
latest AS (
    SELECT {TYPED_RIDE_COLUMNS_SQL}, trip_week FROM {validated_rows_sql()} WHERE sound
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, trip_week ORDER BY batch_id DESC, row_no DESC) = 1),
changed AS (
    SELECT s.*, if(t.trip_id IS NULL, 'inserted', 'updated') AS action
    FROM latest s LEFT JOIN kept t ON s.trip_id = t.trip_id AND s.trip_week = t.trip_week
    WHERE {_ANY_FIELD_CHANGED})
SELECT {RIDE_COLUMNS_SQL}, action FROM changed
UNION ALL
SELECT {RIDE_COLUMNS_SQL}, 'kept' FROM kept ANTI JOIN changed USING (trip_id, trip_week)"""

CORRECTED_SHIFTS = f"""
WITH merged AS MATERIALIZED (SELECT *, NULL AS created_at FROM ({CORRECTED_TRIPS})),
changes AS (
    SELECT taxi_id, lo, count(*) FILTER (action = 'updated') AS n_updated,
        count(*) FILTER (action = 'inserted') AS n_inserted
    FROM {sessionized_trips_sql("merged")} GROUP BY ALL)
SELECT * EXCLUDE updated_at FROM {shifts_subquery("merged")} JOIN changes USING (taxi_id, lo)"""

WEEKLY_PARTITIONS = f"""
SELECT {week("trip_start")} AS trip_week, isoyear(trip_start)::INT AS iso_year,
    week(trip_start)::INT AS iso_week, count(*) AS n_trips, count(DISTINCT taxi_id) AS n_taxis,
    count(DISTINCT created_at) AS n_loads, min(trip_start) AS first_start,
    max(trip_start) AS last_start, sum(trip_total) AS total
FROM trips GROUP BY ALL"""
