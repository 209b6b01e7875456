"""Warehouse table definitions for the ride pipeline, from staging to shifts."""

from shiftline.schemas import RAW_FIELDS, REQUIRED_FIELDS, RIDE_FIELDS, TIMESTAMP
from shiftline.sources.warehouse import Table

RAW_ROW_COLUMNS = {
    "batch_id": "bigint",
    "row_no": "bigint",
    **RAW_FIELDS,
    "source": "string",
}

# Raw, unparsed batches. Processed in order of arrived_at (if known), then batch_id.
STAGING = Table("staging", {**RAW_ROW_COLUMNS, "arrived_at": TIMESTAMP})

# Staged rows from failed batches, retained for inspection and repair.
FAILED_BATCHES = Table("failed_batches", RAW_ROW_COLUMNS)

# Rows with a missing ID or timestamp, or with an end time before the start time.
REJECTS = Table("rejects", RAW_ROW_COLUMNS)

# Rows quarantined by the row-level jobs, with the failure reason.
QUARANTINE = Table(
    "quarantine", {**RAW_ROW_COLUMNS, "reason": "string", "bad_column": "string"}
)

# One entry per batch and processing step. A file's ID is also its batch ID.
BATCH_LOG = Table(
    "batch_log",
    {
        "batch_id": "bigint",
        "source": "string",
        "arrived_at": TIMESTAMP,
        "status": "string",
        "n_lines": "bigint",
        "n_rows": "bigint",
        "n_rejected": "bigint",
        "n_inserted": "bigint",
        "error": "string",
    },
)

# Ingestion attempts whose file was renamed to mark it as staged or failed. first_id is the ID of
# the first attempt with the same path, size and modification time.
MARKED_FILES = Table(
    "marked_files",
    {"batch_id": "bigint", "first_id": "bigint", "marked_path": "string"},
)

# A taxi is occupied during [trip_start, hi). batch_id and row_no identify the source row.
# revision starts at 1 and is incremented on each correction.
TRIPS = Table(
    "trips",
    {
        **RIDE_FIELDS,
        "hi": TIMESTAMP,
        "created_at": TIMESTAMP,
        "batch_id": "bigint",
        "row_no": "bigint",
        "revision": "int",
        "trip_week": TIMESTAMP,
    },
    week_column="trip_week",
    required=(*REQUIRED_FIELDS, "hi", "created_at"),
)

SHIFT_COLUMNS = {
    "shift_id": "string",
    "taxi_id": "string",
    "lo": TIMESTAMP,
    "hi": TIMESTAMP,
    "trip_count": "bigint",
    "shift_seconds": "bigint",
    "shift_miles": "double",
    "shift_fare": "double",
    "shift_tips": "double",
    "shift_tolls": "double",
    "shift_extras": "double",
    "shift_total": "double",
    "updated_at": TIMESTAMP,
}

SHIFT_SUMMARY_COLUMNS = {
    name: SHIFT_COLUMNS[name]
    for name in ("taxi_id", "lo", "hi", "trip_count", "shift_total")
}

# Work intervals with no qualifying trip yet are also stored, with a null shift_id, because a
# late-arriving trip may merge them into a shift. first_lo is the shift's start time when first
# written and determines its ID. last_day is the day number of hi: filtering on it enables Parquet
# row group skipping, whereas filtering on a timestamp_ntz column does not.
SHIFTS = Table(
    "shifts",
    {
        **SHIFT_COLUMNS,
        "first_lo": TIMESTAMP,
        "last_day": "int",
        "shift_week": TIMESTAMP,
    },
    week_column="shift_week",
)
