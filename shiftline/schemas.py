"""Schemas for ride records and the input datasets."""

from collections.abc import Mapping

TIMESTAMP = "timestamp_ntz"

# Ride fields in source file order, mapped to their target types.
RIDE_FIELDS = {
    "trip_id": "string",
    "taxi_id": "string",
    "trip_start": TIMESTAMP,
    "trip_end": TIMESTAMP,
    "trip_seconds": "int",
    "trip_miles": "double",
    "pickup_census_tract": "bigint",
    "dropoff_census_tract": "bigint",
    "pickup_community_area": "int",
    "dropoff_community_area": "int",
    "fare": "double",
    "tips": "double",
    "tolls": "double",
    "extras": "double",
    "trip_total": "double",
    "payment_type": "string",
    "company": "string",
    "pickup_centroid_latitude": "double",
    "pickup_centroid_longitude": "double",
    "pickup_centroid_location": "string",
    "dropoff_centroid_latitude": "double",
    "dropoff_centroid_longitude": "double",
    "dropoff_centroid_location": "string",
}

REQUIRED_FIELDS = ("trip_id", "taxi_id", "trip_start", "trip_end")
RAW_FIELDS = dict.fromkeys(RIDE_FIELDS, "string")
TYPED_FIELDS = {name: dtype for name, dtype in RIDE_FIELDS.items() if dtype != "string"}
TIME_FIELDS = {name: dtype for name, dtype in RIDE_FIELDS.items() if dtype == TIMESTAMP}

PICKUP_COORDINATES = ("pickup_centroid_latitude", "pickup_centroid_longitude")
DROPOFF_COORDINATES = ("dropoff_centroid_latitude", "dropoff_centroid_longitude")

# Chronological sort key for a taxi's trips; unique among stored trips.
TRIP_ORDER = ("trip_start", "trip_end", "trip_id")

DATASETS = {
    "trips": {**RIDE_FIELDS, "created_at": TIMESTAMP},
    "staged_trips": {
        **RAW_FIELDS,
        "source": "string",
        "batch_id": "bigint",
        "row_no": "bigint",
    },
    "intake_files": {"file_id": "bigint", "path": "string", "arrived_at": TIMESTAMP},
    "intake_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "export_lines": {"export_id": "bigint", "line_no": "bigint", "line": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
