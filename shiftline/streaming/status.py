"""Maintain a status table with each taxi's last dropoff and current session."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from shiftline.operators.stacking import union_all
from shiftline.plans.shifts.incremental import merge_trips
from shiftline.plans.shifts.model import SHIFT_INPUTS, TAXI_KEY
from shiftline.plans.tables import SHIFTS
from shiftline.schemas import TIMESTAMP
from shiftline.sources.warehouse import Table, Transaction, Warehouse
from shiftline.streaming.runner import commit_batches

STATUS_INPUTS = (*SHIFT_INPUTS, "trip_id", "dropoff_community_area")

TAXI_STATUS = Table(
    "taxi_status",
    {
        "taxi_id": "string",
        "n_trips": "bigint",
        "last_trip_id": "string",
        "last_start": TIMESTAMP,
        "last_end": TIMESTAMP,
        "last_area": "int",
        "current_lo": TIMESTAMP,
        "current_hi": TIMESTAMP,
        "current_trips": "bigint",
        "current_total": "double",
    },
)

# Earlier sessions are retained because late trips may merge them into the current one.
_STATUS_SESSIONS = replace(SHIFTS, name="taxi_status_stretches")


def maintain_taxi_status(
    trips: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per taxi into :data:`TAXI_STATUS`. Trips may arrive in any order."""
    return commit_batches(
        trips.select(*STATUS_INPUTS), warehouse, TAXI_STATUS.name, _upsert_status, every
    )


def _upsert_status(changes: Transaction, trips: DataFrame) -> None:
    affected_weeks = merge_trips(changes, trips, _STATUS_SESSIONS)
    dropoffs = trips.selectExpr(
        *TAXI_KEY,
        "1L AS n_trips",
        "trip_id AS last_trip_id",
        "trip_start AS last_start",
        "trip_end AS last_end",
        "dropoff_community_area AS last_area",
    )
    sessions = changes.read(_STATUS_SESSIONS, affected_weeks).selectExpr(
        *TAXI_KEY,
        "true AS is_fresh",
        "lo AS current_lo",
        "hi AS current_hi",
        "trip_count AS current_trips",
        "coalesce(shift_total, 0) AS current_total",
    )
    trip = struct("last_end", "last_start", "last_trip_id", "last_area")
    # A session's end time never decreases, so take the latest, preferring the updated row on ties.
    session = struct(
        "current_hi", "is_fresh", "current_lo", "current_trips", "current_total"
    )
    updated_status = (
        union_all(changes.read(TAXI_STATUS), dropoffs, sessions)
        .groupBy(*TAXI_KEY)
        .agg(
            F.sum("n_trips").alias("n_trips"),
            F.max(trip).alias("trip"),
            F.max(session).alias("stretch"),
        )
        .select(*TAXI_KEY, "n_trips", "trip.*", "stretch.*")
    )
    changes.replace(TAXI_STATUS, updated_status, rebalance=False)
