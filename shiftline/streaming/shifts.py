"""Maintain shifts and weekly top shifts from a stream of loaded trips, with no lateness limit.

Each job has its own sessions table, so the jobs can share a warehouse with each other and with
the batch jobs without double-counting trips.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from shiftline.operators.stacking import union_all
from shiftline.plans.reports.weekly import rank_shifts
from shiftline.plans.shifts.incremental import merge_trips, read_shifts
from shiftline.plans.shifts.model import SHIFT_INPUTS
from shiftline.plans.tables import SHIFT_SUMMARY_COLUMNS, SHIFTS
from shiftline.schemas import TIMESTAMP
from shiftline.sources.warehouse import Table, Transaction, Warehouse
from shiftline.streaming.runner import commit_batches

LIVE_SHIFTS = replace(SHIFTS, name="live_shifts")
TOP_SHIFTS = Table(
    "top_shifts", {"shift_week": TIMESTAMP, "row_num": "int", **SHIFT_SUMMARY_COLUMNS}
)

_TOP_SHIFT_SESSIONS = replace(SHIFTS, name="top_shifts_stretches")


def maintain_shifts(
    trips: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :data:`LIVE_SHIFTS` to match a full rebuild over all streamed trips."""
    merge_batch = partial(merge_trips, table=LIVE_SHIFTS)
    return commit_batches(
        trips.select(*SHIFT_INPUTS), warehouse, LIVE_SHIFTS.name, merge_batch, every
    )


def maintain_top_shifts(
    trips: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`TOP_SHIFTS`, re-ranking only the weeks that a batch may affect."""
    return commit_batches(
        trips.select(*SHIFT_INPUTS),
        warehouse,
        TOP_SHIFTS.name,
        _update_top_shifts,
        every,
    )


def _update_top_shifts(changes: Transaction, trips: DataFrame) -> None:
    if affected_weeks := merge_trips(changes, trips, _TOP_SHIFT_SESSIONS):
        ranked = rank_shifts(read_shifts(changes, affected_weeks, _TOP_SHIFT_SESSIONS))
        unchanged = changes.read(TOP_SHIFTS).filter(
            ~to_date("shift_week").isin(*affected_weeks)
        )
        changes.replace(TOP_SHIFTS, union_all(unchanged, ranked))
