"""Registry of queries, streaming jobs and models, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftline.plans.fleet import queries as fleet
from shiftline.plans.ingest import queries as ingest
from shiftline.plans.learning import queries as learning
from shiftline.plans.learning import trip_models
from shiftline.plans.network import queries as network
from shiftline.plans.quality import queries as quality
from shiftline.plans.reports import queries as reports
from shiftline.plans.shifts import queries as shifts
from shiftline.plans.sketches import queries as sketches
from shiftline.streaming import queries as streaming
from shiftline.streaming.closing import emit_closed_shifts
from shiftline.streaming.demand import maintain_area_demand
from shiftline.streaming.quality import deduplicate, monitor_rejects
from shiftline.streaming.shifts import maintain_shifts, maintain_top_shifts
from shiftline.streaming.status import maintain_taxi_status

Query = Callable[[SparkSession, str], DataFrame]

# Job name -> (start function, dataset that defines the input schema).
STREAM_JOBS = {
    "shifts": (maintain_shifts, "trips"),
    "top-shifts": (maintain_top_shifts, "trips"),
    "closed-shifts": (emit_closed_shifts, "trips"),
    "taxi-status": (maintain_taxi_status, "trips"),
    "area-demand": (maintain_area_demand, "trips"),
    "deduplicate": (deduplicate, "staged_trips"),
    "monitor-rejects": (monitor_rejects, "staged_trips"),
}

TRIP_MODELS = {
    "total": trip_models.trip_total_model,
    "seconds": trip_models.trip_seconds_model,
    "tip": trip_models.tip_model,
    "shift-end": trip_models.shift_end_model,
}

_MODULES = (
    ingest,
    shifts,
    reports,
    quality,
    fleet,
    network,
    sketches,
    learning,
    streaming,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules by name, in module order."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
