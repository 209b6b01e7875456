"""Change data feed of inserted, updated and merged shifts for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from shiftline.functions.columns import first_matching_name
from shiftline.functions.numbers import zero_if_null
from shiftline.operators.intervals import merge_into_islands
from shiftline.operators.stacking import union_all
from shiftline.plans.shifts.model import (
    MEASURES,
    TAXI_KEY,
    is_shift,
    preaggregate_trips,
)
from shiftline.schemas import TIMESTAMP
from shiftline.sources.warehouse import Table

# n_old counts the previous shifts contained in this one; loaded_through identifies the update.
SHIFT_CHANGES = Table(
    "shift_changes",
    {
        "taxi_id": "string",
        "lo": TIMESTAMP,
        "hi": TIMESTAMP,
        "change": "string",
        "n_old": "bigint",
        "trip_count": "bigint",
        "trips_added": "bigint",
        "shift_total": "double",
        "total_added": "double",
        "loaded_through": TIMESTAMP,
    },
)


def compute_shift_changes(
    stored_sessions: DataFrame, new_trips: DataFrame
) -> DataFrame:
    """Return shifts inserted, updated or merged by applying ``new_trips`` to stored sessions."""
    old_ranges = stored_sessions.withColumns(
        {
            "n_old": is_shift().cast("bigint"),
            "old_lo": when(is_shift(), col("lo")),
            "old_hi": when(is_shift(), col("hi")),
        }
    )
    new_ranges = preaggregate_trips(new_trips).selectExpr(
        "*", "trip_count AS trips_added", "shift_total AS total_added"
    )
    sum_measures = dict.fromkeys(("n_old", "trips_added", "total_added"), "sum")
    measures = {**MEASURES, **sum_measures, "old_lo": "min", "old_hi": "max"}
    change_conditions = {
        "inserted": expr("n_old = 0"),
        "fused": expr("n_old > 1"),
        "updated": expr("trips_added > 0 OR lo != old_lo OR hi != old_hi"),
    }
    return (
        merge_into_islands(union_all(old_ranges, new_ranges), TAXI_KEY, measures)
        .filter(is_shift())
        .withColumns({name: zero_if_null(name) for name in sum_measures})
        .withColumn("change", first_matching_name(change_conditions))
        .filter("change IS NOT NULL")
    )
