"""Infer individual vehicles in a pool of cabs by linking each dropoff to a subsequent pickup.

Stops are matched within space-time grid cells, so a larger pool only means more cells and closer
matches. Each pass retries the unmatched stops on a coarser or offset grid. Within a cell, a pickup
matches the most recently freed cab (LIFO), which needs a running count but no self-join.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    floor,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from shiftline.functions.geo import great_circle_miles
from shiftline.functions.times import HOUR, seconds_between, time_bucket
from shiftline.functions.windows import ordered_window
from shiftline.operators.graphs import find_chain_roots
from shiftline.operators.stacking import union_all
from shiftline.schemas import DROPOFF_COORDINATES, PICKUP_COORDINATES
from shiftline.sources.scratch import materialize

# Plausibility limits for a single cab; 90% of ordinary shifts stay within the last two.
DEADHEAD_MILES_PER_HOUR = 25
METER_TOLERANCE_SECONDS = 450
MAX_WAIT_SECONDS = 3600
MAX_DUTY_SECONDS = 9 * 3600
MAX_TRIPS_PER_CHAIN = 16

DEFAULT_LEG_MILES = 2.0
MILES_PER_DEGREE = 69.1

# One (cell width in miles, minutes allowed to cross the cell) pair per pass.
# Passes without a width ignore location, so they also cover trips with missing coordinates.
MATCHING_PASSES = (
    (0.01, 0),
    (0.01, 0),
    (0.5, 0),
    (2, 0),
    (2, 0),
    (8, 10),
    (None, 0),
    (None, 25),
)
CELL_HOURS = 7


def chain_trips(trips: DataFrame) -> DataFrame:
    """Assign each trip to an inferred vehicle and return (trip, cab) rows.

    ``trips`` needs a unique ``trip`` key, a ``pool``, timestamps and coordinates. ``cab`` is the
    key of a vehicle's first trip. Chains that exceed the duty time or trip limit are split.
    """
    chained = trips.select("trip", "trip_start").join(
        find_chain_roots(_link_consecutive_trips(trips)).toDF("trip", "head"),
        "trip",
        "left",
    )
    chain_start = F.min("trip_start").over(Window.partitionBy("head"))
    duty_index = floor(seconds_between(chain_start, "trip_start") / MAX_DUTY_SECONDS)
    trip_index = row_number().over(ordered_window(["head", "duty"], ["trip_start"])) - 1
    first_trip = first("trip").over(
        ordered_window(["head", "duty", "part"], ["trip_start"])
    )
    return (
        chained.withColumn("head", coalesce("head", "trip"))
        .withColumn("duty", duty_index)
        .withColumn("part", floor(trip_index / MAX_TRIPS_PER_CHAIN))
        .select("trip", first_trip.alias("cab"))
    )


def _link_consecutive_trips(trips: DataFrame) -> DataFrame:
    """Return (trip, previous) links, with at most one predecessor and successor per trip."""
    # Give zero-duration trips a one-second duration so that links only point forward in time.
    dropoff_time = expr("greatest(trip_end, trip_start + INTERVAL 1 SECOND)")
    pickups = _extract_stops(
        trips, col("trip_start"), PICKUP_COORDINATES, is_pickup=True
    )
    stops = pickups.union(
        _extract_stops(trips, dropoff_time, DROPOFF_COORDINATES, is_pickup=False)
    )
    links = []
    for pass_no, (cell_miles, minutes) in enumerate(MATCHING_PASSES):
        match_results = materialize(
            _match_stops(stops, pass_no, cell_miles, timedelta(minutes=minutes))
        )
        links.append(match_results.select("trip", "previous").dropna())
        stops = match_results.filter("NOT linked").select(stops.columns)
    return union_all(*links)


def _extract_stops(
    trips: DataFrame, event_time: Column, coord_cols: tuple[str, str], is_pickup: bool
) -> DataFrame:
    has_valid_coords = (F.abs(coord_cols[0]) <= 90) & (F.abs(coord_cols[1]) <= 180)
    coords = [when(has_valid_coords, col(name)) for name in coord_cols]
    stops = trips.select("pool", "trip", lit(is_pickup), event_time, *coords)
    return stops.toDF("pool", "trip", "is_pickup", "moment", "lat", "lon")


def _match_stops(
    stops: DataFrame, pass_no: int, cell_miles: float | None, crossing_time: timedelta
) -> DataFrame:
    """Run one matching pass, adding a ``linked`` flag and each matched pickup's ``previous`` trip.

    This works like parenthesis matching: a dropoff and its pickup are adjacent among the stops at
    the same nesting depth, where depth is the running count of waiting cabs.
    """
    ready_time = when(col("is_pickup"), col("moment")).otherwise(
        col("moment") + crossing_time
    )
    cell_keys = [
        col("pool"),
        time_bucket(ready_time + 3 * pass_no * HOUR, CELL_HOURS * HOUR),
    ]
    if cell_miles:
        cells_per_degree = MILES_PER_DEGREE / cell_miles
        cell_keys += [
            floor(col(axis) * cells_per_degree + pass_no / 2) for axis in ("lat", "lon")
        ]
    order_by = [ready_time, "is_pickup", "trip"]
    waiting_count = F.sum(expr("IF(is_pickup, -1, 1)")).over(
        ordered_window(["cell"], order_by)
    )
    level_window = ordered_window(["cell", "level"], order_by)

    wait_seconds = seconds_between("before.moment", "moment")
    miles = great_circle_miles(("before.lat", "before.lon"), ("lat", "lon"))
    drive_seconds = coalesce(miles, lit(DEFAULT_LEG_MILES)) * (
        3600 / DEADHEAD_MILES_PER_HOUR
    )
    is_plausible = (wait_seconds <= MAX_WAIT_SECONDS) & (
        drive_seconds <= wait_seconds + METER_TOLERANCE_SECONDS
    )
    is_match = expr("is_pickup AND NOT before.is_pickup") & is_plausible
    return (
        stops.withColumn("cell", xxhash64(*cell_keys))
        .withColumn("level", waiting_count + col("is_pickup").cast("int"))
        .withColumn("before", lag(struct(*stops.columns)).over(level_window))
        .withColumn("previous", when(is_match, col("before.trip")))
        .withColumn(
            "linked",
            coalesce("previous", lead("previous").over(level_window)).isNotNull(),
        )
        .select(*stops.columns, "previous", "linked")
    )
