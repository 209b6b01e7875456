"""Entity resolution for taxi ids: multiple ids for one vehicle, and ids shared by many vehicles."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    md5,
    sequence,
    xxhash64,
)

from shiftline.functions.times import TICK, time_bucket
from shiftline.operators.graphs import connected_components
from shiftline.operators.keyed import find_duplicate_candidates
from shiftline.operators.stacking import union_all
from shiftline.plans.fleet.sequences import normalized_company_name
from shiftline.plans.quality.vehicles import chain_trips
from shiftline.schemas import DROPOFF_COORDINATES, PICKUP_COORDINATES
from shiftline.sources.scratch import materialize

# An id is shared if it has concurrent trips in at least this fraction of the samples in which it
# is on a trip. The same trip stored under two trip ids does not count as a conflict.
SAMPLE_INTERVAL = timedelta(minutes=15)
MIN_CONFLICT_RATIO = 0.05

# Longer trips indicate a meter left running, which causes overlaps without a second vehicle.
MAX_PLAUSIBLE_TRIP_DURATION = timedelta(hours=3)


def group_linked_taxi_ids(*sources: DataFrame) -> DataFrame:
    """Group taxi ids that share a trip id in ``sources``, directly or transitively."""
    all_pairs = union_all(*(df.select("trip_id", "taxi_id") for df in sources))
    valid_pairs = all_pairs.filter("trip_id != '' AND taxi_id != ''")
    candidates = materialize(
        find_duplicate_candidates(valid_pairs, ["trip_id"]).distinct()
    )
    # Linking each id to its trip's minimum taxi id yields the same components as linking all pairs.
    hubs = candidates.groupBy("trip_id").agg(
        F.min("taxi_id").alias("hub"), count("*").alias("n_ids")
    )
    edges = candidates.join(materialize(hubs.filter("n_ids > 1")), "trip_id")
    components = connected_components(edges.selectExpr("taxi_id AS a", "hub AS b"))
    component_sizes = materialize(components.groupBy("component").count())
    return components.join(component_sizes, "component").selectExpr(
        "node AS taxi_id", "component AS group_id", "count AS group_size"
    )


def _detect_shared_ids(trips: DataFrame) -> DataFrame:
    """Return each ``id_hash`` whose sampled rate of concurrent trips reaches the threshold."""
    previous_sample, last_sample = (
        time_bucket(col(name) - TICK, SAMPLE_INTERVAL)
        for name in ("trip_start", "trip_end")
    )
    has_plausible_duration = (
        col("trip_end") < col("trip_start") + MAX_PLAUSIBLE_TRIP_DURATION
    )
    trip_hash = xxhash64("trip_start", "trip_end", "trip_seconds", *PICKUP_COORDINATES)
    is_shared = count_if("clash") >= count("*") * MIN_CONFLICT_RATIO
    return (
        trips.filter(has_plausible_duration & (previous_sample < last_sample))
        .withColumn("check", explode(sequence(previous_sample + 1, last_sample)))
        .groupBy("id_hash", "check")
        .agg((F.min(trip_hash) != F.max(trip_hash)).alias("clash"))
        .groupBy("id_hash")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )


def with_vehicle_id(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, which must include taxi_id, and add a ``vehicle_id`` to each trip.

    The vehicle id is the taxi id or, for a shared id, an inferred vehicle that could have made
    the trip during that shift.
    """
    trips = trips.withColumn("id_hash", xxhash64("taxi_id"))
    shared_ids = materialize(_detect_shared_ids(trips))
    unshared_trips = trips.join(shared_ids, "id_hash", "left_anti").withColumn(
        "vehicle_id", col("taxi_id")
    )
    shared_trips = trips.join(shared_ids, "id_hash", "left_semi").select(
        *dict.fromkeys(
            [
                *columns,
                "trip_start",
                "trip_end",
                *PICKUP_COORDINATES,
                *DROPOFF_COORDINATES,
            ]
        ),
        md5(concat_ws("|", "trip_start", "trip_id")).alias("trip"),
        xxhash64("taxi_id", normalized_company_name()).alias("pool"),
    )
    shared_trips = materialize(shared_trips)
    resolved_trips = shared_trips.join(chain_trips(shared_trips), "trip")
    resolved_trips = resolved_trips.withColumn(
        "vehicle_id", concat_ws("/", "taxi_id", "cab")
    )
    return union_all(unshared_trips, resolved_trips).select(*columns, "vehicle_id")
