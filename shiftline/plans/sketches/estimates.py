"""Approximate quantiles, heavy-hitter routes and audit sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from shiftline.functions.numbers import is_finite
from shiftline.functions.times import week_start
from shiftline.operators.intervals import BOUNDS
from shiftline.operators.range_joins import containment_join
from shiftline.plans.shifts.model import TAXI_KEY
from shiftline.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000

HEAVY_HITTER_DENOMINATOR = 1000
AUDIT_FRACTION = 0.05

# A sketch with this many counters overestimates a count by at most 0.011% of its input rows, so
# fewer than _TOP_K_ROUTES routes can reach the threshold.
_MAX_ITEMS_TRACKED = 24_000
_TOP_K_ROUTES = 1250
_NUM_SHARDS = 16

_NUM_HASH_BUCKETS = 1 << 32


def estimate_shift_quantiles(shifts: DataFrame) -> DataFrame:
    """Estimate quantiles of each week's shift totals, with a rank error of at most 0.05%."""
    estimates = percentile_approx(
        "shift_total", [*QUANTILES.values()], QUANTILE_ACCURACY
    )
    quantiles = [estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
    return (
        shifts.filter(is_finite("shift_total"))
        .groupBy(week_start("lo").alias("shift_week"))
        .agg(count("*").alias("n_shifts"), *quantiles)
    )


def find_frequent_routes(trips: DataFrame) -> DataFrame:
    """Find tract-to-tract routes with at least 0.1% of the trips, using frequent-items sketches.

    Counts are never underestimated, so there are no false negatives. Routes are hashed into a
    fixed number of shards to parallelize sketch merging and keep the final aggregation small.
    """
    tracts = trips.select("pickup_census_tract", "dropoff_census_tract").dropna()
    route = col("route")
    top_routes = call_function(
        "approx_top_k", route, lit(_TOP_K_ROUTES), lit(_MAX_ITEMS_TRACKED)
    )
    return (
        tracts.select(concat_ws(" ", *tracts.columns).alias("route"))
        .groupBy(pmod(xxhash64(route), lit(_NUM_SHARDS)))
        .agg(count("*").alias("n_trips"), top_routes.alias("leaders"))
        .selectExpr(
            "sum(n_trips) AS all_trips", "flatten(collect_list(leaders)) AS leaders"
        )
        .selectExpr("all_trips", "inline(leaders) AS (route, approx_trips)")
        .filter(col("approx_trips") * HEAVY_HITTER_DENOMINATOR >= col("all_trips"))
        .selectExpr(
            "bigint(split_part(route, ' ', 1)) AS pickup_tract",
            "bigint(split_part(route, ' ', 2)) AS dropoff_tract",
            "approx_trips",
            "all_trips",
        )
    )


def draw_audit_sample(
    shifts: DataFrame, trips: DataFrame, fraction: float = AUDIT_FRACTION, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of the shifts by hashing their keys, and return all their trips."""
    hash_bucket = pmod(xxhash64(lit(seed), *TAXI_KEY, "lo"), lit(_NUM_HASH_BUCKETS))
    sampled_shifts = materialize(
        shifts.filter(hash_bucket < fraction * _NUM_HASH_BUCKETS).select(
            *TAXI_KEY, *BOUNDS
        )
    )
    projected = trips.select("trip_id", "trip_start", "taxi_id", "trip_total")
    return containment_join(projected, sampled_shifts, TAXI_KEY, "trip_start")
