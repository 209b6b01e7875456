"""Estimate distinct taxi counts with theta sketches, which can be stored and merged.

A sketch retains the smallest hashes of its input. It is exact up to 8,192 taxis, with about 1%
error above that. Merged sketches are unaffected by input order or duplicate trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    grouping_id,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    unix_date,
    xxhash64,
)

from shiftline.functions.times import week_start
from shiftline.functions.windows import trailing_window
from shiftline.schemas import TIMESTAMP
from shiftline.sources.warehouse import Table, Warehouse

LG_NOM_ENTRIES = 13
FLEET_WINDOW_DAYS = 28

# Ordered by Spark's grouping ID for a cube over week and area.
GRAINS = ["week_area", "week", "area", "all"]

TAXI_SKETCHES = Table(
    "taxi_sketches",
    {
        "trip_week": TIMESTAMP,
        "pickup_area": "int",
        "n_trips": "bigint",
        "taxis": "binary",
    },
)


def _trip_sketch_aggregates() -> list[Column]:
    # Hash first because theta sketches ignore the empty string, which is a valid taxi ID.
    sketch = theta_sketch_agg(xxhash64("taxi_id"), LG_NOM_ENTRIES)
    return [count("*").alias("n_trips"), sketch.alias("taxis")]


def _union_sketches() -> Column:
    return theta_union_agg("taxis", LG_NOM_ENTRIES)


def add_to_sketches(warehouse: Warehouse, new_trips: DataFrame) -> DataFrame:
    """Merge new trips into the stored sketches per week and pickup area; return all sketches."""
    new_sketches = (
        new_trips.withColumnRenamed("pickup_community_area", "pickup_area")
        .filter("pickup_area IS NOT NULL")
        .groupBy(week_start("trip_start").alias("trip_week"), "pickup_area")
        .agg(*_trip_sketch_aggregates())
    )
    with warehouse.transaction() as txn:
        merged_sketches = (
            txn.read(TAXI_SKETCHES)
            .unionByName(new_sketches)
            .groupBy("trip_week", "pickup_area")
            .agg(F.sum("n_trips").alias("n_trips"), _union_sketches().alias("taxis"))
        )
        return txn.replace(TAXI_SKETCHES, merged_sketches, rebalance=False)


def estimate_active_taxis(sketches: DataFrame) -> DataFrame:
    """Count trips and estimate distinct taxis per week and area, per week, per area and overall."""
    subtotals = sketches.cube("trip_week", "pickup_area").agg(
        get(lit(GRAINS), grouping_id().cast("int")).alias("grain"),
        F.sum("n_trips").alias("n_trips"),
        theta_sketch_estimate(_union_sketches()).alias("approx_taxis"),
    )
    return subtotals.select(
        "grain", "trip_week", "pickup_area", "n_trips", "approx_taxis"
    )


def estimate_rolling_fleet(trips: DataFrame) -> DataFrame:
    """Compute trailing 28-day trip counts and distinct taxi estimates per company and active day."""
    rolling_window = trailing_window(["company"], "day_no", FLEET_WINDOW_DAYS)
    return (
        trips.filter("company IS NOT NULL")
        .groupBy("company", to_date("trip_start").alias("trip_day"))
        .agg(*_trip_sketch_aggregates())
        .withColumn("day_no", unix_date("trip_day"))
        .select(
            "company",
            "trip_day",
            F.sum("n_trips").over(rolling_window).alias("trips_28d"),
            theta_sketch_estimate(_union_sketches().over(rolling_window)).alias(
                "approx_taxis_28d"
            ),
        )
    )
