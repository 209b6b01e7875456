"""Passenger flows between community areas and between census tracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shiftline.functions.times import week_start
from shiftline.operators.communities import modularity_clusters
from shiftline.operators.graphs import page_rank, shortest_paths
from shiftline.operators.ranking import exact_percentiles
from shiftline.plans.shifts.model import qualifies
from shiftline.sources.scratch import materialize

_AREA_COLUMN_RENAMES = {
    "pickup_community_area": "pickup_area",
    "dropoff_community_area": "dropoff_area",
}
_AREA_PAIR = [*_AREA_COLUMN_RENAMES.values()]


def _trips_with_areas(trips: DataFrame) -> DataFrame:
    return trips.withColumnsRenamed(_AREA_COLUMN_RENAMES).dropna(subset=_AREA_PAIR)


def _build_tract_edges(trips: DataFrame) -> DataFrame:
    """Return (src, dst, weight) tract edges weighted by trip count, including self-loops."""
    trip_counts = trips.groupBy("pickup_census_tract", "dropoff_census_tract").count()
    return trip_counts.toDF("src", "dst", "weight").filter(
        "src IS NOT NULL AND dst IS NOT NULL"
    )


def flow_matrix(trips: DataFrame) -> DataFrame:
    """Build the weekly origin-destination matrix of paid trips with revenue and median duration."""
    paid_trips = _trips_with_areas(trips).filter(qualifies())
    paid_trips = paid_trips.withColumn("trip_week", week_start("trip_start"))
    group_keys = ["trip_week", *_AREA_PAIR]
    volumes = paid_trips.groupBy(*group_keys).agg(
        count("*").alias("n_trips"), F.sum("trip_total").alias("total")
    )
    timed_trips = paid_trips.filter("trip_seconds > 0")
    medians = exact_percentiles(
        timed_trips, group_keys, "trip_seconds", {"median_seconds": 0.5}
    )
    outbound_count = F.sum("n_trips").over(
        Window.partitionBy("trip_week", "pickup_area")
    )
    return volumes.join(medians, group_keys, "left").select(
        *volumes.columns,
        "median_seconds",
        (col("n_trips") / outbound_count).alias("share")
    )


def fastest_routes(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times between areas, allowing multi-hop routes.

    Each edge's cost is the lower median duration of the trips from one area to the other.
    """
    timed_trips = _trips_with_areas(trips).filter(
        "pickup_area != dropoff_area AND trip_seconds > 0"
    )
    medians = exact_percentiles(
        timed_trips, _AREA_PAIR, "trip_seconds", {"cost": 0.5}, interpolate=False
    )
    edges = materialize(
        medians.selectExpr(*_AREA_PAIR, "bigint(cost)").toDF("src", "dst", "cost")
    )
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct_seconds"), ["src", "dst"], "left")
        .withColumnsRenamed(
            {"src": "from_area", "dst": "to_area", "cost": "best_seconds"}
        )
    )


def tract_ranks(trips: DataFrame) -> DataFrame:
    """Compute each tract's PageRank over passenger flows, with its pickup and dropoff counts."""
    edges = materialize(_build_tract_edges(trips))
    traffic = (
        edges.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, leaving, entering)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("pickups"), F.sum("entering").alias("dropoffs"))
    )
    return page_rank(edges).join(traffic, "node").withColumnRenamed("node", "tract")


def service_zones(trips: DataFrame) -> DataFrame:
    """Cluster tracts by modularity into connected zones that most trips stay within."""
    edges = _build_tract_edges(trips).filter("src != dst").toDF("a", "b", "weight")
    return modularity_clusters(edges).withColumnsRenamed(
        {"node": "tract", "cluster": "zone_id"}
    )
