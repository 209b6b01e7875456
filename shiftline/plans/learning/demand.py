"""Forecast hourly pickups per community area."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
)

from shiftline.functions.numbers import zero_if_null, sum_or_zero
from shiftline.functions.times import (
    HOUR,
    WEEK,
    time_bucket_start,
    time_bucket,
    timestamp,
)
from shiftline.sources.scratch import materialize

HOURS_PER_WEEK = WEEK // HOUR

# Prior pseudo-counts: the number of pickups at which the data and the prior have equal weight.
CITY_PRIOR = 10
AREA_PRIOR = 50


def forecast_week(trips: DataFrame, start: datetime) -> DataFrame:
    """Return forecast and actual pickups for the 168 hours from ``start``, fitted on earlier trips.

    Citywide weekly seasonality, shrunk towards a uniform prior, is scaled to each area's volume.
    An area's own seasonality gains weight as its pickup counts grow.
    """
    counts = materialize(_hourly_pickups(trips, before=start + WEEK))
    hour = col("hour")
    first_hour = time_bucket(timestamp(start), HOUR)
    history = counts.filter(hour < first_hour).withColumn("slot", hour % HOURS_PER_WEEK)
    first_midnight = zero_if_null(F.min(hour - hour % 24))
    history_start, total_pickups = history.agg(
        first_midnight, sum_or_zero("pickups")
    ).first()

    def sum_historical_pickups(alias: str, *keys: str) -> DataFrame:
        return history.groupBy(*keys).agg(F.sum("pickups").alias(alias))

    grid = (
        sum_historical_pickups("in_area", "pickup_area")
        .withColumn(
            "hour", explode(sequence(first_hour, first_hour + (HOURS_PER_WEEK - 1)))
        )
        .withColumn("slot", hour % HOURS_PER_WEEK)
        .join(sum_historical_pickups("in_slot", "slot"), "slot", "left")
        .join(
            sum_historical_pickups("in_both", "pickup_area", "slot"),
            ["pickup_area", "slot"],
            "left",
        )
        .join(counts, ["pickup_area", "hour"], "left")
    )
    city_seasonality = (zero_if_null("in_slot") + CITY_PRIOR) / (
        total_pickups + CITY_PRIOR * HOURS_PER_WEEK
    )
    expected = col("in_area") * city_seasonality
    area_factor = (zero_if_null("in_both") + AREA_PRIOR) / (expected + AREA_PRIOR)
    # Occurrences of this hour of the week in the history, or at least the fraction of a week covered.
    weeks_observed = greatest(
        floor((hour - history_start) / HOURS_PER_WEEK),
        least((first_hour - history_start) / HOURS_PER_WEEK, lit(1.0)),
    )
    return grid.select(
        "pickup_area",
        time_bucket_start(hour, HOUR).alias("hour_start"),
        zero_if_null("pickups").alias("pickups"),
        (expected * area_factor / weeks_observed).alias("forecast"),
    )


def _hourly_pickups(trips: DataFrame, before: datetime) -> DataFrame:
    return (
        trips.withColumnRenamed("pickup_community_area", "pickup_area")
        .filter(isnotnull("pickup_area") & (col("trip_start") < timestamp(before)))
        .groupBy("pickup_area", time_bucket("trip_start", HOUR).alias("hour"))
        .agg(count("*").alias("pickups"))
    )
