"""Trip-level model definitions: targets, features and input filters."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    expr,
    floor,
    hour,
    isnull,
    log,
    log1p,
    log2,
    sin,
    trim,
    upper,
    weekday,
)

from shiftline.functions.geo import great_circle_miles
from shiftline.functions.numbers import clamp_min, clamp, is_finite
from shiftline.functions.times import hours_between
from shiftline.plans.learning.linear import AmountRegressor, BinaryClassifier, Features
from shiftline.plans.shifts.placement import assign_trips_to_sessions
from shiftline.schemas import DROPOFF_COORDINATES, PICKUP_COORDINATES

# Values above these limits are data errors and are clamped so they do not skew the models.
MAX_MILES = 60
MAX_MINUTES = 180
MAX_FARE = 500
MAX_TRIPS_PER_VEHICLE = 30


def cyclical_hour_features(timestamp_col: str) -> list[Column]:
    """Encode the hour as sine and cosine so that 23:00 is adjacent to midnight."""
    angle = hour(timestamp_col) * (2 * math.pi / 24)
    return [sin(angle), cos(angle)]


def _normalized_payment_type() -> Column:
    return upper(trim("payment_type"))


def _log_miles() -> Column:
    return log1p(clamp("trip_miles", 0, MAX_MILES))


def metered_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with the metered duration and distance needed to predict their total."""
    return trips.filter("trip_seconds > 0 AND trip_miles > 0").filter(
        is_finite("trip_miles")
    )


def trip_total_model() -> AmountRegressor:
    """Build a trip total regressor for :func:`metered_trips` that uses no monetary features."""
    minutes = F.col("trip_seconds") / 60
    log_miles = _log_miles()
    log_minutes = log1p(clamp(minutes, 0, MAX_MINUTES))
    outlier_flags = [F.col("trip_miles") >= MAX_MILES, minutes >= MAX_MINUTES]
    features = Features(
        numbers=[
            log_miles,
            log_minutes,
            log_miles**2,
            log_minutes**2,
            (log_miles - log_minutes) ** 2,
            *outlier_flags,
        ],
        categories=[_normalized_payment_type(), F.col("pickup_community_area")],
    )
    return AmountRegressor(metered_trips, features, "trip_total", "predicted_total")


def located_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with a positive duration and finite pickup and dropoff coordinates."""
    return trips.filter("trip_seconds > 0").filter(
        is_finite(*PICKUP_COORDINATES, *DROPOFF_COORDINATES)
    )


def trip_seconds_model() -> AmountRegressor:
    """Build a duration regressor for :func:`located_trips` using features available at pickup."""
    miles = great_circle_miles(PICKUP_COORDINATES, DROPOFF_COORDINATES)
    log_distance = log(clamp(miles, 0, MAX_MILES) + 0.5)
    is_weekend = weekday("trip_start") >= 5
    features = Features(
        numbers=[log_distance, log_distance**2, miles == 0],
        categories=[hour("trip_start") + is_weekend.cast("int") * 24],
    )
    return AmountRegressor(
        located_trips, features, "trip_seconds", "predicted_seconds", least=1.0
    )


def trips_with_tips_known(trips: DataFrame) -> DataFrame:
    """Filter to trips with a finite tip amount and add the ``tipped`` label."""
    return trips.filter(is_finite("tips")).withColumn("tipped", F.col("tips") > 0)


def tip_model() -> BinaryClassifier:
    """Build a classifier for :func:`trips_with_tips_known` that predicts if a tip is recorded."""
    numeric = [log1p(clamp("fare", 0, MAX_FARE)), _log_miles()]
    features = Features(
        numeric, [_normalized_payment_type()], cells=[floor(col * 3) for col in numeric]
    )
    return BinaryClassifier(trips_with_tips_known, features, "tipped", "tip_chance")


def trips_in_stretches(trips: DataFrame) -> DataFrame:
    """Sessionize all trips, adding their position in the session and the ``is_last`` label."""
    sessionized = assign_trips_to_sessions(trips, ["dropoff_community_area"])
    leakage_cols = ("hi", "n_trips", "trip_count")
    return sessionized.withColumn("is_last", expr("trip_no = n_trips")).drop(
        *leakage_cols
    )


def shift_end_model() -> BinaryClassifier:
    """Build a classifier for :func:`trips_in_stretches` that predicts if a trip ends its session.

    The session start and running trip count are known at dropoff, so they do not leak the label.
    """
    hours_worked = clamp(hours_between("lo", "trip_end"), 0, 24)
    trip_hours = clamp(hours_between("trip_start", "trip_end"), 0, 2)
    ends_outside_city = isnull("dropoff_community_area")
    features = Features(
        numbers=[
            hours_worked,
            log1p(hours_worked),
            log("trip_no"),
            log1p(clamp_min(F.col("trip_no") - MAX_TRIPS_PER_VEHICLE, 0)),
            trip_hours,
            *cyclical_hour_features("trip_end"),
            ends_outside_city,
        ],
        categories=[floor(hours_worked / 2)],
        cells=[
            floor(log2("trip_no")),
            trip_hours > 0.5,
            hour("trip_end"),
            ends_outside_city,
        ],
    )
    return BinaryClassifier(trips_in_stretches, features, "is_last", "end_chance")
