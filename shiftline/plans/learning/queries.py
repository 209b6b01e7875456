"""Train models on the earlier data in a dataset directory and score the remaining data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shiftline.functions.columns import is_true
from shiftline.functions.numbers import is_finite
from shiftline.functions.times import timestamp
from shiftline.plans.learning import anomalies, shift_types, trip_models
from shiftline.plans.learning.demand import forecast_week
from shiftline.plans.learning.linear import AmountRegressor, BinaryClassifier
from shiftline.plans.shifts.model import build_shifts
from shiftline.sources.datasets import read_trips
from shiftline.sources.scratch import materialize, scratch_path
from shiftline.sources.warehouse import Warehouse

TRAIN_BEFORE = datetime(2025, 1, 6)
FORECAST_FROM = datetime(2025, 1, 20)


def _is_before_train_cutoff() -> Column:
    return col("trip_start") < timestamp(TRAIN_BEFORE)


def _train_and_score_holdout(
    model: AmountRegressor | BinaryClassifier,
    df: DataFrame,
    is_training: Column,
    *extra_cols: str
) -> DataFrame:
    """Train on rows matching ``is_training``, save the model and score the remaining rows."""
    fitted = model.train(df.filter(is_training), scratch_path(df.sparkSession, "model"))
    scored = model.predict(df.filter(~is_true(is_training)), fitted)
    return scored.select(
        "trip_id", "trip_start", *extra_cols, model.target, model.output
    )


def learn_trip_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the total for holdout trips and for earlier trips without a finite total."""
    model = trip_models.trip_total_model()
    is_training = _is_before_train_cutoff() & is_finite("trip_total")
    return _train_and_score_holdout(
        model, model.prepare(read_trips(spark, data_dir)), is_training
    )


def learn_trip_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of holdout trips from features available at pickup."""
    model = trip_models.trip_seconds_model()
    return _train_and_score_holdout(
        model, model.prepare(read_trips(spark, data_dir)), _is_before_train_cutoff()
    )


def learn_tip_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a recorded tip for each holdout trip."""
    model = trip_models.tip_model()
    return _train_and_score_holdout(
        model, model.prepare(read_trips(spark, data_dir)), _is_before_train_cutoff()
    )


def learn_shift_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether the taxi ends its shift at each holdout trip's dropoff."""
    model = trip_models.shift_end_model()
    prepared = materialize(model.prepare(read_trips(spark, data_dir)))
    return _train_and_score_holdout(
        model, prepared, _is_before_train_cutoff(), "taxi_id"
    )


def learn_shift_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the shifts into five working patterns."""
    shift_features = materialize(
        shift_types.build_shift_features(build_shifts(read_trips(spark, data_dir)))
    )
    if shift_features.isEmpty():
        return shift_features.drop("pattern").withColumn("shift_type", lit(0))
    model = shift_types.train_shift_types(shift_features, scratch_path(spark, "model"))
    return shift_types.assign_shift_types(shift_features, model)


def flag_anomalous_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every shift against the fitted baselines and flag outliers."""
    shifts = build_shifts(read_trips(spark, data_dir))
    shifts = materialize(shifts.select("taxi_id", *anomalies.SCORED_COLUMNS))
    warehouse = Warehouse.scratch(spark)
    anomalies.fit_baselines(warehouse, shifts)
    return anomalies.score_anomalies(warehouse.snapshot(), shifts)


def forecast_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly pickups for every community area."""
    return forecast_week(read_trips(spark, data_dir), FORECAST_FROM)
