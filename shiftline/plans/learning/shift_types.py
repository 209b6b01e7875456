"""Cluster shifts into working patterns."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, floor, get, log1p

from shiftline.functions.columns import alias_columns
from shiftline.functions.numbers import clamp_min, is_finite
from shiftline.functions.times import hours_between
from shiftline.plans.learning.trip_models import cyclical_hour_features
from shiftline.plans.shifts.model import work_end
from shiftline.session import run_concurrently
from shiftline.sources.scratch import materialize

N_TYPES = 5

# A single k-means initialization may waste a cluster on a few outlier shifts.
_N_RESTARTS = 3
_CELL_WIDTH_STDDEVS = 0.25


def build_shift_features(shifts: DataFrame) -> DataFrame:
    """Build a ``pattern`` vector of size, earnings and start hour for shifts with finite totals."""
    metrics = (
        hours_between("lo", work_end()),
        "trip_count",
        clamp_min("shift_total", 0),
    )
    features = array_to_vector(
        array(*map(log1p, metrics), *cyclical_hour_features("lo"))
    )
    valid = shifts.filter(is_finite("shift_total"))
    return valid.select(
        "taxi_id", "lo", "trip_count", "shift_total", features.alias("pattern")
    )


def train_shift_types(
    shift_features: DataFrame, path: str, k: int = N_TYPES
) -> PipelineModel:
    """Fit a scaler and k-means pipeline and save it to ``path``, which must not exist yet."""
    scaler = StandardScaler(
        inputCol="pattern", outputCol="features", withMean=True
    ).fit(shift_features)
    cells = _aggregate_grid_cells(
        scaler.transform(shift_features), n_features=len(scaler.mean)
    )
    fit_tasks = [
        partial(_build_kmeans(k, seed).fit, cells) for seed in range(_N_RESTARTS)
    ]
    candidates = run_concurrently(shift_features.sparkSession, fit_tasks)
    fitted = PipelineModel(
        [scaler, min(candidates, key=lambda model: model.summary.trainingCost)]
    )
    fitted.save(path)
    return fitted


def _build_kmeans(k: int, seed: int) -> KMeans:
    """Build k-means with the row solver; the default fails on fewer than ``k`` distinct points."""
    kmeans = KMeans(k=k, seed=seed, solver="row", maxIter=40, tol=0.01)
    return kmeans.setWeightCol("weight").setPredictionCol("shift_type")


def _aggregate_grid_cells(scaled: DataFrame, n_features: int) -> DataFrame:
    """Return the centroid and shift count of each cell in a fine grid, in deterministic order.

    Clustering the cells keeps the cost per iteration independent of the number of shifts.
    """
    values = [get("values", i) for i in range(n_features)]
    cell_key = {
        f"cell_{i}": floor(value / _CELL_WIDTH_STDDEVS)
        for i, value in enumerate(values)
    }
    centroid = array_to_vector(array(*map(avg, values)))
    return materialize(
        scaled.select(vector_to_array("features").alias("values"))
        .groupBy(*alias_columns(cell_key))
        .agg(centroid.alias("features"), count("*").alias("weight"))
        .orderBy(*cell_key)
    )


def assign_shift_types(
    shift_features: DataFrame, model: PipelineModel | str
) -> DataFrame:
    """Replace ``pattern`` with the predicted ``shift_type``, given a fitted model or its path."""
    if isinstance(model, str):
        model = PipelineModel.load(model)
    return model.transform(shift_features).drop("pattern", "features")
