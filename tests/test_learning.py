"""Test that models beat simple baselines on held-out data and handle edge cases."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from shiftline.plans.learning import anomalies, queries, shift_types, sql, trip_models
from shiftline.plans.shifts.model import build_shifts
from shiftline.plans.shifts.sql import SHIFTS
from shiftline.sources.datasets import read_trips
from tests.compare import assert_matches_sql, run_sql, collect_sorted_tuples
from tests.rows import make_trip, create_trips_df, write_datasets

# (query, SQL for the rows it scores, prediction column, plausible prediction bounds)
PREDICTIONS = [
    (queries.learn_trip_total, sql.TOTALS_TO_PREDICT, "predicted_total", (0, 1e12)),
    (
        queries.learn_trip_seconds,
        sql.SECONDS_TO_PREDICT,
        "predicted_seconds",
        (0.5, 1e12),
    ),
    (queries.learn_tip_chance, sql.TIPS_TO_PREDICT, "tip_chance", (0, 1)),
    (queries.learn_shift_end, sql.SHIFT_ENDS_TO_PREDICT, "end_chance", (0, 1)),
    (queries.learn_shift_types, sql.SHIFTS_TO_CLUSTER, "shift_type", (0, 4)),
    (queries.forecast_area_demand, sql.PICKUPS_TO_FORECAST, "forecast", (0, 100)),
    (
        queries.flag_anomalous_shifts,
        sql.SHIFTS_TO_SCORE,
        "anomaly_score",
        (0, math.inf),
    ),
]


@pytest.fixture(params=["small_dir", "medium_dir"])
def real_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_trips_before(cutoff, data_dir: str) -> pd.DataFrame:
    return run_sql(f"FROM trips WHERE trip_start < '{cutoff}'", data_dir).to_pandas()


def area_under_curve(is_positive: pd.Series, score: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (score.rank()[is_positive].mean() - (n_positive + 1) / 2) / n_negative


@pytest.mark.parametrize(
    ("query", "most_error"),
    [(queries.learn_trip_total, 0.4), (queries.learn_trip_seconds, 0.5)],
)
def test_regression_models_beat_median_baseline(spark, real_dir, query, most_error):
    scored = to_pandas(query(spark, real_dir))
    actual, predicted = (scored[name] for name in scored.columns[-2:])
    baseline = read_trips_before(queries.TRAIN_BEFORE, real_dir)[actual.name].median()
    assert (actual - predicted).abs().median() <= most_error * (
        actual - baseline
    ).abs().median()


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, real_dir):
    scored = to_pandas(queries.learn_tip_chance(spark, real_dir))
    assert area_under_curve(scored.tipped, scored.tip_chance) >= 0.8
    assert scored.tip_chance.mean() == pytest.approx(scored.tipped.mean(), abs=0.1)


def test_shift_end_model_has_correct_labels_and_meets_auc_threshold(spark, medium_dir):
    scored = queries.learn_shift_end(spark, medium_dir)
    assert_matches_sql(scored.drop("end_chance"), sql.SHIFT_ENDS_TO_PREDICT, medium_dir)
    scored = to_pandas(scored)
    assert area_under_curve(scored.is_last, scored.end_chance) >= 0.58


def test_shift_type_clusters_are_compact_and_converged(spark, real_dir):
    assignments = to_pandas(
        queries.learn_shift_types(spark, real_dir).select("taxi_id", "lo", "shift_type")
    )
    shifts = run_sql(SHIFTS, real_dir).to_pandas().merge(assignments)
    hours = (shifts.hi - shifts.lo) / pd.Timedelta(hours=1)
    angle = shifts.lo.dt.hour * np.pi / 12
    size_features = [hours - 1, shifts.trip_count, shifts.shift_total.clip(lower=0)]
    features = np.column_stack(
        [*map(np.log1p, size_features), np.sin(angle), np.cos(angle)]
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[shifts.shift_type == cluster_id].mean(0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(squared_distances.argmin(1) == shifts.shift_type) >= 0.95
    assert ((features - centroids[shifts.shift_type]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_distinct_points_get_separate_clusters_when_fewer_than_k(spark, tmp_path):
    trips = [make_trip("a"), make_trip("b", taxi_id="twin"), make_trip("c", 20, 30)]
    clustered_df = queries.learn_shift_types(
        spark, write_datasets(tmp_path, trips=trips)
    )
    day_type, duplicate_type, night_type = (
        row[-1]
        for row in collect_sorted_tuples(clustered_df, "lo", "taxi_id", "shift_type")
    )
    assert day_type == duplicate_type != night_type


def forecast_error_vs_baseline(spark, data_dir: str) -> float:
    history = read_trips_before(queries.FORECAST_FROM, data_dir)
    n_hours = (
        queries.FORECAST_FROM - history.trip_start.min().normalize()
    ) / pd.Timedelta(hours=1)
    area_means = history.pickup_community_area.value_counts() / n_hours
    scored = to_pandas(queries.forecast_area_demand(spark, data_dir))
    assert len(scored) == 168 * len(area_means)
    baseline_error = ((scored.pickups - scored.pickup_area.map(area_means)) ** 2).sum()
    return ((scored.pickups - scored.forecast) ** 2).sum() / baseline_error


def test_forecast_is_competitive_with_area_mean_baseline(spark, real_dir):
    assert forecast_error_vs_baseline(spark, real_dir) <= 1.05


def test_forecast_beats_area_mean_baseline_on_large_dataset(spark, large_dir):
    assert forecast_error_vs_baseline(spark, large_dir) <= 0.9


@pytest.mark.parametrize(
    ("query", "rows_sql", "column", "bounds"),
    PREDICTIONS,
    ids=[case[2] for case in PREDICTIONS],
)
def test_edge_case_rows_get_predictions_within_bounds(
    spark, awkward_dir, query, rows_sql, column, bounds
):
    scored_df = query(spark, awkward_dir)
    input_columns = scored_df.columns[: scored_df.columns.index(column)]
    assert_matches_sql(scored_df.select(*input_columns), rows_sql, awkward_dir)
    predictions = to_pandas(scored_df)[column]
    assert len(predictions) > 0
    assert predictions.between(*bounds).all()


@pytest.mark.parametrize(
    "build_model", [trip_models.trip_total_model, trip_models.tip_model]
)
def test_saved_trip_model_matches_fitted_model(spark, small_dir, tmp_path, build_model):
    model = build_model()
    path = str(tmp_path / "model")
    fitted_model = model.train(model.prepare(read_trips(spark, small_dir)), path)
    unseen_df = create_trips_df(spark, make_trip("a", payment_type="never seen before"))
    assert collect_sorted_tuples(
        model.predict(unseen_df, path)
    ) == collect_sorted_tuples(model.predict(unseen_df, fitted_model))


def test_saved_shift_type_model_matches_fitted_model(spark, small_dir, tmp_path):
    features_df = shift_types.build_shift_features(
        build_shifts(read_trips(spark, small_dir))
    )
    path = str(tmp_path / "model")
    fitted_model = shift_types.train_shift_types(features_df, path)
    assignments = [
        collect_sorted_tuples(shift_types.assign_shift_types(features_df, model))
        for model in (path, fitted_model)
    ]
    assert assignments[0] == assignments[1]


def test_anomalous_shifts_are_flagged_with_few_false_positives(
    spark, warehouse, medium_dir
):
    baseline_shifts_df = build_shifts(read_trips(spark, medium_dir))
    anomalies.fit_baselines(warehouse, baseline_shifts_df)
    candidate_trips_df = create_trips_df(
        spark,
        make_trip("a", taxi_id="fare", trip_total=9000.0),
        *(
            make_trip(f"b{hour}", hour, hour + 0.25, taxi_id="endless")
            for hour in range(40)
        ),
        make_trip("c", taxi_id="miles", trip_miles=3000.0),
        make_trip("d", 8, 8.25, taxi_id="plain"),
    )
    scored_df = anomalies.score_anomalies(
        warehouse.snapshot(), build_shifts(candidate_trips_df)
    )
    assert collect_sorted_tuples(scored_df, "taxi_id", "reason") == [
        ("endless", "high length"),
        ("fare", "high earnings per hour"),
        ("miles", "high miles per hour"),
        ("plain", None),
    ]
    flags = to_pandas(
        anomalies.score_anomalies(warehouse.snapshot(), baseline_shifts_df)
    ).is_anomalous
    assert flags.mean() < 0.03
