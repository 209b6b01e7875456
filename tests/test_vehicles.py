"""Tests for splitting a shared taxi ID into individual vehicles."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from random import Random

import pytest

from shiftline.plans.quality import identities, queries
from shiftline.schemas import DROPOFF_COORDINATES, PICKUP_COORDINATES
from shiftline.sources.datasets import read_trips
from tests.compare import collect_sorted_tuples
from tests.rows import make_trip, create_trips_df, write_datasets


def make_stationary_trips(
    cab: str, latitude: float, taxi_id: str, total: float = 10.0
) -> list[dict]:
    """Return ten half-hour trips that all start and end at the same location."""
    coordinates = dict(
        zip((*PICKUP_COORDINATES, *DROPOFF_COORDINATES), (latitude, -31.0) * 2)
    )
    start_hours = [8 + 0.75 * i for i in range(10)]
    return [
        make_trip(
            f"{cab} {start}",
            start,
            start + 0.5,
            taxi_id=taxi_id,
            trip_total=total,
            **coordinates,
        )
        for start in start_hours
    ]


TRIPS = [
    *make_stationary_trips("north", 48.0, "pool"),
    *make_stationary_trips("centre", 47.0, "pool"),
    *make_stationary_trips("south", 46.0, "pool"),
    *make_stationary_trips("own", 47.0, "own", total=7.0),
    *make_stationary_trips("stored twice", 47.0, "own", total=7.0),
]


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_distant_cabs_get_distinct_vehicle_ids(spark, n_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    trips = create_trips_df(session, *TRIPS).repartition(n_partitions)
    assigned_df = identities.with_vehicle_id(trips, ["trip_id", "taxi_id"])
    cabs_per_vehicle = [
        sorted({trip_id.rpartition(" ")[0] for _, trip_id in trips})
        for _, trips in groupby(
            collect_sorted_tuples(assigned_df, "vehicle_id", "trip_id"),
            key=itemgetter(0),
        )
    ]
    assert sorted(cabs_per_vehicle) == [
        ["centre"],
        ["north"],
        ["own", "stored twice"],
        ["south"],
    ]


def generate_chained_trips(n_cabs: int, taxi_id: str) -> Iterator[dict]:
    """Yield ten trips per cab within one city, each starting at the previous dropoff location."""
    rng = Random(n_cabs)
    for cab in range(n_cabs):
        start = rng.uniform(6, 12)
        stops = [(47 + rng.random() / 4, -31 + rng.random() / 4) for _ in range(11)]
        for trip_no, (pickup, dropoff) in enumerate(pairwise(stops)):
            end = start + rng.uniform(0.1, 0.4)
            coordinates = zip(
                (*PICKUP_COORDINATES, *DROPOFF_COORDINATES), pickup + dropoff
            )
            yield make_trip(
                f"{taxi_id} {cab} {trip_no}",
                start,
                end,
                taxi_id=taxi_id,
                **dict(coordinates),
            )
            start = end + rng.uniform(0.05, 0.4)


def test_vehicle_assignment_is_accurate_for_small_and_large_fleets(spark):
    trips = create_trips_df(
        spark,
        *generate_chained_trips(20, "small"),
        *generate_chained_trips(2000, "large"),
    )
    assignments = collect_sorted_tuples(
        identities.with_vehicle_id(trips, ["taxi_id", "trip_id"])
    )
    for _, rows in groupby(assignments, key=itemgetter(0)):
        trip_counts = Counter(
            (trip_id.rpartition(" ")[0], vehicle_id) for _, trip_id, vehicle_id in rows
        )
        assert (
            trip_counts.total() / len({vehicle_id for _, vehicle_id in trip_counts})
            >= 9
        )
        assert (
            sum(n for n in trip_counts.values() if n == 10) >= 0.8 * trip_counts.total()
        )


def test_placeholder_taxi_id_is_detected_in_smallest_dataset(spark, small_dir):
    shared_df = queries.split_shared_taxi_id(spark, small_dir).filter("is_shared")
    assert shared_df.select("taxi_id").distinct().count() == 1


def test_shared_taxi_id_does_not_rank_first_in_vehicle_report(spark, tmp_path):
    report = queries.weekly_top_vehicle_shifts(
        spark, write_datasets(tmp_path, trips=TRIPS)
    )
    assert collect_sorted_tuples(report, "row_num", "shift_total") == [
        (1, 140),
        (2, 100),
        (3, 100),
        (4, 100),
    ]


def test_vehicles_split_from_shared_id_have_no_overlapping_trips(spark, data_dir):
    assigned_df = queries.split_shared_taxi_id(spark, data_dir)
    key_columns = ("trip_id", "trip_start")
    assert collect_sorted_tuples(assigned_df, *key_columns) == collect_sorted_tuples(
        read_trips(spark, data_dir), *key_columns
    )
    shared_id_trips = collect_sorted_tuples(
        assigned_df.filter("is_shared"), "vehicle_id", "trip_start", "trip_end"
    )
    assert shared_id_trips
    for (vehicle_id, _, end), (next_vehicle_id, next_start, _) in pairwise(
        shared_id_trips
    ):
        assert vehicle_id != next_vehicle_id or end <= next_start
