"""Run the approximate queries on a directory of input datasets."""

from pyspark.sql import DataFrame, SparkSession

from shiftline.plans.shifts.model import build_shifts
from shiftline.plans.sketches import distinct, estimates, screening
from shiftline.sources.datasets import read_staged, read_trips
from shiftline.sources.warehouse import Warehouse


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per week and pickup area, and estimate the active taxis from them."""
    sketches = distinct.add_to_sketches(
        Warehouse.scratch(spark), read_trips(spark, data_dir)
    )
    return distinct.estimate_active_taxis(sketches)


def approx_rolling_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's active fleet over the trailing 28 days."""
    return distinct.estimate_rolling_fleet(read_trips(spark, data_dir))


def approx_shift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's median and upper percentiles of shift earnings."""
    return estimates.estimate_shift_quantiles(build_shifts(read_trips(spark, data_dir)))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tract-to-tract routes with bounded memory."""
    return estimates.find_frequent_routes(read_trips(spark, data_dir))


def approx_known_trip_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Bloom filter of the stored trip keys and check the staged rows against it."""
    warehouse = Warehouse.scratch(spark)
    screening.write_trip_bloom_filter(warehouse, read_trips(spark, data_dir))
    return screening.flag_maybe_stored(
        warehouse.snapshot(), read_staged(spark, data_dir)
    )


def sample_shifts_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 5% sample of shifts and return all their trips."""
    trips = read_trips(spark, data_dir)
    return estimates.draw_audit_sample(build_shifts(trips), trips)
