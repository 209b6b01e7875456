"""Run the network analyses on a directory of input datasets."""

from pyspark.sql import DataFrame, SparkSession

from shiftline.plans.network import flows
from shiftline.plans.network.hotspots import find_hotspots
from shiftline.sources.datasets import read_trips


def area_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly origin-destination matrix between community areas."""
    return flows.flow_matrix(read_trips(spark, data_dir))


def fastest_area_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between areas, including pairs with no direct trips."""
    return flows.fastest_routes(read_trips(spark, data_dir))


def tract_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank census tracts by PageRank over passenger flows."""
    return flows.tract_ranks(read_trips(spark, data_dir))


def tract_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the census tracts into service zones."""
    return flows.service_zones(read_trips(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous hotspots of high pickup density."""
    return find_hotspots(read_trips(spark, data_dir))
