"""Read Parquet input datasets from a data directory using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shiftline.schemas import DATASETS, to_ddl


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of dataset ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` using schema ``name`` from :data:`shiftline.schemas.DATASETS`."""
    return spark.read.schema(to_ddl(DATASETS[name])).parquet(path)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read dataset ``name`` from ``data_dir``."""
    return read_with_schema(spark, dataset_path(data_dir, name), name)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored, typed trips."""
    return read_dataset(spark, data_dir, "trips")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, string-typed batches staged for cleaning and loading."""
    return read_dataset(spark, data_dir, "staged_trips")


def stream_parquet(
    spark: SparkSession, input_dir: str, columns: Mapping[str, str]
) -> DataFrame:
    """Stream Parquet files under ``input_dir``, using ``columns`` as the schema.

    Overrides ``maxFileAge``, which by default skips files over a week older than the newest.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="1000000d")
    return reader.schema(to_ddl(columns)).parquet(input_dir)
