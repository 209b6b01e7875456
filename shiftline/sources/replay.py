"""Replay archived tables in batches to simulate their original arrival.

Rows are replayed unchanged, so the streaming jobs can run on historical data.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from shiftline.functions.times import timestamp
from shiftline.session import SMALL_FILE_SETTINGS, default_settings
from shiftline.sources.folder import Folder
from shiftline.sources.scratch import scratch_path, write_parquet

NUM_REPLAY_BATCHES = 3

# Takes the input directory and starts a query that stops after processing all available data.
StreamStarter = Callable[[str], StreamingQuery]


def compute_split_points(
    df: DataFrame, column: str, n_batches: int = NUM_REPLAY_BATCHES
) -> list:
    """Return ascending quantiles that split the distinct ``column`` values roughly evenly."""
    fractions = [i / n_batches for i in range(1, n_batches)]
    quantiles_df = (
        df.select(column).distinct().agg(percentile_approx(column, fractions))
    )
    return quantiles_df.first()[0] or []


def part_number(column: str, split_points: Sequence[int | datetime]) -> Column:
    """Return a row's zero-based batch index: the number of ``split_points`` below its value."""
    bounds = [
        timestamp(point) if isinstance(point, datetime) else point
        for point in split_points
    ]
    return sum(((col(column) > bound).cast("int") for bound in bounds), lit(0))


class Deliveries:
    """Replay batches staged in numbered subdirectories and fed to a stream one at a time."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = Folder(spark, scratch_path(spark, "deliveries"))
        self.waiting = f"{self._root.uri}/waiting"

    @classmethod
    def of_rows(
        cls, df: DataFrame, column: str, n_batches: int = NUM_REPLAY_BATCHES
    ) -> "Deliveries":
        """Stage ``df`` as Parquet, range-partitioned by ``column``; equal values share a batch."""
        deliveries = cls(df.sparkSession)
        batch_index = part_number(column, compute_split_points(df, column, n_batches))
        write_parquet(
            df.withColumn("delivery", batch_index), deliveries.waiting, "delivery"
        )
        return deliveries

    def feed(self, start_stream: StreamStarter) -> None:
        """Replay the batches in order, restarting the stream and awaiting termination for each."""
        input_dir = self._root.make("arrived")
        batch_indices = sorted(
            int(name.rpartition("=")[2]) for name in self._root.names("waiting")
        )
        with default_settings(self._spark, SMALL_FILE_SETTINGS):
            for batch_index in batch_indices:
                self._root.move(
                    f"waiting/delivery={batch_index}", f"arrived/{batch_index}"
                )
                start_stream(input_dir).awaitTermination()
