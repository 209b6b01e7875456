"""Test that retrying partially completed Spark tasks does not drop or duplicate rows."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shiftline.plans.ingest.storage import import_trips
from shiftline.plans.tables import TRIPS
from shiftline.sources import text_files
from shiftline.sources.datasets import read_trips
from shiftline.sources.text_files import read_text_files, scan_lines
from tests.compare import collect_sorted_tuples


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task's first attempt fails after emitting its rows."""

    def emit_then_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(emit_then_fail_once, df.schema)


def test_retried_write_stores_each_trip_once(spark, warehouse, small_dir):
    trips_df = read_trips(spark, small_dir)
    import_trips(warehouse, fail_first_attempt(trips_df))
    key_columns = ("trip_id", "trip_start")
    assert collect_sorted_tuples(
        warehouse.read(TRIPS), *key_columns
    ) == collect_sorted_tuples(trips_df, *key_columns)


def test_retried_read_preserves_line_numbers(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("one\ntwo\nthree\n")
    monkeypatch.setattr(
        text_files, "scan_lines", lambda *args: fail_first_attempt(scan_lines(*args))
    )
    result = read_text_files(spark, str(tmp_path))
    assert collect_sorted_tuples(result.lines, "line_no", "line") == [
        (1, "one"),
        (2, "two"),
        (3, "three"),
    ]
