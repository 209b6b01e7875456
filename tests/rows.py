"""Build rows, files and DataFrames for small test cases. All ride data is synthetic."""

import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shiftline.schemas import DATASETS, RIDE_FIELDS, TIMESTAMP, to_ddl

MONDAY = datetime(2024, 12, 2)
HEADER = ",".join(RIDE_FIELDS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    TIMESTAMP: pa.timestamp("us"),
}


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` after the start of :data:`MONDAY`."""
    return MONDAY + timedelta(hours=hours)


def make_trip(
    trip_id: str | None, start: float = 8, end: float = 9, load: int = 0, **fields
) -> dict:
    """Build a stored trip record with a default fare and total of 10.

    ``start`` and ``end`` are hour offsets from :data:`MONDAY`. ``load`` is the load number,
    which determines ``created_at``.
    """
    return {
        **dict.fromkeys(RIDE_FIELDS),
        "trip_id": trip_id,
        "taxi_id": "cab",
        "trip_start": at_hour(start),
        "trip_end": at_hour(end),
        "trip_seconds": 600,
        "trip_miles": 2.0,
        "fare": 10.0,
        "trip_total": 10.0,
        "created_at": at_hour(500 + load),
        **fields,
    }


def as_raw(ride: Mapping) -> dict:
    """Convert a ride's fields to strings, preserving nulls."""
    return {
        name: None if ride[name] is None else str(ride[name]) for name in RIDE_FIELDS
    }


def make_batch(batch_id: int, *rides: Mapping) -> list[dict]:
    """Build the rows of one staged batch from ``rides``."""
    metadata = {"source": f"/inbox/{batch_id}.csv", "batch_id": batch_id}
    return [
        {**as_raw(ride), **metadata, "row_no": row_no}
        for row_no, ride in enumerate(rides, 1)
    ]


def csv_line(ride: Mapping) -> str:
    """Format a ride as a CSV record, quoting fields where needed."""

    def format_field(text: str | None) -> str:
        if text is None:
            return ""
        return (
            '"' + text.replace('"', '""') + '"'
            if text == "" or set(text) & set('",')
            else text
        )

    return ",".join(map(format_field, as_raw(ride).values()))


def write_csv(path: Path, *lines: Mapping | str, modified: float | None = None) -> Path:
    """Write a CSV header followed by ``lines``, each a ride or a preformatted string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [line if isinstance(line, str) else csv_line(line) for line in lines]
    path.write_text(
        "".join(f"{record}\n" for record in (HEADER, *records)), encoding="utf-8"
    )
    if modified is not None:
        os.utime(path, (modified, modified))
    return path


def create_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from tuples whose values follow the order of ``columns``."""
    table = _to_arrow_table([dict(zip(columns, row)) for row in rows], columns)
    return spark.createDataFrame(table, to_ddl(columns))


def create_trips_df(spark: SparkSession, *trips: Mapping) -> DataFrame:
    """Create a DataFrame with the schema of the ``trips`` dataset."""
    return spark.createDataFrame(
        _to_arrow_table(trips, DATASETS["trips"]), to_ddl(DATASETS["trips"])
    )


def write_dataset(path: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Write ``rows`` as one Parquet file with the schema of the dataset ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, DATASETS[name]), path)
    return str(path)


def write_datasets(folder: Path, **datasets: Iterable[Mapping]) -> str:
    """Write every dataset to ``folder``; omitted datasets are written with no rows."""
    for name in DATASETS:
        write_dataset(folder / f"{name}.parquet", name, datasets.get(name, ()))
    return str(folder)


def _to_arrow_table(rows: Iterable[Mapping], columns: Mapping[str, str]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)
