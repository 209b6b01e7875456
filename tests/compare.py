"""Compare Spark results with DuckDB's."""

import math
from itertools import zip_longest

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftline.schemas import DATASETS
from shiftline.sources.datasets import dataset_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB with a view for each dataset."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in DATASETS:
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as deterministically sorted tuples, selecting only ``columns`` if given."""
    data = data.select(list(columns)) if columns else data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of rows are equal, tolerating floating-point error from summation order."""
    for left, right in zip_longest(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = (
            left
            and right
            and len(left) == len(right)
            and all(map(_is_close, left, right))
        )
        assert (
            rows_match
        ), f"{len(actual)} rows against {len(expected)}:\n{left}\n{right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows of ``df`` match the result of ``sql``."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(collect_sorted_tuples(actual), collect_sorted_tuples(expected))


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (type(value).__name__, value) for value in row if not isinstance(value, float)
    ]
    return non_floats, [f"{value:z020.4f}" for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if not (isinstance(left, float) and isinstance(right, float)):
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
