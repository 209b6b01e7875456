"""Ordered window operations that avoid sending all rows of a key to a single task.

Rows have a ``slice`` number that is non-decreasing in sort order. Each slice is processed
independently, and a one-row summary per slice propagates state to later slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from shiftline.functions.columns import alias_columns
from shiftline.functions.numbers import zero_if_null
from shiftline.functions.times import day_number
from shiftline.functions.windows import ordered_window, preceding_rows_window
from shiftline.sources.scratch import materialize

MAX_SLICE_ROWS = 500_000

_SLICES_PER_DAY = 1 << 24


def slice_by_day(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Add ``slice``, identifying the day (or part of a day) of the timestamp ``order_by[0]``.

    Days on which a key has more than ``max_rows`` rows are range-partitioned by the full sort
    key, which can split even rows with the same timestamp.
    """
    sliced = df.withColumn(
        "slice", day_number(order_by[0]).cast("bigint") * _SLICES_PER_DAY
    )
    hashed = sliced.withColumn("_key_day", xxhash64(*keys, "slice"))
    skewed_days = hashed.groupBy("_key_day").count().filter(col("count") > max_rows)
    n_skewed_rows = skewed_days.agg(F.sum("count")).first()[0]
    if not n_skewed_rows:
        return sliced
    skewed_days = materialize(skewed_days)
    repartitioned = (
        hashed.join(skewed_days, "_key_day", "left_semi")
        .repartitionByRange(2 * n_skewed_rows // max_rows, *keys, *order_by)
        .withColumn("slice", col("slice") + spark_partition_id())
    )
    non_skewed = hashed.join(skewed_days, "_key_day", "left_anti")
    return non_skewed.unionByName(materialize(repartitioned)).drop("_key_day")


def running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute running sums of ``columns`` per key. ``df`` must have a ``slice`` column.

    Adds ``<column>_before``, the sum over the key's preceding rows, and ``<column>_total``.
    """
    slice_key = [*keys, "slice"]
    # The join would infer this filter on one side only; applying it to both enables shuffle reuse.
    df = df.filter("slice IS NOT NULL")
    preceding_slices = preceding_rows_window(keys, ["slice"])
    key_window = Window.partitionBy(*keys)
    preceding_rows = preceding_rows_window(slice_key, order_by)
    sums = {name: F.sum(name) for name in columns}
    slice_exprs, row_exprs = {}, {}
    for name, total in sums.items():
        before_col = f"{name}_before"
        slice_exprs[before_col] = zero_if_null(total.over(preceding_slices))
        slice_exprs[f"{name}_total"] = total.over(key_window)
        row_exprs[before_col] = col(before_col) + zero_if_null(
            total.over(preceding_rows)
        )
    slices = (
        df.groupBy(*slice_key)
        .agg(*alias_columns(sums))
        .select(*slice_key, *alias_columns(slice_exprs))
    )
    return df.join(slices, slice_key).withColumns(row_exprs)


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``<column>_before``, the maximum over the key's preceding rows, or null if there are none.

    ``df`` must have a ``slice`` column.
    """
    slice_key = [*keys, "slice"]
    before_col = f"{column}_before"
    max_value = F.max(column)
    slices = (
        df.groupBy(*slice_key)
        .agg(max_value.alias(column))
        .select(
            *slice_key,
            max_value.over(preceding_rows_window(keys, ["slice"])).alias(before_col),
        )
    )
    max_in_slice = max_value.over(preceding_rows_window(slice_key, order_by))
    return df.join(slices, slice_key).withColumn(
        before_col, greatest(before_col, max_in_slice)
    )


def label_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], label_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null ``label_col``.

    ``df`` must have a ``slice`` column. The result has ``run_no`` (1-based per key), the label,
    ``n_rows``, and ``begins`` and ``ends``: ``order_by[0]`` at the start of this run and the next.
    """
    slice_key = [*keys, "slice"]
    slice_window = ordered_window(slice_key, order_by)
    is_segment_start = ~lag(label_col).over(slice_window).eqNullSafe(col(label_col))
    segments = materialize(
        df.withColumn("is_head", is_segment_start)
        .withColumn("piece_no", count_if("is_head").over(slice_window))
        .groupBy(*slice_key, "piece_no", label_col)
        .agg(count("*").alias("n_rows"), F.min(order_by[0]).alias("begins"))
    )

    # A slice's first segment continues the previous run if their labels match.
    key_window = ordered_window(keys, ["slice"])
    continues_run = lag("last_label").over(key_window).eqNullSafe(col("first_label"))
    offsets = (
        segments.groupBy(*slice_key)
        .agg(
            count("*").alias("n_pieces"),
            min_by(label_col, "piece_no").alias("first_label"),
            max_by(label_col, "piece_no").alias("last_label"),
        )
        .withColumn("new_runs", col("n_pieces") - continues_run.cast("int"))
        .withColumn("run_offset", F.sum("new_runs").over(key_window) - col("n_pieces"))
    )
    runs = materialize(
        segments.join(offsets, slice_key)
        .groupBy(*keys, expr("run_offset + piece_no AS run_no"), label_col)
        .agg(F.sum("n_rows").alias("n_rows"), F.min("begins").alias("begins"))
    )
    next_runs = runs.selectExpr(*keys, "run_no - 1 AS run_no", "begins AS ends")
    return runs.join(next_runs, [*keys, "run_no"], "left")


def with_position(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 0-based row index by ``order_by``, collecting only one row per partition."""
    tagged = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_tally": monotonically_increasing_id()}
        )
    )
    partition_stats = tagged.groupBy("_part").agg(count("*"), F.min("_tally")).collect()
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    cumulative_rows = 0
    for partition_id, n_rows, first_row_id in sorted(partition_stats):
        offsets[partition_id] = cumulative_rows - first_row_id
        cumulative_rows += n_rows
    position = col("_tally") + get(lit(offsets), "_part")
    return tagged.withColumn(output_col, position).drop("_part", "_tally")
