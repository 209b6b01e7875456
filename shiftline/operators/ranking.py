"""Top-k, ranks and exact percentiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    isnotnull,
    row_number,
    when,
)

from shiftline.functions.columns import ColumnOrName, alias_columns
from shiftline.functions.numbers import log_bucket
from shiftline.functions.windows import ordered_window
from shiftline.operators.ordered import running_sums


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with a 1-based ``row_num``.

    For ``k`` up to 1000, Spark limits each task's output to ``k`` rows per group before the
    shuffle, so group size does not matter.
    """
    ranked = df.withColumn("row_num", row_number().over(ordered_window(keys, order_by)))
    return ranked.filter(col("row_num") <= k)


def value_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value of the numeric ``value_col``.

    ``n`` counts the rows with that value, ``n_before`` those with a smaller value, and ``n_total``
    those of the whole group. Values are bucketed by magnitude to spread a group over tasks.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"))
    )
    return running_sums(
        counts.withColumn("slice", log_bucket(value_col)), keys, [value_col], ["n"]
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the rank within the group by descending ``value_col``, with gaps after ties."""
    rank = expr("n_total - n_before - n + 1").alias(output_col)
    return df.join(
        value_histogram(df, keys, value_col).select(*keys, value_col, rank),
        [*keys, value_col],
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute ``n_values``, ``mean_value`` and the named percentiles of ``value_col`` per group.

    Quantile p is at position p * (n - 1) of the sorted values. A fractional position is linearly
    interpolated, or takes the lower value if ``interpolate`` is false. Unlike Spark's
    ``percentile``, this never holds a group's values in one buffer.
    """
    value = col(value_col)
    n = col("n")
    first_position = col("n_before")
    last_position = expr("n_before + n - 1")
    max_position = expr("n_total - 1")

    def value_at(position: Column) -> Column:
        return F.max(when(position.between(first_position, last_position), value))

    def percentile(quantile: float) -> Column:
        position = max_position * quantile
        lower = value_at(floor(position))
        if not interpolate:
            return lower
        return lower + (value_at(ceil(position)) - lower) * F.max(position % 1)

    return (
        value_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_values"),
            (F.sum(value.cast("double") * n) / F.sum(n)).alias("mean_value"),
            *alias_columns(
                {name: percentile(quantile) for name, quantile in quantiles.items()}
            ),
        )
    )
