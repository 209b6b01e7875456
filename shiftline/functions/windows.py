"""Window specifications shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec

from shiftline.functions.columns import ColumnOrName


def ordered_window(
    keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    """Partition by ``keys`` and sort by ``order_by``; the frame ends at the current row's ties."""
    return Window.partitionBy(*keys).orderBy(*order_by)


def preceding_rows_window(
    keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return ordered_window(keys, order_by).rowsBetween(Window.unboundedPreceding, -1)


def trailing_window(
    keys: Sequence[ColumnOrName], step: ColumnOrName, n_steps: int
) -> WindowSpec:
    """Return a range window over the current integer ``step`` and the previous ``n_steps - 1``."""
    return ordered_window(keys, [step]).rangeBetween(1 - n_steps, Window.currentRow)
