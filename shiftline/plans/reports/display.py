"""Format the weekly report for display."""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from shiftline.functions.text import abbreviate_id

# Maps each display column to its header and its source column in the report.
DISPLAY_COLUMNS = {
    "taxi": ("Taxi ID", "taxi_id"),
    "trip_count": ("Trip count", "trip_count"),
    "fares": ("Fares", "shift_fare"),
    "tips": ("Tips", "shift_tips"),
    "tolls": ("Tolls", "shift_tolls"),
    "extras": ("Extras", "shift_extras"),
    "total": ("Total", "shift_total"),
    "total_miles": ("Total miles", "shift_miles"),
    "total_seconds": ("Total seconds", "shift_seconds"),
}

_INTEGER_COLUMNS = ("trip_count", "total_seconds")


def format_for_display(report: DataFrame) -> DataFrame:
    """Select and rename the weekly report's display columns, abbreviating taxi ids."""
    return (
        report.withColumn("taxi_id", abbreviate_id("taxi_id"))
        .withColumnsRenamed(
            {source: name for name, (_, source) in DISPLAY_COLUMNS.items()}
        )
        .select("shift_week", "row_num", *DISPLAY_COLUMNS)
    )


def render_weekly_tables(display_df: DataFrame) -> Iterator[str]:
    """Yield one text table per week of :func:`format_for_display` output, oldest week first.

    Rows are collected to the driver; the top-N limit per week keeps the result small.
    """
    rows = sorted(display_df.collect(), key=attrgetter("shift_week", "row_num"))
    headers = [header for header, _ in DISPLAY_COLUMNS.values()]
    for week, week_rows in groupby(rows, key=attrgetter("shift_week")):
        body = [
            [_format_cell(name, row[name]) for name in DISPLAY_COLUMNS]
            for row in week_rows
        ]
        widths = [max(map(len, column)) for column in zip(headers, *body)]
        table = [headers, ["-" * width for width in widths], *body]
        lines = ("  ".join(map(str.rjust, cells, widths)) for cells in table)
        yield "\n".join([f"Week of {week.date()}", *lines])


def _format_cell(name: str, value: str | float | None) -> str:
    if value is None:
        return "-"
    if isinstance(value, str):
        return value
    return f"{value:.0f}" if name in _INTEGER_COLUMNS else f"{value:.2f}"
