"""Split bulk CSV exports into one file per ISO week, ready for the intake folder.

Each export is read once and its lines are never shuffled: each task sorts its own block by week
and writes one part file per week. Validation and merging are driven by one metadata row per part.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    octet_length,
    substring_index,
    when,
    xxhash64,
)

from shiftline.functions.columns import with_pushdown_barrier
from shiftline.functions.numbers import zero_if_null
from shiftline.functions.parsing import parse_month_first
from shiftline.functions.times import iso_week, iso_year, week_start_date
from shiftline.functions.windows import ordered_window
from shiftline.sources.folder import WORK_FOLDER, Folder
from shiftline.sources.line_writer import join_parts, write_parts
from shiftline.sources.scratch import materialize
from shiftline.sources.text_files import (
    describe_files,
    list_files,
    relative_file_path,
    scan_lines,
)

log = logging.getLogger(__name__)

# Hidden subfolder of the output folder that archives the weekly files from previous runs.
REPLACED_FOLDER = f"{WORK_FOLDER}-replaced"


@dataclass(frozen=True)
class SplitResult:
    """The result of splitting a set of exports.

    ``written`` has one row per weekly file: export_id, arrived_at, week, file_name, and ``name``,
    its path relative to the output folder. ``refused`` has one row per rejected export:
    export_id, path, and ``bad_line``, the number of its last line with an invalid start time.
    """

    written: DataFrame
    refused: DataFrame


def weekly_file_name(week_col: str) -> Column:
    """The name of a week's file, such as ``trips-2025-week-1.csv``."""
    return format_string("trips-%s-week-%s.csv", iso_year(week_col), iso_week(week_col))


def split_exports(
    spark: SparkSession, input_path: str, output_folder: str
) -> SplitResult:
    """Split the export file, or folder of export files, at ``input_path`` by trip start week.

    The weekly files for ``a.csv`` are written to ``a.csv.weeks/`` in the output folder. Each
    includes the header and preserves line content and order. That folder fully replaces the one
    from a previous run. A single invalid start time rejects its entire export; other exports are
    still processed.
    """
    files = list_files(spark, input_path)
    output = Folder(spark, output_folder)
    lines = (
        scan_lines(spark, files)
        .withColumnRenamed("tally", "line_no")
        .withColumn("week", with_pushdown_barrier(_parse_start_week()))
        .sortWithinPartitions("week", "line_no")
        .withColumn("run", xxhash64("path", "block", "week"))
    )
    export_folders = describe_files(spark, files).withColumn(
        "folder", concat(relative_file_path(spark, input_path), lit(".weeks"))
    )
    with output.make_for_block(WORK_FOLDER) as work_dir:
        parts = materialize(
            _validate_parts(write_parts(lines, work_dir))
            .join(export_folders, "path")
            .withColumn("file_name", weekly_file_name("week"))
            .withColumn("name", concat_ws("/", "folder", "file_name"))
        )
        valid_parts = parts.filter("has_rides AND bad_line IS NULL")
        join_parts(
            valid_parts.withColumnRenamed("block", "turn"), work_dir, f"{work_dir}/new"
        )
        bad_lines = parts.groupBy("file_id").agg(F.max("bad_line").alias("bad_line"))
        outcomes = export_folders.join(bad_lines, "file_id", "left")
        for export in outcomes.toLocalIterator(prefetchPartitions=True):
            _publish_folder(output, f"{work_dir.rpartition('/')[2]}/new", export.folder)
            if export.bad_line:
                log.warning(
                    "bad start time in %s, line %d", export.path, export.bad_line
                )

    export_id_expr = "file_id AS export_id"
    written_files = valid_parts.selectExpr(
        export_id_expr, "arrived_at", "week", "file_name", "name"
    )
    return SplitResult(
        written=written_files.distinct(),
        refused=outcomes.dropna(subset="bad_line").selectExpr(
            export_id_expr, "path", "bad_line"
        ),
    )


def _parse_start_week() -> Column:
    """Return the week of the timestamp in a line's third comma-separated field, or null if invalid."""
    first_three_fields = substring_index(concat("line", lit(",,")), ",", 3)
    return week_start_date(
        parse_month_first(substring_index(first_three_fields, ",", -1))
    )


def _validate_parts(parts: DataFrame) -> DataFrame:
    """Annotate each part with its export's ``head`` and ``bad_line``, and the header bytes to ``skip``."""
    export_window = Window.partitionBy("path")
    block_window = Window.partitionBy("path", "block")
    preceding_blocks = ordered_window(["path"], ["block"]).rangeBetween(
        Window.unboundedPreceding, -1
    )
    has_header = (col("block") == 0) & (col("line_no") == col("block_no"))
    last_line = zero_if_null(F.sum("n_lines").over(preceding_blocks)) + expr(
        "last_no - block_no + 1"
    )
    return (
        parts.repartition("path")
        .withColumn("block_no", F.min("line_no").over(block_window))
        .withColumns(
            {
                "has_rides": col("n_lines") > has_header.cast("int"),
                "skip": when(has_header, octet_length("line") + 1).otherwise(0),
                "head": F.max(when(has_header, col("line"))).over(export_window),
                "last_line": last_line,
            }
        )
        .withColumn("bad_line", expr("IF(has_rides AND week IS NULL, last_line, NULL)"))
        .withColumn("bad_line", F.max("bad_line").over(export_window))
    )


def _publish_folder(output: Folder, temp_dir: str, name: str) -> None:
    """Archive any existing folder ``name``, then move in its replacement from ``temp_dir``, if any."""
    if output.exists(name):
        output.move(name, f"{REPLACED_FOLDER}/{name}-{uuid.uuid4().hex}")
    if output.exists(f"{temp_dir}/{name}"):
        output.move(f"{temp_dir}/{name}", name)
