"""Read an explicit list of text files as numbered lines.

A file's ID is derived from its path, size and modification time. Producers can assign an ID
explicitly by naming the file ``file_id=<number>.csv``.
"""

import codecs
import hashlib
import io
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from shiftline.functions.numbers import zero_if_null
from shiftline.functions.windows import preceding_rows_window
from shiftline.schemas import TIMESTAMP, to_ddl
from shiftline.session import SMALL_FILE_SETTINGS, create_local_df
from shiftline.sources.folder import FileState, Folder
from shiftline.sources.scratch import materialize
from shiftline.sources.task_folder import TaskFolder

BLOCK_BYTES = 128 << 20

_FILE_COLUMNS = {"file_id": "bigint", "path": "string", "arrived_at": TIMESTAMP}
_SCAN_COLUMNS = {"path": "string", "block": "bigint", "line": "string"}
_NUMBERED_NAME = re.compile(r"/file_id=(-?\d{1,19})\.csv\Z")
# Spark's file sources skip these names even when the paths are passed explicitly.
_SKIPPED_BY_SPARK = re.compile(r"/([._][^/]*|[^/]*:[^/]*|[^/]*\._COPYING_)\Z")
_READER_SETTING_PREFIXES = (
    "fs.",
    "spark.sql.files.",
    "spark.sql.sources.parallelPartitionDiscovery.",
)
_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class TextFile:
    """A file's ID and its metadata at listing time."""

    file_id: int
    state: FileState

    @classmethod
    def of(cls, state: FileState, attempt: int = 1) -> "TextFile":
        """Assign an ID to a listed file. Each ``attempt`` on the same file gets a new ID."""
        id_match = _NUMBERED_NAME.search(state.path)
        if id_match and attempt == 1 and -(1 << 63) <= int(id_match[1]) < 1 << 63:
            return cls(int(id_match[1]), state)
        digest = hashlib.blake2b(
            repr((*state, attempt)).encode(), digest_size=8
        ).digest()
        return cls(int.from_bytes(digest, signed=True), state)

    @property
    def arrived_at(self) -> datetime | None:
        """The modification time in UTC, or None for numbered files, which are ordered by number."""
        if _NUMBERED_NAME.search(self.state.path):
            return None
        return datetime(1970, 1, 1) + timedelta(microseconds=self.state.modified_micros)


@dataclass(frozen=True)
class TextFiles:
    """``files`` (file_id, path, arrived_at) and their ``lines`` (file_id, line_no, line)."""

    files: DataFrame
    lines: DataFrame


def list_files(spark: SparkSession, path: str) -> list[TextFile]:
    """List files at or under ``path``, including hidden and empty ones, without opening them."""
    return [TextFile.of(state) for state in Folder(spark, path).files()]


def describe_files(spark: SparkSession, files: Sequence[TextFile]) -> DataFrame:
    """Return a DataFrame with one (file_id, path, arrived_at) row per file."""
    return create_local_df(
        spark, [(f.file_id, f.state.path, f.arrived_at) for f in files], _FILE_COLUMNS
    )


def scan_lines(spark: SparkSession, files: Sequence[TextFile]) -> DataFrame:
    """Scan ``files`` into (path, block, line, tally) rows, splitting large files across tasks.

    ``block`` is the split's starting byte offset; ``tally`` increments by one per line within it.
    """
    states = [file.state for file in files if file.state.n_bytes]
    skipped = [state for state in states if _SKIPPED_BY_SPARK.search(state.path)]
    paths = [
        _GLOB_METACHARACTER.sub(r"\\\g<0>", state.path)
        for state in sorted({*states} - {*skipped})
    ]
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    text_df = (
        _fixed_split_reader(spark)
        .text(paths)
        .select(path, "_metadata.file_block_start", "value")
    )
    lines_df = _scan_in_tasks(spark, skipped).union(text_df)
    return lines_df.withColumn("tally", monotonically_increasing_id())


def read_files(spark: SparkSession, files: Sequence[TextFile]) -> TextFiles:
    """Read ``files`` with line numbers. The files must not change while the result is in use.

    A first pass counts the lines in each block to compute its line offset, which avoids sorting
    or copying the lines.
    """
    files_df = describe_files(spark, files)
    scan_df = scan_lines(spark, files)
    counts_df = scan_df.groupBy("path", "block").agg(
        count("*").alias("n_lines"), F.min("tally").alias("first_tally")
    )
    line_offset = zero_if_null(
        F.sum("n_lines").over(preceding_rows_window(["path"], ["block"]))
    )
    blocks_df = materialize(
        counts_df.withColumn("lines_before", line_offset).join(files_df, "path")
    )
    position = expr("tally - first_tally + 1")
    file_changed_error = raise_error(
        concat("path", lit(" has changed while it was read"))
    )
    line_no = when(position.between(1, col("n_lines")), col("lines_before") + position)
    lines_df = scan_df.join(blocks_df, ["path", "block"], "left").select(
        coalesce("file_id", file_changed_error),
        line_no.otherwise(file_changed_error),
        "line",
    )
    return TextFiles(files_df, lines_df.toDF("file_id", "line_no", "line"))


def read_text_files(spark: SparkSession, path: str) -> TextFiles:
    """Read the file at ``path``, or all files under it."""
    return read_files(spark, list_files(spark, path))


def numbered_name(file_id: str) -> Column:
    """Build a file name encoding the ID in column ``file_id``, so the ID is preserved on read."""
    return concat(lit("file_id="), file_id, lit(".csv"))


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return column ``path`` relative to ``folder``, or its basename if ``folder`` is the file."""
    depth = len(re.split("/+", Folder(spark, folder).uri))
    relative_path = regexp_extract("path", rf"(?s)^(?:[^/]+/+){{{depth}}}(.+)", 1)
    return when(relative_path != "", relative_path).otherwise(
        substring_index("path", "/", -1)
    )


def _fixed_split_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that produces the same file splits on every scan.

    Spark otherwise derives split sizes from the current core count and mutable session settings.
    """
    pinned_conf = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    session = spark.newSession()
    for key, value in (SMALL_FILE_SETTINGS | pinned_conf | spark.conf.getAll).items():
        if key.startswith(_READER_SETTING_PREFIXES):
            session.conf.set(key, value)
    return session.read


def _scan_in_tasks(spark: SparkSession, states: Sequence[FileState]) -> DataFrame:
    if not states:
        return create_local_df(spark, [], _SCAN_COLUMNS)
    splits = [
        (state.path, pos)
        for state in states
        for pos in range(0, state.n_bytes, BLOCK_BYTES)
    ]
    n_tasks = spark.sparkContext.defaultParallelism + len(splits) - len(states)
    settings = TaskFolder.of(spark, states[0].path).settings
    return (
        create_local_df(spark, splits, {"path": "string", "block": "bigint"})
        .repartition(n_tasks, "path", "block")
        .sortWithinPartitions("path", "block")
        .mapInArrow(partial(_read_blocks, settings, BLOCK_BYTES), to_ddl(_SCAN_COLUMNS))
    )


def _read_blocks(
    settings: dict[str, str], block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        parent, _, name = block["path"].rpartition("/")
        with io.BufferedReader(
            TaskFolder(parent, settings).open(name), 1 << 20
        ) as file:
            for lines in batched(
                _read_block_lines(file, block["block"], block_bytes), 10_000
            ):
                block_columns = {
                    column: [value] * len(lines) for column, value in block.items()
                }
                yield pa.record_batch({**block_columns, "line": lines})


def _read_block_lines(
    file: io.BufferedReader, start: int, n_bytes: int
) -> Iterator[str]:
    """Yield lines starting in the byte range [start, start + n_bytes), matching Spark's reader."""
    file.seek(max(start - 1, 0))
    offset = start - 1 + len(file.readline()) if start else 0
    while offset < start + n_bytes and (raw_line := file.readline()):
        text = raw_line if offset else raw_line.removeprefix(codecs.BOM_UTF8)
        yield from (line.decode(errors="replace") for line in text.splitlines())
        offset += len(raw_line)
