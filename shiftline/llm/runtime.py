"""Shared utilities for corpus operators: checkpointing, batching and joining results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shiftline.session import default_settings
from shiftline.sources.scratch import materialize
from shiftline.sources.shipping import distribute_package

# Intermediate arrays are many times larger than the text; this keeps them near the CPU cache size.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files.

    Cleanup is safe because downstream steps reread the written table if an executor is lost.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def chunk_ranges(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    sizes = np.maximum(sizes, max(chunk_bytes // CHUNK_ROWS, 1))
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks containing about ``chunk_bytes`` of text each."""
    for batch in batches:
        for row_slice in chunk_ranges(batch[column], chunk_bytes):
            yield batch[row_slice]


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func`` to chunks of ``text`` and ``extra_cols`` as an Arrow UDF."""
    distribute_package(spark)

    def apply_in_chunks(*columns):
        chunks = list(chunk_ranges(columns[0])) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(c[row_slice] for c in columns)) for row_slice in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)(text, *extra_cols)


def attach(df: DataFrame, join_keys: Sequence[str], results: DataFrame) -> DataFrame:
    """Left-join ``results`` onto ``df``, overwriting columns of ``df`` that have the same name.

    The leading columns of ``results`` match ``join_keys`` by position. The join is null-safe.
    """
    prefix = temp_column_name()
    aliases = [f"{prefix}_{i}" for i in range(len(results.columns))]
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in zip(join_keys, aliases)
    ]
    new_cols = dict(
        zip(results.columns[len(join_keys) :], map(col, aliases[len(join_keys) :]))
    )
    return (
        df.join(results.toDF(*aliases), conditions, "left")
        .withColumns(new_cols)
        .drop(*aliases)
    )


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Mark ``results`` as the build side of a shuffle hash join, which avoids sorting the texts.

    Use this for narrow tables that grow with the corpus. Without the hint, Spark relies on the
    compressed size and can broadcast tables more than twenty times its broadcast threshold.
    """
    return results.hint("shuffle_hash")


def temp_column_name() -> str:
    """Return a unique column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def repartition_groups(df: DataFrame, n_groups: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to spread small, compute-heavy groups across enough tasks.

    Spark would otherwise size partitions by bytes, which limits parallelism.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(n_groups, 4 * parallelism), n_groups // 16), *keys)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values`` split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
