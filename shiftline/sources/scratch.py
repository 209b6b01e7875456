"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shiftline.sources.folder import Folder

# Commits track completed writes and Parquet has its own checksums, so skip _SUCCESS markers
# and the .crc sidecar files written on mounted file systems.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def application_folder(spark: SparkSession) -> str:
    """Return this application's directory on shared storage, which is deleted on exit."""
    parent = shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    with _application_folders_lock:
        if key not in _application_folders:
            _application_folders[key] = Folder(spark, parent).make_until_exit(
                "shiftline"
            )
        return _application_folders[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths allocated in this context on exit, so that streams do not leak them.

    DataFrames backed by these paths must not be used after the context exits.
    """
    with Folder(spark, application_folder(spark)).make_for_block("scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, cleaned up with the active scope or else on application exit."""
    return f"{_scope_folder.get() or application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``rows`` as Parquet to ``path``, which must not already exist."""
    rows.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=partition_by)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read the result back.

    This truncates the lineage and gives the planner accurate size statistics, so downstream
    joins broadcast the result if it is small and shuffle it otherwise.
    """
    path = scratch_path(rows.sparkSession, "step")
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
