"""Apply each micro-batch to a warehouse exactly once.

Jobs whose state grows with trip volume keep it in tables rather than in the state store. They
accept arbitrarily late rows, so a watermark could never evict state, and a table lets them read
only the weekly partitions that a batch affects.
"""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftline.sources.folder import Folder
from shiftline.sources.scratch import scratch_path, scratch_scope
from shiftline.sources.warehouse import Transaction, Warehouse

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_shuffle_partitions_lock = threading.Lock()


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for a stream started within the block.

    The stream would otherwise inherit the session's shuffle partition count and checkpoint that
    many state stores after every micro-batch for the lifetime of the query.
    """
    with _shuffle_partitions_lock:
        original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_count)


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str | None,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new and updated rows to ``process_batch``.

    The checkpoint is stored in the warehouse under ``name``; an unnamed stream uses a temporary
    checkpoint and cannot resume. ``every`` is the trigger interval, such as ``"30 seconds"``.
    Without one, the query processes all available data and stops.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    checkpoint = (
        _checkpoint(warehouse, name)
        if name
        else scratch_path(warehouse.spark, "stream")
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_in_scratch_scope)
        .outputMode("update")
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def commit_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch in a transaction that also records the batch id.

    This makes writes idempotent: a batch that Spark replays after a crash is not applied twice.
    Batch ids reset with a new checkpoint, so the query fails if its checkpoint was lost.
    """
    next_batch_key = f"{name}.next_batch"
    query_id_key = f"{name}.query_id"
    checkpoint = Folder(warehouse.spark, _checkpoint(warehouse, name))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]

        def apply_once(changes: Transaction) -> None:
            if changes.mark(query_id_key) not in (None, query_id):
                raise RuntimeError(
                    f"{checkpoint.uri} is not the checkpoint of these tables"
                )
            if batch_id >= (changes.mark(next_batch_key) or 0):
                process_batch(changes, batch_df)
                changes.set_mark(next_batch_key, batch_id + 1)
                changes.set_mark(query_id_key, query_id)
            else:
                # Stateful operators save their state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        warehouse.change(apply_once)

    return start_stream(stream, warehouse, name, commit_batch, every)


def _checkpoint(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"
