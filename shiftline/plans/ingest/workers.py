"""Worker pool that runs the stage, clean, load and drop steps concurrently, logging each per file.

Files are grouped into work items, since startup overhead would dominate with one Spark job per
file. Each work item has its own staging folders, so workers never read each other's rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from queue import Empty, SimpleQueue

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shiftline.plans.ingest.arrivals import new_files
from shiftline.plans.ingest.cleaning import clean_batches
from shiftline.plans.ingest.intake import (
    FILES_PER_COMMIT,
    prepare_staging,
    process_files,
)
from shiftline.plans.ingest.ledger import BatchStatus, has_status, read_ledger
from shiftline.plans.ingest.loading import (
    DEFAULT_WORKERS,
    commit_load,
    drop_completed_staging,
    prepare_load,
)
from shiftline.session import run_concurrently
from shiftline.sources.scratch import scratch_scope
from shiftline.sources.text_files import TextFile, describe_files
from shiftline.sources.warehouse import Table, Warehouse

STEP_LOG = Table(
    "step_log",
    {
        "file_id": "bigint",
        "step": "string",
        "ok": "boolean",
        "worker_no": "int",
        "n_rows": "bigint",
        "n_inserted": "bigint",
        "error": "string",
    },
)

STEPS = ("stage", "clean", "load", "drop")

# SQL expressions over the ledger for the per-file row count logged at each step.
_ROW_COUNT_BY_STEP = {"stage": "n_staged", "clean": "n_rejected"}
_ACCEPTED_COUNT_EXPR = "n_staged - n_rejected"


@dataclass(frozen=True)
class WorkItem:
    """A group of files processed together, with their next ``step`` and staging folders."""

    files: Sequence[TextFile]
    notices: DataFrame | None = None
    step: str = STEPS[0]
    staged: Sequence[str] = ()


def ingest_with_workers(
    warehouse: Warehouse,
    folder: str,
    notifications: DataFrame | None = None,
    workers: int = DEFAULT_WORKERS,
) -> None:
    """Ingest the new files under ``folder`` with ``workers`` concurrent workers, in any order.

    If a worker fails, the others continue and its staged data is left for the next load.
    """
    files = new_files(warehouse, folder, notifications)
    work_queue = SimpleQueue()
    n_items = min(len(files), max(workers, -(-len(files) // FILES_PER_COMMIT)))
    for i in range(n_items):
        work_queue.put(WorkItem(files[i::n_items], notifications))
    worker_tasks = [
        partial(serve, warehouse, work_queue, worker_no)
        for worker_no in range(1, workers + 1)
    ]
    run_concurrently(warehouse.spark, worker_tasks)


def serve(warehouse: Warehouse, lots: SimpleQueue[WorkItem], worker_no: int) -> None:
    """Drain the queue, running one step per work item and requeuing unfinished items for any worker."""
    while True:
        try:
            item = lots.get_nowait()
        except Empty:
            return
        staging_folders = _run_step(warehouse, item)
        _log_step(warehouse, item, worker_no)
        if item.step != STEPS[-1]:
            lots.put(
                replace(
                    item, step=STEPS[STEPS.index(item.step) + 1], staged=staging_folders
                )
            )


def _run_step(warehouse: Warehouse, item: WorkItem) -> Sequence[str]:
    """Run the work item's next step and return its resulting staging folders."""
    match item.step:
        case "stage":
            return process_files(warehouse, item.files, prepare_staging, item.notices)
        case "clean":
            return clean_batches(warehouse, item.staged)
        case "load":
            with scratch_scope(warehouse.spark):
                if load := prepare_load(warehouse.snapshot(), staged=item.staged):
                    commit_load(load)
            return item.staged
        case _:
            drop_completed_staging(warehouse, item.staged)
            return ()


def _log_step(warehouse: Warehouse, item: WorkItem, worker_no: int) -> None:
    prior_failure_statuses = [
        BatchStatus(f"{step}_failed") for step in STEPS[: STEPS.index(item.step)]
    ]
    entries = (
        read_ledger(warehouse.snapshot())
        .withColumnRenamed("batch_id", "file_id")
        .join(describe_files(warehouse.spark, item.files), "file_id", "left_semi")
        .filter(~has_status(BatchStatus.IGNORED, *prior_failure_statuses))
        .withColumn("ok", col("status") != f"{item.step}_failed")
        .withColumns(
            {
                "step": lit(item.step),
                "worker_no": lit(worker_no),
                "n_rows": expr(
                    f"IF(ok, {_ROW_COUNT_BY_STEP.get(item.step, _ACCEPTED_COUNT_EXPR)}, 0)"
                ),
                "n_inserted": col("n_inserted") * int(item.step == "load"),
            }
        )
    )
    written = warehouse.write(STEP_LOG, entries, rebalance=False)
    warehouse.change(lambda txn: txn.attach(STEP_LOG, written))
