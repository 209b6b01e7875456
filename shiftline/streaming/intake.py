"""Watch the intake folder and ingest each new file once it is fully written.

Spark's file source reads a path only once, possibly mid-write, and skips old, empty and unusually
named files. Instead, each trigger lists the folder and reads the new files by name. The batch log
records every ingested file, so retrying a trigger after a crash is idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftline.plans.ingest.arrivals import mark_files
from shiftline.plans.ingest.intake import ingest_folder, stage_folder
from shiftline.sources.warehouse import Warehouse
from shiftline.streaming.runner import start_stream

QUIET_PERIOD = timedelta(seconds=2)


def watch_intake(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    quiet_period: timedelta = QUIET_PERIOD,
    mark: bool = False,
    load: bool = True,
) -> StreamingQuery:
    """Stage new and modified files under ``folder``; with ``load``, also clean and load them.

    A file is processed once it has been unmodified for ``quiet_period``. With ``mark``, it is
    then renamed as staged or failed, and reprocessed if it is renamed back.
    """
    process_folder = ingest_folder if load else stage_folder

    def poll_folder(_batch_df: DataFrame, _batch_id: int) -> None:
        process_folder(warehouse, folder, quiet_period=quiet_period)
        if mark:
            mark_files(warehouse, folder)

    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(rate_stream, warehouse, None, poll_folder, every)
