"""Ingest taxi trips, keep their shifts current and print the weekly report."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shiftline.catalog import STREAM_JOBS, TRIP_MODELS, get_named_queries
from shiftline.plans.extents import EXTENTS
from shiftline.plans.ingest.corrections import (
    apply_corrections_with_shifts,
    roll_back_load,
)
from shiftline.plans.ingest.exports import split_exports
from shiftline.plans.ingest.intake import ingest_folder, reingest_file
from shiftline.plans.ingest.ledger import BatchStatus, has_status, read_ledger
from shiftline.plans.ingest.lenient import salvage_failed
from shiftline.plans.ingest.loading import DEFAULT_WORKERS
from shiftline.plans.ingest.rules import GLOBAL_KEY, WEEKLY_KEY
from shiftline.plans.ingest.storage import compact, import_trips
from shiftline.plans.ingest.workers import STEP_LOG, ingest_with_workers
from shiftline.plans.quality.deliveries import weekly_coverage, weekly_files
from shiftline.plans.reports.display import format_for_display, render_weekly_tables
from shiftline.plans.reports.flows import refresh_report, build_report_from_exports
from shiftline.plans.reports.weekly import TOP_N
from shiftline.plans.shifts.additive import update_additively
from shiftline.plans.shifts.incremental import refresh_shifts, update_shifts
from shiftline.plans.shifts.repair import backfill_week
from shiftline.plans.tables import (
    BATCH_LOG,
    FAILED_BATCHES,
    MARKED_FILES,
    QUARANTINE,
    REJECTS,
    TRIPS,
)
from shiftline.schemas import DATASETS
from shiftline.session import build_session
from shiftline.sources.datasets import read_with_schema, stream_parquet
from shiftline.sources.warehouse import Warehouse
from shiftline.streaming.intake import QUIET_PERIOD, watch_intake

# argparse settings, keyed by command parameter name. Keyword-only parameters become options.
ARGUMENTS = {
    "warehouse": {"help": "root folder of the tables"},
    "exports": {"help": "a bulk CSV export, or a folder of them"},
    "intake": {"help": "folder of CSV files to ingest"},
    "file": {"help": "a CSV file"},
    "parquet": {"help": "a Parquet file or folder"},
    "created_at": {
        "type": datetime.fromisoformat,
        "help": "the created_at of the load's trips",
    },
    "day": {"type": date.fromisoformat, "help": "any day of the week, as YYYY-MM-DD"},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "a name that 'queries' lists",
    },
    "data_dir": {"help": "folder of the input datasets"},
    "job": {"choices": STREAM_JOBS},
    "model": {"choices": TRIP_MODELS},
    "model_dir": {"help": "folder of the saved model"},
    "by_header": {
        "action": "store_true",
        "help": "mend files with a reordered or missing header",
    },
    "unique_ids": {
        "action": "store_true",
        "help": "ignore a trip id that is stored in any week",
    },
    "every": {"help": "how often to look for files"},
    "quiet_seconds": {
        "type": float,
        "help": "how long a file must stay unchanged; 0 if senders rename finished files",
    },
    "mark": {
        "action": "store_true",
        "help": "rename taken files to .staged.csv or .failed.csv",
    },
    "workers": {"type": int, "help": "how many workers run side by side"},
    "change_feed": {
        "action": "store_true",
        "help": "also publish which shifts changed",
    },
    "places": {"type": int, "help": "shifts per week"},
    "keep": {"type": int, "help": "how many of the newest versions must stay readable"},
    "output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
}

_METADATA_TABLES = (MARKED_FILES, STEP_LOG, EXTENTS)


def _split_exports(spark: SparkSession, exports: str, intake: str) -> None:
    """Split bulk exports into one file per ISO week; fail at the end if any export was rejected."""
    if not split_exports(spark, exports, intake).refused.isEmpty():
        raise SystemExit("some exports were refused")


def _ingest(
    warehouse: Warehouse,
    intake: str,
    *,
    by_header: bool = False,
    unique_ids: bool = False,
) -> None:
    """Stage, clean and load new files from the intake folder."""
    dedup_key = GLOBAL_KEY if unique_ids else WEEKLY_KEY
    ingest_folder(warehouse, intake, by_header=by_header, key=dedup_key)


def _ingest_parallel(
    warehouse: Warehouse, intake: str, *, workers: int = DEFAULT_WORKERS
) -> None:
    """Ingest new files with parallel workers, logging every step for each file."""
    ingest_with_workers(warehouse, intake, workers=workers)


def _watch(
    warehouse: Warehouse,
    intake: str,
    *,
    every: str = "30 seconds",
    quiet_seconds: float = QUIET_PERIOD.total_seconds(),
    mark: bool = False,
) -> None:
    """Continuously ingest files as they arrive, until interrupted."""
    quiet_period = timedelta(seconds=quiet_seconds)
    watch_intake(warehouse, intake, every, quiet_period, mark).awaitTermination()


def _reingest(warehouse: Warehouse, file: str) -> None:
    """Reprocess a file, even if it is unchanged or marked as processed."""
    reingest_file(warehouse, file)


def _show_file_status(warehouse: Warehouse, *, output: str | None = None) -> None:
    """Show the ingestion status of each file, newest first."""
    _write_or_show(
        read_ledger(warehouse.snapshot()).orderBy("arrived_at", ascending=False), output
    )


def _show_missing_weeks(warehouse: Warehouse, *, output: str | None = None) -> None:
    """Show the weeks for which a source's file is missing or was not loaded."""
    ledger = read_ledger(warehouse.snapshot())
    files = ledger.withColumnsRenamed({"batch_id": "file_id", "source": "path"})
    loaded_ids = files.filter(has_status(BatchStatus.LOADED)).select("file_id")
    coverage = weekly_coverage(weekly_files(files), loaded_ids)
    _write_or_show(
        coverage.filter("status != 'loaded'").orderBy("folder", "week_start"), output
    )


def _recover_failed_batches(warehouse: Warehouse) -> None:
    """Load the valid rows of failed batches and quarantine the rest."""
    salvage_failed(warehouse)


def _import_trips(warehouse: Warehouse, parquet: str) -> None:
    """Append typed trips from an external Parquet dataset."""
    import_trips(warehouse, read_with_schema(warehouse.spark, parquet, "trips"))


def _apply_corrections(warehouse: Warehouse, parquet: str) -> None:
    """Replace stored trips with staged rows matched on id and week, and repair the shifts."""
    apply_corrections_with_shifts(
        warehouse, read_with_schema(warehouse.spark, parquet, "staged_trips")
    )


def _roll_back_load(warehouse: Warehouse, created_at: datetime) -> None:
    """Roll back a bad load and repair the affected shifts."""
    roll_back_load(warehouse, created_at)


def _update_shifts(warehouse: Warehouse, *, change_feed: bool = False) -> None:
    """Merge newly loaded trips into the shifts table."""
    update_shifts(warehouse, change_feed=change_feed)


def _update_additive_shifts(warehouse: Warehouse) -> None:
    """Aggregate newly loaded trips into the separate additive shifts table."""
    update_additively(warehouse)


def _full_refresh(warehouse: Warehouse) -> None:
    """Rebuild the shifts table from all trips."""
    refresh_shifts(warehouse)


def _backfill(warehouse: Warehouse, day: date) -> None:
    """Rebuild only the shifts that overlap the given week."""
    backfill_week(warehouse, day - timedelta(days=day.weekday()))


def _report(warehouse: Warehouse, *, places: int = TOP_N) -> None:
    """Update the shifts table and print the highest-earning shifts per week."""
    _print_report(refresh_report(warehouse, places=places))


def _bootstrap(warehouse: Warehouse, exports: str, intake: str) -> None:
    """Split bulk exports, ingest the weekly files, build the shifts and print the report."""
    _print_report(build_report_from_exports(warehouse, exports, intake))


def _stream(
    job: str, warehouse: Warehouse, parquet: str, *, every: str | None = None
) -> None:
    """Run a streaming job on incoming Parquet files; without --every, stop when caught up."""
    start_job, dataset = STREAM_JOBS[job]
    stream_df = stream_parquet(warehouse.spark, parquet, DATASETS[dataset])
    start_job(stream_df, warehouse, every).awaitTermination()


def _train(model: str, warehouse: Warehouse, model_dir: str) -> None:
    """Train a model on the stored trips and save it to a new folder."""
    predictor = TRIP_MODELS[model]()
    predictor.train(predictor.prepare(warehouse.read(TRIPS)), model_dir)


def _score(
    spark: SparkSession,
    model: str,
    model_dir: str,
    parquet: str,
    *,
    output: str | None = None,
) -> None:
    """Score typed trips with a saved model."""
    predictor = TRIP_MODELS[model]()
    scored = predictor.predict(
        predictor.prepare(read_with_schema(spark, parquet, "trips")), model_dir
    )
    _write_or_show(scored.select("trip_id", "trip_start", predictor.output), output)


def _compact(warehouse: Warehouse) -> None:
    """Compact the small files produced by repeated loads."""
    for table in (
        TRIPS,
        BATCH_LOG,
        REJECTS,
        FAILED_BATCHES,
        QUARANTINE,
        *_METADATA_TABLES,
    ):
        compact(warehouse, table)


def _list_unused_folders(warehouse: Warehouse, *, keep: int = 1) -> None:
    """List the folders that are safe to delete while no job is running."""
    for folder in warehouse.unused_folders(keep):
        print(folder)


def _list_queries() -> None:
    """List the queries that run over a folder of datasets."""
    for name, query in get_named_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a query over a folder of datasets."""
    _write_or_show(get_named_queries()[name](spark, data_dir), output)


COMMANDS: dict[str, Callable[..., None]] = {
    "split": _split_exports,
    "ingest": _ingest,
    "work": _ingest_parallel,
    "watch": _watch,
    "reingest": _reingest,
    "ledger": _show_file_status,
    "missing": _show_missing_weeks,
    "salvage": _recover_failed_batches,
    "import": _import_trips,
    "correct": _apply_corrections,
    "retract": _roll_back_load,
    "update": _update_shifts,
    "update-additive": _update_additive_shifts,
    "refresh": _full_refresh,
    "backfill": _backfill,
    "report": _report,
    "cold-start": _bootstrap,
    "stream": _stream,
    "train": _train,
    "score": _score,
    "compact": _compact,
    "unused": _list_unused_folders,
    "queries": _list_queries,
    "query": _run_query,
}


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _print_report(report: DataFrame) -> None:
    print("\n\n".join(render_weekly_tables(format_for_display(report))))


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per entry in :data:`COMMANDS`."""
    parser = ArgumentParser(prog="shiftline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, **ARGUMENTS[parameter.name]
                )
            elif parameter.name != "spark":
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; the master and other Spark settings come from ``spark-submit``."""
    args = vars(build_parser().parse_args(argv))
    command = COMMANDS[args.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "warehouse" in args:
        args["warehouse"] = Warehouse(_get_or_create_session(), args["warehouse"])
    if "spark" in inspect.signature(command).parameters:
        args["spark"] = _get_or_create_session()
    command(**args)
