"""Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A versioned JSON manifest then lists the folders that
make up each table, plus the jobs' progress markers. Readers use the latest manifest, so they never
see a partial write, even if a job fails midway. Data files are immutable and only staged rows are
ever deleted, which keeps earlier versions readable.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftline.functions.columns import ColumnOrName
from shiftline.functions.times import week_start_date
from shiftline.operators.validation import assert_not_null
from shiftline.schemas import to_ddl
from shiftline.session import run_concurrently
from shiftline.sources.folder import Folder
from shiftline.sources.scratch import scratch_path, write_parquet

log = logging.getLogger(__name__)

# Weekly partitions, identified by start date (Monday). Where optional, None means the whole table.
Weeks = Collection[date]

# Uses Hive-style partition naming so that partition discovery works across multiple writes.
_WRITE_PREFIX = "write=w"


class CommitConflict(RuntimeError):
    """A concurrent commit changed state this transaction depends on; nothing was committed."""


def retry_on_conflict[Result](operation: Callable[[], Result]) -> Result:
    """Run ``operation``, retrying indefinitely on :class:`CommitConflict`."""
    while True:
        try:
            return operation()
        except CommitConflict as conflict:
            log.info("trying again, since %s", conflict)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types, weekly partition column and non-nullable columns."""

    name: str
    columns: Mapping[str, str]
    week_column: str | None = None
    required: Sequence[str] = ()

    @cached_property
    def schema(self) -> StructType:
        """The table's Spark schema."""
        return StructType.fromDDL(to_ddl(self.columns))


def week_of(folder: str) -> date:
    """Parse the week start date (Monday) from a partition folder name."""
    return date.fromisoformat(folder.rpartition("=")[2])


def count_rows_per_week(df: DataFrame, time_col: ColumnOrName) -> dict[date, int]:
    """Collect row counts by week of ``time_col``; only one row per week reaches the driver."""
    return {
        week: n
        for week, n in df.groupBy(week_start_date(time_col)).count().collect()
        if week
    }


class Warehouse:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse at a scratch path."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none. Versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of all tables at ``version`` (default: latest). Version 0 is empty."""
        if version is None:
            version = self.latest_version()
        if version == 0:
            return Snapshot(self, 0)
        return Snapshot(
            self, version, **json.loads(self._folder.read_text(_commit_file(version)))
        )

    def read(self, table: Table, weeks: Weeks | None = None) -> DataFrame:
        """Read the latest version of ``table``, pruning partitions to ``weeks`` if given."""
        return self.snapshot().read(table, weeks)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction that commits on exit, or is discarded if the block raises."""
        changes = Transaction(self.snapshot())
        yield changes
        changes.commit()

    def change[Result](self, operation: Callable[["Transaction"], Result]) -> Result:
        """Run ``operation`` in a transaction, retrying on the latest snapshot after a conflict."""

        def run_transaction() -> Result:
            with self.transaction() as changes:
                return operation(changes)

        return retry_on_conflict(run_transaction)

    def free(self, folders: Sequence[str]) -> None:
        """Delete detached ``folders``, skipping any that this instance did not write."""
        self._folder.discard(folders)

    def write(self, table: Table, df: DataFrame, rebalance: bool = True) -> list[str]:
        """Write ``df`` with the table's schema to new, uncommitted folders and return their paths.

        Rebalancing coalesces each small week into one file and splits large weeks evenly. It
        costs a shuffle, so it can be turned off for data that is already well distributed.
        """
        folder = self._folder.new_name(f"{table.name}/{_WRITE_PREFIX}")
        week_col = table.week_column
        df = assert_not_null(
            df.selectExpr(*table.columns).to(table.schema), table.required
        )
        if week_col:
            df = df.withColumn(week_col, week_start_date(week_col))
        if rebalance:
            df = df.hint("rebalance", week_col) if week_col else df.hint("rebalance")
        write_parquet(df, f"{self.root}/{folder}", week_col)
        if not week_col:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in self._folder.names(folder)
            if name.startswith(week_col)
        ]

    def write_all(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, list[str]]:
        """Run :meth:`write` for several tables concurrently."""
        writes = [partial(self.write, table, df) for table, df in table_dfs.items()]
        return dict(zip(table_dfs, run_concurrently(self.spark, writes)))

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read ``table`` from ``folders``, given as root-relative paths or full URIs."""
        reader = self.spark.read.schema(table.schema)
        if not folders:
            return reader.parquet().limit(0)
        if table.week_column:
            reader = reader.option("basePath", f"{self.root}/{table.name}")
        paths = [
            folder if ":/" in folder else f"{self.root}/{folder}" for folder in folders
        ]
        return reader.parquet(*paths).drop("write")

    def unused_folders(self, versions_to_retain: int = 1) -> list[str]:
        """List the data folders not referenced by a retained or tagged version.

        This includes uncommitted writes, so delete the folders only while no job is running.
        """
        latest = self.snapshot()
        recent_versions = range(
            max(latest.version - versions_to_retain, 0) + 1, latest.version
        )
        retained = [
            latest,
            *map(self.snapshot, {*recent_versions, *latest.tags.values()}),
        ]
        referenced = {
            "/".join(folder.split("/")[:2])
            for snapshot in retained
            for folder in chain(*snapshot.folders.values())
        }
        return [
            f"{self.root}/{table}/{write_dir}"
            for table in self._folder.names("")
            for write_dir in self._folder.names(table)
            if write_dir.startswith(_WRITE_PREFIX)
            and f"{table}/{write_dir}" not in referenced
        ]

    def publish(self, snapshot: "Snapshot") -> bool:
        """Write the manifest for ``snapshot``; return False if that version already exists."""
        manifest = {
            "folders": snapshot.folders,
            "marks": snapshot.marks,
            "tags": snapshot.tags,
        }
        return self._folder.create_once(
            _commit_file(snapshot.version), json.dumps(manifest)
        )


def _commit_file(version: int) -> str:
    return f"_commits/{version:010}.json"


@dataclass
class Snapshot:
    """The warehouse state at one version: table folders, job progress markers and version tags."""

    warehouse: Warehouse
    version: int
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, str | int | None] = field(default_factory=dict)
    tags: dict[str, int] = field(default_factory=dict)

    def mark(self, name: str) -> str | int | None:
        """Return the value of a progress marker, or None if it is unset."""
        return self.marks.get(name)

    def folders_of(self, table: Table, weeks: Weeks | None = None) -> list[str]:
        """Return the folders of ``table``, optionally filtered to ``weeks``."""
        folders = self.folders.get(table.name, [])
        return [
            folder for folder in folders if weeks is None or week_of(folder) in weeks
        ]

    def weeks_of(self, table: Table) -> set[date]:
        """Return the weeks for which ``table`` has rows."""
        return {week_of(folder) for folder in self.folders_of(table)}

    def read(self, table: Table, weeks: Weeks | None = None) -> DataFrame:
        """Read ``table``, pruning partitions to ``weeks`` if given."""
        return self._open(table, self.folders_of(table, weeks))

    def read_since(self, table: Table, previous: "Snapshot") -> DataFrame:
        """Read the rows of ``table`` written or rewritten after the ``previous`` snapshot."""
        existing = set(previous.folders_of(table))
        return self._open(
            table, [name for name in self.folders_of(table) if name not in existing]
        )

    def _open(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return self.warehouse.read_folders(table, folders)


class Transaction(Snapshot):
    """A snapshot with pending changes that are invisible to other readers until committed."""

    def __init__(self, base: Snapshot):
        folders = dict(base.folders)
        marks = dict(base.marks)
        super().__init__(base.warehouse, base.version, folders, marks, base.tags)
        self.base = base
        self._new_tags: list[str] = []
        self._folders_read: set[str] = set()
        self._marks_read: set[str] = set()

    def mark(self, name: str) -> str | int | None:
        """Return the value of a progress marker and track it for conflict detection."""
        self.rely_on(name)
        return super().mark(name)

    def rely_on(self, name: str) -> None:
        """Add a progress marker to the read set, so a concurrent update to it fails the commit."""
        self._marks_read.add(name)

    def _open(self, table: Table, folders: Sequence[str]) -> DataFrame:
        self._folders_read.update(
            set(folders).intersection(self.base.folders_of(table))
        )
        return super()._open(table, folders)

    def set_mark(self, name: str, value: str | int | None) -> None:
        """Set a progress marker."""
        self.marks[name] = value

    def tag(self, name: str) -> None:
        """Tag the version this transaction commits as ``name``."""
        self._new_tags.append(name)

    def attach(self, table: Table, folders: Sequence[str]) -> None:
        """Add existing data folders to ``table``."""
        if folders:
            self.folders[table.name] = [*self.folders_of(table), *folders]

    def detach(self, table: Table, folders: Sequence[str]) -> None:
        """Remove folders from ``table``, retaining their files for readers of earlier versions."""
        if removed := set(folders):
            remaining = [
                folder for folder in self.folders_of(table) if folder not in removed
            ]
            self.folders[table.name] = remaining

    def clear(self, table: Table, weeks: Weeks | None = None) -> None:
        """Truncate ``table``, or only the partitions in ``weeks``."""
        self.detach(table, self.folders_of(table, weeks))

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Append ``df`` to ``table`` and return the written rows."""
        folders = self.warehouse.write(table, df, rebalance)
        self.attach(table, folders)
        return self.warehouse.read_folders(table, folders)

    def append_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Append to several tables concurrently."""
        for table, folders in self.warehouse.write_all(table_dfs).items():
            self.attach(table, folders)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        weeks: Weeks | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite ``table``, or only the partitions in ``weeks``, and return the written rows."""
        self.clear(table, weeks)
        return self.append(table, df, rebalance)

    def commit(self) -> None:
        """Commit any pending changes on top of the latest version, using optimistic concurrency.

        Raises :class:`CommitConflict` if a concurrent commit changed a table this transaction
        modified, updated a progress marker it read or changed, or replaced rows it read.
        """
        folders = _changed_entries(self.base.folders, self.folders)
        marks = _changed_entries(self.base.marks, self.marks)
        latest = self.base
        while folders or marks:
            version = latest.version + 1
            tags = latest.tags | dict.fromkeys(self._new_tags, version)
            merged = Snapshot(
                self.warehouse,
                version,
                latest.folders | folders,
                latest.marks | marks,
                tags,
            )
            if self.warehouse.publish(merged):
                return
            latest = self.warehouse.snapshot()
            conflicts = [
                *_changed_entries(self.base.folders, latest.folders).keys()
                & folders.keys(),
                *_changed_entries(self.base.marks, latest.marks).keys()
                & {*marks, *self._marks_read},
                *self._folders_read.difference(*latest.folders.values()),
            ]
            if conflicts:
                raise CommitConflict(f"another job changed {conflicts[0]}")


def _changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}
