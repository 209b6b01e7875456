"""Tests for reading and writing text files and splitting bulk exports by week."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from shiftline.plans.ingest.exports import split_exports
from shiftline.plans.ingest.intake import ingest_folder
from shiftline.plans.tables import TRIPS
from shiftline.sources import text_files
from shiftline.sources.folder import Folder
from shiftline.sources.text_files import list_files, read_text_files
from tests.compare import collect_sorted_tuples
from tests.rows import HEADER, csv_line, make_trip, write_csv

LINE_COLUMNS = {"name": "string", "line_no": "bigint", "line": "string"}

SUNDAY_LINE = csv_line(make_trip("sunday", trip_start="12/29/2024 11:59:59 PM"))
MONDAY_LINE = csv_line(
    make_trip("monday", trip_start="12/30/2024 12:00:00 AM", company='Cabs, "R" us')
)
FRIDAY_LINE = csv_line(make_trip("friday", end=800, trip_start="1/3/2025 9:00:00 am"))


def read_intake_contents(spark, folder: Path) -> dict[str, list[str]]:
    """Return the lines of each file visible to ingestion, keyed by relative path."""
    files = [
        Path(file.state.path.removeprefix("file:"))
        for file in list_files(spark, str(folder))
    ]
    return {
        str(path.relative_to(folder)): path.read_text().splitlines() for path in files
    }


@pytest.fixture
def small_blocks(spark):
    """Return a session with small input partitions and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("name", ["long [1]*.csv", "_long.csv"])
def test_line_numbers_are_stable_across_partitions_and_shuffle_joins(
    small_blocks, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 1001)
    (tmp_path / name).write_text(
        "\r\n".join(map(str, range(1, 5001))), encoding="utf-8-sig"
    )
    lines = read_text_files(small_blocks, str(tmp_path)).lines
    small_blocks.conf.set("spark.sql.files.maxPartitionBytes", 777)
    assert collect_sorted_tuples(lines, "line_no", "line") == [
        (i, str(i)) for i in range(1, 5001)
    ]


def test_read_raises_when_file_changes_between_passes(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one line\n")
    lines = read_text_files(spark, str(tmp_path)).lines
    (tmp_path / "a.csv").write_text("two\nlines\n")
    with pytest.raises(SparkRuntimeException, match="has changed while it was read"):
        lines.collect()


def test_hadoop_filesystem_listing_matches_local_listing(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c/d.csv", ".shiftline-1/draft"):
        write_csv(tmp_path / name, modified=1000)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", f"file://{tmp_path}"
    )
    remote = Folder(spark, "viewfs://far/in")
    paths = [f"viewfs://far/in/{name}" for name in (".c/d.csv", "_b.csv", "a.csv")]
    assert remote.files() == [(path, len(HEADER) + 1, 10**9) for path in paths]
    assert [state[1:] for state in Folder(spark, str(tmp_path)).files()] == [
        remote.files()[0][1:]
    ] * 3
    assert all(map(remote.still_has, remote.files()))


def test_export_is_split_by_iso_week_or_rejected_for_invalid_trip_start(
    spark, tmp_path, caplog
):
    write_csv(
        tmp_path / "in/good.csv", FRIDAY_LINE, SUNDAY_LINE, MONDAY_LINE, FRIDAY_LINE
    )
    write_csv(tmp_path / "in/bad.csv", MONDAY_LINE, make_trip("year first"))
    result = split_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert read_intake_contents(spark, tmp_path / "out") == {
        "good.csv.weeks/trips-2024-week-52.csv": [HEADER, SUNDAY_LINE],
        "good.csv.weeks/trips-2025-week-1.csv": [
            HEADER,
            FRIDAY_LINE,
            MONDAY_LINE,
            FRIDAY_LINE,
        ],
    }
    assert collect_sorted_tuples(result.refused, "path", "bad_line") == [
        (f"file:{tmp_path}/in/bad.csv", 3)
    ]
    assert "bad.csv, line 3" in caplog.text


def test_week_spanning_many_partitions_is_written_to_one_file(small_blocks, tmp_path):
    rides = [f"{i}{(MONDAY_LINE, SUNDAY_LINE, FRIDAY_LINE)[i % 3]}" for i in range(300)]
    export = write_csv(tmp_path / "all.csv", *rides)
    split_exports(small_blocks, str(export), str(tmp_path / "out"))
    assert read_intake_contents(small_blocks, tmp_path / "out") == {
        "all.csv.weeks/trips-2024-week-52.csv": [HEADER, *rides[1::3]],
        "all.csv.weeks/trips-2025-week-1.csv": [
            HEADER,
            *(r for r in rides if "sunday" not in r),
        ],
    }


@pytest.mark.parametrize(
    ("lines", "files", "trip_ids"),
    [
        (
            [FRIDAY_LINE],
            {"all.csv.weeks/trips-2025-week-1.csv": [HEADER, FRIDAY_LINE]},
            [("friday",)],
        ),
        ([], {}, []),
        ([FRIDAY_LINE, "no,start,time"], {}, []),
    ],
    ids=["fewer weeks and lines", "no rides", "refused"],
)
def test_rerun_removes_stale_output(spark, warehouse, tmp_path, lines, files, trip_ids):
    for version in ([SUNDAY_LINE, MONDAY_LINE, FRIDAY_LINE], lines):
        split_exports(
            spark, str(write_csv(tmp_path / "all.csv", *version)), str(tmp_path / "out")
        )
    assert read_intake_contents(spark, tmp_path / "out") == files
    ingest_folder(warehouse, str(tmp_path / "out"))
    assert collect_sorted_tuples(warehouse.read(TRIPS), "trip_id") == trip_ids
