"""Tests for concurrent actions, scoped Spark settings and code distribution to executors."""

import sys
import zipimport
from functools import partial
from threading import Barrier

from shiftline.session import run_concurrently, default_settings
from shiftline.sources.shipping import distribute_package


def test_concurrent_actions_inherit_isolated_copies_of_local_properties(spark):
    sc, write_barrier = spark.sparkContext, Barrier(2)

    def append_owner_suffix(suffix: str) -> str:
        sc.setLocalProperty("owner", sc.getLocalProperty("owner") + suffix)
        write_barrier.wait(timeout=60)
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "job ")
    assert run_concurrently(
        spark, [partial(append_owner_suffix, "a"), partial(append_owner_suffix, "b")]
    ) == ["job a", "job b"]


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "0")


def test_distributed_package_is_available_on_executors(spark):
    def read_archived_source(_row: int) -> str:
        (archive,) = {path for path in sys.path if path.endswith("shiftline-code.zip")}
        return zipimport.zipimporter(f"{archive}/shiftline/sources").get_source(
            "line_writer"
        )

    for _ in range(2):
        distribute_package(spark)
    assert (
        "def write_parts"
        in spark.sparkContext.parallelize([0], 1).map(read_archived_source).first()
    )
