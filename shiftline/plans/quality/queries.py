"""Run the data quality audits on a directory of input datasets."""

from pyspark.sql import DataFrame, SparkSession

from shiftline.plans.quality import deliveries, identities, incoming, stored
from shiftline.plans.reports.weekly import build_weekly_report
from shiftline.plans.shifts.model import SHIFT_INPUTS, build_shifts
from shiftline.sources.datasets import read_dataset, read_staged, read_trips


def find_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged value that fails to cast, so that its source file can be fixed."""
    return incoming.cast_errors(read_staged(spark, data_dir))


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of the staged rows."""
    return incoming.profile_columns(read_staged(spark, data_dir))


def reject_reasons_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by rule and source file, to trace bad data to its sender."""
    return incoming.count_reject_reasons(read_staged(spark, data_dir))


def intake_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header and field counts of every intake file for schema drift."""
    notifications = read_dataset(spark, data_dir, "intake_files")
    return incoming.detect_header_drift(
        notifications, read_dataset(spark, data_dir, "intake_lines")
    )


def missing_weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each sender and week whether the file loaded, failed or is missing."""
    files = deliveries.weekly_files(read_dataset(spark, data_dir, "intake_files"))
    loaded_ids = deliveries.loadable_files(
        files, read_dataset(spark, data_dir, "intake_lines")
    )
    return deliveries.weekly_coverage(files, loaded_ids)


def ignored_duplicate_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the corrections that are lost when duplicates of stored trips are ignored."""
    return incoming.find_lost_corrections(
        read_staged(spark, data_dir), read_trips(spark, data_dir)
    )


def reject_recovery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected trip is stored, was resent or is still missing."""
    return incoming.recovery_status(
        read_staged(spark, data_dir), read_trips(spark, data_dir)
    )


def trip_ids_in_several_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip ids duplicated across weeks, which per-week deduplication does not catch."""
    return stored.find_cross_week_duplicates(read_trips(spark, data_dir))


def rekeyed_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips that are stored under more than one trip id."""
    return stored.find_rekeyed_duplicates(read_trips(spark, data_dir))


def overlapping_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips that overlap other trips by the same taxi."""
    return stored.find_overlapping_trips(read_trips(spark, data_dir))


def inconsistent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the trips whose amounts, times or distance contradict each other."""
    return stored.find_inconsistent_trips(read_trips(spark, data_dir))


def weekly_top_vetted_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's top ten shifts, excluding earnings of duplicate or inconsistent trips."""
    return build_weekly_report(
        build_shifts(stored.disqualify_suspect_trips(read_trips(spark, data_dir)))
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival latency of each week's trips, to determine when its report is final."""
    return stored.arrival_profile(read_trips(spark, data_dir))


def linked_taxi_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the taxi ids that share a trip id across stored and staged rows."""
    return identities.group_linked_taxi_ids(
        read_trips(spark, data_dir), read_staged(spark, data_dir)
    )


def split_shared_taxi_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip a vehicle id: its taxi id, or an inferred vehicle if that id is shared."""
    output_cols = ("trip_id", "trip_start", "trip_end", "taxi_id")
    trips = identities.with_vehicle_id(read_trips(spark, data_dir), output_cols)
    return trips.selectExpr("*", "vehicle_id != taxi_id AS is_shared")


def weekly_top_vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's top ten shifts after shared taxi ids are split into vehicles."""
    trips = identities.with_vehicle_id(read_trips(spark, data_dir), SHIFT_INPUTS)
    shifts = build_shifts(
        trips.drop("taxi_id").withColumnRenamed("vehicle_id", "taxi_id")
    )
    return build_weekly_report(shifts).withColumnRenamed("taxi_id", "vehicle_id")
