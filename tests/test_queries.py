"""Test that exact-result queries match their reference SQL and all queries handle empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from shiftline.catalog import Query, get_named_queries
from shiftline.plans.fleet import queries as fleet
from shiftline.plans.fleet import sql as fleet_sql
from shiftline.plans.ingest import queries as ingest
from shiftline.plans.ingest import sql as ingest_sql
from shiftline.plans.network import queries as network
from shiftline.plans.network import sql as network_sql
from shiftline.plans.quality import queries as quality
from shiftline.plans.quality import sql as quality_sql
from shiftline.plans.reports import queries as reports
from shiftline.plans.reports import sql as reports_sql
from shiftline.plans.shifts import queries as shifts
from shiftline.plans.shifts import sql as shifts_sql
from shiftline.streaming import queries as streaming
from shiftline.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql, collect_sorted_tuples

SQL = {
    ingest.split_export_by_week: ingest_sql.WEEKLY_EXPORT_LINES,
    ingest.ingest_intake_files: ingest_sql.TRIPS_AFTER_INTAKE,
    ingest.clean_staged_batches: ingest_sql.REJECTED_ROWS,
    ingest.load_staged_trips: ingest_sql.NEW_TRIPS_BY_WEEKLY_KEY,
    ingest.drop_loaded_batches: ingest_sql.ROWS_OF_FAILED_BATCHES,
    ingest.load_trips_global_dedup: ingest_sql.NEW_TRIPS_BY_GLOBAL_KEY,
    ingest.resume_staged_loads: ingest_sql.BATCH_OUTCOMES,
    ingest.load_with_row_quarantine: ingest_sql.ROW_OUTCOMES,
    ingest.salvage_failed_batches: ingest_sql.SALVAGED_BATCHES,
    ingest.upsert_trip_corrections: ingest_sql.CORRECTED_TRIPS,
    ingest.store_trips_by_week: ingest_sql.WEEKLY_PARTITIONS,
    shifts.build_shifts_full: shifts_sql.SHIFTS_WITH_IDS,
    shifts.update_shifts_additive: shifts_sql.ADDITIVE_SHIFTS,
    shifts.additive_drift_audit: shifts_sql.ADDITIVE_DRIFT,
    shifts.match_new_to_stored_shifts: shifts_sql.NEW_RANGE_MATCHES,
    shifts.trips_past_high_water_mark: shifts_sql.TRIPS_AFTER_HIGH_WATER_MARK,
    shifts.shift_change_feed: shifts_sql.SHIFT_CHANGES,
    shifts.assign_trips_to_shifts: shifts_sql.TRIPS_IN_SHIFTS,
    shifts.shift_table_versions: shifts_sql.WEEKLY_METRICS_BY_VERSION,
    shifts.retract_load_repair_shifts: shifts_sql.SHIFTS_AFTER_RETRACTION,
    shifts.corrections_to_shifts: ingest_sql.CORRECTED_SHIFTS,
    shifts.backfill_week_shifts: shifts_sql.SHIFTS_OVERLAPPING_WEEK,
    streaming.stream_shifts: shifts_sql.SHIFTS,
    reports.weekly_top_shifts: reports_sql.WEEKLY_TOP_SHIFTS,
    reports.weekly_report_display: reports_sql.DISPLAYED_REPORT,
    reports.export_to_weekly_report: reports_sql.TOP_SHIFTS_OF_EXPORTS,
    reports.company_top_shifts: reports_sql.COMPANY_TOP_SHIFTS,
    reports.report_revisions: reports_sql.REVISED_RANKS,
    quality.find_cast_errors: quality_sql.CAST_ERRORS,
    quality.staged_column_profile: quality_sql.COLUMN_PROFILE,
    quality.reject_reasons_by_source: quality_sql.REJECT_REASONS,
    quality.intake_header_drift: quality_sql.HEADER_DRIFT,
    quality.missing_weekly_files: quality_sql.WEEKLY_COVERAGE,
    quality.ignored_duplicate_diffs: quality_sql.LOST_CORRECTIONS,
    quality.reject_recovery_status: quality_sql.RECOVERY_STATUS,
    quality.trip_ids_in_several_weeks: quality_sql.IDS_IN_SEVERAL_WEEKS,
    quality.rekeyed_duplicate_trips: quality_sql.REKEYED_DUPLICATES,
    quality.overlapping_trip_counts: quality_sql.OVERLAP_COUNTS,
    quality.inconsistent_trips: quality_sql.INCONSISTENT_TRIPS,
    quality.weekly_top_vetted_shifts: quality_sql.TOP_VETTED_SHIFTS,
    quality.late_arrival_profile: quality_sql.ARRIVAL_PROFILE,
    quality.linked_taxi_ids: quality_sql.LINKED_TAXI_IDS,
    fleet.taxi_occupied_ranges: fleet_sql.OCCUPIED_RANGES,
    fleet.shift_utilization: fleet_sql.UTILIZATION,
    fleet.rest_between_shifts: fleet_sql.RESTS,
    fleet.rolling_duty_hours: fleet_sql.DUTY_HOURS,
    fleet.taxis_on_shift_by_hour: fleet_sql.SUPPLY_AND_DEMAND,
    fleet.peak_concurrent_shifts: fleet_sql.DAILY_PEAKS,
    fleet.shift_gap_sensitivity: fleet_sql.GAP_SENSITIVITY,
    fleet.deadhead_per_shift: fleet_sql.DEADHEAD,
    fleet.taxi_company_history: fleet_sql.COMPANY_HISTORY,
    fleet.taxi_weekly_earnings: fleet_sql.WEEKLY_EARNINGS,
    fleet.shift_earnings_by_start_hour: fleet_sql.EARNINGS_BY_START,
    fleet.company_payment_rollup: fleet_sql.PAYMENT_ROLLUP,
    fleet.weekly_revenue_reconciliation: fleet_sql.REVENUE_RECONCILIATION,
    network.area_flow_matrix: network_sql.FLOW_MATRIX,
    network.pickup_hotspots: network_sql.HOTSPOTS,
    streaming.stream_closed_shifts: streaming_sql.CLOSED_SHIFTS,
    streaming.stream_weekly_top_shifts: streaming_sql.LIVE_TOP_SHIFTS,
    streaming.stream_taxi_status: streaming_sql.TAXI_STATUS,
    streaming.stream_area_demand: streaming_sql.AREA_DEMAND,
    streaming.stream_dedup_trips: streaming_sql.FIRST_VALID_VERSIONS,
    streaming.stream_reject_monitor: streaming_sql.BATCH_ALERTS,
}

# These shift IDs depend on the runs that generated them, so the reference SQL omits them.
SQL_WITHOUT_IDS = {
    shifts.update_shifts_exact: shifts_sql.SHIFTS,
    reports.intake_to_weekly_report: reports_sql.TOP_SHIFTS_AFTER_INTAKE,
}

CASES = [
    pytest.param(query, dataset, id=f"{name}-{dataset}")
    for dataset in ("small", "awkward", "empty")
    for name, query in get_named_queries().items()
    if dataset == "empty" or query in SQL or query in SQL_WITHOUT_IDS
]


def check(spark: SparkSession, query: Query, data_dir: str) -> None:
    result_df = query(spark, data_dir)
    if query in SQL:
        assert_matches_sql(result_df, SQL[query], data_dir)
    elif query in SQL_WITHOUT_IDS:
        assert_matches_sql(result_df.drop("shift_id"), SQL_WITHOUT_IDS[query], data_dir)
        shift_ids = collect_sorted_tuples(result_df, "shift_id")
        assert len({*shift_ids} - {(None,)}) == len(shift_ids)
    else:
        assert collect_sorted_tuples(result_df) == []


@pytest.fixture(scope="module")
def checks(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since one query on small inputs leaves cores idle."""
    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_result
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, data): pool.submit(
            check, spark, query, request.getfixturevalue(f"{data}_dir")
        )
        for query, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "data"), CASES)
def test_result(checks, query, data):
    checks[query, data].result()
