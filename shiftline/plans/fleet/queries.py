"""Run the fleet analyses on a directory of input datasets."""

from pyspark.sql import DataFrame, SparkSession

from shiftline.plans.fleet import duty, earnings, occupancy, sequences
from shiftline.plans.shifts.model import build_shifts
from shiftline.sources.datasets import read_trips


def taxi_occupied_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time ranges in which each taxi carried passengers."""
    return occupancy.occupied_ranges(read_trips(spark, data_dir))


def shift_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shift's occupied time, longest idle period and earnings per hour."""
    return occupancy.utilization(read_trips(spark, data_dir))


def rest_between_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rest before each shift and count consecutive shifts with insufficient rest."""
    return duty.rest_periods(build_shifts(read_trips(spark, data_dir)))


def rolling_duty_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxi's duty hours per day and over a rolling seven-day window."""
    return duty.duty_hours(build_shifts(read_trips(spark, data_dir)))


def taxis_on_shift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of taxis on shift with the number of pickups for each hour."""
    trips = read_trips(spark, data_dir)
    return duty.supply_and_demand(build_shifts(trips), trips)


def peak_concurrent_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent shifts."""
    return duty.peak_shifts(build_shifts(read_trips(spark, data_dir)))


def shift_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shift statistics across session gap thresholds to evaluate the one-hour default."""
    return duty.gap_sensitivity(read_trips(spark, data_dir))


def deadhead_per_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shift's deadhead miles (miles driven without a passenger)."""
    return sequences.deadhead(read_trips(spark, data_dir))


def taxi_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each taxi's company history with validity periods."""
    return sequences.company_history(read_trips(spark, data_dir))


def taxi_weekly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all taxis by their weekly shift earnings."""
    return earnings.weekly_earnings(build_shifts(read_trips(spark, data_dir)))


def shift_earnings_by_start_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of shift earnings by start weekday and hour."""
    return earnings.earnings_by_start(build_shifts(read_trips(spark, data_dir)))


def company_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and tips by week, company and payment type, with subtotals."""
    return earnings.payment_rollup(read_trips(spark, data_dir))


def weekly_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each week's trip revenue with its shift revenue."""
    return earnings.reconcile_revenue(read_trips(spark, data_dir))
