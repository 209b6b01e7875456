"""Fit shift baselines and flag anomalies that suggest a meter fault or fraud."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    log,
    nanvl,
    percentile_approx,
    struct,
    when,
)

from shiftline.functions.columns import alias_columns
from shiftline.functions.numbers import clamp_min, is_finite
from shiftline.functions.times import HOUR, hours_between
from shiftline.plans.shifts.model import work_end
from shiftline.sources.warehouse import Snapshot, Table, Warehouse

ANOMALY_THRESHOLD = 5.0

# Shift columns required for scoring.
SCORED_COLUMNS = (
    "lo",
    "hi",
    "trip_count",
    "shift_seconds",
    "shift_miles",
    "shift_total",
)

# The baselines table stores these quantiles, one row per signal.
BASELINE_QUANTILES = {"low": 0.1, "typical": 0.5, "high": 0.9}
SHIFT_BASELINES = Table(
    "shift_norms", {"signal": "string", **dict.fromkeys(BASELINE_QUANTILES, "double")}
)

# Standard deviations from the mean to the 10th and 90th percentiles of a normal distribution.
_P90_Z_SCORE = 1.2816
_MIN_STDDEV = 0.05


def signal_columns() -> dict[str, Column]:
    """Return the signal expressions by name. Additive smoothing stabilizes ratios for short shifts."""
    hours = hours_between("lo", work_end())
    earnings = clamp_min("shift_total", 0) + 50
    metered_hours = clamp_min("shift_seconds", 0) / HOUR.total_seconds()
    return {
        "earnings per trip": log(earnings / (col("trip_count") + 2)),
        "earnings per hour": log(earnings / (hours + 1)),
        "miles per hour": log((clamp_min("shift_miles", 0) + 10) / (hours + 1)),
        "metered share of time": log((metered_hours + 0.5) / (hours + 1)),
        "length": hours,
    }


def fit_baselines(warehouse: Warehouse, shifts: DataFrame) -> None:
    """Store each signal's 10th, 50th and 90th percentiles, which are robust to outliers."""
    percentiles = percentile_approx("value", [*BASELINE_QUANTILES.values()])
    baselines = (
        shifts.select(*alias_columns(signal_columns()))
        .unpivot([], None, "signal", "value")
        .filter(is_finite("value"))
        .groupBy("signal")
        .agg(
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(BASELINE_QUANTILES)
            )
        )
    )
    with warehouse.transaction() as txn:
        txn.replace(SHIFT_BASELINES, baselines, rebalance=False)


def score_anomalies(
    snapshot: Snapshot, shifts: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomalous`` and, for flagged shifts, the ``reason``.

    The score is the largest absolute robust z-score across signals, with the standard deviation
    estimated separately on each side of the median. A NaN signal gets an infinite score.
    """
    signals = signal_columns()
    scores = [_score_with_reason(lit(0.0), "none")]
    for baseline in snapshot.read(SHIFT_BASELINES).collect():
        deviation = nanvl(signals[baseline.signal] - baseline.typical, lit(math.inf))
        for side, sign in (("high", 1), ("low", -1)):
            stddev = max(
                abs(baseline[side] - baseline.typical) / _P90_Z_SCORE, _MIN_STDDEV
            )
            scores.append(
                _score_with_reason(
                    deviation / (sign * stddev), f"{side} {baseline.signal}"
                )
            )
    is_anomalous = col("worst.score") > threshold
    return shifts.withColumn("worst", array_max(array(*scores))).select(
        *shifts.columns,
        col("worst.score").alias("anomaly_score"),
        is_anomalous.alias("is_anomalous"),
        when(is_anomalous, col("worst.reason")).alias("reason"),
    )


def _score_with_reason(score: Column, reason: str) -> Column:
    return struct(score.alias("score"), lit(reason).alias("reason"))
