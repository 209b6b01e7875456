"""Use a Bloom filter to identify staged rows that are definitely not stored yet."""

from pyspark.sql import DataFrame

from shiftline.functions.columns import with_pushdown_barrier
from shiftline.functions.parsing import parse
from shiftline.functions.times import week_start
from shiftline.operators.bloom import (
    build_bloom_filter,
    probe_bloom_filter,
    required_filter_words,
)
from shiftline.plans.ingest.rules import STAGED_ROW_KEY, WEEKLY_KEY
from shiftline.schemas import TIMESTAMP
from shiftline.sources.warehouse import Snapshot, Table, Warehouse

KNOWN_TRIPS = Table("known_trips", {"word_no": "bigint", "bits": "bigint"})

_N_WORDS_KEY = "known_trips.n_words"


def write_trip_bloom_filter(warehouse: Warehouse, trips: DataFrame) -> None:
    """Write a Bloom filter keyed on trip ID and week, using about three bytes per trip."""
    n_words = required_filter_words(trips.count())
    keyed_trips = trips.withColumn("trip_week", week_start("trip_start"))
    with warehouse.transaction() as txn:
        txn.replace(
            KNOWN_TRIPS,
            build_bloom_filter(keyed_trips, WEEKLY_KEY, n_words),
            rebalance=False,
        )
        txn.set_mark(_N_WORDS_KEY, n_words)


def flag_maybe_stored(snapshot: Snapshot, staged: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` to the staged rows with non-null keys, using only the Bloom filter."""
    n_words = snapshot.mark(_N_WORDS_KEY)
    if n_words is None:
        raise LookupError("the keys of the stored trips have not been summarized yet")
    week = with_pushdown_barrier(week_start(parse("trip_start", TIMESTAMP)))
    staged_keys = staged.select(
        *STAGED_ROW_KEY, "trip_id", week.alias("trip_week")
    ).dropna()
    return probe_bloom_filter(
        staged_keys, snapshot.read(KNOWN_TRIPS), WEEKLY_KEY, n_words, "maybe_stored"
    )
