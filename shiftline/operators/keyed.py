"""Deduplicate, insert and upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from shiftline.functions.columns import ColumnOrName
from shiftline.operators.ranking import top_k
from shiftline.sources.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Each task shuffles at most one row per key."""
    return top_k(df, keys, order_by, 1).drop("row_num")


def insert_ignore(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the rows to insert: ``source`` deduplicated by key, excluding keys in ``target``."""
    return first_per_key(source, keys, order_by).join(
        target.select(*keys), list(keys), "left_anti"
    )


def merge_upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted. ``updates`` must have one row per key."""
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(updates.selectExpr(*target.columns))


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys``, plus rare false positives from hash collisions.

    Counting 8-byte hashes first avoids shuffling every wide row for the exact check.
    """
    counts = _key_hashes(df, keys).groupBy("_fingerprint").count()
    return _filter_by_key_hash(
        df, keys, materialize(counts.filter("count > 1").drop("count"))
    )


def find_match_candidates(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter each side to rows whose ``keys`` appear in the other, plus rare hash collisions."""
    shared_hashes = materialize(
        _key_hashes(left, keys).intersect(_key_hashes(right, keys))
    )
    return _filter_by_key_hash(left, keys, shared_hashes), _filter_by_key_hash(
        right, keys, shared_hashes
    )


def _key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*keys).alias("_fingerprint"))


def _filter_by_key_hash(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> DataFrame:
    return df.join(hashes, xxhash64(*keys) == col("_fingerprint"), "left_semi")
