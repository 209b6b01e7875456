"""Cluster near-duplicate documents by exact Hamming distance between SimHash fingerprints.

The Hamming distance between two fingerprints is at least the difference of their popcounts. Each
task therefore groups its distinct fingerprints into tiles by popcount, skips tile pairs whose
popcounts differ by more than the maximum distance, and compares the rest with XOR.

This alone would be quadratic in the corpus size, so a large corpus is first hash-partitioned into
small shards under several bit masks, such that similar fingerprints share at least one shard. A
shard skewed by near duplicates is split into parts of bounded size, and each pair of parts is
compared in a task. There are no false negatives at any corpus size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sha2,
)

from shiftline.llm.forest import UnionFind
from shiftline.llm.runtime import (
    map_texts,
    lengths_to_offsets,
    hint_shuffle_hash,
    concat_ranges,
    checkpoint_step,
    repartition_groups,
    temp_column_name,
)
from shiftline.llm.words import Words, is_word_byte
from shiftline.operators.graphs import connected_components
from shiftline.sources.shipping import distribute_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 1 << 16
SHARD_ROWS = 1 << 12
HASH_SEED = 42

_TILE_PAIR_KEYS = ("shard", "left_part", "right_part")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_PAIR_BATCH_SIZE = 1 << 16
_PAIRS_PER_TASK = 1 << 28


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (id, fingerprint, component_id) for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labelled with its minimum id. Null and empty texts have fingerprint 0
    and are linked like any other. Duplicate input rows produce duplicate output rows. Rows with a
    null id are linked but never supply the component id.
    """
    fingerprint_col = fingerprint(docs.sparkSession, text_col, shingle_words)
    fingerprints = checkpoint_step(
        docs.select(id_col, fingerprint_col).toDF("id", "fingerprint")
    )
    distinct_df = checkpoint_step(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    edges = link_similar_fingerprints(distinct_df, max_distance, tile_rows)
    linked = (
        connected_components(edges)
        .toDF("fingerprint", "root")
        .join(distinct_df, "fingerprint")
    )
    linked = checkpoint_step(linked)
    min_ids = checkpoint_step(linked.groupBy("root").agg(F.min("id").alias("leader")))
    labelled = distinct_df.join(
        linked.drop("id").join(min_ids, "root"), "fingerprint", "left"
    )
    components = checkpoint_step(
        labelled.selectExpr("fingerprint", "coalesce(leader, id) AS component")
    )
    return (
        fingerprints.join(components, "fingerprint")
        .select("id", "fingerprint", "component")
        .toDF(id_col, "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each SimHash component, preserving all columns.

    Rows that share an id are deduplicated. If every id in a component is null, the row whose text
    has the smallest SHA-256 is kept.
    """
    components = find_simhash_duplicates(
        docs, shingle_words, max_distance, id_col, text_col
    )
    min_id_col = temp_column_name()
    min_ids = (
        components.filter(col(id_col) == col("component_id")).select(id_col).distinct()
    )
    min_ids = hint_shuffle_hash(min_ids.toDF(min_id_col))
    deduped = docs.join(
        min_ids, col(id_col) == col(min_id_col), "left_semi"
    ).dropDuplicates([id_col])

    null_id_docs = docs.filter(isnull(id_col))
    if null_id_docs.isEmpty():
        return deduped
    # Components with only null ids are disconnected from the rest, so they can be reclustered
    # using surrogate ids.
    surrogate_col = temp_column_name()
    unlabelled = (
        components.filter(isnull("component_id"))
        .select("fingerprint")
        .distinct()
        .toDF(surrogate_col)
    )
    unlabelled_docs = checkpoint_step(
        null_id_docs.withColumn(
            surrogate_col, fingerprint(docs.sparkSession, text_col, shingle_words)
        )
        .join(hint_shuffle_hash(unlabelled), surrogate_col, "left_semi")
        .withColumn(surrogate_col, sha2(coalesce(text_col, lit("")), 256))
    )
    null_id_deduped = drop_near_duplicates(
        unlabelled_docs, shingle_words, max_distance, surrogate_col, text_col
    )
    return deduped.unionByName(null_id_deduped.drop(surrogate_col))


def fingerprint(
    spark: SparkSession, text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash of a text as a bigint.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased
    first. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    return map_texts(
        spark, partial(_compute_fingerprints, shingle_words), "bigint", text
    )


def link_similar_fingerprints(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return edges (a, b) between similar values of the ``fingerprint`` column.

    The edges form the same connected components as all pairs within ``max_distance`` would. Each
    shard holds about ``shard_rows`` fingerprints, and tiles are capped at roughly ``tile_rows``.
    """
    distribute_package(distinct_df.sparkSession)
    sharded = _shard_fingerprints(distinct_df, max_distance, shard_rows)
    shard_sizes = sharded.groupBy("shard").agg(count("*").alias("size"))
    shard_sizes = checkpoint_step(
        shard_sizes.withColumn("n_parts", ceil(col("size") / tile_rows))
    )
    n_tasks = shard_sizes.agg(ceil(F.sum(F.pow("size", 2)) / _PAIRS_PER_TASK)).first()[
        0
    ]
    replicated = _replicate_to_tile_pairs(
        sharded.join(shard_sizes.filter("n_parts > 1"), "shard", "left")
    )
    return (
        repartition_groups(replicated, n_tasks or 0, *_TILE_PAIR_KEYS)
        .groupBy(*_TILE_PAIR_KEYS)
        .agg(
            expr("collect_list(IF(is_left, fingerprint, NULL)) AS left"),
            expr("collect_list(IF(is_left, NULL, fingerprint)) AS right"),
        )
        .selectExpr("left", "right", "left_part = right_part AS is_alone")
        .mapInArrow(partial(_link_parts, max_distance), "a bigint, b bigint")
    )


def shard_masks(n_shards: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that similar fingerprints match under at least one mask.

    If the bits are split into ``max_distance + n`` blocks, at least ``n`` blocks must be equal. A
    larger ``n`` needs more masks but can distinguish more shards. The value that minimizes the
    candidate pairs is chosen. With few shards that is 0, whose single zero mask puts all
    fingerprints in one shard.
    """

    def estimate_pair_fraction(n: int) -> float:
        collision_prob = 0.5 ** (64 * n / max(max_distance + n, 1))
        return comb(max_distance + n, n) * (
            collision_prob + (1 - collision_prob) / n_shards
        )

    n_equal = min(range(64), key=estimate_pair_fraction)
    n_blocks = max_distance + n_equal
    bits = [*(1 << position for position in range(63)), -(1 << 63)]
    blocks = [sum(bits[block::n_blocks]) for block in range(n_blocks)]
    return list(map(sum, combinations(blocks, n_equal)))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    normalized = words.data.copy()
    keep_mask = is_word_byte(words.data)
    normalized[words.ends], keep_mask[words.ends] = ord(" "), True
    joined = normalized[keep_mask].tobytes()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.first[:-1], n_shingles)
    ends = offsets[first_words + np.repeat(widths, n_shingles)] - 1
    shingles = map(
        joined.__getitem__,
        map(slice, memoryview(offsets[first_words]), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(ends)
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _shard_fingerprints(
    distinct_df: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return one (shard, fingerprint) row per fingerprint and mask."""
    n_shards = max(1, -(-distinct_df.count() // shard_rows))
    masks = lit(shard_masks(n_shards, max_distance)).cast("array<bigint>")
    return distinct_df.select(
        "fingerprint", posexplode(masks).alias("deal", "mask")
    ).selectExpr(
        f"deal * {n_shards}L + pmod(xxhash64(fingerprint & mask), {n_shards}) AS shard",
        "fingerprint",
    )


def _replicate_to_tile_pairs(sharded: DataFrame) -> DataFrame:
    """Replicate each fingerprint to every pair of parts that includes its own part.

    Most shards have a single part, so there is usually just one such pair.
    """
    return (
        sharded.fillna(1, "n_parts")
        .selectExpr(
            "shard",
            "fingerprint",
            "pmod(xxhash64(fingerprint, shard), n_parts) AS part",
            "explode(sequence(0L, n_parts - 1)) AS partner",
        )
        .withColumn("left_part", least("part", "partner"))
        .withColumn("right_part", greatest("part", "partner"))
        .selectExpr(*_TILE_PAIR_KEYS, "part = left_part AS is_left", "fingerprint")
    )


def _link_parts(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, is_self_join in zip(*batch.columns):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            nodes = np.sort(np.concatenate([left, right]))
            union_find = UnionFind(len(nodes))
            for a, b in _find_close_pairs(
                left, None if is_self_join.as_py() else right, max_distance
            ):
                union_find.link(np.searchsorted(nodes, a), np.searchsorted(nodes, b))
            roots = nodes[union_find.roots]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of unequal fingerprints from ``left`` and ``right`` within ``max_distance``.

    If ``right`` is None, ``left`` is compared with itself.
    """
    left_tiles = _group_by_popcount(left)
    right_tiles, min_delta = (
        (left_tiles, 0) if right is None else (_group_by_popcount(right), -max_distance)
    )
    for popcount, tile in left_tiles.items():
        candidate_tiles = (
            t
            for n, t in right_tiles.items()
            if min_delta <= n - popcount <= max_distance
        )
        candidates = np.concatenate([tile[:0], *candidate_tiles])
        step = _PAIR_BATCH_SIZE // (len(candidates) + 1) + 1
        for start in range(0, len(tile), step):
            diff_bits = (tile[start : start + step, None] ^ candidates).view(np.uint64)
            matches = np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
            if len(matches := matches[diff_bits.take(matches) != 0]):
                yield tile[start + matches // len(candidates)], candidates[
                    matches % len(candidates)
                ]


def _group_by_popcount(fingerprints: np.ndarray) -> dict[int, np.ndarray]:
    """Group ``fingerprints`` by their number of set bits."""
    counts = np.bitwise_count(fingerprints.view(np.uint64))
    return {
        n: fingerprints[counts == n]
        for n in np.flatnonzero(np.bincount(counts)).tolist()
    }
