"""Cluster near-duplicate embeddings by cosine similarity, using an exact subspace pigeonhole join.

Identical vectors are counted and deduplicated before the join. Each block of :mod:`.subspaces` is
partitioned into cells by quantiles. A vector is assigned to one home cell and replicated, as a
visitor, to the other cells within range. Home and visitor vectors are grouped into tiles of bounded
size, so a skewed cell is split across many tasks. Each task verifies its candidate pairs on the
full vectors and emits only match counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    percentile_approx,
    size,
)

from shiftline.llm.forest import UnionFind
from shiftline.llm.runtime import (
    to_binary_array,
    to_byte_buffer,
    checkpoint_step,
    repartition_groups,
)
from shiftline.llm.subspaces import Subspaces
from shiftline.llm.vectors import is_finite, to_padded_matrix, normalize_rows
from shiftline.operators.graphs import connected_components
from shiftline.sources.shipping import distribute_package

THRESHOLD = 0.9
BLOCK_DIMS = 8
TILE_VALUES = 1 << 21

_TILE_PAIR_KEYS = ("block", "cell", "host_tile", "guest_tile")
_ROUTING_BATCH_ROWS = 4096
_BATCHES_PER_TILE = 64
_POINTS_SCHEMA = "rotated array<short>, record binary"
_PACKED_BATCH_SCHEMA = (
    "block int, cell bigint, is_home boolean, n_rows bigint, lot bigint, records binary"
)


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_dims: int = BLOCK_DIMS,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return (id, n_links, component_id, kept) for each row of ``embeddings``.

    Rows match if their double-precision cosine similarity is at least ``threshold``; there are no
    false negatives. Each connected component is identified by its minimum id, and that row is
    marked ``kept``. A tile holds about ``tile_values`` vector elements.

    Vectors that are null, zero, or contain null or non-finite elements never match. Rows with a
    null id never match either, and get a null component. Shorter vectors are zero-padded.
    Duplicate rows match each other. Other columns are ignored.
    """
    distribute_package(embeddings.sparkSession)
    is_valid = expr("id IS NOT NULL AND exists(vector, x -> x != 0)") & is_finite(
        "vector"
    )
    vectors = embeddings.select(col(id_col).cast("bigint"), vector_col).toDF(
        "id", "vector"
    )
    distinct_vectors = checkpoint_step(
        vectors.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("leader"), count("*").alias("copies"))
    )
    matches = checkpoint_step(
        _similarity_join(distinct_vectors, threshold, block_dims, tile_values)
    )
    link_counts = matches.groupBy("leader").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(matches.selectExpr("leader AS a", "root AS b"))
    vector_clusters = distinct_vectors.join(link_counts, "leader", "left").join(
        components.toDF("leader", "component"), "leader", "left"
    )
    clustered = (
        vectors.filter(is_valid)
        .join(vector_clusters, "vector")
        .selectExpr(
            "id", "copies - 1 + coalesce(n_links, 0)", "coalesce(component, leader)"
        )
    )
    return (
        clustered.union(vectors.filter(~is_valid).selectExpr("id", "0L", "id"))
        .toDF(id_col, "n_links", "component_id")
        .withColumn("kept", col(id_col).eqNullSafe(col("component_id")))
    )


def _similarity_join(
    vectors: DataFrame, threshold: float, block_dims: int, tile_values: int
) -> DataFrame:
    """Self-join distinct vectors; return (leader, n_links, root) per matched vector and tile pair."""
    n_vectors, dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    space = Subspaces(-(-(dims or 1) // block_dims), block_dims, threshold)
    tile_rows = max(1, tile_values // space.width)
    layout = _record_dtype(
        space, is_single=dict(vectors.dtypes)["vector"] == "array<float>"
    )
    points = checkpoint_step(
        vectors.mapInArrow(partial(_rotate_vectors, space, layout), _POINTS_SCHEMA)
    )
    cuts = _compute_quantile_splits(
        points, space, math.ceil(math.log2(max(n_vectors / tile_rows, 1)))
    )
    route = partial(
        _route_to_cells, space, layout, cuts, max(tile_rows // _BATCHES_PER_TILE, 1)
    )
    packed_batches = points.select("record").mapInArrow(route, _PACKED_BATCH_SCHEMA)
    tile_counts = checkpoint_step(
        packed_batches.groupBy("block", "cell")
        .agg(
            expr(f"ceil(sum(IF(is_home, n_rows, 0)) / {tile_rows}) AS home_tiles"),
            expr(f"ceil(sum(IF(is_home, 0, n_rows)) / {tile_rows}) AS visitor_tiles"),
        )
        .filter("home_tiles > 0")
    )
    n_tile_pairs = tile_counts.selectExpr(
        "sum(home_tiles * visitor_tiles + home_tiles * (home_tiles + 1) div 2)"
    ).first()[0]

    def compare_tiles(group: pa.Table) -> pa.Table:
        return _compare_tile_pair(space, layout, group)

    return (
        repartition_groups(
            _replicate_to_tile_pairs(
                packed_batches.join(tile_counts, ["block", "cell"])
            ),
            n_tile_pairs or 0,
            *_TILE_PAIR_KEYS,
        )
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(compare_tiles, "leader bigint, n_links bigint, root bigint")
    )


def _record_dtype(space: Subspaces, is_single: bool) -> np.dtype:
    """Return the dtype of packed vector records, which Spark shuffles much faster than arrays."""
    vector_field = ("vector", "<f4" if is_single else "<f8", (space.width,))
    rotated_field = ("rotated", "<i2", (space.width,))
    return np.dtype([("leader", "<i8"), ("copies", "<i8"), vector_field, rotated_field])


def _compute_quantile_splits(
    points: DataFrame, space: Subspaces, depth: int
) -> list[list[np.ndarray]]:
    """Return split points on each block's leading axes that bisect the vectors ``depth`` times."""
    bins_per_axis = [
        1 << n for n in np.bincount(np.arange(depth) % space.block_dims).tolist()
    ]
    quantiles = [
        percentile_approx(
            col("rotated")[block * space.block_dims + axis],
            [i / n for i in range(1, n)],
            1000,
        )
        for block in range(space.n_blocks)
        for axis, n in enumerate(bins_per_axis)
    ]
    splits = iter(points.agg(*quantiles).first() if quantiles else ())
    return [
        [np.unique(next(splits)) for _ in bins_per_axis] for _ in range(space.n_blocks)
    ]


def _rotate_vectors(
    space: Subspaces, layout: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        records = np.empty(len(chunk), layout)
        records["leader"], records["copies"] = chunk["leader"], chunk["copies"]
        records["vector"] = to_padded_matrix(chunk["vector"], space.width)
        records["rotated"] = space.rotate(normalize_rows(records["vector"]))
        offsets = np.arange(len(chunk) + 1, dtype=np.int32)
        rotated = pa.ListArray.from_arrays(
            offsets * space.width, records["rotated"].ravel()
        )
        packed = to_binary_array(records, offsets).cast(pa.binary())
        yield pa.record_batch({"rotated": rotated, "record": packed})


def _route_to_cells(
    space: Subspaces,
    layout: np.dtype,
    cuts: list[list[np.ndarray]],
    parcel_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route vectors to each block's cells, packed into separate home and visitor batches."""
    for chunk in _iter_chunks(batches):
        records = to_byte_buffer(chunk["record"])[0].view(layout)
        for block, coordinates in enumerate(
            np.hsplit(records["rotated"], space.n_blocks)
        ):
            rows, cells, is_home = space.cells_in_reach(coordinates, cuts[block])
            order = np.lexsort((is_home, cells))
            routed = records.take(rows[order])
            routing_keys = (2 * cells + is_home)[order]
            group_offsets = np.arange(len(order)) - np.searchsorted(
                routing_keys, routing_keys
            )
            batch_starts = np.flatnonzero(group_offsets % parcel_rows == 0)
            yield pa.record_batch(
                {
                    "block": np.full(len(batch_starts), block, np.int32),
                    "cell": routing_keys[batch_starts] // 2,
                    "is_home": routing_keys[batch_starts] % 2 == 1,
                    "n_rows": np.diff(batch_starts, append=len(routed)),
                    "lot": routed["leader"][batch_starts],
                    "records": to_binary_array(
                        routed, np.append(batch_starts, len(routed))
                    ).cast(pa.binary()),
                }
            )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROUTING_BATCH_ROWS):
            yield batch[start : start + _ROUTING_BATCH_ROWS]


def _replicate_to_tile_pairs(packed_batches: DataFrame) -> DataFrame:
    """Replicate batches to their tile pairs. A home tile pairs with itself and all later tiles."""
    n_tiles = "IF(is_home, home_tiles, visitor_tiles)"
    tile_expr = f"IF(is_home, 0, home_tiles) + pmod(xxhash64(lot), {n_tiles})"
    partner_expr = (
        "explode(sequence(0L, IF(is_home, home_tiles + visitor_tiles, home_tiles) - 1))"
    )
    return (
        packed_batches.selectExpr(
            "*", f"{tile_expr} AS tile", f"{partner_expr} AS partner"
        )
        .withColumn("host_tile", least("tile", "partner"))
        .withColumn("guest_tile", greatest("tile", "partner"))
        .selectExpr(*_TILE_PAIR_KEYS, "tile = host_tile AS hosts", "n_rows", "records")
    )


def _compare_tile_pair(space: Subspaces, layout: np.dtype, group: pa.Table) -> pa.Table:
    records = to_byte_buffer(group["records"].combine_chunks())[0].view(layout)
    ids = records["leader"].copy()
    copies = records["copies"].copy()
    is_host = np.repeat(group["hosts"].to_numpy(), group["n_rows"].to_numpy())
    guest_idx = (
        None
        if group["host_tile"][0] == group["guest_tile"][0]
        else np.flatnonzero(~is_host)
    )
    points = space.points(records["vector"], records["rotated"])
    block = group["block"][0].as_py()
    n_links = np.zeros(len(ids), np.int64)
    union_find = UnionFind(len(ids))
    for i, j in space.links(points, block, np.flatnonzero(is_host), guest_idx):
        np.add.at(n_links, i, copies[j])
        np.add.at(n_links, j, copies[i])
        union_find.link(i, j)
    matches = pa.table(
        {"leader": ids, "n_links": n_links, "root": ids[union_find.roots]}
    )
    return matches.filter(n_links > 0)
