"""Tests for the pigeonhole similarity join and impact-ordered search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shiftline.llm.embedding_dedup import find_embedding_duplicates
from shiftline.llm.impact_index import ImpactIndex
from shiftline.llm.search import top_k_search
from shiftline.llm.subspaces import Subspaces
from tests.llm.corpus import reference_components

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [-math.inf, 0.0],
]


def generate_clustered_vectors(n_vectors: int, dims: int) -> np.ndarray:
    """Generate clustered vectors with many cosine similarities on both sides of 0.9.

    A third of the vectors form a single tight cluster.
    """
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(25, dims))[rng.integers(25, size=n_vectors)]
    vectors = centroids + rng.uniform(0.2, 0.5, (n_vectors, 1)) * rng.normal(
        size=centroids.shape
    )
    vectors[::3] = centroids[0] + 0.02 * rng.normal(size=vectors[::3].shape)
    vectors[::12] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    ("dims", "tile_rows"), [(64, 10_000), (64, 80), (13, 40), (3, 100)]
)
def test_links_and_components_match_brute_force(spark, dims, tile_rows):
    vectors = generate_clustered_vectors(600, dims)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    result = find_embedding_duplicates(
        embeddings, tile_values=tile_rows * -(-dims // 8) * 8
    ).collect()
    assert sorted(map(tuple, result)) == [
        (i, adjacency[i].sum(), min_id, i == min_id) for i, min_id in components.items()
    ]


def test_close_points_are_paired_in_exactly_one_cell_and_distant_cells_are_pruned():
    subspaces = Subspaces(n_blocks=8, block_dims=2, threshold=0.9)
    rng = np.random.default_rng(0)
    points = rng.integers(-900, 900, (300, 2))
    rows, cells, is_home = subspaces.cells_in_reach(
        points, [np.arange(-800, 900, 200)] * 2
    )
    assert rows[is_home].tolist() == list(range(300)) and len(rows) < 6 * 300
    home_cells = cells[is_home]
    assignments = set(zip(rows, cells))
    for a, b in np.argwhere(
        ((points[:, None] - points) ** 2).sum(axis=2) <= subspaces.budget
    ):
        assert home_cells[a] == home_cells[b] or (
            (a, home_cells[b]) in assignments
        ) != ((b, home_cells[a]) in assignments)


def test_similarity_threshold_uses_double_precision(spark):
    cosines = {1: 0.9 + 1e-12, -1: 0.9 - 1e-12}
    vectors = [
        [1.0, 0.0],
        *([cos, sign * math.sqrt(1 - cos**2)] for sign, cos in cosines.items()),
    ]
    result = find_embedding_duplicates(
        spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA)
    )
    assert [row.n_links for row in result.orderBy("vec_id").collect()] == [1, 1, 0]


def test_dedup_handles_edge_case_vectors(spark):
    vectors = [
        *INVALID_VECTORS,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1e300, 0.0],
        [1e-300],
        [-1.0, 0.0],
    ]
    rows = [*enumerate(vectors), (10, [-1.0, 0.0]), (None, [1.0, 0.0])]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumn(
        "n_links", lit("mine")
    )
    result = find_embedding_duplicates(embeddings).orderBy("vec_id").collect()
    assert list(map(tuple, result)) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(8)),
        (8, 1, 8, True),
        (9, 1, 8, False),
        *[(10, 1, 10, True)] * 2,
    ]


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = vectors.astype(np.int64) @ vectors[query_id].astype(np.int64)
    ranked_ids = sorted(
        set(range(len(vectors))) - {query_id}, key=lambda i: (-scores[i], i)
    )
    return [(i, scores[i]) for i in ranked_ids[:k]]


@pytest.mark.parametrize("spread", [0.4, 3, 130, 1e8])
def test_index_matches_brute_force_across_ties_and_magnitudes(spread):
    vectors = np.round(np.random.default_rng(0).normal(0, spread, (1500, 16)))
    vectors[5] = 0
    index = ImpactIndex(np.arange(len(vectors)), vectors)
    for query_id in range(40):
        result = index.search(vectors[query_id], 10, query_id)
        assert list(zip(*result)) == brute_force_top_k(vectors, query_id, 10)


def test_index_search_terminates_early():
    vectors = np.round(np.random.default_rng(0).normal(0, 128, (8000, 64)))
    index = ImpactIndex(np.arange(len(vectors)), vectors)
    for query_id in range(20):
        index.search(vectors[query_id], 10, query_id)
    assert index.postings_read < 0.8 * 20 * vectors.size


def test_sharded_search_returns_global_top_k(spark):
    vectors = generate_clustered_vectors(900, 8)
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    result = top_k_search(
        embeddings,
        embeddings.filter("vec_id % 50 = 0"),
        shard_values=1500,
        block_queries=5,
    )
    assert sorted(map(tuple, result.collect())) == [
        (query_id, rank, *hit)
        for query_id in range(0, 900, 50)
        for rank, hit in enumerate(
            brute_force_top_k(np.floor(1024 * vectors), query_id, 10), 1
        )
    ]


def test_search_handles_edge_case_vectors(spark):
    vectors = [[1.0, 1.0], [], [-0.0001], [1e300, 0.0], [1e15, -1e15], *INVALID_VECTORS]
    embeddings = spark.createDataFrame(
        [*enumerate(vectors), (None, [1.0])] * 2, EMBEDDINGS_SCHEMA
    )
    embeddings = embeddings.withColumn("score", lit("mine"))
    result = top_k_search(embeddings, embeddings.filter("vec_id = 0 OR vec_id > 4"))
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 3, (1 << 63) - 1),
        (0, 2, 1, 0),
        (0, 3, 4, 0),
        (0, 4, 2, -1024),
    ]


def test_index_of_zero_vectors_ranks_by_id():
    ids, scores = ImpactIndex(np.arange(30)[::-1], np.zeros((30, 2))).search(
        np.ones(2), 3, 0
    )
    assert (ids.tolist(), scores.tolist()) == ([1, 2, 3], [0, 0, 0])
