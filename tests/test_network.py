"""Test graph and proximity operators and network queries against dense-matrix references."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftline.functions.geo import EARTH_RADIUS_MILES
from shiftline.operators.communities import modularity_clusters
from shiftline.operators.graphs import connected_components, page_rank, shortest_paths
from shiftline.operators.proximity import find_neighbours_within
from shiftline.plans.network import queries
from shiftline.plans.network.sql import AREA_LINKS, TRACT_MOVES
from tests.compare import run_sql, collect_sorted_tuples
from tests.rows import create_df

EDGE_COLUMNS = {"a": "bigint", "b": "bigint", "weight": "bigint"}


def to_adjacency_matrix(edges: list[tuple]) -> tuple[list, np.ndarray]:
    nodes = sorted({node for *endpoints, _ in edges for node in endpoints})
    node_index = {node: position for position, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] += weight
    return nodes, matrix


def reference_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric boolean matrix."""
    labels = np.arange(len(adjacency))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        labels = np.minimum(labels, np.where(adjacency, labels, len(adjacency)).min(1))
    return labels


def reference_pagerank(weights: np.ndarray) -> np.ndarray:
    n = len(weights)
    out_weights = weights.sum(1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n
    )
    return np.linalg.solve(np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n))


def reference_shortest_paths(edges: list[tuple]) -> dict[tuple, tuple]:
    """Return (cost, hops) for each reachable pair of nodes using Floyd-Warshall."""
    best_paths = {(source, target): (cost, 1) for source, target, cost in edges}
    for via in to_adjacency_matrix(edges)[0]:
        incoming = [
            (source, path)
            for (source, target), path in best_paths.items()
            if target == via
        ]
        outgoing = [
            (target, path)
            for (source, target), path in best_paths.items()
            if source == via
        ]
        for source, (cost_in, hops_in) in incoming:
            for target, (cost_out, hops_out) in outgoing:
                if source != target:
                    path = (cost_in + cost_out, hops_in + hops_out)
                    best_paths[source, target] = min(
                        path, best_paths.get((source, target), path)
                    )
    return best_paths


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = Random(1)
    node_pairs = [
        *pairwise(rng.sample(range(120), 120)),
        *((300, leaf) for leaf in range(200, 260)),
    ]
    node_pairs += [tuple(rng.sample(range(400, 480), 2)) for _ in range(50)]
    edges = [(a, b, 1) for a, b in node_pairs * 2]
    nodes, matrix = to_adjacency_matrix(edges)
    expected = list(
        zip(nodes, np.take(nodes, reference_components(matrix + matrix.T > 0)))
    )
    assert (
        collect_sorted_tuples(
            connected_components(
                create_df(spark, [*edges, (999, 999, 1)], EDGE_COLUMNS)
            )
        )
        == expected
    )


def test_page_rank_handles_dangling_nodes_and_cycles(spark):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 2, 5),
        (2, 4, 1),
        (5, 6, 1),
        (6, 5, 1),
        (7, 5, 2),
    ]
    scores = dict(
        collect_sorted_tuples(
            page_rank(
                create_df(spark, edges, EDGE_COLUMNS).toDF("src", "dst", "weight")
            )
        )
    )
    nodes, weights = to_adjacency_matrix(edges)
    assert scores == pytest.approx(
        dict(zip(nodes, reference_pagerank(weights))), rel=1e-8
    )


def test_shortest_paths_handles_long_paths_and_breaks_ties_by_fewest_hops(spark):
    edges = [(node, node + 1, 2) for node in range(11)] + [
        (0, 2, 4),
        (0, 11, 99),
        (11, 5, 1),
    ]
    paths_df = shortest_paths(
        create_df(spark, edges, EDGE_COLUMNS).toDF("src", "dst", "cost")
    )
    assert {
        row[:2]: row[2:] for row in collect_sorted_tuples(paths_df)
    } == reference_shortest_paths(edges)


def test_modularity_clusters_separates_loosely_connected_cliques(spark):
    clique_edges = [(a, b, 5) for a in range(15) for b in range(a) if a // 5 == b // 5]
    clusters_df = modularity_clusters(
        create_df(spark, [*clique_edges, (0, 5, 1), (6, 10, 1)], EDGE_COLUMNS)
    )
    assert collect_sorted_tuples(clusters_df, "node", "cluster") == [
        (node, node - node % 5) for node in range(15)
    ]


@pytest.mark.parametrize("leaf_points", [8, 1000])
def test_neighbour_search_is_exact_including_pole_and_antimeridian(spark, leaf_points):
    rng = np.random.default_rng(1)
    clustered_points = rng.normal((47, -31), 0.005, (200, 2))
    polar_points = rng.uniform((89.99, -180), (90, 180), (40, 2))
    antimeridian_points = rng.uniform((0, 179.99), (0.01, 180), (40, 2)) * np.tile(
        [(1, 1), (1, -1)], (20, 1)
    )
    coordinates = np.vstack([clustered_points, polar_points, antimeridian_points])
    lat, lon = np.radians(coordinates).T[:, :, None]
    haversine = np.sin((lat - lat.T) / 2) ** 2
    haversine += np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    expected_counts = (
        2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(haversine)) <= 0.5
    ).sum(1)

    points_df = create_df(
        spark, coordinates.tolist(), {"latitude": "double", "longitude": "double"}
    )
    weighted_df = points_df.selectExpr("struct(*) AS point", "1L AS weight")
    neighbours_by_latitude = find_neighbours_within(
        weighted_df, 0.5, leaf_points
    ).groupBy("point.latitude")
    assert dict(neighbours_by_latitude.agg(F.sum("weight")).collect()) == dict(
        zip(coordinates[:, 0], expected_counts)
    )


def test_tract_flow_rank_matches_reference_pagerank(spark, data_dir):
    tracts, weights = to_adjacency_matrix(
        collect_sorted_tuples(run_sql(TRACT_MOVES, data_dir))
    )
    actual = np.array(collect_sorted_tuples(queries.tract_flow_rank(spark, data_dir)))
    expected = np.column_stack(
        [tracts, reference_pagerank(weights), weights.sum(1), weights.sum(0)]
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-8)


def test_fastest_area_routes_match_reference_shortest_paths(spark, data_dir):
    edges = collect_sorted_tuples(run_sql(AREA_LINKS, data_dir))
    direct_seconds = {(source, target): seconds for source, target, seconds in edges}
    expected = {
        pair: (*path, direct_seconds.get(pair))
        for pair, path in reference_shortest_paths(edges).items()
    }
    routes = collect_sorted_tuples(queries.fastest_area_routes(spark, data_dir))
    assert {route[:2]: route[2:] for route in routes} == expected


@pytest.mark.parametrize(
    ("data", "modularity"), [("medium_dir", 0.3), ("awkward_dir", 0)]
)
def test_service_zones_are_connected_and_no_merge_improves_modularity(
    request, spark, data, modularity
):
    data_dir = request.getfixturevalue(data)
    edges = [
        edge
        for edge in collect_sorted_tuples(run_sql(TRACT_MOVES, data_dir))
        if edge[0] != edge[1]
    ]
    tracts, directed_weights = to_adjacency_matrix(edges)
    weights = directed_weights + directed_weights.T
    actual_tracts, degrees, zones = np.array(
        collect_sorted_tuples(queries.tract_service_zones(spark, data_dir))
    ).T
    assert (actual_tracts == tracts).all() and (degrees == weights.sum(1)).all()
    assert (
        zones
        == actual_tracts[
            reference_components((weights > 0) & (zones == zones[:, None]))
        ]
    ).all()

    membership = zones[:, None] == np.unique(zones)
    mixing_matrix = membership.T @ weights @ membership / weights.sum()
    modularity_matrix = mixing_matrix - np.outer(
        mixing_matrix.sum(1), mixing_matrix.sum(1)
    )
    assert np.trace(modularity_matrix) >= modularity
    assert np.triu(modularity_matrix, 1).max() <= 1e-12
