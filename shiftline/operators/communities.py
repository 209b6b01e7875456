"""Detect connected communities by greedy modularity optimization, merging clusters in parallel.

Merging two clusters increases modularity if the edge weight between them exceeds the weight
expected from their sizes (summed degrees): ``size * other_size / total_size``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, when, xxhash64

from shiftline.functions.numbers import log_bucket
from shiftline.operators.ordered import running_sums
from shiftline.session import run_concurrently
from shiftline.sources.scratch import materialize

# Merge candidates with a similar size-to-weight ratio are salted across this many tasks.
_SLICES_PER_BAND = 64


def modularity_clusters(edges: DataFrame) -> DataFrame:
    """Return (node, degree, cluster), with each cluster labelled by its minimum node id.

    ``edges`` (a, b, weight) is undirected, with integer weights and no self-loops. Clusters are
    merged until no merge would increase modularity. The result is deterministic.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (cluster, other)", "weight"
    )
    cluster_edges = materialize(_sum_edge_weights(symmetric_edges))
    total_size = cluster_edges.agg(F.sum("weight")).first()[0] or 1
    members = _sizes(cluster_edges).selectExpr(
        "cluster AS node", "size AS degree", "cluster"
    )
    while not (
        merges := materialize(
            _select_merges(
                _best_merge_candidates(cluster_edges, total_size), total_size
            )
        )
    ).isEmpty():
        next_edges = _sum_edge_weights(
            _relabel_clusters(
                _relabel_clusters(cluster_edges, merges, "cluster"), merges, "other"
            )
        )
        next_members = _relabel_clusters(members, merges, "cluster")
        cluster_edges, members = run_concurrently(
            edges.sparkSession,
            [partial(materialize, next_edges), partial(materialize, next_members)],
        )
    labels = materialize(
        members.groupBy("cluster").agg(F.min("node")).toDF("joiner", "host")
    )
    return _relabel_clusters(members, labels, "cluster").select(
        "node", "degree", "cluster"
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("cluster", "other").agg(F.sum("weight").alias("weight"))


def _sizes(edges: DataFrame) -> DataFrame:
    """Sum the degrees in each cluster. Intra-cluster edges are stored as a self-loop."""
    return edges.groupBy("cluster").agg(F.sum("weight").alias("size"))


def _relabel_clusters(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("joiner", column), column, "left")
    return joined.withColumn(column, coalesce("host", column)).drop("host")


def _best_merge_candidates(edges: DataFrame, total_size: int) -> DataFrame:
    """Find each cluster's neighbour (``other``) with the highest positive modularity gain, if any."""
    sizes = _sizes(edges)
    loss = col("size") * col("other_size").cast("double") / total_size - col("weight")
    return materialize(
        edges.filter("cluster != other")
        .join(sizes, "cluster")
        .join(sizes.toDF("other", "other_size"), "other")
        .filter(loss < 0)
        .groupBy("cluster")
        .agg(F.min(struct(loss, "other", "weight", "size", "other_size")).alias("best"))
        .selectExpr(
            "cluster", "best.other", "best.weight", "best.size", "best.other_size"
        )
    )


def _select_merges(candidates: DataFrame, total_size: int) -> DataFrame:
    """Select merges (joiner, host) that are guaranteed to increase modularity when applied together.

    Mutual best candidates form a pair. Other clusters whose best candidate is in the pair are
    ordered roughly by size-to-weight ratio. Each is merged if that edge's weight alone exceeds
    the expected weight, given the combined size of the pair and all preceding candidates.
    """
    reversed_candidates = candidates.selectExpr("other AS cluster", "cluster AS other")
    mutual_pairs = candidates.join(
        reversed_candidates, ["cluster", "other"], "left_semi"
    ).selectExpr(
        "other",
        "cluster AS mate",
        "least(cluster, other) AS host",
        "size + other_size AS pair_size",
    )
    is_pair_member = expr("cluster = mate")
    sliced_candidates = candidates.join(mutual_pairs, "other").withColumns(
        {
            "taken": when(is_pair_member, 0).otherwise(col("size")),
            "slice": log_bucket(expr("size / weight")) * _SLICES_PER_BAND
            + pmod(xxhash64("cluster"), lit(_SLICES_PER_BAND)),
        }
    )
    expected_weight = expr("pair_size + taken_before") / total_size * col("size")
    return (
        running_sums(sliced_candidates, ["host"], ["cluster"], ["taken"])
        .filter(is_pair_member | (col("weight") > expected_weight))
        .selectExpr("cluster AS joiner", "host")
    )
