"""Graph algorithms implemented as iterative joins and aggregations over edge tables.

Every pass is materialized, which truncates lineage and limits the cost of a lost executor to one
pass. Neighbours are aggregated rather than collected, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    shiftleft,
    shiftright,
    when,
)

from shiftline.operators.stacking import union_all
from shiftline.sources.scratch import materialize

STEPS_PER_PASS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected ``edges`` (a, b), ignoring self-loops.

    A component is labelled by its minimum node id. Each node's parent is its smallest neighbour.
    A pass points the node at its grandparent and moves its other edges to the parents, until only
    star graphs remain. Paths shrink by a constant factor per pass.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    current_edges = materialize(oriented_edges.distinct())
    while True:
        parents = materialize(
            current_edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        current_edges = materialize(
            current_edges.join(parents, "node")
            .join(parents.toDF("lower", "beyond"), "lower", "left")
            .withColumn("beyond", coalesce("beyond", "lower"))
            .selectExpr(
                "IF(lower = parent, node, greatest(parent, beyond)) AS node",
                "least(parent, beyond) AS lower",
                "lower = parent AND lower = beyond AS at_root",
            )
            .filter("node != lower")
            .groupBy("node", "lower")
            .agg(bool_or("at_root").alias("at_root"))
        )
        if current_edges.filter("NOT at_root").isEmpty():
            members = current_edges.selectExpr("node", "lower AS component")
            roots = members.selectExpr("component AS node", "component").distinct()
            return members.union(roots)


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return (node, head), the root of each node's chain in acyclic ``edges`` (node, previous).

    Uses pointer jumping, which doubles the distance covered in each pass.
    """
    pointers = materialize(edges.toDF("node", "head"))
    while True:
        jumped = materialize(
            pointers.join(pointers.toDF("head", "beyond"), "head", "left")
        )
        pointers = jumped.selectExpr("node", "coalesce(beyond, head) AS head")
        if jumped.dropna(subset="beyond").isEmpty():
            return pointers


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank (node, score) over ``edges`` (src, dst, weight).

    The random walk teleports with probability ``1 - damping``, and always from a dangling node.
    Teleports are uniform, so scores are proportional to the expected visits of walks that start
    at every node and stop instead of teleporting. This avoids a global sum per step. Iteration
    ends when no node's relative change in visits over one step exceeds ``tolerance``.
    """
    endpoints = edges.selectExpr("stack(2, src, weight, dst, 0L) AS (src, weight)")
    nodes = materialize(endpoints.groupBy("src").agg(F.sum("weight").alias("outflow")))
    transition_prob = col("weight") / col("outflow") * damping
    stop_prob = when(col("outflow") > 0, 1 - damping).otherwise(1.0)
    # A self-loop with a null share keeps each node in the result and carries its state forward.
    transitions = materialize(
        union_all(
            edges.join(nodes, "src").select(
                "src", "dst", transition_prob.alias("share")
            ),
            nodes.select(
                "src", col("src").alias("dst"), stop_prob.alias("stop_chance")
            ),
        )
    )
    dst_as_src = col("dst").alias("src")
    step_aggregates = [
        expr("1 + coalesce(sum(share * visits), 0) AS visits"),
        expr("max(visits) FILTER (WHERE share IS NULL) AS previous"),
        expr("max(stop_chance) AS stops"),
    ]

    state = nodes.withColumn("visits", lit(1.0))
    scale = 1 / (1 - damping)
    while True:
        state = state.withColumn("visits", col("visits") * scale)
        for _ in range(STEPS_PER_PASS):
            state = (
                transitions.join(state, "src").groupBy(dst_as_src).agg(*step_aggregates)
            )
        state = materialize(state)
        # At the fixed point as many walks stop as start; rescaling to match speeds up convergence.
        max_change, total_visits, scale = state.selectExpr(
            "max(abs(visits - previous) / visits)",
            "sum(visits)",
            "count(*) / sum(visits * stops)",
        ).first()
        if max_change is None or max_change <= tolerance:
            return state.select("src", col("visits") / total_visits).toDF(
                "node", "score"
            )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths (src, dst, cost, hops), breaking cost ties by fewest hops.

    ``edges`` (src, dst, cost) has one row per ordered pair and positive integer costs. Each pass
    self-joins the best paths, which doubles the maximum number of hops.
    """
    paths = materialize(
        edges.selectExpr("src", "dst", "bigint(cost) AS cost", "1 AS hops")
    )
    hop_limit = 1
    while paths.agg(F.max("hops")).first()[0] == hop_limit:
        hop_limit *= 2
        extended_paths = (
            paths.toDF("src", "via", "cost_in", "hops_in")
            .join(paths.withColumnRenamed("src", "via"), "via")
            .filter("src != dst")
            .selectExpr(
                "src", "dst", "cost_in + cost AS cost", "hops_in + hops AS hops"
            )
        )
        # Pack cost and hops into one integer so a single min selects both without a sort.
        hop_bits = hop_limit.bit_length()
        best = F.min(shiftleft("cost", hop_bits) + col("hops"))
        paths = materialize(
            paths.union(extended_paths)
            .groupBy("src", "dst")
            .agg(
                shiftright(best, hop_bits).alias("cost"),
                (best % (1 << hop_bits)).cast("int").alias("hops"),
            )
        )
    return paths
