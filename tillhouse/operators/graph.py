"""Algorithms on the bipartite graph of customers and their addresses.

``edges`` holds distinct (``customer_id``, ``address``) pairs. Customers are never paired with each other, so an
address shared by a million customers costs a million rows. Each iteration is a few joins and aggregations, staged in
``staging_dir`` to truncate the query plan and let the job survive executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import Folder

_STEPS_PER_CHECKPOINT = 4

# Broadcasts accumulate across BFS iterations, so only frontiers of up to this many bytes are broadcast.
_FRONTIER_BROADCAST_BYTES = 1 << 20


def connected_rings(edges: DataFrame, staging_dir: Folder) -> DataFrame:
    """Return each ``customer_id`` with its ``ring_id``, the smallest customer id reachable through shared addresses."""
    min_customer_per_address = edges.groupBy("address").agg(
        F.min("customer_id").alias("first_user")
    )
    customer_edges = lookup_join(
        edges, min_customer_per_address, "address", "inner"
    ).select("customer_id", "first_user")
    roots = connected_components(customer_edges, staging_dir).toDF(
        "customer_id", "root"
    )
    customers = (
        edges.select("customer_id").distinct().join(roots, "customer_id", "left")
    )
    return customers.select(
        "customer_id", coalesce("root", "customer_id").alias("ring_id")
    )


def connected_components(edges: DataFrame, staging_dir: Folder) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, its component's smallest node. Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and a path of length n converges in O(log n) iterations.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    current_edges = staging_dir.stage(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(current_edges):
        current_edges = staging_dir.stage(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("high", "low")).alias("node"), "low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        _edge_endpoints(edges)
        .groupBy("node")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("node", "low")
    )
    return (
        lookup_join(edges, min_neighbours, "low", "inner")
        .select("high", col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, "high", "inner")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _edge_endpoints(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("low").alias("least"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def nearest_sources(
    edges: DataFrame, sources: DataFrame, staging_dir: Folder
) -> DataFrame:
    """Return the ``nearest`` source and its distance, ``link_count``, for each customer reachable from ``sources``.

    Runs a multi-source breadth-first search with no depth limit, breaking ties by smallest source id. A layer's
    neighbours can only be in the previous, same or next layer, so the edges of all earlier layers are pruned each time
    the depth doubles. Late iterations along long paths then scan only the unvisited part of the graph.

    Each layer's addresses are staged too. Without their size, Spark would broadcast the edges in every iteration.
    """
    initial_frontier = sources.select(
        "customer_id", lit(0).alias("link_count"), col("customer_id").alias("nearest")
    )
    layers = [staging_dir.stage(initial_frontier)]
    pruned_depth = 0
    while not layers[-1].isEmpty():
        if len(layers) > 2 * pruned_depth + 1:
            visited = _union_balanced(layers[pruned_depth:-1])
            pruned_depth = len(layers) - 1
            edges = staging_dir.stage(
                _join_frontier(
                    edges, visited.select("customer_id"), "customer_id", "left_anti"
                )
            )
        neighbours = staging_dir.stage(
            _propagate_nearest_source(edges, layers[-1], "customer_id", "address")
        )
        neighbours = _propagate_nearest_source(
            edges, neighbours, "address", "customer_id"
        )
        next_frontier = neighbours.join(
            _union_balanced(layers[-2:]).hint("merge"), "customer_id", "left_anti"
        )
        layers.append(
            staging_dir.stage(
                next_frontier.withColumn("link_count", col("link_count") + 1)
            )
        )
    return _union_balanced(layers)


def _union_balanced(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree to keep the query plan shallow."""
    mid = len(dfs) // 2
    return (
        _union_balanced(dfs[:mid]).union(_union_balanced(dfs[mid:])) if mid else dfs[0]
    )


def _join_frontier(
    edges: DataFrame, frontier: DataFrame, key: str, how: str
) -> DataFrame:
    return lookup_join(
        edges, frontier, key, how, broadcast_limit=_FRONTIER_BROADCAST_BYTES
    )


def _propagate_nearest_source(
    edges: DataFrame, frontier: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    joined = _join_frontier(edges, frontier, src_col, "inner")
    return joined.groupBy(dst_col).agg(
        F.min("link_count").alias("link_count"), F.min("nearest").alias("nearest")
    )


def propagate_scores(
    edges: DataFrame, damping: float, tolerance: float, staging_dir: Folder
) -> DataFrame:
    """Solve ``score = seed + damping * mean over a customer's addresses of the mean score of their customers``.

    ``edges`` includes each customer's ``seed``, in [0, 1]. Returns ``customer_id`` and ``score``, within ``tolerance``.

    If A is the two-step averaging operator, the solution is ``(1 - damping * A)^-1 seed``. A's eigenvalues lie in
    [0, 1], so a Chebyshev polynomial in A matches the accuracy of fixed-point iteration in about half the steps. The
    polynomial is evaluated with Horner's rule.
    """
    edge_count = edges.count()
    if not edge_count:
        # Adaptive query execution can overflow the stack on a long chain of joins that are all empty.
        return edges.select("customer_id", col("seed").alias("score"))
    *lower_coeffs, leading_coeff = _inverse_polynomial(
        damping, tolerance / math.sqrt(edge_count)
    )
    scores = edges.groupBy("customer_id").agg(
        (F.max("seed") * leading_coeff).alias("score")
    )
    for step, coeff in enumerate(reversed(lower_coeffs), start=1):
        address_scores = (
            lookup_join(edges, scores, "customer_id")
            .groupBy("address")
            .agg(avg("score").alias("score"))
        )
        score = avg("score") + F.max("seed") * coeff
        scores = (
            lookup_join(edges, address_scores, "address")
            .groupBy("customer_id")
            .agg(score.alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = staging_dir.stage(scores)
    return scores


def _inverse_polynomial(damping: float, max_error: float) -> list[float]:
    """Approximate ``1 / (1 - damping * x)`` on [0, 1] within ``max_error``; return coefficients, constant first."""
    degree = 1
    while (scale := Chebyshev.basis(degree, domain=[0, 1])(1 / damping)) * (
        1 - damping
    ) * max_error < 1:
        degree += 1
    residual = Chebyshev.basis(degree, domain=[0, 1]).convert(kind=Polynomial) / scale
    return ((1 - residual) // Polynomial([1, -damping])).coef.tolist()
