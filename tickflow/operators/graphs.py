"""Connected components and PageRank. Each iteration is materialised to shared storage before the next."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    transform,
    try_divide,
)

from tickflow.functions.values import or_zero
from tickflow.operators.krylov import (
    LINKS_PER_TASK,
    linear_combination,
    iter_projections,
)
from tickflow.storage import materialize, release


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another node."""
    assignments = edges.unionByName(edges.select(col("root").alias("node"), "root"))
    return (
        assignments.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _find_min_roots(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component, given edges from ``node`` to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which never increase the edge count and shorten paths geometrically. Edges are joined
    only to materialised tables with unique join keys, so Spark can split partitions skewed by high-degree nodes.
    """
    # Materialise before any shuffle, since a retried task may produce different edges for the same components.
    edges = materialize(edges)
    while not _is_star_forest(edges):
        parents = _find_min_roots(edges)
        with_parents = edges.join(
            parents.withColumnRenamed("node", "root"), "root", "left"
        )
        large_star_edges = materialize(
            with_parents.select("node", coalesce("least", "root").alias("root"))
        )
        min_roots = _find_min_roots(large_star_edges)
        root_edges = (
            large_star_edges.join(min_roots, "node")
            .filter(col("root") != col("least"))
            .select("root", "least")
        )
        previous_edges = edges
        edges = materialize(min_roots.union(root_edges).toDF("node", "root").distinct())
        release(previous_edges, parents, large_star_edges, min_roots)
    return edges.distinct()


def _build_transition_matrix(memberships: DataFrame) -> DataFrame:
    """Build the PageRank transition matrix in factored form, with each node's ``in_weight``."""
    sends = col("sends")
    receives = col("receives")
    hubs = materialize(
        memberships.groupBy("hub").agg(
            F.sum(sends).alias("senders"), F.sum(receives).alias("receivers")
        )
    )
    by_node = memberships.join(hubs, "hub").groupBy("node")
    nodes = by_node.agg(
        or_zero(try_divide(lit(1), F.sum(sends * (col("receivers") - receives)))).alias(
            "share"
        ),
        F.sum(receives * (col("senders") - sends)).alias("in_weight"),
        F.sum(sends * receives).alias("n_loops"),
        collect_list(struct("hub", "sends", "receives")).alias("links"),
    )
    links = transform(
        "links", lambda link: link.withField("sends", link["sends"] * col("share"))
    )
    # The diagonal term cancels self-loops through a hub.
    diagonal = -col("n_loops") * col("share")
    return nodes.select(
        "node", "in_weight", links.alias("links"), diagonal.alias("diagonal")
    )


def hub_pagerank(
    memberships: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute ``in_weight`` and PageRank ``score`` for each ``node`` in a graph defined by hub memberships.

    ``memberships`` has one row per ``node`` and ``hub``, with the 0/1 columns ``sends`` and ``receives``. A hub
    represents an edge from each of its senders to each of its receivers, excluding self-loops. Scores propagate
    through per-hub totals, so the potentially quadratic edge list is never materialised.

    Solves ``score = 1 + damping * transition_matrix @ score`` in a growing Krylov subspace until the residual is
    within ``tolerance``, which takes far fewer passes than power iteration. Dangling nodes distribute their score
    uniformly, which only rescales the solution, so the final normalisation accounts for them.
    """
    nodes = _build_transition_matrix(materialize(memberships)).withColumn(
        "start", lit(1.0)
    )
    scores = nodes.withColumn("score", col("start"))
    for projection in iter_projections(nodes, links_per_task):
        identity = np.eye(len(projection.small))
        coefficients = np.linalg.solve(
            identity - damping * projection.small, identity[0]
        )
        if abs(coefficients[-1]) * projection.remainder <= tolerance:
            scores = projection.nodes.withColumn(
                "score", linear_combination("basis", coefficients)
            )
            break
    return scores.select(
        "node",
        "in_weight",
        (col("score") / scores.agg(F.sum("score")).scalar()).alias("score"),
    )
