"""Arnoldi iteration on a market-by-market matrix that is too large to materialise but factors over time buckets.

The matrix is defined by *links* between nodes and hubs. A matrix-vector product takes two aggregations: one sums node
contributions per hub, and the other sums weighted hub totals per node. The basis vectors stay distributed as an array
in each node's row; only their dot products, a few numbers per iteration, are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    inline,
    lit,
    posexplode,
    size,
    zip_with,
)

from tickflow.functions.values import square
from tickflow.storage import materialize, release

LINKS_PER_TASK = 1_000_000
_MAX_STEPS = 1_000
_ROUNDING_TOLERANCE = 1e-15


def linear_combination(vectors: Column | str, coefficients: np.ndarray) -> Column:
    """Compute each row's entry in a weighted sum of the vectors stored in an array column."""
    terms = zip_with(
        vectors,
        lit(np.ascontiguousarray(coefficients)),
        lambda entry, weight: entry * weight,
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


@dataclass(frozen=True)
class KrylovProjection:
    """Projection of the matrix onto the Krylov subspace spanned by the ``basis`` column of ``nodes``.

    ``matrix @ basis`` equals ``basis @ small``, up to a residual in the last column with norm at most ``remainder``.
    """

    nodes: DataFrame
    small: np.ndarray
    remainder: float


def _with_matvec(nodes: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``image``, the product of the matrix and the latest basis vector, and materialise the result."""
    latest_vector = element_at("basis", -1)
    links = nodes.select("node", latest_vector.alias("entry"), inline("links"))
    hub_totals = links.groupBy("hub").agg(
        F.sum(col("sends") * col("entry")).alias("total")
    )
    node_totals = (
        links.join(hub_totals, "hub")
        .groupBy("node")
        .agg(F.sum(col("receives") * col("total")).alias("image"))
    )
    joined = nodes.repartition(n_partitions, "node").join(
        node_totals.hint("shuffle_hash"), "node"
    )
    return materialize(
        joined.withColumn("image", col("image") + col("diagonal") * latest_vector)
    )


def _dot_products(nodes: DataFrame) -> np.ndarray:
    """Return each basis vector's dot products with the latest one and ``image``, plus the squared norm of ``image``."""
    entries = nodes.select(
        element_at("basis", -1).alias("newest"), "image", posexplode("basis")
    )
    sums = (
        F.sum(col("col") * col("newest")),
        F.sum(col("col") * col("image")),
        F.sum(square("image")),
    )
    return (
        np.array(sorted(entries.groupBy("pos").agg(*sums).collect()))
        .reshape(-1, 4)
        .T[1:]
    )


def iter_projections(
    nodes: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> Iterator[KrylovProjection]:
    """Yield projections onto successively larger Krylov subspaces. Each is valid only until the iterator advances.

    ``nodes`` has one row per ``node`` with its ``links`` (``hub``, ``sends``, ``receives``), the ``start`` vector, and
    a ``diagonal``. Matrix entry (a, b) is the sum of a's ``receives`` times b's ``sends`` over their shared hubs, plus
    ``diagonal`` when a equals b. Yields nothing if ``nodes`` is empty.
    """
    checkpoint = materialize(
        nodes.withColumn("basis", array(col("start").cast("double"))).drop("start")
    )
    if not (n_links := checkpoint.agg(F.sum(size("links"))).first()[0]):
        return
    n_partitions = max(
        nodes.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_links / links_per_task),
    )
    extended = checkpoint
    gram = np.zeros((0, 0))
    hessenberg = np.zeros((1, 0))
    for _ in range(_MAX_STEPS):
        previous_checkpoint = checkpoint
        checkpoint = _with_matvec(extended, n_partitions)
        release(previous_checkpoint)
        basis_dots, image_dots, image_norm_sq = _dot_products(checkpoint)
        # Rounding error causes loss of orthogonality in the basis, so project using the Gram matrix.
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = basis_dots
        norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
        coefficients = (
            np.linalg.lstsq(
                gram / np.outer(norms, norms), image_dots / norms, rcond=None
            )[0]
            / norms
        )
        residual_norm = math.sqrt(
            max(image_norm_sq[0] - coefficients @ image_dots, 0)
            + _ROUNDING_TOLERANCE * image_norm_sq[0]
        )
        hessenberg = np.column_stack([hessenberg, coefficients])
        yield KrylovProjection(checkpoint, hessenberg, residual_norm)
        hessenberg = np.vstack(
            [hessenberg, np.append(np.zeros(len(coefficients) - 1), residual_norm)]
        )
        next_vector = linear_combination(
            array_append("basis", col("image")),
            np.append(-coefficients, 1) / residual_norm,
        )
        extended = checkpoint.withColumn(
            "basis", array_append("basis", next_vector)
        ).drop("image")
    raise RuntimeError(f"no convergence in {_MAX_STEPS} steps")
