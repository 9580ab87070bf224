"""Compute the first principal component of standardised one-minute returns across all markets.

Z is the minute-by-market return matrix. Neither Z nor Z'Z is collected to the driver: the leading eigenvector is
found by Lanczos iteration, with each step aggregating over markets and then over minutes.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
)

from tickflow.functions.statistics import has_variation
from tickflow.functions.values import square
from tickflow.operators.bars import compute_market_returns
from tickflow.operators.krylov import (
    LINKS_PER_TASK,
    linear_combination,
    iter_projections,
)


def _standardise_market_returns(ticks: DataFrame, min_returns: int) -> DataFrame:
    """Return one row per market with per-minute z-scores as ``links``, skipping short or constant return series."""
    grouped_returns = compute_market_returns(ticks).groupBy(col("market").alias("node"))
    markets = grouped_returns.agg(
        count("*").alias("n_returns"),
        avg("ret").alias("mean"),
        when(has_variation("ret"), stddev_pop("ret")).alias("deviation"),
        collect_list(struct("start_ms", "ret")).alias("minutes"),
    ).filter((col("n_returns") >= min_returns) & (col("deviation") > 0))

    def build_link(minute):
        z_score = (minute["ret"] - col("mean")) / col("deviation")
        return struct(
            minute["start_ms"].alias("hub"),
            z_score.alias("sends"),
            z_score.alias("receives"),
        )

    return markets.select(
        "node", "n_returns", transform("minutes", build_link).alias("links")
    )


def common_factor(
    ticks: DataFrame,
    min_returns: int = 10,
    tolerance: float = 1e-12,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute each market's ``loading`` on the common factor and the factor's explained variance ratio.

    Iteration stops once the eigenvector's residual is at most ``tolerance`` times its eigenvalue.
    """
    # Returns tend to be positively correlated, so near-uniform weights are a good initial vector.
    initial_columns = {"start": 1 + F.hash("node") / 2**33, "diagonal": lit(0.0)}
    markets = _standardise_market_returns(ticks, min_returns).withColumns(
        initial_columns
    )
    eigenvalue = 0.0
    weighted = markets.withColumn("weight", col("start"))
    for projection in iter_projections(markets, links_per_task):
        eigenvalues, eigenvectors = np.linalg.eig(projection.small)
        eigenvalue = float(eigenvalues.real.max())
        coefficients = eigenvectors[:, eigenvalues.real.argmax()].real
        if abs(coefficients[-1]) * projection.remainder <= tolerance * eigenvalue:
            weighted = projection.nodes.withColumn(
                "weight", linear_combination("basis", coefficients)
            )
            break
    norm, weight_sum, n_observations = weighted.agg(
        sqrt(F.sum(square("weight"))), F.sum("weight"), F.sum("n_returns")
    ).first()
    loading = (col("weight") / math.copysign(norm or 1, weight_sum or 1)).alias(
        "loading"
    )
    # Standardised returns have a mean square of 1, so Z's sum of squares equals the number of observations.
    explained_share = lit(eigenvalue / (n_observations or 1)).alias("explained_share")
    return weighted.select(
        col("node").alias("market"), "n_returns", loading, explained_share
    )
