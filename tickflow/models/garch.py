"""GARCH(1,1) with variance targeting, fitted to each market's 10-second log returns.

The log-likelihood is a sum over returns, and a return's effect on the variance decays geometrically. A long
series can therefore be split into chunks, each with enough warm-up returns to reproduce the variance to
machine precision. Each task evaluates a parameter grid on one chunk, and the scores are summed per market.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, log, size, sort_array, struct

from tickflow.functions.times import BAR_MS, DAY_MS
from tickflow.functions.values import or_zero, square
from tickflow.operators.blocks import Timeline, preceding_frame
from tickflow.operators.python_tasks import repartition_and_group
from tickflow.operators.volatility import compute_log_returns
from tickflow.storage import materialize

MAX_PERSISTENCE = 0.999
MAX_BETA = 0.995
# Chosen so that MAX_BETA ** _WARMUP_RETURNS < 1e-21.
_WARMUP_RETURNS = 10_000


def _discounted_prefix_sums(values: np.ndarray, beta: float) -> np.ndarray:
    """Compute exclusive prefix sums, weighting the value at lag k by ``beta ** (k - 1)``."""
    sums = np.append(0.0, values[:-1])
    stride = 1
    while stride < len(sums) and beta**stride > 1e-21:
        sums[stride:] += beta**stride * sums[:-stride]
        stride *= 2
    return sums


def _grid_log_likelihoods(
    squared_returns: np.ndarray, n_warmup: int, alphas: np.ndarray, betas: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield alpha, beta and log-likelihood for squared returns scaled to mean 1, excluding the first ``n_warmup``."""
    for beta in np.unique(betas.clip(0, MAX_BETA)):
        valid_alphas = np.unique(alphas.clip(0, MAX_PERSISTENCE - beta - 1e-9))
        # With a mean square of 1, the recursion unrolls to 1 + alpha * a discounted sum that is independent of alpha.
        variances = 1 + np.outer(
            valid_alphas, _discounted_prefix_sums(squared_returns - 1, beta)[n_warmup:]
        )
        log_likelihoods = -0.5 * (
            np.log(variances) + squared_returns[n_warmup:] / variances
        ).sum(axis=1)
        yield np.stack(
            [valid_alphas, np.full_like(valid_alphas, beta), log_likelihoods]
        )


def _score_chunk(chunk: pa.Table, offsets: np.ndarray) -> pa.Table:
    chunk = chunk.sort_by("position")
    market, mean_square, alpha, beta = (
        chunk[name][0].as_py() for name in ("market", "mean_square", "alpha", "beta")
    )
    squared_returns = pc.list_flatten(chunk["squares"]).to_numpy() / mean_square
    n_warmup = len(squared_returns) - len(
        pc.list_flatten(chunk.filter(chunk["is_own"])["squares"])
    )
    scores = np.hstack(
        list(
            _grid_log_likelihoods(
                squared_returns, n_warmup, alpha + offsets, beta + offsets
            )
        )
    )
    return pa.table(
        [[market] * scores.shape[1], *scores],
        names=["market", "alpha", "beta", "score"],
    )


def fit_garch(
    ticks: DataFrame,
    min_returns: int = 50,
    refinement_steps: Sequence[float] = (0.01,),
    chunk_returns: int = 200_000,
) -> DataFrame:
    """Estimate each market's shock coefficient (``alpha``) and lagged variance coefficient (``beta``).

    Runs a grid search over multiples of 0.05, then refines around the best fit for each of ``refinement_steps``.
    """
    sorted_squares = sort_array(
        collect_list(struct("start_ms", square("ret").alias("square")))
    )
    daily_blocks = compute_log_returns(ticks, DAY_MS).groupBy("market", "block_ms")
    daily_blocks = materialize(
        daily_blocks.agg(
            sorted_squares["square"].alias("squares"),
            F.sum(square("ret")).alias("total"),
        )
    )

    market_window = Window.partitionBy("market")
    block_size = size("squares")
    block_stats = daily_blocks.select(
        "market",
        "block_ms",
        or_zero(
            F.sum(block_size).over(preceding_frame(market_window.orderBy("block_ms")))
        ).alias("position"),
        F.sum(block_size).over(market_window).alias("n_returns"),
        (
            F.sum("total").over(market_window) / F.sum(block_size).over(market_window)
        ).alias("mean_square"),
    ).filter((col("n_returns") >= min_returns) & (col("mean_square") > 0))
    # This window is measured in returns, not milliseconds. Days are never split, so the overlap needs an extra day.
    window = Timeline(
        time="position",
        back_ms=_WARMUP_RETURNS + DAY_MS // BAR_MS,
        block_ms=chunk_returns,
    )
    chunks = window.split(
        daily_blocks.join(block_stats, ["market", "block_ms"])
    ).withColumn("is_own", window.is_own)
    market_stats = block_stats.filter(col("position") == 0).select(
        "market", "n_returns", "mean_square"
    )

    def search_grid(chunks_with_params: DataFrame, offsets: np.ndarray) -> DataFrame:
        scores = repartition_and_group(
            chunks_with_params, "market", "block_ms"
        ).applyInArrow(
            lambda chunk: _score_chunk(chunk, offsets),
            "market string, alpha double, beta double, score double",
        )
        totals = (
            scores.repartition("market")
            .groupBy("market", "alpha", "beta")
            .agg(F.sum("score").alias("score"))
        )
        best_fit = F.max(struct("score", -col("beta"), "alpha", "beta"))
        return totals.groupBy("market").agg(
            *(best_fit[name].alias(name) for name in ("alpha", "beta", "score"))
        )

    fits = search_grid(
        chunks.withColumns({"alpha": lit(0.0), "beta": lit(0.0)}), np.arange(20) * 0.05
    )
    for step in refinement_steps:
        fits = search_grid(
            chunks.join(materialize(fits), "market"), np.arange(-4, 5) * step
        )
    log_likelihood = col("score") - 0.5 * col("n_returns") * log("mean_square")
    return market_stats.join(fits, "market").select(
        *market_stats.columns, "alpha", "beta", log_likelihood.alias("log_likelihood")
    )
