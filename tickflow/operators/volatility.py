"""Market volatility metrics and volatility-based thresholds."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    first,
    greatest,
    lag,
    lit,
    log,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from tickflow.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_ms,
    floor_to_timestamp,
)
from tickflow.functions.values import all_not_null, square
from tickflow.operators.bars import (
    build_exchange_bars,
    build_market_bars,
    compute_market_returns,
    bar_start_timestamp,
)
from tickflow.operators.blocks import (
    preceding_frame,
    cumulative_frame,
    with_previous_value,
)
from tickflow.rules import EVENT_RETURN_THRESHOLD


def compute_log_returns(ticks: DataFrame, block_ms: int) -> DataFrame:
    """Compute ``ret``, the log return between a market's consecutive 10-second closes, including across gaps.

    The result is partitioned by ``market`` and ``block_ms``.
    """
    closes = build_market_bars(ticks).select("market", "start_ms", "last_price")
    with_prev_close = with_previous_value(
        closes, ["market"], "start_ms", "last_price", "prev_close", block_ms
    )
    log_return = log(col("last_price") / col("prev_close")).alias("ret")
    return with_prev_close.filter(all_not_null("prev_close")).select(
        "market", "block_ms", "start_ms", log_return
    )


def compute_realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute hourly realized variance per market and estimate the share due to jumps using bipower variation."""
    hour_window = Window.partitionBy("market", "block_ms").orderBy("start_ms")
    returns = compute_log_returns(ticks, HOUR_MS).withColumn(
        "prev_ret", lag("ret").over(hour_window)
    )
    hourly_stats = returns.groupBy("market", "block_ms").agg(
        timestamp_millis("block_ms").alias("hour_start"),
        count("*").alias("n_returns"),
        F.sum(square("ret")).alias("realized_var"),
        (math.pi / 2 * F.sum(F.abs("ret") * F.abs("prev_ret"))).alias("bipower_var"),
    )
    variance = col("realized_var")
    jump_share = when(
        variance > 0, greatest(lit(0.0), 1 - col("bipower_var") / variance)
    )
    return (
        hourly_stats.filter(col("n_returns") >= 2)
        .withColumn("jump_share", jump_share)
        .drop("block_ms")
    )


def ewma_volatility(
    ticks: DataFrame, decay: float = 0.94, block_ms: int = DAY_MS
) -> DataFrame:
    """Compute EWMA volatility per minute and standardize each return by the previous volatility.

    The recurrence is linear: after n returns in a block, the variance is ``decay**n`` times the block's initial
    variance plus a weighted sum of squared returns. Blocks are therefore aggregated in parallel, and only one
    row per block is processed sequentially for each market.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    # Cap the block length so that decay**-n stays well below the overflow limit.
    block_ms = min(block_ms, math.ceil(300 / -math.log(decay)) * MINUTE_MS)
    block_keys = ["market", "block_ms"]
    block_window = Window.partitionBy(*block_keys).orderBy("start_ms")
    returns = compute_market_returns(ticks).withColumn(
        "block_ms", floor_ms("start_ms", block_ms)
    )
    cumulative_decay = col("kept")
    partial_sums = returns.withColumn(
        "kept", F.pow(lit(decay), row_number().over(block_window))
    ).withColumn(
        "added",
        cumulative_decay
        * F.sum((1 - decay) * square("ret") / cumulative_decay).over(
            cumulative_frame(block_window)
        ),
    )

    block_summaries = partial_sums.groupBy(*block_keys).agg(
        struct(
            F.min("kept").alias("kept"), max_by("added", "start_ms").alias("added")
        ).alias("effect"),
        square(min_by("ret", "start_ms")).alias("first_square"),
    )
    market_window = Window.partitionBy("market").orderBy("block_ms")
    initial_variance = aggregate(
        collect_list("effect").over(preceding_frame(market_window)),
        first("first_square").over(cumulative_frame(market_window)),
        lambda variance, update: variance * update["kept"] + update["added"],
    )
    initial_states = block_summaries.select(
        *block_keys,
        initial_variance.alias("entry"),
        (row_number().over(market_window) > 1).alias("has_past"),
    )

    volatility = sqrt(col("entry") * cumulative_decay + col("added"))
    prev_volatility = coalesce(
        lag("volatility").over(block_window), when(col("has_past"), sqrt("entry"))
    )
    return (
        partial_sums.join(initial_states, block_keys)
        .withColumn("volatility", volatility)
        .select(
            "market",
            bar_start_timestamp("minute_ts"),
            col("ret").alias("ret_1m"),
            "volatility",
            try_divide("ret", prev_volatility).alias("score"),
        )
    )


def _clip_outliers(returns: pa.Table, max_deviations: float) -> pa.Table:
    inliers = np.sort(returns["ret"].to_numpy())
    n_rounds = 0
    while True:
        stddev = inliers.std() if inliers[0] < inliers[-1] else 0.0
        is_inlier = np.abs(inliers - inliers.mean()) <= max_deviations * stddev
        if stddev == 0 or is_inlier.all():
            break
        inliers = inliers[is_inlier]
        n_rounds = n_rounds + 1
    counts = {
        "n_returns": [len(returns)],
        "n_kept": [len(inliers)],
        "n_rounds": pa.array([n_rounds], pa.int32()),
    }
    return pa.table({"market": returns["market"][:1], **counts, "calm_sd": [stddev]})


def compute_clipped_thresholds(
    ticks: DataFrame,
    max_deviations: float = 3,
    multiplier: float = 4,
    min_returns: int = 10,
) -> DataFrame:
    """Compute a threshold per market: ``multiplier`` times the sigma-clipped standard deviation of one-minute returns.

    Returns more than ``max_deviations`` standard deviations from the mean are removed iteratively until none remain.
    Each market fits in one task: regardless of tick volume, it has at most one return per minute, or about 4 MB per year.
    """
    # One return among nine equal ones is exactly 3 standard deviations from the mean; rounding error must not clip it.
    max_deviations *= 1 + 1e-12
    by_market = compute_market_returns(ticks).select("market", "ret").groupBy("market")
    clipped_stats = by_market.applyInArrow(
        lambda returns: _clip_outliers(returns, max_deviations),
        "market string, n_returns bigint, n_kept bigint, n_rounds int, calm_sd double",
    )
    threshold = greatest(lit(EVENT_RETURN_THRESHOLD), multiplier * col("calm_sd"))
    return clipped_stats.filter(col("n_returns") >= min_returns).withColumn(
        "threshold", threshold
    )


def compute_return_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of absolute 10-second returns per exchange and hour, and per exchange with a null hour.

    Estimates use mergeable sketches and have a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    estimates = percentile_approx(
        F.abs("bar_return"), list(quantiles.values()), accuracy
    )
    bars = build_exchange_bars(ticks).withColumn(
        "hour_start", floor_to_timestamp("start_ms", HOUR_MS)
    )
    return bars.groupingSets(
        [("exchange", "hour_start"), ("exchange",)], "exchange", "hour_start"
    ).agg(
        count("*").alias("n_windows"),
        *(estimates[position].alias(name) for position, name in enumerate(quantiles)),
    )
