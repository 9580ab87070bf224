"""Multivariate anomaly scoring per market and minute, using four signals and no fixed thresholds."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickflow.functions.symbols import is_comparison_market, market_base
from tickflow.functions.times import MINUTE_MS, floor_ms
from tickflow.functions.values import or_zero, positive_or_null, square
from tickflow.operators.bars import (
    build_price_bars,
    filter_valid_ticks,
    bar_start_timestamp,
)
from tickflow.operators.candles import get_final_candles
from tickflow.sources.schemas import VOLUME_COLUMN
from tickflow.storage import materialize

SIGNALS = ("price_move", "volume", "message_rate", "exchange_gap")

# Shrink the covariance matrix towards the identity, so that it stays invertible when a signal is constant.
_SHRINKAGE = 0.05
# Fraction of a market's typical volume below which further decreases barely affect the score.
_NEGLIGIBLE_VOLUME = 0.1


def compute_minute_signals(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute the signals for each market and minute with ticks: return, final volume, tick count, and the
    difference from the same asset's return on the other exchange (null if unavailable).

    ``no_candles`` distinguishes minutes with no candles from minutes whose candles report no volume.
    """
    bars = build_price_bars(filter_valid_ticks(ticks).distinct(), MINUTE_MS)
    minute = floor_ms("event_time_ms", MINUTE_MS).alias("start_ms")
    by_minute = get_final_candles(candles, [VOLUME_COLUMN]).groupBy("market", minute)
    volumes = by_minute.agg(
        or_zero(F.sum(positive_or_null(VOLUME_COLUMN))).alias("volume")
    )
    minute_bars = bars.join(volumes, ["market", "start_ms"], "left")
    pair_window = Window.partitionBy(
        "start_ms",
        is_comparison_market(),
        when(is_comparison_market(), market_base()).otherwise(col("market")),
    )
    bar_return = col("bar_return")
    return minute_bars.select(
        "market",
        "start_ms",
        bar_return.alias("price_move"),
        or_zero("volume").alias("volume"),
        col("n_ticks").alias("message_rate"),
        when(
            count("*").over(pair_window) == 2,
            2 * bar_return - F.sum(bar_return).over(pair_window),
        ).alias("exchange_gap"),
        col("volume").isNull().alias("no_candles"),
    )


def _add_z_scores(signals: DataFrame) -> DataFrame:
    """Add a ``z_<signal>`` column with each signal's per-market z-score, or 0 where it is undefined."""
    # Volumes and counts vary multiplicatively, so compare them on a log scale. The volume transform (log1p) flattens
    # well below the market's typical volume, so zero maps to the minimum value instead of null.
    typical_volumes = signals.groupBy("market").agg(
        exp(avg(log("volume"))).alias("typical_volume")
    )
    with_typical_volume = signals.join(typical_volumes, "market")
    scaled = {name: col(name) for name in SIGNALS}
    scaled["volume"] = log1p(
        try_divide("volume", _NEGLIGIBLE_VOLUME * col("typical_volume"))
    )
    scaled["message_rate"] = log("message_rate")
    market_stats = with_typical_volume.groupBy("market").agg(
        *(
            struct(
                avg(value).alias("mean"), stddev_pop(value).alias("deviation")
            ).alias(f"usual_{name}")
            for name, value in scaled.items()
        )
    )
    z_scores = [
        or_zero(
            try_divide(value - col(f"usual_{name}.mean"), f"usual_{name}.deviation")
        ).alias(f"z_{name}")
        for name, value in scaled.items()
    ]
    return with_typical_volume.join(market_stats, "market").select(
        *signals.columns, *z_scores
    )


def compute_anomaly_scores(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute each market-minute's Mahalanobis distance (``score``) from its market's mean.

    Signals are standardised per market, and their covariance is estimated across all markets, so a price jump
    without volume scores higher than the same jump with volume. ``main_signal`` is the signal with the
    largest absolute z-score.
    """
    signals = _add_z_scores(materialize(compute_minute_signals(ticks, candles)))
    z = [col(f"z_{name}") for name in SIGNALS]
    moments = signals.agg(*(or_zero(avg(x * y)) for x, y in product(z, z))).first()
    covariance = (1 - _SHRINKAGE) * np.reshape(
        moments, (len(z), len(z))
    ) + _SHRINKAGE * np.eye(len(z))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    score = sqrt(
        sum(
            square(sum(weight * value for weight, value in zip(row, z)))
            for row in whitening
        )
    )
    main_signal = greatest(
        *(
            struct(F.abs(value).alias("size"), lit(name).alias("name"))
            for name, value in zip(SIGNALS, z)
        )
    )
    score_columns = score.alias("score"), main_signal["name"].alias("main_signal")
    return signals.select(
        "market",
        bar_start_timestamp("minute_ts"),
        *SIGNALS,
        "no_candles",
        *z,
        *score_columns,
    )
