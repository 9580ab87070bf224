"""Measure how late messages, bad ticks and illiquid markets affect detector reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tickflow.functions.ordering import earliest, latest
from tickflow.functions.symbols import market_base
from tickflow.functions.times import (
    BAR_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_ms,
    floor_to_timestamp,
)
from tickflow.functions.values import all_not_null, relative_change, is_positive
from tickflow.operators.bars import (
    build_market_bars,
    price_aggregates,
    filter_valid_ticks,
    bar_start_timestamp,
    with_return_and_range,
)
from tickflow.operators.candles import get_final_candles, has_bad_notional
from tickflow.operators.tick_scans import bad_ticks
from tickflow.rules import BAR_LATENESS_MS, SPIKE_RETURN_THRESHOLD, is_late, is_spike
from tickflow.sources.schemas import NOTIONAL_COLUMN, VOLUME_COLUMN
from tickflow.storage import materialize


def _compare_spikes_with_exclusion(
    ticks: DataFrame, is_excluded: Column, threshold: float
) -> DataFrame:
    """Return the windows that are spikes using all ticks, using only non-excluded ticks, or both."""
    filtered_return = relative_change(
        earliest("price", BAR_MS, ~is_excluded), latest("price", BAR_MS, ~is_excluded)
    )
    by_window = ticks.groupBy(
        "market", floor_ms("event_time_ms", BAR_MS).alias("start_ms")
    )
    bars = with_return_and_range(
        by_window.agg(*price_aggregates(BAR_MS), filtered_return.alias("kept_return"))
    )
    spike_flags = {
        "by_all": is_spike("bar_return", threshold),
        "by_kept": is_spike("kept_return", threshold).eqNullSafe(True),
    }
    return bars.withColumns(spike_flags).filter(col("by_all") | col("by_kept"))


def compute_late_spike_impact(
    ticks: DataFrame,
    lateness_ms: int = BAR_LATENESS_MS,
    threshold: float = SPIKE_RETURN_THRESHOLD,
) -> DataFrame:
    """Compare spikes detected with an allowed lateness of ``lateness_ms`` against the ground truth from all ticks.

    The ``outcome`` is 'caught', 'missed' (a spike only with late ticks) or 'false' (a spike only without them).
    """
    outcome = (
        when(~col("by_kept"), "missed")
        .when(~col("by_all"), "false")
        .otherwise("caught")
    )
    return _compare_spikes_with_exclusion(
        filter_valid_ticks(ticks, "received_at"), is_late(lateness_ms), threshold
    ).select(
        "market",
        bar_start_timestamp("window_start"),
        col("bar_return").alias("return_10s"),
        col("kept_return").alias("on_time_return"),
        outcome.alias("outcome"),
    )


def compute_bad_tick_impact(
    ticks: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD
) -> DataFrame:
    """Compare each spike's return with and without isolated price outliers.

    The ``outcome`` is 'genuine', 'false' (caused by an outlier) or 'masked' (hidden by an outlier).
    """
    join_keys = ["market", "event_time_ms", "seq"]
    outliers = materialize(bad_ticks(ticks).select(*join_keys, "deviation"))
    flagged_ticks = filter_valid_ticks(ticks).join(outliers, join_keys, "left")
    outcome = (
        when(~col("by_kept"), "false")
        .when(~col("by_all"), "masked")
        .otherwise("genuine")
    )
    return _compare_spikes_with_exclusion(
        flagged_ticks, all_not_null("deviation"), threshold
    ).select(
        "market",
        bar_start_timestamp("window_start"),
        col("bar_return").alias("return_10s"),
        col("kept_return").alias("clean_return"),
        outcome.alias("outcome"),
    )


def compute_price_impact(
    ticks: DataFrame, candles: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD
) -> DataFrame:
    """Compute the average notional needed to move the price by the spike ``threshold``, per market and hour.

    This inverts the Amihud illiquidity measure over minutes that have both ticks and trades. A low value means
    a spike is more likely due to low liquidity than to news. A notional is included only if it is consistent with
    its candle's volume and prices, since a single corrupt value would make an illiquid market look liquid.
    """
    valid_notional = when(
        is_positive(VOLUME_COLUMN) & ~has_bad_notional(), col(NOTIONAL_COLUMN)
    )
    traded_candles = get_final_candles(
        candles.withColumn(NOTIONAL_COLUMN, valid_notional), [NOTIONAL_COLUMN]
    ).filter(is_positive(NOTIONAL_COLUMN))
    minute_start = floor_ms("event_time_ms", MINUTE_MS).alias("start_ms")
    notionals = traded_candles.groupBy("market", minute_start).agg(
        F.sum(NOTIONAL_COLUMN).alias(NOTIONAL_COLUMN)
    )
    minute_bars = build_market_bars(ticks, MINUTE_MS).join(
        notionals, ["market", "start_ms"]
    )
    total_notional = F.sum(NOTIONAL_COLUMN)
    total_abs_return = F.sum(F.abs("bar_return"))
    return minute_bars.groupBy(
        "market", floor_to_timestamp("start_ms", HOUR_MS).alias("hour_start")
    ).agg(
        count("*").alias("n_minutes"),
        total_notional.alias("notional"),
        total_abs_return.alias("total_abs_return"),
        try_divide(total_notional * threshold, total_abs_return).alias(
            "notional_per_spike"
        ),
    )


def _median_towards_par(rate_col: str) -> Column:
    """Aggregate to the value nearest 1 between the lower and upper medians, so deviating from par takes a majority."""
    lower, upper = (
        expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {rate_col} {direction})")
        for direction in ("ASC", "DESC")
    )
    return least(greatest(lower, lit(1.0)), upper)


def estimate_stablecoin_peg(
    ticks: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD, window_ms: int = BAR_MS
) -> DataFrame:
    """Estimate the implied price of USDC in USDT per minute, from assets quoted in both.

    An asset contributes a rate for each ``window_ms`` window in which both of its markets have a tick. Medians are taken
    across windows and then across assets. ``is_depegged`` requires at least two assets, so a single bad tick cannot
    trigger it. The return gap pools an asset's Binance markets, which is valid only while this rate stays near 1.
    """
    is_usdt, is_usdc = (
        col("market").startswith(prefix) for prefix in ("USDT-", "USDC-")
    )
    group_keys = market_base().alias("asset"), floor_ms(
        "event_time_ms", window_ms
    ).alias("start_ms")
    rate = latest("price", window_ms, is_usdt) / latest("price", window_ms, is_usdc)
    implied_rates = (
        filter_valid_ticks(ticks)
        .filter(is_usdt | is_usdc)
        .groupBy(*group_keys)
        .agg(rate.alias("rate"))
        .filter(all_not_null("rate"))
    )
    by_asset = implied_rates.groupBy(
        "asset", floor_to_timestamp("start_ms", MINUTE_MS).alias("minute_ts")
    )
    minute_rates = (
        by_asset.agg(_median_towards_par("rate").alias("rate"))
        .groupBy("minute_ts")
        .agg(
            count("*").alias("n_assets"),
            _median_towards_par("rate").alias("usdt_per_usdc"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )
    return minute_rates.withColumn(
        "is_depegged",
        (col("n_assets") > 1) & is_spike(col("usdt_per_usdc") - 1, threshold),
    )
