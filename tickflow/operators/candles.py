"""Volume and OHLC metrics from one-second candles.

Exchanges re-send an open candle with cumulative totals, so only the last message of each second is final.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    max_by,
    min_by,
    pmod,
    try_divide,
    when,
)

from tickflow.functions.ordering import EVENT_ORDER, latest
from tickflow.functions.symbols import BINANCE_QUOTES, UPBIT_PREFIX, market_base
from tickflow.functions.times import (
    BAR_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_ms,
    is_valid_epoch_ms,
    floor_to_timestamp,
)
from tickflow.functions.values import (
    all_of,
    all_not_null,
    any_of,
    finite_or_null,
    is_positive,
    or_zero,
)
from tickflow.operators.bars import build_market_bars, bar_start_timestamp
from tickflow.operators.blocks import Timeline
from tickflow.rules import CONFIRM_RATIO, is_confirmed
from tickflow.sources.schemas import (
    CANDLE_PRICE_COLUMNS,
    CANDLE_VALUE_COLUMNS,
    NOTIONAL_COLUMN,
    VOLUME_COLUMN,
)


def has_bad_notional() -> Column:
    """Flag candles whose VWAP (notional / volume) is more than 1% outside their low-high range; null if unknown."""
    _, high, low, _, volume, notional = (
        finite_or_null(name) for name in CANDLE_VALUE_COLUMNS
    )
    vwap = try_divide(notional, volume)
    return (volume > 0) & ((vwap < 0.99 * low) | (vwap > 1.01 * high))


def get_final_candles(
    candles: DataFrame, value_cols: Sequence[str] = CANDLE_VALUE_COLUMNS
) -> DataFrame:
    """Return ``value_cols`` of the latest message per market and second. ``event_time_ms`` is floored to the second."""
    second = floor_ms("event_time_ms", SECOND_MS).alias("second_ms")
    by_second = candles.filter(all_not_null("market") & is_valid_epoch_ms()).groupBy(
        "market", second
    )
    final_candles = by_second.agg(
        *(latest(name, SECOND_MS).alias(name) for name in value_cols)
    )
    return final_candles.withColumnRenamed("second_ms", "event_time_ms")


def get_final_volumes(candles: DataFrame) -> DataFrame:
    """Return the volume of each final candle, keeping only positive volumes."""
    return get_final_candles(candles, [VOLUME_COLUMN]).filter(
        is_positive(VOLUME_COLUMN)
    )


def compute_minute_volumes(candles: DataFrame) -> DataFrame:
    """Sum the final ``volume`` per market and minute (``start_ms``), omitting minutes without trades."""
    minute = floor_ms("event_time_ms", MINUTE_MS).alias("start_ms")
    return (
        get_final_volumes(candles)
        .groupBy("market", minute)
        .agg(F.sum(VOLUME_COLUMN).alias("volume"))
    )


def get_raw_volumes(candles: DataFrame) -> DataFrame:
    """Return distinct messages with positive volume, including re-sent candles to match the live detectors."""
    traded = candles.filter(
        all_not_null("market") & is_valid_epoch_ms() & is_positive(VOLUME_COLUMN)
    )
    return traded.select("market", *EVENT_ORDER, VOLUME_COLUMN).distinct()


def with_volume(bars: DataFrame, volumes: DataFrame) -> DataFrame:
    """Add bar volume (``vol_10s``) and minute volume (``baseline_vol_1m``) to 10-second market bars."""
    offsets = range(0, MINUTE_MS, BAR_MS)
    offset = floor_ms(pmod("event_time_ms", lit(MINUTE_MS)), BAR_MS)
    minute_volumes = volumes.groupBy(
        "market", floor_ms("event_time_ms", MINUTE_MS).alias("minute_ms")
    ).agg(
        array(
            *(F.sum(when(offset == start, col(VOLUME_COLUMN))) for start in offsets)
        ).alias("by_bar"),
        F.sum(VOLUME_COLUMN).alias("total"),
    )
    joined = bars.withColumn("minute_ms", floor_ms("start_ms", MINUTE_MS)).join(
        minute_volumes, ["market", "minute_ms"], "left"
    )
    bar_volume = get(
        "by_bar", ((col("start_ms") - col("minute_ms")) / BAR_MS).cast("int")
    )
    return joined.select(
        *bars.columns,
        or_zero(bar_volume).alias("vol_10s"),
        or_zero("total").alias("baseline_vol_1m"),
    )


def build_volume_bars(candles: DataFrame, ratio: float = CONFIRM_RATIO) -> DataFrame:
    """Build 10-second volume bars with a one-minute baseline and a confirmation flag.

    The sums include every message, matching the live detectors. ``final_vol_10s`` includes only final candles,
    which shows how much re-sent candles inflate the other sums.
    """
    keys = ("asset", "market")
    amounts = [
        finite_or_null(name).alias(name) for name in (VOLUME_COLUMN, NOTIONAL_COLUMN)
    ]
    deduplicated = (
        candles.filter(all_not_null(*keys) & is_valid_epoch_ms())
        .select(*keys, *EVENT_ORDER, *amounts)
        .distinct()
    )
    per_second = deduplicated.groupBy(
        *keys, floor_ms("event_time_ms", SECOND_MS).alias("second_ms")
    ).agg(
        count("*").alias("n_messages"),
        F.sum(VOLUME_COLUMN).alias("vol_10s"),
        F.sum(NOTIONAL_COLUMN).alias("notional_10s"),
        latest(VOLUME_COLUMN, SECOND_MS).alias("final_vol_10s"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_messages", "vol_10s", "notional_10s", "final_vol_10s")
    ]
    # Repartition by minute so the bar aggregation and the baseline window share one shuffle.
    by_minute = per_second.withColumn(
        "minute_ms", floor_ms("second_ms", MINUTE_MS)
    ).repartition(*keys, "minute_ms")
    bars = by_minute.groupBy(
        *keys,
        "minute_ms",
        floor_to_timestamp("second_ms", BAR_MS).alias("window_start"),
    ).agg(*sums)
    minute_window = Window.partitionBy(*keys, "minute_ms")
    baselines = {
        "baseline_vol_1m": or_zero(F.sum("vol_10s").over(minute_window)),
        "baseline_notional_1m": or_zero(F.sum("notional_10s").over(minute_window)),
    }
    return bars.withColumns(baselines).select(
        *keys,
        "window_start",
        "n_messages",
        "vol_10s",
        "notional_10s",
        *baselines,
        is_confirmed("vol_10s", "baseline_vol_1m", ratio).alias("volume_confirm"),
        "final_vol_10s",
    )


def _merge_bars(bars: DataFrame) -> DataFrame:
    """Resample OHLCV bars to the interval in their ``bar_seconds`` column."""
    start = floor_ms("start_ms", col("bar_seconds").cast("bigint") * SECOND_MS)
    merged = bars.groupBy("market", "bar_seconds", start.alias("merged_ms")).agg(
        min_by("open_price", "start_ms").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "start_ms").alias("close_price"),
        *(F.sum(name).alias(name) for name in ("volume", "notional", "n_seconds")),
    )
    return merged.withColumnRenamed("merged_ms", "start_ms")


def build_ohlcv_bars(
    candles: DataFrame, bar_seconds: Sequence[int] = (60, 300, 3600)
) -> DataFrame:
    """Roll up valid final candles into OHLCV bars with VWAP for each interval in ``bar_seconds``.

    All intervals are derived from one set of base bars, so the candles are aggregated only once.
    """
    is_valid = all_of(
        *map(is_positive, CANDLE_PRICE_COLUMNS),
        finite_or_null(VOLUME_COLUMN) >= 0,
        finite_or_null(NOTIONAL_COLUMN) >= 0,
    )
    valid_candles = get_final_candles(candles).filter(is_valid)
    base_bars = valid_candles.select(
        "market",
        lit(gcd(*bar_seconds)).alias("bar_seconds"),
        col("event_time_ms").alias("start_ms"),
        col("opening_price").alias("open_price"),
        "high_price",
        "low_price",
        col("trade_price").alias("close_price"),
        col(VOLUME_COLUMN).alias("volume"),
        col(NOTIONAL_COLUMN).alias("notional"),
        lit(1).alias("n_seconds"),
    ).transform(_merge_bars)
    return _merge_bars(
        base_bars.withColumn("bar_seconds", explode(lit(list(bar_seconds))))
    ).select(
        "market",
        "bar_seconds",
        bar_start_timestamp("bar_start"),
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "notional",
        try_divide("notional", "volume").alias("vwap"),
        "n_seconds",
    )


def detect_volume_surges(
    candles: DataFrame,
    ticks: DataFrame,
    min_ratio: float = 5,
    lookback_minutes: int = 10,
    min_traded: int = 5,
) -> DataFrame:
    """Return minutes with at least ``min_ratio`` times the trailing average volume, along with their price move.

    The average covers the previous ``lookback_minutes`` clock minutes, of which at least ``min_traded`` must have trades.
    """
    window = Timeline(back_ms=lookback_minutes * MINUTE_MS)
    lookback = window.between(-window.back_ms, -MINUTE_MS)
    volume_ratios = window.add(
        compute_minute_volumes(candles),
        {
            "baseline": F.sum("volume").over(lookback) / lookback_minutes,
            "n_traded": count("*").over(lookback),
        },
        {"ratio": try_divide("volume", "baseline")},
    )
    surges = volume_ratios.filter(
        (col("n_traded") >= min_traded) & (col("ratio") >= min_ratio)
    )
    price_moves = build_market_bars(ticks, MINUTE_MS).select(
        "market", "start_ms", col("bar_return").alias("price_move")
    )
    return surges.join(price_moves, ["market", "start_ms"], "left").select(
        "market",
        bar_start_timestamp("minute_ts"),
        "volume",
        "baseline",
        "ratio",
        "price_move",
    )


def compute_exchange_volume_share(candles: DataFrame) -> DataFrame:
    """Compute each asset's hourly Upbit and Binance volume split, inferring the exchange from the quote currency."""
    market = col("market")
    on_upbit = market.startswith(UPBIT_PREFIX)
    on_binance = any_of(*(market.startswith(f"{quote}-") for quote in BINANCE_QUOTES))
    by_hour = get_final_volumes(candles.filter(on_upbit | on_binance)).groupBy(
        market_base().alias("asset"),
        floor_to_timestamp("event_time_ms", HOUR_MS).alias("hour_start"),
    )
    volumes = by_hour.agg(
        or_zero(F.sum(when(on_upbit, col(VOLUME_COLUMN)))).alias("upbit_volume"),
        or_zero(F.sum(when(on_binance, col(VOLUME_COLUMN)))).alias("binance_volume"),
    )
    upbit_volume = col("upbit_volume")
    return volumes.withColumn(
        "upbit_share", upbit_volume / (upbit_volume + col("binance_volume"))
    )
