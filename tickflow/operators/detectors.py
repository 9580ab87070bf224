"""Detectors for spike events, volume-confirmed spikes and cross-exchange return gaps.

Inputs are ticks and candles with an ``event_ts`` column. Batch and watermarked streaming inputs produce the
same rows. To avoid joins, ticks and candles are unioned and aggregated together, and longer windows are
rolled up from finalised bars, so each input is read once and the watermark evicts all state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    exists,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from tickflow.functions.ordering import EVENT_ORDER, latest
from tickflow.functions.symbols import BINANCE, UPBIT
from tickflow.functions.times import BAR_MS, MINUTE_MS, format_duration
from tickflow.functions.values import (
    all_not_null,
    close_return,
    direction,
    or_zero,
    rounded_percent,
)
from tickflow.operators.bars import price_aggregates, with_return_and_range
from tickflow.rules import (
    CONFIRM_RATIO,
    SPIKE_RETURN_THRESHOLD,
    EventRule,
    is_confirmed,
    is_spike,
)
from tickflow.sources.schemas import INSTRUMENT_COLUMNS, NOTIONAL_COLUMN, VOLUME_COLUMN

EVENT_TYPE = "spike_ticker_10s"

_MARKET_KEYS = ("asset", "market")


def window_bounds(prefix: str = "window") -> list[Column]:
    return [
        col("window.start").alias(f"{prefix}_start"),
        col("window.end").alias(f"{prefix}_end"),
    ]


def build_windowed_bars(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build 10-second price bars per key, grouped by an event-time ``window`` so a stream can finalise them."""
    return with_return_and_range(
        ticks.groupBy(*keys, window("event_ts", format_duration(BAR_MS))).agg(
            *price_aggregates(BAR_MS)
        )
    )


def _build_bars_with_volume(
    ticks: DataFrame, candles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build 10-second bars from both feeds; ``has_ticks`` and ``has_candles`` flag which feeds contributed."""
    prices = ticks.select(*keys, "event_ts", *EVENT_ORDER, "price")
    # Candle rows have null ordering columns, so the price aggregates ignore them.
    combined = prices.unionByName(
        candles.select(*keys, "event_ts", VOLUME_COLUMN, NOTIONAL_COLUMN),
        allowMissingColumns=True,
    )
    bars = combined.groupBy(*keys, window("event_ts", format_duration(BAR_MS))).agg(
        *price_aggregates(BAR_MS),
        F.sum(VOLUME_COLUMN).alias("vol_10s"),
        F.sum(NOTIONAL_COLUMN).alias("notional_10s"),
        bool_or(col("seq").isNotNull()).alias("has_ticks"),
        bool_or(col("seq").isNull()).alias("has_candles"),
    )
    return with_return_and_range(bars).drop("n_ticks")


def spike_events(
    ticks: DataFrame, candles: DataFrame, rule: EventRule = EventRule()
) -> DataFrame:
    """Return the 10-second windows that trigger ``rule``, with their traded volume and notional.

    Ticks with a null market or asset still produce events, but cannot be matched to candles.
    """
    monitored_ticks = ticks.filter(rule.covers() & all_not_null("price"))
    monitored_candles = candles.filter(
        rule.covers() & all_not_null(*INSTRUMENT_COLUMNS)
    )
    bars = _build_bars_with_volume(
        monitored_ticks, monitored_candles, INSTRUMENT_COLUMNS
    )
    return bars.filter(rule.fires("bar_return", "bar_range")).select(
        lit(EVENT_TYPE).alias("event_type"),
        *INSTRUMENT_COLUMNS,
        *window_bounds(),
        "first_price",
        "last_price",
        "min_price",
        "max_price",
        rounded_percent("bar_return").alias("pct_10s_round"),
        direction("bar_return").alias("direction"),
        F.abs("bar_return").alias("abs_return_10s"),
        col("bar_range").alias("range_10s"),
        or_zero("vol_10s").alias("vol_10s"),
        or_zero("notional_10s").alias("notional_10s"),
    )


def newest_first() -> list[Column]:
    """Return the sort order for events in reports."""
    return [desc("window_start"), asc_nulls_last("market"), asc_nulls_last("asset")]


def _build_price_bars_by_minute(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Return one row per price bar, with its minute's baselines and ``volume_bars`` (at most six)."""
    has_keys = all_not_null(*_MARKET_KEYS)
    price_bar = struct(
        *window_bounds(),
        "first_price",
        "last_price",
        col("bar_return").alias("return_10s"),
    )
    volume_bar = struct(*window_bounds("candle_window"), "vol_10s", "notional_10s")
    bars = _build_bars_with_volume(
        ticks.filter(has_keys), candles.filter(has_keys), _MARKET_KEYS
    ).withColumns(
        {
            "price_bar": when(col("has_ticks"), price_bar),
            "volume_bar": when(col("has_candles"), volume_bar),
        }
    )
    minute_bars = bars.groupBy(
        *_MARKET_KEYS, window("window", format_duration(MINUTE_MS)).alias("minute")
    ).agg(
        collect_list("price_bar").alias("price_bars"),
        collect_list("volume_bar").alias("volume_bars"),
        or_zero(F.sum("vol_10s")).alias("baseline_vol_1m"),
        or_zero(F.sum("notional_10s")).alias("baseline_notional_1m"),
    )
    return minute_bars.select("*", inline("price_bars")).drop("price_bars")


def spike_decisions(
    ticks: DataFrame,
    candles: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    confirm_ratio: float = CONFIRM_RATIO,
) -> DataFrame:
    """Pair each price bar with every volume bar for the same market and minute.

    ``is_spike`` is true if the price bar spikes and the volume bar reaches ``confirm_ratio`` of the minute's volume.
    """
    pairs = _build_price_bars_by_minute(ticks, candles).select(
        "*", inline("volume_bars")
    )
    price_spike = is_spike("return_10s", threshold)
    volume_confirm = is_confirmed("vol_10s", "baseline_vol_1m", confirm_ratio)
    return pairs.select(
        *_MARKET_KEYS,
        col("minute.start").alias("minute_ts"),
        "window_start",
        "window_end",
        "first_price",
        "last_price",
        "return_10s",
        F.abs("return_10s").alias("abs_return_10s"),
        rounded_percent("return_10s").alias("pct_10s_round"),
        direction("return_10s").alias("direction"),
        price_spike.alias("price_spike"),
        "candle_window_start",
        "candle_window_end",
        "vol_10s",
        "notional_10s",
        "baseline_vol_1m",
        "baseline_notional_1m",
        volume_confirm.alias("volume_confirm"),
        (price_spike & volume_confirm).alias("is_spike"),
    )


def detect_spike_candidates(
    ticks: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD
) -> DataFrame:
    """Detect price spikes from ticks alone and set their ``status`` to 'candidate'."""
    bars = build_windowed_bars(ticks.filter(all_not_null(*_MARKET_KEYS)), _MARKET_KEYS)
    return bars.filter(is_spike("bar_return", threshold)).select(
        *_MARKET_KEYS,
        col("window.start").alias("window_start"),
        col("bar_return").alias("return_10s"),
        lit("candidate").alias("status"),
    )


def resolve_candidates(
    ticks: DataFrame,
    candles: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    confirm_ratio: float = CONFIRM_RATIO,
) -> DataFrame:
    """Mark each candidate 'confirmed' if any volume bar in its minute confirms it, otherwise 'cancelled'."""
    confirmed = exists(
        "volume_bars",
        lambda bar: is_confirmed(bar["vol_10s"], "baseline_vol_1m", confirm_ratio),
    )
    status = when(confirmed, "confirmed").otherwise("cancelled").alias("status")
    candidates = _build_price_bars_by_minute(ticks, candles).filter(
        is_spike("return_10s", threshold)
    )
    return candidates.select(*_MARKET_KEYS, "window_start", "return_10s", status)


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Return the last tick's price (even if null), time and ``seq`` per exchange, asset and one-minute ``window``."""
    keyed_ticks = ticks.filter(all_not_null("exchange", "asset"))
    return keyed_ticks.groupBy(
        "exchange", "asset", window("event_ts", format_duration(MINUTE_MS))
    ).agg(
        latest("price", MINUTE_MS).alias("close_price"),
        F.max("event_time_ms").alias("close_time_ms"),
        latest("seq", MINUTE_MS).alias("close_seq"),
    )


def return_gaps(ticks: DataFrame) -> DataFrame:
    """Compute the Upbit return minus the Binance return per asset and minute, in percentage points.

    A return requires a tick in the current minute and a non-zero close in the preceding minute. Two-minute
    windows with a one-minute slide group the four closes needed.
    """
    exchanges = (UPBIT, BINANCE)
    closes = minute_closes(ticks.filter(col("exchange").isin(*exchanges)))
    closes = closes.withColumn("minute_ts", col("window.start"))

    def build_close_aggregates(exchange: str) -> list[Column]:
        minute = when(col("exchange") == exchange, col("minute_ts"))
        prev_close = when(count(minute) == 2, min_by("close_price", minute))
        return [
            prev_close.alias(f"{exchange}_previous"),
            max_by("close_price", minute).alias(f"{exchange}_close"),
        ]

    sliding_window = window(
        "window", format_duration(2 * MINUTE_MS), format_duration(MINUTE_MS)
    ).alias("span")
    paired_closes = closes.groupBy("asset", sliding_window).agg(
        F.max("minute_ts").alias("minute_ts"),
        *build_close_aggregates(UPBIT),
        *build_close_aggregates(BINANCE),
    )
    upbit_return, binance_return = (
        close_return(f"{exchange}_previous", f"{exchange}_close")
        for exchange in exchanges
    )
    return paired_closes.filter(
        (col("upbit_previous") != 0) & (col("binance_previous") != 0)
    ).select(
        "asset",
        "minute_ts",
        upbit_return.alias("upbit_ret_1m"),
        binance_return.alias("binance_ret_1m"),
        ((upbit_return - binance_return) * 100).alias("ret_gap_pp"),
        "upbit_close",
        "binance_close",
    )
