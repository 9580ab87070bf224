"""Price bars, closes and returns from the tick archive.

Most analyses build on these bars. They are partially aggregated before the shuffle, and each market has
only one bar per interval regardless of tick count, so busy markets do not cause data skew downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lead,
    least,
    max_by,
    min_by,
    timestamp_millis,
    when,
)

from tickflow.functions.ordering import EVENT_ORDER, earliest, latest
from tickflow.functions.times import (
    BAR_MS,
    MINUTE_MS,
    floor_ms,
    is_valid_epoch_ms,
    steps,
    utc_date,
)
from tickflow.functions.values import (
    all_not_null,
    relative_change,
    close_return,
    direction,
    finite_or_null,
    is_finite,
    is_positive,
)
from tickflow.operators.blocks import Timeline
from tickflow.rules import SPIKE_RETURN_THRESHOLD, is_spike
from tickflow.storage import materialize


def filter_valid_ticks(ticks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ticks with a non-null market, a valid event time and a finite positive price."""
    is_valid = all_not_null("market") & is_valid_epoch_ms() & is_positive("price")
    return ticks.filter(is_valid).select("market", *EVENT_ORDER, "price", *extra_cols)


def price_aggregates(span_ms: int | None) -> list[Column]:
    """Return the OHLC and tick count aggregates for a bar. Spark prunes any that the query does not use."""
    return [
        earliest("price", span_ms).alias("first_price"),
        latest("price", span_ms).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        count("*").alias("n_ticks"),
    ]


def with_return_and_range(bars: DataFrame) -> DataFrame:
    """Add the relative price changes ``bar_return`` (open to close) and ``bar_range`` (low to high)."""
    return bars.withColumns(
        {
            "bar_return": relative_change("first_price", "last_price"),
            "bar_range": relative_change("min_price", "max_price"),
        }
    )


def build_price_bars(
    ticks: DataFrame, span_ms: int = BAR_MS, keys: Sequence[str] = ("market",)
) -> DataFrame:
    """Aggregate ticks into one bar per key and epoch-aligned interval (``start_ms``), with its return and range."""
    start = floor_ms("event_time_ms", span_ms).alias("start_ms")
    return with_return_and_range(
        ticks.groupBy(*keys, start).agg(*price_aggregates(span_ms))
    )


def build_market_bars(ticks: DataFrame, span_ms: int = BAR_MS) -> DataFrame:
    """Build bars per market from valid ticks."""
    return build_price_bars(filter_valid_ticks(ticks), span_ms)


def build_exchange_bars(ticks: DataFrame, span_ms: int = BAR_MS) -> DataFrame:
    """Build bars per exchange and market from valid ticks with a non-null exchange."""
    return build_price_bars(
        filter_valid_ticks(ticks, "exchange").filter(all_not_null("exchange")),
        span_ms,
        ("exchange", "market"),
    )


def build_spike_bars(
    ticks: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD
) -> DataFrame:
    """Build 10-second market bars and keep only the spikes."""
    return build_market_bars(ticks).filter(is_spike("bar_return", threshold))


def bar_start_timestamp(name: str) -> Column:
    """Return the bar's start time as a timestamp column."""
    return timestamp_millis("start_ms").alias(name)


def compute_close_returns(
    bars: DataFrame, span_ms: int, keys: Sequence[str] = ("market",)
) -> DataFrame:
    """Add ``prev_close`` and the close-to-close return ``ret``, keeping only bars directly after a non-zero close."""
    window = Timeline(keys, back_ms=span_ms)
    with_prev_close = window.add(
        bars, {"prev_close": window.at("last_price", -span_ms)}
    ).filter(col("prev_close") != 0)
    return with_prev_close.withColumn("ret", close_return("prev_close", "last_price"))


def compute_market_returns(ticks: DataFrame) -> DataFrame:
    """Compute one-minute returns as ``market``, ``start_ms`` and ``ret``. Returns never span missing minutes."""
    return compute_close_returns(build_market_bars(ticks, MINUTE_MS), MINUTE_MS).select(
        "market", "start_ms", "ret"
    )


def build_ticker_bars(
    ticks: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD
) -> DataFrame:
    """Build 10-second bars with spike features per exchange, asset and market, matching the live detectors.

    Null keys form their own groups, and zero or negative prices are included.
    """
    keys = ("exchange", "asset", "market")
    deduplicated = (
        ticks.filter(is_valid_epoch_ms() & is_finite("price"))
        .select(*keys, *EVENT_ORDER, "price")
        .distinct()
    )
    return build_price_bars(deduplicated, BAR_MS, keys).select(
        *keys,
        bar_start_timestamp("window_start"),
        timestamp_millis(col("start_ms") + BAR_MS).alias("window_end"),
        "first_price",
        "last_price",
        "min_price",
        "max_price",
        "n_ticks",
        col("bar_return").alias("return_10s"),
        col("bar_range").alias("range_10s"),
        direction("bar_return").alias("direction"),
        is_spike("bar_return", threshold).alias("price_spike"),
    )


def compute_asset_minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute one-minute closes and returns per exchange and asset. The close is null if the last tick has no price."""
    keys = ("exchange", "asset")
    cleaned = ticks.filter(all_not_null(*keys) & is_valid_epoch_ms()).withColumn(
        "price", finite_or_null("price")
    )
    return compute_close_returns(
        build_price_bars(cleaned, MINUTE_MS, keys), MINUTE_MS, keys
    ).select(
        *keys,
        bar_start_timestamp("minute_ts"),
        col("last_price").alias("close_price"),
        "prev_close",
        col("ret").alias("ret_1m"),
    )


def build_daily_summaries(ticks: DataFrame) -> DataFrame:
    """Compute OHLC prices, tick count and the latest exchange-reported metrics per market and UTC day.

    Duplicates affect only the count, so only ``seq`` is shuffled to deduplicate; the rest comes from minute bars.
    """
    reported_cols = ("acc_vol_24h", "signed_change_rate")
    keys = ["market", "trade_date"]
    dated_ticks = filter_valid_ticks(ticks, *reported_cols).withColumn(
        "trade_date", utc_date("event_time_ms")
    )
    minute_bars = dated_ticks.groupBy(
        *keys, floor_ms("event_time_ms", MINUTE_MS).alias("start_ms")
    ).agg(
        *price_aggregates(MINUTE_MS),
        *(
            latest(name, MINUTE_MS, is_finite(name)).alias(name)
            for name in reported_cols
        ),
    )
    daily_bars = minute_bars.groupBy(*keys).agg(
        min_by("first_price", "start_ms").alias("open_price"),
        F.max("max_price").alias("high_price"),
        F.min("min_price").alias("low_price"),
        max_by("last_price", "start_ms").alias("close_price"),
        *(
            max_by(name, when(all_not_null(name), col("start_ms"))).alias(name)
            for name in reported_cols
        ),
    )
    return (
        dated_ticks.groupBy(*keys)
        .agg(count_distinct("seq").alias("n_ticks"))
        .join(daily_bars, keys)
    )


def forward_fill_closes(ticks: DataFrame, max_age_minutes: int = 10) -> DataFrame:
    """Build a regular one-minute series per market, forward-filling each close for up to ``max_age_minutes``.

    Nothing is filled past the last minute of the data.
    """
    max_age_ms = max_age_minutes * MINUTE_MS
    closes = materialize(
        build_market_bars(ticks, MINUTE_MS).select("market", "start_ms", "last_price")
    )
    last_minute = closes.agg(F.max("start_ms")).scalar()
    window = Timeline(ahead_ms=max_age_ms)
    closes = window.add(closes, {"next_ms": lead("start_ms").over(window.in_order)})
    start = col("start_ms")
    fill_until = least(col("next_ms") - MINUTE_MS, start + max_age_ms, last_minute)
    filled = closes.withColumn("until_ms", fill_until).withColumn(
        "minute_ms", steps(start, col("until_ms"), MINUTE_MS)
    )
    return filled.select(
        "market",
        timestamp_millis("minute_ms").alias("minute_ts"),
        col("last_price").alias("close_price"),
        ((col("minute_ms") - start) / MINUTE_MS).cast("int").alias("age_minutes"),
    )
