"""Summarise all three detectors in one record per affected asset and minute, in batch or watermarked streaming.

Like the detectors, this avoids joins: bars are rolled up into minutes, then into two-minute sliding windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    window,
)

from tickflow.functions.ordering import EVENT_ORDER, earliest, latest
from tickflow.functions.symbols import BINANCE, UPBIT
from tickflow.functions.times import BAR_MS, MINUTE_MS, format_duration
from tickflow.functions.values import relative_change, close_return
from tickflow.rules import (
    CONFIRM_RATIO,
    SPIKE_RETURN_THRESHOLD,
    EventRule,
    is_confirmed,
    is_spike,
)
from tickflow.sources.schemas import INSTRUMENT_COLUMNS, VOLUME_COLUMN

_EXCHANGES = (UPBIT, BINANCE)


def _bar_return(condition: Column | None = None) -> Column:
    return relative_change(
        earliest("price", BAR_MS, condition), latest("price", BAR_MS, condition)
    )


def _last_tick(exchange: str) -> Column:
    """Aggregate a bar to its last tick on ``exchange``, as a struct sortable in event order, or null if none."""
    on_exchange = col("exchange") == exchange
    last_time_ms = F.max(when(on_exchange, col("event_time_ms")))
    tick = struct(
        last_time_ms.alias("time"),
        *(latest(name, BAR_MS, on_exchange).alias(name) for name in ("seq", "price")),
    )
    return when(last_time_ms.isNotNull(), tick).alias(exchange)


def _aggregate_market_minutes(
    ticks: DataFrame,
    candles: DataFrame,
    rule: EventRule,
    threshold: float,
    confirm_ratio: float,
) -> DataFrame:
    """Compute detection counts and each exchange's last tick per market and one-minute ``window``."""
    prices = ticks.select(*INSTRUMENT_COLUMNS, "event_ts", *EVENT_ORDER, "price")
    combined = prices.unionByName(
        candles.select("asset", "market", "event_ts", VOLUME_COLUMN),
        allowMissingColumns=True,
    )
    monitored_price = when(rule.covers(), col("price"))
    bars = combined.groupBy(
        "asset", "market", window("event_ts", format_duration(BAR_MS))
    ).agg(
        rule.fires(
            _bar_return(rule.covers()),
            relative_change(F.min(monitored_price), F.max(monitored_price)),
        ).alias("is_event"),
        is_spike(_bar_return(), threshold).alias("is_candidate"),
        F.sum(VOLUME_COLUMN).alias("volume"),
        *map(_last_tick, _EXCHANGES),
    )
    n_candidates = count_if("is_candidate")
    return bars.groupBy(
        "asset", "market", window("window", format_duration(MINUTE_MS))
    ).agg(
        count_if("is_event").alias("n_events"),
        n_candidates.alias("n_candidates"),
        when(
            is_confirmed(F.max("volume"), F.sum("volume"), confirm_ratio), n_candidates
        )
        .otherwise(0)
        .alias("n_confirmed"),
        *(F.max(exchange).alias(exchange) for exchange in _EXCHANGES),
    )


def shock_digest(
    ticks: DataFrame,
    candles: DataFrame,
    rule: EventRule = EventRule(),
    threshold: float = SPIKE_RETURN_THRESHOLD,
    confirm_ratio: float = CONFIRM_RATIO,
) -> DataFrame:
    """Return event, candidate and volume-confirmed counts and the return gap per asset and minute with detections.

    The gap is null unless both exchanges have a close in that minute and the preceding one.
    """
    minute_stats = _aggregate_market_minutes(
        ticks, candles, rule, threshold, confirm_ratio
    ).withColumn("minute_end", col("window.end"))
    windowed_stats = minute_stats.withColumn(
        "span",
        window("window", format_duration(2 * MINUTE_MS), format_duration(MINUTE_MS)),
    )
    is_current = col("minute_end") == col("span.end")

    def minute_return(exchange: str) -> Column:
        return close_return(
            *(
                F.max(when(in_minute, col(exchange)))["price"]
                for in_minute in (~is_current, is_current)
            )
        )

    count_columns = ("n_events", "n_candidates", "n_confirmed")
    asset_stats = windowed_stats.groupBy("asset", "span").agg(
        *(F.sum(when(is_current, col(name))).alias(name) for name in count_columns),
        ((minute_return(UPBIT) - minute_return(BINANCE)) * 100).alias("ret_gap_pp"),
    )
    minute_ts = timestamp_millis(unix_millis("span.end") - MINUTE_MS).alias("minute_ts")
    return asset_stats.filter(col("n_events") + col("n_candidates") > 0).select(
        "asset", minute_ts, *count_columns, "ret_gap_pp"
    )
