"""Streaming jobs for spike alerts, cross-exchange spike matching and feed gap detection.

Jobs that need custom state run in two stages: the first aggregates ticks into finalized windows, and the second
maintains per-market state. This spreads a hot market across many tasks, and Python receives at most one row for
each window closed by a micro-batch.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    struct,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickflow.functions.symbols import (
    BINANCE,
    UPBIT,
    is_comparison_market,
    market_base,
    comparison_exchange,
)
from tickflow.functions.times import (
    BAR_MS,
    MINUTE_MS,
    SECOND_MS,
    format_duration,
    clamp_epoch_ms,
)
from tickflow.operators.bars import bar_start_timestamp
from tickflow.operators.detectors import build_windowed_bars
from tickflow.rules import BAR_LATENESS_MS, SPIKE_RETURN_THRESHOLD, is_spike
from tickflow.sources.schemas import INTEGER, NUMBER, TEXT, build_schema
from tickflow.sources.topics import Topic
from tickflow.streaming.inputs import read_market_stream, read_priced_tick_stream
from tickflow.streaming.replay import CLOCK_SHIFT_MS
from tickflow.streaming.run import StreamRun

_ALERT_SCHEMA = build_schema(
    market=TEXT,
    start_ms=INTEGER,
    return_10s=NUMBER,
    alert_number=INTEGER,
    n_suppressed_before=INTEGER,
)


def _detect_spikes(ticks: DataFrame, threshold: float) -> DataFrame:
    bars = build_windowed_bars(ticks, ["market"]).where(
        is_spike("bar_return", threshold)
    )
    start_ms = unix_millis("window.start").alias("start_ms")
    return bars.select(
        "market", "window", start_ms, col("bar_return").alias("return_10s")
    )


def _apply_cooldown(
    market: str, spikes: Iterator[pd.DataFrame], state: GroupState, cooldown_ms: int
) -> Iterator[pd.DataFrame]:
    last_alert_ms, n_alerts, n_suppressed = state.get if state.exists else (None, 0, 0)
    alerts = []
    for spike in pd.concat(spikes).sort_values("start_ms").itertuples():
        if last_alert_ms is None or spike.start_ms - last_alert_ms >= cooldown_ms:
            alerts.append(
                (market, spike.start_ms, spike.return_10s, n_alerts + 1, n_suppressed)
            )
            last_alert_ms = spike.start_ms
            n_alerts = n_alerts + 1
            n_suppressed = 0
        else:
            n_suppressed += 1
    state.update((last_alert_ms, n_alerts, n_suppressed))
    if alerts:
        yield pd.DataFrame(alerts, columns=_ALERT_SCHEMA.names)


def raise_alerts(
    run: StreamRun,
    tickers: Topic,
    cooldown_ms: int = 5 * MINUTE_MS,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    lateness_ms: int = BAR_LATENESS_MS,
) -> None:
    """Append all spikes to ``spikes``, and those outside their market's cooldown to the ``alerts`` outbox.

    Only an alert starts a cooldown. The number of spikes it suppresses is reported in the next alert.
    """
    ticks = run.watermarked(read_priced_tick_stream(run, tickers), lateness_ms)
    spikes = _detect_spikes(ticks, threshold).drop("window")
    run.append(
        "spikes", spikes.withColumn("start_ms", col("start_ms") - run.clock_shift_ms)
    )
    by_market = run.read_appended("spikes").groupBy("market")
    alerts = by_market.applyInPandasWithState(
        lambda key, pdf_iter, state: _apply_cooldown(
            key[0], pdf_iter, state, cooldown_ms
        ),
        outputStructType=_ALERT_SCHEMA,
        stateStructType="last_alert_ms bigint, n_alerts bigint, n_suppressed bigint",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    outbox = alerts.select(
        "market",
        bar_start_timestamp("window_start"),
        "return_10s",
        "alert_number",
        "n_suppressed_before",
    )
    run.append("alerts", outbox)
    run.wait()


def match_spikes(
    ticks: DataFrame,
    max_gap_ms: int = 30 * SECOND_MS,
    threshold: float = SPIKE_RETURN_THRESHOLD,
) -> DataFrame:
    """Match each asset's spikes across exchanges, keeping unmatched spikes.

    Two spikes match if they have the same sign and start at most ``max_gap_ms`` apart.
    A sliding window centred on each bar collects the few spikes in range. This is equivalent to a full outer
    range join, but needs only one extra aggregation and reads the stream once.
    """
    radius_ms = max_gap_ms // BAR_MS * BAR_MS
    spike = struct(comparison_exchange().alias("exchange"), "start_ms", "return_10s")
    sliding_window = window(
        "window", format_duration(2 * radius_ms + BAR_MS), format_duration(BAR_MS)
    ).alias("around")
    windowed_spikes = (
        _detect_spikes(ticks.where(is_comparison_market()), threshold)
        .groupBy(market_base().alias("asset"), sliding_window)
        .agg(collect_list(spike).alias("spikes"))
    )
    centre_ms = unix_millis("around.start") + radius_ms
    anchor = col("own")
    counterpart = col("partner")

    def is_match(other: Column) -> Column:
        return (other["exchange"] != anchor["exchange"]) & (
            (other["return_10s"] > 0) == (anchor["return_10s"] > 0)
        )

    anchor_spikes = windowed_spikes.withColumn("own", explode("spikes")).where(
        anchor["start_ms"] == centre_ms
    )
    spike_pairs = anchor_spikes.withColumn(
        "partner", explode_outer(F.filter("spikes", is_match))
    )
    # Each matched pair appears once per exchange, so deduplicate by keeping the Upbit row.
    is_upbit = anchor["exchange"] == UPBIT
    upbit_spike = when(is_upbit, anchor)
    binance_spike = when(is_upbit, counterpart).otherwise(anchor)
    lead_ms = binance_spike["start_ms"] - upbit_spike["start_ms"]
    first_mover = (
        when(lead_ms > 0, UPBIT).when(lead_ms < 0, BINANCE).when(lead_ms == 0, "same")
    )
    return spike_pairs.where(is_upbit | counterpart.isNull()).select(
        "asset",
        timestamp_millis(upbit_spike["start_ms"]).alias("upbit_window_start"),
        timestamp_millis(binance_spike["start_ms"]).alias("binance_window_start"),
        upbit_spike["return_10s"].alias("upbit_return"),
        binance_spike["return_10s"].alias("binance_return"),
        first_mover.otherwise("local").alias("first_mover"),
    )


def match_exchange_spikes(
    run: StreamRun,
    tickers: Topic,
    max_gap_ms: int = 30 * SECOND_MS,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    lateness_ms: int = BAR_LATENESS_MS,
) -> None:
    """Append spikes to ``spike_matches``, labelled with the exchange that moved first, or ``local`` if unmatched."""
    ticks = run.watermarked(read_priced_tick_stream(run, tickers), lateness_ms)
    run.append(
        "spike_matches", run.real_times(match_spikes(ticks, max_gap_ms, threshold))
    )
    run.wait()


def _detect_feed_gaps(
    market: str,
    activity: Iterator[pd.DataFrame],
    state: GroupState,
    max_silence_ms: int,
) -> pd.DataFrame:
    if state.hasTimedOut:
        return pd.DataFrame(
            {"market": market, "last_seen_ms": state.get, "resumed_ms": None}
        )
    windows = pd.concat(activity).sort_values("first_ms")
    first_ms = windows["first_ms"].to_numpy()
    last_ms = windows["last_ms"].to_numpy()
    last_seen_ms = np.append(state.get if state.exists else first_ms[0], last_ms[:-1])
    gap_mask = (first_ms - last_seen_ms).view(np.uint64) > max_silence_ms
    state.update((int(last_ms[-1]),))
    state.setTimeoutTimestamp(int(windows["clock_us"].max()) // 1000 + max_silence_ms)
    return pd.DataFrame(
        {
            "market": market,
            "last_seen_ms": last_seen_ms[gap_mask],
            "resumed_ms": first_ms[gap_mask],
        }
    )


def watch_silent_markets(
    run: StreamRun,
    tickers: Topic,
    max_silence_ms: int = MINUTE_MS,
    lateness_ms: int = BAR_LATENESS_MS,
) -> None:
    """Append to ``silence_alarms`` when a market has sent no messages for more than ``max_silence_ms``.

    One row is written as soon as other markets advance the watermark past the timeout, and another, with
    ``resumed_ms``, when the feed resumes. ``activity`` holds each market's first and last event time per window.
    """
    event_ts = timestamp_millis(clamp_epoch_ms("event_time_ms"))
    ticks = run.watermarked(
        read_market_stream(run, tickers).withColumn("event_ts", event_ts), lateness_ms
    )
    # A window half as long as the threshold cannot hide a gap. The slot separates clamped, out-of-range event times.
    window_ms = max_silence_ms // 2
    slot = expr(f"event_time_ms div {window_ms}").alias("slot")
    windows = ticks.groupBy(
        "market", window("event_ts", format_duration(window_ms)), slot
    )
    activity = windows.agg(
        F.min("event_time_ms").alias("first_ms"),
        F.max("event_time_ms").alias("last_ms"),
    )
    run.append("activity", activity.drop("window", "slot"))

    # Finalized windows arrive in time order, so the second stage needs no watermark delay. Its timestamps may exceed
    # the pandas range, so pass them as epoch microseconds and copy the column metadata to propagate the watermark.
    shifted_ts = timestamp_millis(clamp_epoch_ms("last_ms") + CLOCK_SHIFT_MS)
    finalized_windows = (
        run.read_appended("activity")
        .withColumn("clock", shifted_ts)
        .withWatermark("clock", format_duration(0))
    )
    shifted_us = unix_micros("clock").alias(
        "clock_us", metadata=finalized_windows.schema["clock"].metadata
    )
    by_market = finalized_windows.select(
        "market", "first_ms", "last_ms", shifted_us
    ).groupBy("market")
    alarms = by_market.applyInPandasWithState(
        lambda key, pdf_iter, state: iter(
            [_detect_feed_gaps(key[0], pdf_iter, state, max_silence_ms)]
        ),
        outputStructType="market string, last_seen_ms bigint, resumed_ms bigint",
        stateStructType="last_seen_ms bigint",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    run.append("silence_alarms", alarms)
    run.wait()


def summarize_feed_gaps(alarms: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per feed gap. An ongoing gap is measured up to the latest message across all markets."""
    latest_event_ms = activity.agg(F.max("last_ms")).scalar()
    gaps = alarms.groupBy("market", "last_seen_ms").agg(
        F.max("resumed_ms").alias("resumed_ms")
    )
    return gaps.withColumn(
        "silent_ms", coalesce("resumed_ms", latest_event_ms) - col("last_seen_ms")
    )
