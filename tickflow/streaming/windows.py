"""Windowed aggregation jobs that append one row per market and closed window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, unix_millis, when, window

from tickflow.functions.ordering import latest
from tickflow.functions.times import BAR_MS, MINUTE_MS, SECOND_MS, format_duration
from tickflow.functions.values import all_not_null, or_zero
from tickflow.operators.bars import with_return_and_range
from tickflow.operators.detectors import window_bounds, build_windowed_bars
from tickflow.operators.messages import key_as_string
from tickflow.rules import BAR_LATENESS_MS, EventRule, is_late
from tickflow.sources.schemas import NOTIONAL_COLUMN, VOLUME_COLUMN
from tickflow.sources.topics import Topic
from tickflow.streaming.inputs import read_candle_stream, read_priced_tick_stream
from tickflow.streaming.run import StreamRun
from tickflow.streaming.settings import Mode

# Maximum out-of-orderness of arrival times in a topic, e.g. when its partitions are consumed at different rates.
MAX_OUT_OF_ORDER_MS = 10 * SECOND_MS


def build_on_time_bars(
    run: StreamRun,
    tickers: Topic,
    lateness_ms: int = BAR_LATENESS_MS,
    disorder_ms: int = MAX_OUT_OF_ORDER_MS,
) -> None:
    """Aggregate ticks that arrive within ``lateness_ms`` of their window's end into 10-second bars and append
    them to ``on_time_bars``. Route the remaining ticks to ``late_ticks``.

    Windows close based on arrival time, so an exchange clock that runs ahead cannot close a window
    early or make an on-time tick late.
    """
    (ticks_df,) = run.parsed_once(parsed_tickers=read_priced_tick_stream(run, tickers))
    is_late_tick = is_late(lateness_ms)
    run.append("late_ticks", ticks_df.filter(is_late_tick))

    if run.settings.mode == Mode.REPLAY:
        watermarked_df = run.watermarked(ticks_df.filter(~is_late_tick), lateness_ms)
    else:
        # Arrival times drive the watermark. These rows produce bars with null prices, which are filtered out below.
        arrivals_df = run.subscribe(tickers).select(
            col("received_at").alias("event_ts")
        )
        watermarked_arrivals_df = run.watermarked(
            arrivals_df, lateness_ms + disorder_ms
        )
        watermarked_df = watermarked_arrivals_df.unionByName(
            ticks_df.filter(~is_late_tick), allowMissingColumns=True
        )
    bars_df = build_windowed_bars(watermarked_df, ["market"])
    on_time_bars_df = bars_df.filter(all_not_null("first_price")).select(
        "market",
        col("window.start").alias("window_start"),
        "n_ticks",
        "first_price",
        "last_price",
        col("bar_return").alias("return_10s"),
    )
    run.append("on_time_bars", run.real_times(on_time_bars_df))
    run.wait()


def build_final_volume_bars(
    run: StreamRun, candles: Topic, lateness_ms: int = BAR_LATENESS_MS
) -> None:
    """Append 10-second bars to ``final_volume_bars``, deduplicating re-sent candles to their latest version."""
    candles_df = read_candle_stream(
        run, candles, "market", VOLUME_COLUMN, NOTIONAL_COLUMN
    ).filter(all_not_null("market"))
    latest_candles_df = (
        run.watermarked(candles_df, lateness_ms)
        .groupBy("market", window("event_ts", format_duration(SECOND_MS)))
        .agg(
            *(
                latest(name, SECOND_MS).alias(name)
                for name in (VOLUME_COLUMN, NOTIONAL_COLUMN)
            ),
            count("*").alias("n_versions"),
        )
    )
    bars_df = latest_candles_df.groupBy(
        "market", window("window", format_duration(BAR_MS)).alias("bar")
    ).agg(
        count("*").alias("n_seconds"),
        F.sum(col("n_versions") - 1).alias("n_replaced"),
        or_zero(F.sum(VOLUME_COLUMN)).alias("vol_10s"),
        or_zero(F.sum(NOTIONAL_COLUMN)).alias("notional_10s"),
    )
    vwap = when(col("vol_10s") > 0, col("notional_10s") / col("vol_10s")).alias("vwap")
    window_start = col("bar.start").alias("window_start")
    final_bars_df = bars_df.select(
        "market",
        window_start,
        "n_seconds",
        "n_replaced",
        "vol_10s",
        "notional_10s",
        vwap,
    )
    run.append("final_volume_bars", run.real_times(final_bars_df))
    run.wait()


def detect_sliding_shocks(
    run: StreamRun,
    tickers: Topic,
    threshold: float = 0.005,
    lateness_ms: int = BAR_LATENESS_MS,
) -> None:
    """Find one-minute windows, sliding every 10 seconds, whose return or range reaches ``threshold`` and
    append them to ``sliding_shocks``."""
    ticks_df = run.watermarked(read_priced_tick_stream(run, tickers), lateness_ms)
    bars_df = build_windowed_bars(ticks_df, ["market"]).withColumn(
        "start_ms", unix_millis("window.start")
    )
    minute_bars_df = bars_df.groupBy(
        "market",
        window("window", format_duration(MINUTE_MS), format_duration(BAR_MS)).alias(
            "minute"
        ),
    ).agg(
        min_by("first_price", "start_ms").alias("first_price"),
        max_by("last_price", "start_ms").alias("last_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("n_ticks").alias("n_ticks"),
    )
    windows_df = with_return_and_range(minute_bars_df).withColumnRenamed(
        "minute", "window"
    )
    shocks_df = windows_df.filter(
        EventRule(threshold).fires("bar_return", "bar_range")
    ).select(
        "market",
        *window_bounds(),
        "first_price",
        "last_price",
        col("bar_return").alias("return_60s"),
        col("bar_range").alias("range_60s"),
        "n_ticks",
    )
    run.append("sliding_shocks", run.real_times(shocks_df))
    run.wait()


def find_dominant_markets(counts_df: DataFrame, min_percent: float) -> DataFrame:
    """Filter message counts per ``period_start`` and ``market`` to those at or above ``min_percent`` of the period total."""
    totals_df = counts_df.groupBy("period_start").agg(
        F.sum("n_messages").alias("n_total")
    )
    dominant_df = counts_df.join(totals_df, "period_start").filter(
        col("n_messages") * 100 >= col("n_total") * min_percent
    )
    return dominant_df.select("period_start", "market", "n_total", "n_messages")


def find_busiest_markets(
    run: StreamRun,
    tickers: Topic,
    min_percent: float = 2.0,
    period_ms: int = 10 * MINUTE_MS,
    disorder_ms: int = MAX_OUT_OF_ORDER_MS,
) -> None:
    """Append keys with at least ``min_percent`` of an arrival-time window's keyed messages to ``busiest_markets``.

    Counts are exact. They need only one counter per market and open window, and no message parsing.
    """
    keyed_df = run.subscribe(tickers).filter(all_not_null("msg_key"))
    arrivals_df = keyed_df.select(
        key_as_string().alias("market"), col("received_at").alias("event_ts")
    )
    counts_df = (
        run.watermarked(arrivals_df, disorder_ms)
        .groupBy(window("event_ts", format_duration(period_ms)), "market")
        .agg(count("*").alias("n_messages"))
        .select(col("window.start").alias("period_start"), "market", "n_messages")
    )
    # A window closes for all markets in the same micro-batch, so its total can be computed from that batch alone.
    run.append_batches(
        "busiest_markets",
        run.real_times(counts_df),
        lambda batch_df: find_dominant_markets(batch_df, min_percent),
    )
    run.wait()
