"""Data quality checks for feed timeliness, coverage and validity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from tickflow.functions.json_values import evaluate_once
from tickflow.functions.ordering import EVENT_ORDER, latest
from tickflow.functions.times import (
    BAR_MS,
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_ms,
    is_valid_epoch_ms,
    floor_to_timestamp,
    steps,
)
from tickflow.functions.values import all_not_null, any_of, close_return, finite_or_null
from tickflow.operators.bars import filter_valid_ticks
from tickflow.operators.blocks import with_prefix_max, with_previous_value
from tickflow.operators.candles import has_bad_notional
from tickflow.operators.messages import decode_tickers
from tickflow.rules import SPIKE_RETURN_THRESHOLD
from tickflow.sources.schemas import CANDLE_VALUE_COLUMNS, INSTRUMENT_COLUMNS
from tickflow.storage import materialize

# Datetime pattern of the minute_ts field in ticker messages.
MINUTE_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _union_feeds(ticks: DataFrame, candles: DataFrame, *columns: str) -> DataFrame:
    tickers = ticks.select(lit("ticker").alias("feed"), *columns)
    return tickers.unionByName(candles.select(lit("candle").alias("feed"), *columns))


def find_invalid_minute_timestamps(
    ticker_log: DataFrame, pattern: str = MINUTE_PATTERN
) -> DataFrame:
    """Return ticker messages whose ``minute_ts`` is 'missing', 'unparsable' or a 'mismatch' with their epoch time."""
    tickers = decode_tickers(ticker_log, ("market", "minute_ts")).filter(
        is_valid_epoch_ms()
    )
    # Spark's parser is case-insensitive, but ISO 8601 requires an uppercase T and Z.
    parsed = when(
        ~col("minute_ts").rlike(r"\d(t\d|z$)"),
        try_to_timestamp("minute_ts", lit(pattern)),
    )
    compared = tickers.select(
        "seq",
        "market",
        col("minute_ts").alias("minute_text"),
        evaluate_once(parsed).alias("parsed_minute"),
        floor_to_timestamp("event_time_ms", MINUTE_MS).alias("expected_minute"),
    )
    problem = (
        when(col("minute_text").isNull(), "missing")
        .when(col("parsed_minute").isNull(), "unparsable")
        .when(col("parsed_minute") != col("expected_minute"), "mismatch")
    )
    return compared.withColumn("problem", problem).filter(all_not_null("problem"))


def compute_watermark_losses(
    ticks: DataFrame, candles: DataFrame, lateness_s: Sequence[int] = (30, 120, 600)
) -> DataFrame:
    """Count messages a watermark would drop and 10-second windows affected, per feed, exchange and allowed lateness.

    Lateness is measured against the maximum event time that the feed delivered before each message.
    """
    messages = _union_feeds(ticks, candles, "exchange", "market", *EVENT_ORDER).filter(
        is_valid_epoch_ms()
    )
    messages_with_clock = with_prefix_max(
        messages, ["feed"], "event_time_ms", "clock_ms"
    )
    window_start_ms = floor_ms("event_time_ms", BAR_MS)
    overdue_s = (col("clock_ms") - window_start_ms - BAR_MS) / SECOND_MS
    # Messages that are on time at every lateness share a null key, which partial aggregation reduces to one row per task.
    affected_window = when(
        overdue_s >= min(lateness_s), struct("market", window_start_ms)
    )
    window_counts = messages_with_clock.groupBy(
        "feed", "exchange", affected_window.alias("hit_window")
    ).agg(
        count("*").alias("messages"),
        array(*(count_if(overdue_s >= allowed_s) for allowed_s in lateness_s)).alias(
            "late"
        ),
    )
    by_lateness = explode(map_from_arrays(lit(list(lateness_s)), "late")).alias(
        "lateness_s", "lost"
    )
    return (
        window_counts.select("*", by_lateness)
        .groupBy("feed", "exchange", "lateness_s")
        .agg(
            F.sum("messages").alias("n_messages"),
            F.sum("lost").alias("n_late"),
            count_if(col("lost") > 0).alias("n_windows_hit"),
        )
    )


def validate_candles(candles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candles into deduplicated valid and rejected rows, adding ``broken_rules`` to the rejected ones."""
    values = [finite_or_null(name) for name in CANDLE_VALUE_COLUMNS]
    open_price, high, low, close, volume, notional = values
    rules = {
        "missing_key": ~all_not_null(*INSTRUMENT_COLUMNS, "event_time_ms"),
        "missing_value": any_of(*(value.isNull() for value in values)),
        "bad_price": least(open_price, high, low, close) <= 0,
        "bad_range": (high < greatest(low, open_price, close))
        | (low > least(open_price, close)),
        "negative_amount": least(volume, notional) < 0,
        "bad_notional": has_bad_notional(),
    }
    broken_rules = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    is_rejected = any_of(*rules.values()).eqNullSafe(True)
    valid = candles.filter(~is_rejected).distinct()
    rejected = candles.filter(is_rejected).distinct()
    return valid, rejected.withColumn("broken_rules", broken_rules)


def detect_outages(
    ticks: DataFrame, candles: DataFrame, max_gap_ms: int = 30 * SECOND_MS
) -> DataFrame:
    """Find arrival gaps longer than ``max_gap_ms`` per feed and exchange, and count the messages from each gap
    that were delivered later. A high count suggests a stall; a low count suggests a disconnect.

    An outage cannot fit inside a time bucket of that length, so only each bucket's first and last arrival are needed.
    """
    feed_keys = ["feed", "exchange"]
    messages = _union_feeds(
        ticks, candles, "exchange", "received_at", *EVENT_ORDER
    ).filter(all_not_null("exchange"))
    bucket_start = floor_ms(unix_millis("received_at"), max_gap_ms).alias("slot_ms")
    buckets = messages.groupBy(*feed_keys, bucket_start).agg(
        F.min("received_at").alias("silent_until"),
        F.max("received_at").alias("last_arrival"),
    )
    from_us = unix_micros("silent_from")
    until_us = unix_micros("silent_until")
    gaps = with_previous_value(
        materialize(buckets), feed_keys, "slot_ms", "last_arrival", "silent_from"
    )
    gaps = gaps.filter(until_us - from_us > max_gap_ms * 1000)
    duration_ms = floor((until_us - from_us) / 1000).alias("silent_ms")
    outages = materialize(
        gaps.select(*feed_keys, "silent_from", "silent_until", duration_ms)
    )

    outage_hours = steps(
        floor_ms(unix_millis("silent_from"), HOUR_MS),
        unix_millis("silent_until"),
        HOUR_MS,
    )
    event_us = when(is_valid_epoch_ms(), col("event_time_ms") * 1000)
    late_counts = (
        messages.filter(is_valid_epoch_ms())
        .withColumn("hour_ms", floor_ms("event_time_ms", HOUR_MS))
        .join(outages.withColumn("hour_ms", outage_hours), [*feed_keys, "hour_ms"])
        .filter((event_us > from_us) & (event_us < until_us))
        .groupBy(*outages.columns)
        .agg(count_distinct("seq").alias("n_delivered_later"))
    )
    return outages.join(late_counts, outages.columns, "left").fillna(
        0, "n_delivered_later"
    )


def reconcile_feeds(
    ticks: DataFrame, candles: DataFrame, tolerance: float = SPIKE_RETURN_THRESHOLD
) -> DataFrame:
    """Return both feeds' message counts and closing prices per market and minute, with a reconciliation status."""
    candle_closes = filter_valid_ticks(
        candles.withColumnRenamed("trade_price", "price")
    )
    messages = _union_feeds(
        filter_valid_ticks(ticks), candle_closes, *candle_closes.columns
    ).distinct()
    is_tick = col("feed") == "ticker"
    minute_stats = messages.groupBy(
        "market", floor_to_timestamp("event_time_ms", MINUTE_MS).alias("minute_ts")
    ).agg(
        count_if(is_tick).alias("n_ticks"),
        count_if(~is_tick).alias("n_candles"),
        latest("price", MINUTE_MS, where=is_tick).alias("tick_close"),
        latest("price", MINUTE_MS, where=~is_tick).alias("candle_close"),
    )
    close_diff = close_return("candle_close", "tick_close")
    status = (
        when(col("n_candles") == 0, "ticks_only")
        .when(col("n_ticks") == 0, "candles_only")
        .when(F.abs(close_diff) >= tolerance, "differs")
        .otherwise("agrees")
    )
    return minute_stats.withColumns({"close_diff": close_diff, "status": status})


def compute_latency_quantiles(
    ticks: DataFrame, candles: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Summarize the latency from exchange event time to arrival, per feed, exchange and arrival hour.

    Quantiles are estimated from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    arrival_ms = unix_millis("received_at")
    latency_ms = arrival_ms - col("event_time_ms")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(latency_ms, list(quantiles.values()), accuracy)
    messages = _union_feeds(
        ticks, candles, "exchange", "received_at", "event_time_ms"
    ).filter(is_valid_epoch_ms())
    return messages.groupBy(
        "feed", "exchange", floor_to_timestamp(arrival_ms, HOUR_MS).alias("hour_start")
    ).agg(
        count("*").alias("n_rows"),
        count_if(latency_ms > 30 * SECOND_MS).alias("n_over_30s"),
        F.max(latency_ms).alias("max_ms"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def estimate_coverage(ticks: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct markets and market-seconds per exchange at the 'hour', 'day' and 'all' grains.

    HyperLogLog sketches are built once per hour and then merged. 14 bits give a standard error of 0.8%.
    """
    valid_ticks = ticks.filter(all_not_null("exchange", "market") & is_valid_epoch_ms())
    market_second = xxhash64("market", floor_ms("event_time_ms", SECOND_MS))
    hourly_sketches = valid_ticks.groupBy(
        "exchange", floor_ms("event_time_ms", HOUR_MS).alias("hour_ms")
    ).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64("market"), precision_bits).alias("markets"),
        hll_sketch_agg(market_second, precision_bits).alias("market_seconds"),
    )
    period_starts = array(
        floor_to_timestamp("hour_ms", HOUR_MS),
        floor_to_timestamp("hour_ms", DAY_MS),
        lit(None),
    )
    periods = explode(
        map_from_arrays(lit(["hour", "day", "all"]), period_starts)
    ).alias("grain", "period_start")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("markets", "market_seconds")
    ]
    by_period = hourly_sketches.select("*", periods).groupBy(
        "exchange", "grain", "period_start"
    )
    return by_period.agg(F.sum("rows").alias("n_rows"), *estimates)
