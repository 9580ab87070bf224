"""Streaming jobs replayed to completion over stored logs and frames. No records are dropped as late."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.messages import decode_published
from tickflow.sources.schemas import CANDLE_TOPIC, TICKER_TOPIC
from tickflow.sources.tables import table_path
from tickflow.sources.topics import Topic
from tickflow.storage import create_temp_directory
from tickflow.streaming import alerts, arrivals, boards, detection, ingest, windows
from tickflow.streaming.run import StreamRun
from tickflow.streaming.settings import Mode, StreamSettings


def _run_replay(
    spark: SparkSession, output: str | None, job: Callable[..., None], *inputs
) -> StreamRun:
    run = StreamRun(
        spark, StreamSettings(output or create_temp_directory(spark), mode=Mode.REPLAY)
    )
    job(run, *inputs)
    return run


def _ticker_topic(data_dir: str) -> Topic:
    return Topic(table_path(data_dir, "ticker_log"), TICKER_TOPIC)


def _candles(data_dir: str) -> Topic:
    return Topic(table_path(data_dir, "candle_log"), CANDLE_TOPIC)


def upbit_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish canonical tickers and candles from the raw Upbit feed and return the decoded messages."""
    run = _run_replay(
        spark, output, ingest.ingest_upbit, table_path(data_dir, "upbit_frames")
    )
    return decode_published(run.table("messages"))


def binance_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish canonical tickers and candles from the raw Binance feed and return the decoded messages."""
    run = _run_replay(
        spark, output, ingest.ingest_binance, table_path(data_dir, "binance_frames")
    )
    return decode_published(run.table("messages"))


def ticker_decode_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the ticker topic into a typed table, flagging messages usable for price calculations."""
    return _run_replay(
        spark, output, ingest.land_tickers, _ticker_topic(data_dir)
    ).table("tickers")


def candle_decode_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the candle topic into a typed table, including the price columns the detectors omit."""
    return _run_replay(spark, output, ingest.land_candles, _candles(data_dir)).table(
        "candles"
    )


def tick_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate ticks so consumers never see redelivered messages."""
    return _run_replay(
        spark, output, ingest.deduplicate_ticks, _ticker_topic(data_dir)
    ).table("distinct_ticks")


def spike_decision_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each price window to every volume window in the same minute and flag confirmed spikes."""
    run = _run_replay(
        spark,
        output,
        detection.decide_spikes,
        _ticker_topic(data_dir),
        _candles(data_dir),
    )
    return run.table("spike_decisions")


def spike_events_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an event for each 10-second price spike on Binance, with its window's volume and notional."""
    run = _run_replay(
        spark,
        output,
        detection.emit_spike_events,
        _ticker_topic(data_dir),
        _candles(data_dir),
    )
    return run.table("spike_events").drop("event_created_at")


def spike_topics_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish spike candidates and the subsequent decisions that confirm or cancel them."""
    run = _run_replay(
        spark,
        output,
        detection.publish_spike_topics,
        _ticker_topic(data_dir),
        _candles(data_dir),
    )
    return detection.decode_spike_messages(
        run.table("candidates").unionByName(run.table("decisions"))
    )


def return_gap_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the gap between each asset's one-minute returns on the two exchanges, in percentage points."""
    return _run_replay(
        spark, output, detection.compare_returns, _ticker_topic(data_dir)
    ).table("return_gaps")


def raw_feeds_to_return_gap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute return gaps end to end, from both raw feeds through the shared ticker topic."""
    frame_paths = table_path(data_dir, "upbit_frames"), table_path(
        data_dir, "binance_frames"
    )
    return _run_replay(spark, output, detection.compare_raw_feeds, *frame_paths).table(
        "return_gaps"
    )


def minute_close_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one-minute close prices per exchange and asset from the ticker stream."""
    run = _run_replay(
        spark, output, boards.track_minute_closes, _ticker_topic(data_dir)
    )
    return run.table("minute_closes").drop("close_seq", "hour_ms")


def latest_quote_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest quote for each market."""
    run = _run_replay(
        spark, output, boards.track_latest_quotes, _ticker_topic(data_dir)
    )
    return run.table("latest_quotes").drop("bucket")


def on_time_bars_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build 10-second bars using only ticks that arrived within 30 seconds of their window's end."""
    return _run_replay(
        spark, output, windows.build_on_time_bars, _ticker_topic(data_dir)
    ).table("on_time_bars")


def final_volume_bars_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build 10-second volume bars using only the latest version of each candle."""
    return _run_replay(
        spark, output, windows.build_final_volume_bars, _candles(data_dir)
    ).table("final_volume_bars")


def sliding_shock_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect slower shocks: moves of at least 0.5% in a one-minute window sliding every 10 seconds."""
    return _run_replay(
        spark, output, windows.detect_sliding_shocks, _ticker_topic(data_dir)
    ).table("sliding_shocks")


def busiest_markets_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find hot keys that skew consumer load: markets with at least 2% of ticker messages per 10-minute window."""
    run = _run_replay(
        spark, output, windows.find_busiest_markets, _ticker_topic(data_dir)
    )
    return run.table("busiest_markets").withColumnRenamed(
        "n_messages", "approx_messages"
    )


def alert_cooldown_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit spike alerts with a five-minute cooldown per market to suppress repeat alerts for the same shock."""
    return _run_replay(
        spark, output, alerts.raise_alerts, _ticker_topic(data_dir)
    ).table("alerts")


def cross_exchange_spike_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each asset's spikes across exchanges to identify the first mover; unmatched spikes are local."""
    return _run_replay(
        spark, output, alerts.match_exchange_spikes, _ticker_topic(data_dir)
    ).table("spike_matches")


def silent_market_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect gaps longer than a minute in each market's ticker feed, including gaps that are still open."""
    run = _run_replay(
        spark, output, alerts.watch_silent_markets, _ticker_topic(data_dir)
    )
    return alerts.summarize_feed_gaps(
        run.table("silence_alarms"), run.table("activity")
    )


def shock_digest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all three detectors and aggregate their results into one record per affected asset and minute."""
    run = _run_replay(
        spark,
        output,
        detection.digest_shocks,
        _ticker_topic(data_dir),
        _candles(data_dir),
    )
    return run.table("shock_digest")


def provisional_spike_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit a state change for each tick that triggers, reverses or retracts a spike before its window closes."""
    run = _run_replay(
        spark, output, arrivals.announce_provisional_spikes, _ticker_topic(data_dir)
    )
    return arrivals.decode_state_changes(run.table("state_changes"))


def ordered_publish_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both topics in per-market arrival order and return each message's partition and offset."""
    run = _run_replay(
        spark,
        output,
        arrivals.publish_in_order,
        _ticker_topic(data_dir),
        _candles(data_dir),
    )
    return arrivals.get_message_positions(
        run.table("tickers").unionByName(run.table("candles"))
    )
