"""Streaming jobs that run the detectors."""

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_millis,
    unix_millis,
)

from tickflow import storage
from tickflow.functions.json_values import to_json_object, with_json_object
from tickflow.functions.symbols import BINANCE, UPBIT
from tickflow.functions.values import all_not_null, is_positive
from tickflow.operators import detectors, digest
from tickflow.operators.messages import decode_tickers, with_event_ts
from tickflow.rules import (
    BAR_LATENESS_MS,
    BASELINE_LATENESS_MS,
    CLOSE_LATENESS_MS,
    CONFIRM_RATIO,
    MAX_REPORTED_EVENTS,
    SPIKE_RETURN_THRESHOLD,
    EventRule,
)
from tickflow.sinks.notices import announced, folder_channel
from tickflow.sources.schemas import (
    CANDIDATE_TOPIC,
    DECISION_TOPIC,
    INSTRUMENT_COLUMNS,
    INTEGER,
    NOTIONAL_COLUMN,
    NUMBER,
    TEXT,
    TICKER_TOPIC,
    VOLUME_COLUMN,
    build_schema,
)
from tickflow.sources.topics import Topic
from tickflow.streaming.boards import upsert_minute_closes
from tickflow.streaming.ingest import publish_feeds
from tickflow.streaming.inputs import read_candle_stream, read_tick_stream
from tickflow.streaming.run import StreamRun
from tickflow.streaming.settings import Start

log = logging.getLogger(__name__)

SPIKE_MESSAGE_SCHEMA = build_schema(
    asset=TEXT, market=TEXT, window_start_ms=INTEGER, return_10s=NUMBER, status=TEXT
)


def decide_spikes(
    run: StreamRun,
    tickers: Topic,
    candles: Topic,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    ratio: float = CONFIRM_RATIO,
    window_lateness_ms: int = BAR_LATENESS_MS,
    baseline_lateness_ms: int = BASELINE_LATENESS_MS,
) -> None:
    """Check whether each price spike is confirmed by its minute's volume, and append the result to ``spike_decisions``.

    A minute is finalized once the watermarks of both streams have passed it. Parsed messages are written to
    ``parsed_tickers`` and ``parsed_candles``.
    """
    ticks, volumes = run.side_outputs(
        parsed_tickers=read_tick_stream(run, tickers, "market", "asset", "price"),
        parsed_candles=read_candle_stream(
            run, candles, "market", "asset", VOLUME_COLUMN, NOTIONAL_COLUMN
        ),
    )
    ticks = run.watermarked(ticks, window_lateness_ms)
    volumes = run.watermarked(volumes, baseline_lateness_ms)
    run.append(
        "spike_decisions",
        run.real_times(detectors.spike_decisions(ticks, volumes, threshold, ratio)),
    )
    run.wait()


def build_batch_report(
    events: DataFrame, batch_id: int, rule: EventRule, limit: int
) -> dict:
    """Build a report with a micro-batch's ID, row count, active thresholds and ``limit`` latest events."""
    latest_events = (
        events.orderBy(*detectors.newest_first())
        .limit(limit)
        .select(to_json_object("*"))
    )
    return {
        "batch_id": batch_id,
        "rows": events.count(),
        **asdict(rule),
        "th_range": rule.range_threshold,
        "newest_events": [json.loads(event) for (event,) in latest_events.collect()],
    }


def emit_spike_events(
    run: StreamRun,
    tickers: Topic,
    candles: Topic,
    rule: EventRule = EventRule(),
    ticker_lateness_ms: int = BAR_LATENESS_MS,
    candle_lateness_ms: int = BAR_LATENESS_MS,
    reported_events: int = MAX_REPORTED_EVENTS,
) -> None:
    """Append each price spike to ``spike_events``, with its window's volume and its creation time.

    A report for each micro-batch is logged and written under ``reports``. Parsed messages from the monitored
    exchanges are written to ``parsed_tickers`` and ``parsed_candles``. Live runs start from the latest offset.
    """
    ticks = read_tick_stream(
        run, tickers, *INSTRUMENT_COLUMNS, "price", live_start=Start.LATEST
    )
    volumes = read_candle_stream(
        run,
        candles,
        *INSTRUMENT_COLUMNS,
        VOLUME_COLUMN,
        NOTIONAL_COLUMN,
        live_start=Start.LATEST,
    )
    ticks, volumes = run.side_outputs(
        parsed_tickers=ticks.filter(rule.covers() & all_not_null("price")),
        parsed_candles=volumes.filter(rule.covers()),
    )

    def write_report(batch_df: DataFrame, batch_id: int) -> None:
        report_json = json.dumps(
            build_batch_report(batch_df, batch_id, rule, reported_events),
            ensure_ascii=False,
        )
        storage.write_text(
            run.spark,
            run.path(f"reports/batch-{batch_id:08d}.json"),
            report_json + "\n",
        )
        log.info("%s", report_json)

    ticks = run.watermarked(ticks, ticker_lateness_ms)
    volumes = run.watermarked(volumes, candle_lateness_ms)
    events = run.real_times(detectors.spike_events(ticks, volumes, rule))
    run.append_batches(
        "spike_events",
        events.withColumn("event_created_at", current_timestamp()),
        report=write_report,
    )
    run.wait()


def _encode_spike_messages(spikes: DataFrame, topic: str) -> DataFrame:
    """Encode spikes as JSON messages keyed by market. The window start is unique per market, so it serves as ``seq``."""
    return spikes.withColumn("window_start_ms", unix_millis("window_start")).select(
        lit(topic).alias("topic"),
        col("window_start_ms").alias("seq"),
        col("market").alias("msg_key"),
        to_json_object(*SPIKE_MESSAGE_SCHEMA.names).alias("msg_value"),
        current_timestamp().alias("received_at"),
    )


def decode_spike_messages(messages: DataFrame) -> DataFrame:
    """Decode published candidates or decisions into typed rows, keeping their topic."""
    decoded = with_json_object(
        messages, "msg_value", SPIKE_MESSAGE_SCHEMA, "message"
    ).select("topic", "message.*")
    window_start = timestamp_millis("window_start_ms").alias("window_start")
    return decoded.select(
        "topic", "asset", "market", window_start, "return_10s", "status"
    )


def publish_spike_topics(
    run: StreamRun,
    tickers: Topic,
    candles: Topic,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    ratio: float = CONFIRM_RATIO,
    window_lateness_ms: int = BAR_LATENESS_MS,
    baseline_lateness_ms: int = BASELINE_LATENESS_MS,
) -> None:
    """Publish spike ``candidates`` from tickers alone, and ``decisions`` once the minute's candles have arrived."""
    ticks, volumes = run.parsed_once(
        parsed_tickers=read_tick_stream(run, tickers, "market", "asset", "price"),
        parsed_candles=read_candle_stream(
            run, candles, "market", "asset", VOLUME_COLUMN, NOTIONAL_COLUMN
        ),
    )
    ticks = run.watermarked(ticks, window_lateness_ms)
    volumes = run.watermarked(volumes, baseline_lateness_ms)
    candidates = detectors.detect_spike_candidates(ticks, threshold)
    decisions = detectors.resolve_candidates(ticks, volumes, threshold, ratio)
    run.publish(
        "candidates",
        _encode_spike_messages(run.real_times(candidates), CANDIDATE_TOPIC),
    )
    run.publish(
        "decisions", _encode_spike_messages(run.real_times(decisions), DECISION_TOPIC)
    )
    run.wait()


def compare_returns(
    run: StreamRun, tickers: Topic, lateness_ms: int = CLOSE_LATENESS_MS
) -> None:
    """Append the difference between each asset's one-minute returns on the two exchanges to ``return_gaps``.

    Running closes are upserted into ``minute_closes``. Live runs start from the latest offset.
    """
    parsed_ticks = read_tick_stream(
        run, tickers, "exchange", "asset", "price", live_start=Start.LATEST
    )
    ticks = run.watermarked(*run.parsed_once(parsed_tickers=parsed_ticks), lateness_ms)
    upsert_minute_closes(run, ticks)
    run.append("return_gaps", run.real_times(detectors.return_gaps(ticks)))
    run.wait()


def compare_raw_feeds(
    run: StreamRun,
    upbit_frames: str,
    binance_frames: str,
    lateness_ms: int = CLOSE_LATENESS_MS,
) -> None:
    """Publish both raw feeds to shared topics, and append ``return_gaps`` computed from the published tickers.

    A success or failure notification, including any error, is written under ``notices``.
    """
    with announced(
        "compare_raw_feeds", [folder_channel(run.spark, run.path("notices"))]
    ):
        publish_feeds(run, {UPBIT: upbit_frames, BINANCE: binance_frames})
        ticker_messages = run.read_published("messages", TICKER_TOPIC)
        ticks = with_event_ts(
            decode_tickers(ticker_messages, ("exchange", "asset", "price"))
        )
        run.append(
            "return_gaps",
            run.real_times(detectors.return_gaps(run.watermarked(ticks, lateness_ms))),
        )
        run.wait()


def digest_shocks(
    run: StreamRun,
    tickers: Topic,
    candles: Topic,
    rule: EventRule = EventRule(),
    threshold: float = SPIKE_RETURN_THRESHOLD,
    ratio: float = CONFIRM_RATIO,
    lateness_ms: int = BASELINE_LATENESS_MS,
) -> None:
    """Run all three detectors, and append one record to ``shock_digest`` for each asset and minute with a shock.

    Detector results are written to ``spike_events``, ``spike_decisions`` and ``return_gaps``. All share the same input:
    messages with a non-null exchange, asset and market and, for tickers, a positive price. A success or failure
    notification, including any error, is written under ``notices``.
    """
    with announced("digest_shocks", [folder_channel(run.spark, run.path("notices"))]):
        has_instrument = all_not_null(*INSTRUMENT_COLUMNS)
        parsed_streams = run.parsed_once(
            parsed_tickers=read_tick_stream(
                run, tickers, *INSTRUMENT_COLUMNS, "price"
            ).filter(has_instrument & is_positive("price")),
            parsed_candles=read_candle_stream(
                run, candles, *INSTRUMENT_COLUMNS, VOLUME_COLUMN, NOTIONAL_COLUMN
            ).filter(has_instrument),
        )
        ticks, volumes = (
            run.watermarked(stream, lateness_ms) for stream in parsed_streams
        )
        outputs = {
            "spike_events": detectors.spike_events(ticks, volumes, rule),
            "spike_decisions": detectors.spike_decisions(
                ticks, volumes, threshold, ratio
            ),
            "return_gaps": detectors.return_gaps(ticks),
            "shock_digest": digest.shock_digest(ticks, volumes, rule, threshold, ratio),
        }
        for name, df in outputs.items():
            run.append(name, run.real_times(df))
        run.wait()
