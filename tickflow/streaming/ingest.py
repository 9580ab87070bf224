"""Ingestion jobs that publish raw frames to topics and load topics into typed tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickflow.functions.symbols import BINANCE, UPBIT
from tickflow.functions.times import HOUR_MS, to_watermark_timestamp
from tickflow.operators import frames as raw
from tickflow.operators.messages import build_candle_table, build_ticker_table
from tickflow.sources.schemas import (
    INSTRUMENT_COLUMNS,
    TABLE_SCHEMAS,
    TICKER_VALUE_COLUMNS,
)
from tickflow.sources.topics import Topic
from tickflow.streaming.inputs import read_market_stream
from tickflow.streaming.run import StreamRun


def publish_feeds(run: StreamRun, paths_by_exchange: Mapping[str, str]) -> None:
    """Register the ``messages`` output, which normalizes each exchange's frames and routes them to their topics."""
    feeds = [
        raw.NORMALIZERS[exchange](
            run.read_files(exchange, path, TABLE_SCHEMAS[f"{exchange}_frames"])
        )
        for exchange, path in paths_by_exchange.items()
    ]
    run.publish("messages", raw.to_messages(reduce(DataFrame.unionByName, feeds)))


def ingest_upbit(run: StreamRun, frames: str) -> None:
    """Publish captured Upbit frames as canonical ticker and candle messages.

    Malformed frames and unknown message types are routed to separate dead-letter topics.
    """
    publish_feeds(run, {UPBIT: frames})
    run.wait()


def ingest_binance(run: StreamRun, frames: str) -> None:
    """Publish captured Binance frames as canonical ticker and candle messages.

    Malformed frames are routed to a dead-letter topic; other message types are skipped.
    """
    publish_feeds(run, {BINANCE: frames})
    run.wait()


def land_tickers(run: StreamRun, tickers: Topic) -> None:
    """Append all ticker messages, including invalid ones, to the typed table ``tickers``."""
    run.append("tickers", build_ticker_table(run.subscribe(tickers)))
    run.wait()


def land_candles(run: StreamRun, candles: Topic) -> None:
    """Append candle messages that have an event time to the typed table ``candles``."""
    run.append("candles", build_candle_table(run.subscribe(candles)))
    run.wait()


def deduplicate_ticks(
    run: StreamRun, tickers: Topic, lateness_ms: int = HOUR_MS
) -> None:
    """Deduplicate ticks and append them to ``distinct_ticks``.

    Deduplication state is retained for ``lateness_ms``. Duplicates that arrive after that are dropped as late data.
    """
    ticks = read_market_stream(run, tickers, "exchange", "asset", *TICKER_VALUE_COLUMNS)
    # State keys are compared bitwise, so add zero to normalize -0.0 to 0.0.
    normalized_values = [(col(name) + 0.0).alias(name) for name in TICKER_VALUE_COLUMNS]
    event_ts = to_watermark_timestamp("event_time_ms").alias("event_ts")
    normalized_ticks = ticks.select(
        *INSTRUMENT_COLUMNS,
        "event_time_ms",
        *normalized_values,
        event_ts,
        "received_at",
    )
    distinct_ticks = (
        run.watermarked(normalized_ticks, lateness_ms, closes_windows=False)
        .drop("received_at")
        .dropDuplicates()
    )
    run.append("distinct_ticks", distinct_ticks.drop("event_ts"))
    run.wait()
