"""Typed stream readers for the ticker and candle topics. Only the fields a job requests are parsed."""

from pyspark.sql import DataFrame

from tickflow.functions.values import all_not_null
from tickflow.operators.bars import filter_valid_ticks
from tickflow.operators.messages import decode_candles, decode_tickers, with_event_ts
from tickflow.sources.topics import Topic
from tickflow.streaming.run import StreamRun
from tickflow.streaming.settings import Start


def read_tick_stream(
    run: StreamRun, topic: Topic, *fields: str, live_start: Start = Start.EARLIEST
) -> DataFrame:
    """Read ticker messages whose event time converts to a valid timestamp, added as ``event_ts``."""
    decoded = decode_tickers(run.subscribe(topic, live_start), fields)
    return with_event_ts(decoded).drop("msg_key", "msg_value")


def read_candle_stream(
    run: StreamRun, topic: Topic, *fields: str, live_start: Start = Start.EARLIEST
) -> DataFrame:
    """Read candle messages whose event time converts to a valid timestamp, added as ``event_ts``."""
    decoded = decode_candles(run.subscribe(topic, live_start), fields)
    return with_event_ts(decoded).drop("msg_key", "msg_value")


def read_market_stream(run: StreamRun, topic: Topic, *fields: str) -> DataFrame:
    """Read ticker messages with a non-null market and any integer event time, for jobs that output the raw event time."""
    decoded = decode_tickers(run.subscribe(topic), ("market", *fields))
    return decoded.filter(all_not_null("market", "event_time_ms")).drop(
        "msg_key", "msg_value"
    )


def read_priced_tick_stream(run: StreamRun, topic: Topic) -> DataFrame:
    """Read ticker messages with a non-null market, a valid ``event_ts`` and a positive price."""
    return filter_valid_ticks(
        read_tick_stream(run, topic, "market", "price"), "event_ts", "received_at"
    )
