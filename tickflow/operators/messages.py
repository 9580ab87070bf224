"""Serialize and deserialize canonical ticker and candle messages, in batch or streaming queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    pmod,
    timestamp_millis,
    try_subtract,
    unix_millis,
)
from pyspark.sql.types import StructType

from tickflow.functions.json_values import to_json_object, with_json_object
from tickflow.functions.times import (
    MINUTE_MS,
    floor_ms,
    is_valid_epoch_ms,
    format_iso_timestamp,
    timestamp_or_null,
    utc_date,
)
from tickflow.functions.values import all_not_null, finite_or_null
from tickflow.sources.schemas import (
    CANDLE_MESSAGE_SCHEMA,
    CANDLE_TOPIC,
    CANDLE_VALUE_COLUMNS,
    INSTRUMENT_COLUMNS,
    TICKER_MESSAGE_SCHEMA,
    TICKER_TOPIC,
    TICKER_VALUE_COLUMNS,
)

# Maps table column names to JSON keys for the two candle fields whose names differ.
_CANDLE_KEYS = {"candle_type": "type", "event_time_ms": "timestamp"}
_ISO_TIME_COLUMNS = ("event_time", "minute_ts")


def _decode(
    log: DataFrame, message_schema: StructType, column_to_key: dict[str, str]
) -> DataFrame:
    schema = StructType([message_schema[key] for key in column_to_key.values()])
    parsed = with_json_object(log, "msg_value", schema, "message")
    return parsed.select(
        *log.columns,
        *(col("message")[key].alias(name) for name, key in column_to_key.items()),
    )


def decode_tickers(
    log: DataFrame, fields: Sequence[str] = (*INSTRUMENT_COLUMNS, *TICKER_VALUE_COLUMNS)
) -> DataFrame:
    """Parse ``fields`` and ``event_time_ms`` from each ticker message into new columns, ignoring other keys.

    Missing and mistyped fields are null. All fields are null if the payload is not a JSON object.
    """
    return _decode(
        log, TICKER_MESSAGE_SCHEMA, {name: name for name in (*fields, "event_time_ms")}
    )


def decode_candles(
    log: DataFrame,
    fields: Sequence[str] = (*INSTRUMENT_COLUMNS, "candle_type", *CANDLE_VALUE_COLUMNS),
) -> DataFrame:
    """Parse candle messages like ``decode_tickers``, using the column names of the candle archive."""
    column_to_key = {
        name: _CANDLE_KEYS.get(name, name) for name in (*fields, "event_time_ms")
    }
    return _decode(log, CANDLE_MESSAGE_SCHEMA, column_to_key)


def key_as_string() -> Column:
    """Decode the message key as a string, substituting the replacement character for invalid UTF-8."""
    return make_valid_utf8(col("msg_key").cast("string"))


def with_event_ts(messages: DataFrame) -> DataFrame:
    """Filter to messages with a valid event time and add it as the timestamp ``event_ts``."""
    return messages.filter(is_valid_epoch_ms()).withColumn(
        "event_ts", timestamp_millis("event_time_ms")
    )


def build_ticker_table(log: DataFrame) -> DataFrame:
    """Parse every ticker log row into typed columns; ``usable`` flags rows with an event time and a price."""
    minute_ms = try_subtract("event_time_ms", pmod("event_time_ms", lit(MINUTE_MS)))
    return decode_tickers(log).select(
        "seq",
        key_as_string().alias("market_key"),
        *INSTRUMENT_COLUMNS,
        *TICKER_VALUE_COLUMNS,
        "event_time_ms",
        timestamp_or_null("event_time_ms").alias("event_ts"),
        timestamp_or_null(minute_ms).alias("minute_ts"),
        all_not_null("event_time_ms", "price").alias("usable"),
    )


def build_candle_table(log: DataFrame) -> DataFrame:
    """Parse candle messages that have an event time into typed columns. ``event_ts`` is null if out of range."""
    candles = decode_candles(log).filter(all_not_null("event_time_ms"))
    event_ts = timestamp_or_null("event_time_ms").alias("event_ts")
    return candles.select(
        "seq",
        "exchange",
        "candle_type",
        "market",
        "asset",
        *CANDLE_VALUE_COLUMNS,
        event_ts,
    )


def with_iso_times(ticks: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``minute_ts``, the event time and its minute as ISO 8601 strings."""
    minute_ms = floor_ms("event_time_ms", MINUTE_MS)
    return ticks.withColumns(
        {
            "event_time": format_iso_timestamp("event_time_ms"),
            "minute_ts": format_iso_timestamp(minute_ms),
        }
    )


def ticker_json() -> Column:
    """Serialize a tick and its ISO times as a canonical message. NaN and infinity are invalid JSON and become null."""
    return to_json_object(
        *(
            finite_or_null(name).alias(name) if name in TICKER_VALUE_COLUMNS else name
            for name in TICKER_MESSAGE_SCHEMA.names
        )
    )


def candle_json() -> Column:
    """Serialize a candle as a canonical message."""
    return to_json_object(
        "exchange",
        col("candle_type").alias("type"),
        "market",
        "asset",
        *(finite_or_null(name).alias(name) for name in CANDLE_VALUE_COLUMNS),
        col("event_time_ms").alias("timestamp"),
    )


def encode_archive(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Encode archived rows that have a market and a valid event time as messages keyed by market, one per ``seq``."""

    def prepare_for_publishing(df: DataFrame) -> DataFrame:
        # Deduplicate and partition by arrival date before serializing, so the wider JSON is never shuffled.
        # Rebalancing splits large days by shuffle size; range partitioning would need an extra sampling pass.
        deduplicated = df.filter(
            all_not_null("market") & is_valid_epoch_ms()
        ).distinct()
        return deduplicated.withColumn(
            "day", utc_date(unix_millis("received_at"))
        ).hint("rebalance", "day")

    def build_message_columns(topic: str, value: Column) -> list[Column]:
        key = col("market").cast("binary").alias("msg_key")
        return [
            lit(topic).alias("topic"),
            "seq",
            key,
            value.cast("binary").alias("msg_value"),
            "received_at",
        ]

    ticker_messages = with_iso_times(prepare_for_publishing(ticks)).select(
        *build_message_columns(TICKER_TOPIC, ticker_json()), *_ISO_TIME_COLUMNS
    )
    candle_messages = prepare_for_publishing(candles).select(
        *build_message_columns(CANDLE_TOPIC, candle_json())
    )
    return ticker_messages.unionByName(candle_messages, allowMissingColumns=True)


def decode_published(published: DataFrame) -> DataFrame:
    """Decode and union published ticker and candle messages. Columns of the other message type are null."""
    topic = col("topic")
    tickers = decode_tickers(
        published.filter(topic == TICKER_TOPIC),
        (*INSTRUMENT_COLUMNS, *TICKER_VALUE_COLUMNS, *_ISO_TIME_COLUMNS),
    )
    candles = decode_candles(published.filter(topic == CANDLE_TOPIC))
    return tickers.unionByName(candles, allowMissingColumns=True).select(
        "seq",
        "topic",
        *INSTRUMENT_COLUMNS,
        "event_time_ms",
        *TICKER_VALUE_COLUMNS,
        *_ISO_TIME_COLUMNS,
        "candle_type",
        *CANDLE_VALUE_COLUMNS,
    )
