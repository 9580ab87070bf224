"""Explicit schemas for messages and tables. No schema is inferred, and all fields are nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
BYTES = BinaryType()
FLAG = BooleanType()
INSTANT = TimestampType()

# Topic names and message fields: the wire format shared with other producers and consumers.
TICKER_TOPIC = "market-ticker"
CANDLE_TOPIC = "market-candle-1s"
CANDIDATE_TOPIC = "events.spike_candidate"
DECISION_TOPIC = "events.spike_decision"
PROVISIONAL_TOPIC = "events.spike_provisional"
REJECTED_TOPIC = "frames.rejected"
UNKNOWN_TOPIC = "frames.unknown"

INSTRUMENT_COLUMNS = ("exchange", "market", "asset")
TICKER_VALUE_COLUMNS = ("price", "acc_vol_24h", "signed_change_rate")
CANDLE_PRICE_COLUMNS = ("opening_price", "high_price", "low_price", "trade_price")
VOLUME_COLUMN = "candle_acc_trade_volume"
NOTIONAL_COLUMN = "candle_acc_trade_price"
CANDLE_VALUE_COLUMNS = (*CANDLE_PRICE_COLUMNS, VOLUME_COLUMN, NOTIONAL_COLUMN)


def build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_INSTRUMENT_FIELDS = dict.fromkeys(INSTRUMENT_COLUMNS, TEXT)
_TICKER_VALUE_FIELDS = dict.fromkeys(TICKER_VALUE_COLUMNS, NUMBER)
_CANDLE_VALUE_FIELDS = dict.fromkeys(CANDLE_VALUE_COLUMNS, NUMBER)

TICKER_MESSAGE_SCHEMA = build_schema(
    **_INSTRUMENT_FIELDS,
    **_TICKER_VALUE_FIELDS,
    event_time_ms=INTEGER,
    event_time=TEXT,
    minute_ts=TEXT,
)
CANDLE_MESSAGE_SCHEMA = build_schema(
    exchange=TEXT,
    type=TEXT,
    market=TEXT,
    asset=TEXT,
    **_CANDLE_VALUE_FIELDS,
    timestamp=INTEGER,
)

MESSAGE_LOG_SCHEMA = build_schema(
    seq=INTEGER, msg_key=BYTES, msg_value=BYTES, received_at=INSTANT
)
PUBLISHED_LOG_SCHEMA = StructType([*MESSAGE_LOG_SCHEMA, StructField("topic", TEXT)])
PARTITIONED_LOG_SCHEMA = StructType(
    [
        *PUBLISHED_LOG_SCHEMA,
        *build_schema(topic_partition=IntegerType(), topic_offset=INTEGER),
    ]
)

TABLE_SCHEMAS = {
    "ticks": build_schema(
        seq=INTEGER,
        **_INSTRUMENT_FIELDS,
        **_TICKER_VALUE_FIELDS,
        event_time_ms=INTEGER,
        received_at=INSTANT,
    ),
    "candles": build_schema(
        seq=INTEGER,
        exchange=TEXT,
        candle_type=TEXT,
        market=TEXT,
        asset=TEXT,
        **_CANDLE_VALUE_FIELDS,
        event_time_ms=INTEGER,
        received_at=INSTANT,
    ),
    "ticker_log": MESSAGE_LOG_SCHEMA,
    "candle_log": MESSAGE_LOG_SCHEMA,
    "upbit_frames": build_schema(seq=INTEGER, payload=BYTES, received_at=INSTANT),
    "binance_frames": build_schema(seq=INTEGER, payload=TEXT, received_at=INSTANT),
    "watchlist": build_schema(exchange=TEXT, symbol=TEXT),
    "detector_settings": build_schema(
        setting_id=INTEGER,
        th_return=NUMBER,
        th_range=NUMBER,
        use_range=FLAG,
        only_binance=FLAG,
    ),
}
