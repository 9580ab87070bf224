"""Normalise raw socket frames from both exchanges to a common schema, in batch or streaming, without a shuffle.

Normalisation preserves ``seq``, ``payload`` and ``received_at`` and adds:

* ``exchange``, ``message_type`` and ``symbol``, where they can be parsed;
* ``route``: ``ticker``, ``candle``, ``ignored`` (any other message type) or ``unreadable``;
* ``reason``: the rejection reason (``not_object``, ``missing_field``, ``bad_value``), or null;
* the tick and candle columns, populated according to the frame's route.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    concat_ws,
    count,
    inline,
    json_object_keys,
    lit,
    octet_length,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType, VariantType

from tickflow.functions import symbols
from tickflow.functions.json_values import (
    as_decimal,
    as_integer,
    as_number,
    as_text,
    evaluate_once,
    with_json_object,
)
from tickflow.functions.symbols import BINANCE, UPBIT
from tickflow.functions.times import MINUTE_MS, is_valid_epoch_ms, floor_to_timestamp
from tickflow.functions.values import all_not_null
from tickflow.operators.messages import candle_json, ticker_json, with_iso_times
from tickflow.sources.schemas import (
    CANDLE_TOPIC,
    CANDLE_VALUE_COLUMNS,
    REJECTED_TOPIC,
    TICKER_TOPIC,
    TICKER_VALUE_COLUMNS,
    UNKNOWN_TOPIC,
    build_schema,
)

# Upbit's three ticker value keys, and mappings from Binance's single-letter message and candle keys to field names.
UPBIT_TICKER_KEYS = ("trade_price", "acc_trade_volume_24h", "signed_change_rate")
BINANCE_KEYS = {
    "e": "type",
    "E": "time",
    "s": "symbol",
    "c": "price",
    "v": "volume",
    "P": "percent",
}
BINANCE_CANDLE_KEYS = dict(
    zip(("i", "o", "h", "l", "c", "v", "q"), ("interval", *CANDLE_VALUE_COLUMNS))
)


@dataclass(frozen=True)
class _MessageSpec:
    """Required JSON fields and output column expressions for an exchange's ticker or candle message."""

    message_type: str
    fields: tuple[str, ...]
    columns: dict[str, Column]
    may_be_null: bool = False

    def applies(self) -> Column:
        return col("message_type") == self.message_type

    def fault(self) -> Column:
        required_columns = () if self.may_be_null else self.columns
        has_valid_values = (
            all_not_null("market", "event_time_ms", *required_columns)
            & is_valid_epoch_ms()
        )
        has_required_fields = all_not_null(
            *(f"message.{field}" for field in self.fields)
        )
        return when(~has_required_fields, "missing_field").when(
            ~has_valid_values, "bad_value"
        )


def _variant_schema(*keys: str) -> StructType:
    return build_schema(**dict.fromkeys(keys, VariantType()))


def _classify(
    frames: DataFrame, exchange: str, ticker: _MessageSpec, candle: _MessageSpec
) -> DataFrame:
    value_columns = {
        name: when(spec.applies(), value)
        for spec in (ticker, candle)
        for name, value in spec.columns.items()
    }
    is_unreadable = col("message").isNull()
    route = (
        when(is_unreadable, "unreadable")
        .when(ticker.applies(), "ticker")
        .when(candle.applies(), "candle")
    )
    reason = when(is_unreadable, "not_object")
    reason = reason.when(ticker.applies(), ticker.fault()).when(
        candle.applies(), candle.fault()
    )
    return frames.withColumns(value_columns).select(
        lit(exchange).alias("exchange"),
        "seq",
        col("payload").cast("binary"),
        "received_at",
        "message_type",
        "symbol",
        route.otherwise("ignored").alias("route"),
        reason.alias("reason"),
        "market",
        "asset",
        "event_time_ms",
        *value_columns,
    )


def normalize_upbit(frames: DataFrame) -> DataFrame:
    """Normalise Upbit frames. Candle values that are not JSON numbers become null without rejecting the frame."""
    schema = _variant_schema(
        "type", "code", "timestamp", *UPBIT_TICKER_KEYS, *CANDLE_VALUE_COLUMNS
    )
    message = col("message")
    symbol = col("symbol")
    parsed = (
        with_json_object(frames, "payload", schema, "message")
        .withColumns(
            {
                "message_type": as_text(message["type"]),
                "symbol": as_text(message["code"]),
            }
        )
        .withColumns(
            {
                "market": symbols.upbit_market(symbol),
                "asset": symbols.upbit_base(symbol),
                "event_time_ms": as_integer(message["timestamp"]),
            }
        )
    )
    ticker = _MessageSpec(
        "ticker",
        ("code", "timestamp", *UPBIT_TICKER_KEYS),
        {
            name: as_decimal(message[key])
            for name, key in zip(TICKER_VALUE_COLUMNS, UPBIT_TICKER_KEYS)
        },
    )
    candle = _MessageSpec(
        "candle.1s",
        ("code", "timestamp", *CANDLE_VALUE_COLUMNS),
        {
            "candle_type": col("message_type"),
            **{name: as_number(message[name]) for name in CANDLE_VALUE_COLUMNS},
        },
        may_be_null=True,
    )
    return _classify(parsed, UPBIT, ticker, candle)


def _with_binance_message(frames: DataFrame) -> DataFrame:
    """Add ``message`` from the envelope's ``data`` key if present, otherwise from the top-level object."""

    def build_envelope_schema(keys, candle_keys) -> StructType:
        message_schema = _variant_schema(*keys).add("k", _variant_schema(*candle_keys))
        return StructType(list(message_schema)).add("data", message_schema)

    # Keys such as "e" and "E" collide as case-insensitive column names, so rename them with a cast.
    parsed = with_json_object(
        frames,
        "payload",
        build_envelope_schema(BINANCE_KEYS, BINANCE_CANDLE_KEYS),
        "outer",
    )
    envelope = col("outer")
    renamed = parsed.withColumn(
        "outer",
        envelope.cast(
            build_envelope_schema(BINANCE_KEYS.values(), BINANCE_CANDLE_KEYS.values())
        ),
    )
    has_data_key = array_contains(
        json_object_keys(col("payload").cast("string")), "data"
    )
    message = when(envelope["data"].isNotNull(), envelope["data"])
    message = message.when(
        envelope.isNotNull() & ~has_data_key, envelope.dropFields("data")
    )
    return renamed.withColumn("message", evaluate_once(message))


def normalize_binance(frames: DataFrame) -> DataFrame:
    """Normalise Binance frames, with or without an envelope, converting percentage change to a fractional rate."""
    message = col("message")
    symbol = col("symbol")
    kline = message["k"]
    candle_asset = when(
        col("message_type") == "kline", symbols.binance_candle_asset(symbol)
    )
    parsed = (
        _with_binance_message(frames)
        .withColumns(
            {
                "message_type": as_text(message["type"]),
                "symbol": as_text(message["symbol"]),
            }
        )
        .withColumns(
            {
                "market": symbols.binance_market(symbol),
                "asset": candle_asset.otherwise(symbols.binance_base(symbol)),
                "event_time_ms": as_integer(message["time"]),
            }
        )
    )
    ticker = _MessageSpec(
        "24hrTicker",
        ("symbol", "time", "price", "volume", "percent"),
        {
            "price": as_decimal(message["price"]),
            "acc_vol_24h": as_decimal(message["volume"]),
            "signed_change_rate": as_decimal(message["percent"]) / 100,
        },
    )
    candle = _MessageSpec(
        "kline",
        ("symbol", "time", *(f"k.{name}" for name in BINANCE_CANDLE_KEYS.values())),
        {
            "candle_type": concat(lit("kline."), as_text(kline["interval"])),
            **{name: as_decimal(kline[name]) for name in CANDLE_VALUE_COLUMNS},
        },
    )
    return _classify(parsed, BINANCE, ticker, candle)


NORMALIZERS = {UPBIT: normalize_upbit, BINANCE: normalize_binance}


def normalize_all_frames(
    upbit_frames: DataFrame, binance_frames: DataFrame
) -> DataFrame:
    return normalize_upbit(upbit_frames).unionByName(normalize_binance(binance_frames))


def to_messages(frames: DataFrame) -> DataFrame:
    """Route normalised frames to their topics.

    Tickers and candles are serialised as canonical JSON, keyed by market. Rejected frames go unchanged to a
    dead-letter topic, keyed by ``exchange:reason``. Unknown Upbit message types go unchanged to a separate topic,
    keyed by ``exchange:type``. Other Binance message types are routine traffic and are skipped.
    """
    route = col("route")

    def build_message(topic: str, key: Column, value: Column) -> Column:
        return struct(
            lit(topic).alias("topic"),
            key.alias("msg_key"),
            value.cast("binary").alias("msg_value"),
        )

    def build_raw_message(topic: str, key_column: str) -> Column:
        return build_message(
            topic, concat_ws(":", "exchange", key_column), col("payload")
        )

    message = (
        when(col("reason").isNotNull(), build_raw_message(REJECTED_TOPIC, "reason"))
        .when(
            route == "ticker", build_message(TICKER_TOPIC, col("market"), ticker_json())
        )
        .when(
            route == "candle", build_message(CANDLE_TOPIC, col("market"), candle_json())
        )
        .otherwise(build_raw_message(UNKNOWN_TOPIC, "message_type"))
    )
    routable_frames = frames.filter((route != "ignored") | (col("exchange") == UPBIT))
    return with_iso_times(routable_frames).select(
        "seq", "received_at", inline(array(message))
    )


def filter_rejected(frames: DataFrame) -> DataFrame:
    """Return normalised frames that failed validation, with their rejection reason and original payload."""
    payload_bytes = octet_length("payload").cast("bigint").alias("payload_bytes")
    rejected = frames.withColumn("reason", evaluate_once(col("reason"))).filter(
        all_not_null("reason")
    )
    return rejected.select(
        "exchange", "seq", "received_at", "reason", payload_bytes, "payload"
    )


def count_by_route(frames: DataFrame) -> DataFrame:
    """Count frames and bytes per exchange, arrival minute, route and message type."""
    minute = floor_to_timestamp(unix_millis("received_at"), MINUTE_MS).alias(
        "minute_ts"
    )
    return frames.groupBy("exchange", minute, "route", "message_type").agg(
        count("*").alias("n_frames"),
        F.sum(octet_length("payload")).alias("total_bytes"),
    )


def build_symbol_map(frames: DataFrame) -> DataFrame:
    """Map each symbol seen in any message type to its normalised market and asset names."""
    symbol = col("symbol")

    def select_by_exchange(upbit: Column, binance: Column) -> Column:
        return when(col("exchange") == UPBIT, upbit).otherwise(binance)

    symbol_counts = (
        frames.filter(symbol.isNotNull())
        .groupBy("exchange", "symbol")
        .agg(count("*").alias("n_frames"))
    )
    base = select_by_exchange(symbols.upbit_base(symbol), symbols.binance_base(symbol))
    candle_asset = select_by_exchange(
        symbols.upbit_base(symbol), symbols.binance_candle_asset(symbol)
    )
    return symbol_counts.select(
        "exchange",
        "symbol",
        select_by_exchange(
            symbols.upbit_quote(symbol), symbols.binance_quote(symbol)
        ).alias("quote"),
        base.alias("base"),
        select_by_exchange(
            symbols.upbit_market(symbol), symbols.binance_market(symbol)
        ).alias("market"),
        base.alias("ticker_asset"),
        candle_asset.alias("candle_asset"),
        (base == candle_asset).alias("assets_agree"),
        "n_frames",
    )
