"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries deliberately favour simplicity over scalability: tests use them as an independent oracle for the jobs.
"""

from tickflow.sources.schemas import CANDLE_VALUE_COLUMNS, TICKER_VALUE_COLUMNS

ORDER_BY_EVENT = "ORDER BY event_time_ms, seq"
CANDLE_COLUMNS = ", ".join(CANDLE_VALUE_COLUMNS)


def floor(ms: str, span_ms: int | str) -> str:
    return f"({ms} - (({ms}) % ({span_ms}) + {span_ms}) % ({span_ms}))"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"({numerator}) / nullif({denominator}, 0)"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def direction(change: str) -> str:
    return f"CASE WHEN {change} >= 0 THEN 'UP' ELSE 'DOWN' END"


def rounded_percent(change: str) -> str:
    return f"coalesce(round(TRY_CAST(({change} * 100)::VARCHAR AS DECIMAL(38, 22)), 3)::DOUBLE, {change} * 100)"


def iso_timestamp(ms: str) -> str:
    return f"replace(strftime(epoch_ms({ms}), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00'"


def json_object(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text}::JSON END"


def json_number(key: str) -> str:
    return f"CASE WHEN json_type(m, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (m ->> '$.{key}')::DOUBLE END"


def _decode_log(
    log_table: str,
    time_key: str,
    string_fields: dict[str, str],
    numeric_fields: tuple[str, ...],
) -> str:
    fields = [f"m ->> '$.{key}' AS {name}" for name, key in string_fields.items()]
    fields += [f"{json_number(key)} AS {key}" for key in numeric_fields]
    return f"""(
    SELECT seq, received_at, try(decode(msg_key)) AS market_key,
        m ->> '$.exchange' AS exchange, m ->> '$.market' AS market, m ->> '$.asset' AS asset, {", ".join(fields)},
        CASE WHEN json_type(m, '$.{time_key}') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(m ->> '$.{time_key}' AS BIGINT) END AS event_time_ms
    FROM (SELECT *, {json_object("try(decode(msg_value))")} AS m FROM {log_table}))"""


TICKER_MESSAGES = _decode_log(
    "ticker_log", "event_time_ms", {"minute_text": "minute_ts"}, TICKER_VALUE_COLUMNS
)
CANDLE_MESSAGES = _decode_log(
    "candle_log", "timestamp", {"candle_type": "type"}, CANDLE_VALUE_COLUMNS
)

IS_VALID_TICK = (
    "market IS NOT NULL AND event_time_ms IS NOT NULL AND isfinite(price) AND price > 0"
)
VALID_TICKS = f"(SELECT DISTINCT * FROM ticks WHERE {IS_VALID_TICK})"
VALID_TICKER_MESSAGES = f"(SELECT * FROM {TICKER_MESSAGES} WHERE {IS_VALID_TICK})"


def bars(ticks: str = VALID_TICKS, span_ms: int = 10_000, keys: str = "market") -> str:
    return f"""(
    SELECT {keys}, {floor("event_time_ms", span_ms)} AS t, count(*) AS n_ticks,
        first(price {ORDER_BY_EVENT}) AS first_price, last(price {ORDER_BY_EVENT}) AS last_price,
        min(price) AS min_price, max(price) AS max_price,
        {safe_divide("last_price - first_price", "first_price")} AS r,
        {safe_divide("max_price - min_price", "min_price")} AS spread
    FROM {ticks} GROUP BY {keys}, t)"""


def on_time_ticks(ticks: str) -> str:
    return f"(SELECT * FROM {ticks} WHERE epoch_us(received_at) <= ({floor('event_time_ms', 10_000)} + 40000) * 1000)"


def spikes(ticks: str = VALID_TICKS) -> str:
    return f"(SELECT * FROM {bars(ticks)} WHERE abs(r) >= 0.003)"


def returns(
    ticks: str = VALID_TICKS, span_ms: int = 60_000, keys: str = "market"
) -> str:
    return f"""(
    WITH closes AS {bars(ticks, span_ms, keys)}
    SELECT {keys}, t, last_price AS close_price, prev_close, last_price / prev_close - 1 AS r
    FROM closes JOIN (SELECT {keys}, t + {span_ms} AS t, last_price AS prev_close FROM closes) USING ({keys}, t)
    WHERE prev_close <> 0)"""


def final_candles(candles: str = "candles") -> str:
    return f"""(
    SELECT * FROM {candles} WHERE market IS NOT NULL AND event_time_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market, {floor("event_time_ms", 1000)} ORDER BY event_time_ms DESC, seq DESC) = 1)"""


def volumes(candles: str, span_ms: int, keys: str = "market") -> str:
    return f"""(
    SELECT {keys}, {floor("event_time_ms", span_ms)} AS t, count(*) AS n,
        sum(candle_acc_trade_volume) AS volume, sum(candle_acc_trade_price) AS notional
    FROM {candles} WHERE event_time_ms IS NOT NULL GROUP BY {keys}, t)"""


def traded_candles(candles: str) -> str:
    return f"(SELECT * FROM {candles} WHERE isfinite(candle_acc_trade_volume) AND candle_acc_trade_volume > 0)"


def spike_events(ticks: str, candles: str) -> str:
    covered_ticks = f"(SELECT * FROM {ticks} WHERE exchange = 'binance' AND event_time_ms IS NOT NULL AND price IS NOT NULL)"
    return f"""
    SELECT 'spike_ticker_10s' AS event_type, exchange, market, asset,
        epoch_ms(t) AS window_start, epoch_ms(t + 10000) AS window_end, first_price, last_price, min_price, max_price,
        {rounded_percent("r")} AS pct_10s_round, {direction("r")} AS direction, abs(r) AS abs_return_10s,
        spread AS range_10s, coalesce(volume, 0) AS vol_10s, coalesce(notional, 0) AS notional_10s
    FROM {bars(covered_ticks, keys="exchange, market, asset")}
    LEFT JOIN {volumes(candles, 10_000, "exchange, market, asset")} USING (exchange, market, asset, t)
    WHERE abs(r) >= 0.001 OR spread >= 0.001"""


def spike_decisions(ticks: str, candles: str) -> str:
    return f"""
    SELECT p.asset, p.market, epoch_ms(b.t) AS minute_ts,
        epoch_ms(p.t) AS window_start, epoch_ms(p.t + 10000) AS window_end, first_price, last_price,
        r AS return_10s, abs(r) AS abs_return_10s, {rounded_percent("r")} AS pct_10s_round,
        {direction("r")} AS direction, abs(r) >= 0.003 AS price_spike,
        epoch_ms(v.t) AS candle_window_start, epoch_ms(v.t + 10000) AS candle_window_end,
        v.volume AS vol_10s, v.notional AS notional_10s,
        coalesce(b.volume, 0) AS baseline_vol_1m, coalesce(b.notional, 0) AS baseline_notional_1m,
        baseline_vol_1m > 0 AND vol_10s >= baseline_vol_1m * 0.3 AS volume_confirm,
        price_spike AND volume_confirm AS is_spike
    FROM {bars(ticks, keys="asset, market")} p
    JOIN {volumes(candles, 60_000, "asset, market")} b
        ON b.asset = p.asset AND b.market = p.market AND b.t = {floor("p.t", 60_000)}
    JOIN {volumes(candles, 10_000, "asset, market")} v
        ON v.asset = p.asset AND v.market = p.market AND b.t = {floor("v.t", 60_000)}"""


def return_gaps(ticks: str) -> str:
    return f"""
    WITH moves AS {returns(ticks, keys="exchange, asset")}
    SELECT asset, epoch_ms(t) AS minute_ts, u.r AS upbit_ret_1m, b.r AS binance_ret_1m,
        (u.r - b.r) * 100 AS ret_gap_pp, u.close_price AS upbit_close, b.close_price AS binance_close
    FROM moves u JOIN moves b USING (asset, t) WHERE u.exchange = 'upbit' AND b.exchange = 'binance'"""


def _json_string(key: str) -> str:
    return f"CASE WHEN json_type(m, '$.{key}') = 'VARCHAR' THEN m ->> '$.{key}' END"


def _json_decimal(key: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match(m ->> '$.{key}', '{pattern}') THEN (m ->> '$.{key}')::DOUBLE END"


def _json_integer(key: str) -> str:
    return f"CASE WHEN regexp_full_match(m ->> '$.{key}', '[+-]?[0-9]+') THEN (m ->> '$.{key}')::BIGINT END"


def _has_json_keys(*keys: str) -> str:
    return " AND ".join(f"json_type(m, '$.{key}') IS NOT NULL" for key in keys)


def _route_frames(
    frames: str,
    ticker_type: str,
    candle_type: str,
    has_ticker_keys: str,
    has_candle_keys: str,
    is_valid_candle: str,
) -> str:
    return f"""(
    SELECT *,
        CASE WHEN m IS NULL THEN 'unreadable' WHEN message_type = '{ticker_type}' THEN 'ticker'
            WHEN message_type = '{candle_type}' THEN 'candle' ELSE 'ignored' END AS route,
        CASE WHEN route = 'unreadable' THEN 'not_object'
            WHEN route = 'ignored' THEN NULL
            WHEN NOT if(route = 'ticker', {has_ticker_keys}, {has_candle_keys}) THEN 'missing_field'
            WHEN market IS NULL OR event_time_ms IS NULL THEN 'bad_value'
            WHEN route = 'ticker' AND price + acc_vol_24h + signed_change_rate IS NULL THEN 'bad_value'
            WHEN route = 'candle' AND NOT ({is_valid_candle}) THEN 'bad_value' END AS reason
    FROM {frames})"""


UPBIT_FRAMES = _route_frames(
    f"""(
    SELECT 'upbit' AS exchange, seq, received_at, octet_length(payload) AS payload_bytes, m,
        {_json_string("type")} AS message_type, {_json_string("code")} AS symbol, message_type AS candle_type,
        CASE WHEN contains(symbol, '-') THEN symbol END AS market, string_split(market, '-')[1] AS quote,
        string_split(market, '-')[2] AS base, string_split(market, '-')[2] AS candle_asset,
        {_json_integer("timestamp")} AS event_time_ms, {_json_decimal("trade_price")} AS price,
        {_json_decimal("acc_trade_volume_24h")} AS acc_vol_24h, {_json_decimal("signed_change_rate")} AS signed_change_rate,
        {", ".join(f"{json_number(name)} AS {name}" for name in CANDLE_VALUE_COLUMNS)}
    FROM (SELECT *, {json_object("try(decode(payload))")} AS m FROM upbit_frames))""",
    "ticker",
    "candle.1s",
    _has_json_keys(
        "code", "timestamp", "trade_price", "acc_trade_volume_24h", "signed_change_rate"
    ),
    _has_json_keys("code", "timestamp", *CANDLE_VALUE_COLUMNS),
    "true",
)

BINANCE_FRAMES = _route_frames(
    f"""(
    SELECT 'binance' AS exchange, seq, received_at, strlen(payload) AS payload_bytes, m,
        {_json_string("e")} AS message_type, {_json_string("s")} AS symbol, 'kline.' || {_json_string("k.i")} AS candle_type,
        CASE WHEN right(symbol, 4) IN ('USDT', 'USDC') THEN right(symbol, 4) ELSE 'UNKNOWN' END AS quote,
        if(quote = 'UNKNOWN', symbol, left(symbol, length(symbol) - 4)) AS base, quote || '-' || base AS market,
        replace(symbol, 'USDT', '') AS candle_asset, {_json_integer("E")} AS event_time_ms, {_json_decimal("c")} AS price,
        {_json_decimal("v")} AS acc_vol_24h, {_json_decimal("P")} / 100 AS signed_change_rate,
        {", ".join(f"{_json_decimal('k.' + key)} AS {name}" for key, name in zip("ohlcvq", CANDLE_VALUE_COLUMNS))}
    FROM (
        SELECT *, if(json_type(whole, '$.data') IS NULL, whole, {json_object("json_extract(whole, '$.data')")}) AS m
        FROM (SELECT *, {json_object("payload")} AS whole FROM binance_frames)))""",
    "24hrTicker",
    "kline",
    _has_json_keys("s", "E", "c", "v", "P"),
    _has_json_keys("s", "E", *(f"k.{key}" for key in "iohlcvq")),
    f"candle_type IS NOT NULL AND {' + '.join(CANDLE_VALUE_COLUMNS)} IS NOT NULL",
)

FRAMES = (
    f"(SELECT * FROM {UPBIT_FRAMES} UNION ALL BY NAME SELECT * FROM {BINANCE_FRAMES})"
)
