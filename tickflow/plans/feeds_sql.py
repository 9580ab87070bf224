"""DuckDB reference queries that compute the exact expected results of the jobs in ``feeds``."""

from tickflow.plans import common_sql as sql
from tickflow.plans.common_sql import (
    FRAMES,
    ORDER_BY_EVENT,
    VALID_TICKS,
    finite_or_null,
    floor,
)

_FEEDS = """(
SELECT 'ticker' AS feed, seq, exchange, market, event_time_ms, epoch_us(received_at) AS arrival FROM ticks
UNION SELECT 'candle', seq, exchange, market, event_time_ms, epoch_us(received_at) FROM candles)"""

FRAME_QUARANTINE = f"""
SELECT exchange, seq, make_timestamp(epoch_us(received_at)) AS received_at, reason, payload_bytes
FROM {FRAMES} WHERE reason IS NOT NULL"""

FRAME_ROUTING_COUNTS = f"""
SELECT exchange, epoch_ms({floor("epoch_us(received_at) // 1000", 60_000)}) AS minute_ts, route, message_type,
    count(*) AS n_frames, sum(payload_bytes)::BIGINT AS total_bytes
FROM {FRAMES} GROUP BY ALL"""

SYMBOL_MAPPING = f"""
SELECT exchange, symbol, quote, base, market, base AS ticker_asset, candle_asset,
    base = candle_asset AS assets_agree, count(*) AS n_frames
FROM {FRAMES} WHERE symbol IS NOT NULL GROUP BY ALL"""

_STAMP = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)"

MINUTE_STAMP_AUDIT = f"""
SELECT seq, market, minute_text,
    CASE WHEN regexp_full_match(minute_text, '{_STAMP}') THEN
        TRY_CAST(minute_text[:19] AS TIMESTAMP) - to_minutes(if(minute_text[20] = 'Z', 0,
            (minute_text[20] || '1')::INT * (minute_text[21:22]::INT * 60 + minute_text[24:25]::INT)))
    END AS parsed_minute,
    epoch_ms({floor("event_time_ms", 60_000)}) AS expected_minute,
    CASE WHEN minute_text IS NULL THEN 'missing' WHEN parsed_minute IS NULL THEN 'unparsable'
        WHEN parsed_minute <> expected_minute THEN 'mismatch' END AS problem
FROM {sql.TICKER_MESSAGES} WHERE event_time_ms IS NOT NULL AND problem IS NOT NULL"""

LATE_MESSAGE_AUDIT = f"""
WITH clocked AS (
    SELECT *, {floor("event_time_ms", 10_000)} AS t,
        max(event_time_ms) OVER (
            PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM {_FEEDS} WHERE event_time_ms IS NOT NULL),
judged AS (
    SELECT *, t + 10000 <= clock - lateness_s * 1000 AS late
    FROM (SELECT *, unnest([30, 120, 600]) AS lateness_s FROM clocked))
SELECT feed, exchange, lateness_s, count(*) AS n_messages, count(*) FILTER (late) AS n_late,
    count(DISTINCT (market, t)) FILTER (late) AS n_windows_hit
FROM judged GROUP BY ALL"""

EXCHANGE_OUTAGES = f"""
WITH messages AS (SELECT * FROM {_FEEDS} WHERE exchange IS NOT NULL),
gaps AS (
    SELECT feed, exchange, lag(arrival) OVER (PARTITION BY feed, exchange ORDER BY arrival) AS since, arrival AS till
    FROM messages QUALIFY till - since > 30000000)
SELECT feed, exchange, make_timestamp(since) AS silent_from, make_timestamp(till) AS silent_until,
    (till - since) // 1000 AS silent_ms,
    (SELECT count(*) FROM messages m
     WHERE m.feed = g.feed AND m.exchange = g.exchange AND event_time_ms * 1000 > since AND event_time_ms * 1000 < till
    ) AS n_delivered_later
FROM gaps g"""

CANDLE_VALIDATION = f"""
WITH checked AS (
    SELECT DISTINCT seq, exchange, market, asset, event_time_ms,
        {finite_or_null("opening_price")} AS o, {finite_or_null("high_price")} AS h, {finite_or_null("low_price")} AS l,
        {finite_or_null("trade_price")} AS c, {finite_or_null("candle_acc_trade_volume")} AS v, {finite_or_null("candle_acc_trade_price")} AS q
    FROM candles)
SELECT * FROM (
    SELECT seq, unnest([
        CASE WHEN exchange IS NULL OR market IS NULL OR asset IS NULL OR event_time_ms IS NULL THEN 'missing_key' END,
        CASE WHEN o + h + l + c + v + q IS NULL THEN 'missing_value' END,
        CASE WHEN o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'bad_price' END,
        CASE WHEN h < l OR h < o OR h < c OR l > o OR l > c THEN 'bad_range' END,
        CASE WHEN v < 0 OR q < 0 THEN 'negative_amount' END,
        CASE WHEN v > 0 AND (q / v < 0.99 * l OR q / v > 1.01 * h) THEN 'bad_notional' END]) AS rule_name, market
    FROM checked)
WHERE rule_name IS NOT NULL"""

BAD_TICK_DETECTION = f"""
SELECT seq, market, event_time_ms, price, median(price) OVER around AS neighbour_median,
    price / neighbour_median - 1 AS deviation
FROM {VALID_TICKS}
WINDOW around AS (PARTITION BY market {ORDER_BY_EVENT} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(price) OVER around >= 4 AND abs(deviation) > 0.02"""

FROZEN_PRICE_RUNS = f"""
SELECT market, first(seq {ORDER_BY_EVENT}) AS first_seq, min(event_time_ms) AS start_ms, max(event_time_ms) AS end_ms,
    price, count(*) AS n_ticks
FROM (
    SELECT *, row_number() OVER (PARTITION BY market {ORDER_BY_EVENT})
        - row_number() OVER (PARTITION BY market, price {ORDER_BY_EVENT}) AS run
    FROM {VALID_TICKS})
GROUP BY market, price, run HAVING n_ticks >= 5 AND end_ms - start_ms >= 60000"""

_PRICED_CANDLES = (
    f"(SELECT DISTINCT *, trade_price AS price FROM candles WHERE {sql.IS_VALID_TICK})"
)

TICK_CANDLE_RECONCILIATION = f"""
SELECT market, epoch_ms(t) AS minute_ts, coalesce(a.n_ticks, 0) AS n_ticks, coalesce(b.n_ticks, 0) AS n_candles,
    a.last_price AS tick_close, b.last_price AS candle_close, tick_close / candle_close - 1 AS close_diff,
    CASE WHEN candle_close IS NULL THEN 'ticks_only' WHEN tick_close IS NULL THEN 'candles_only'
        WHEN abs(close_diff) >= 0.003 THEN 'differs' ELSE 'agrees' END AS status
FROM {sql.bars(VALID_TICKS, 60_000)} a FULL JOIN {sql.bars(_PRICED_CANDLES, 60_000)} b USING (market, t)"""
