"""DuckDB reference queries that reproduce the exact results of the jobs in ``tables``."""

from tickflow.plans import common_sql as sql
from tickflow.plans.common_sql import (
    CANDLE_COLUMNS,
    ORDER_BY_EVENT,
    VALID_TICKS,
    finite_or_null,
    floor,
)

WATCHLIST_TICKS = """
SELECT seq, exchange, market, asset, price, event_time_ms
FROM ticks SEMI JOIN (
    SELECT exchange, upper(symbol) AS s,
        CASE WHEN exchange = 'upbit' THEN symbol
            WHEN exchange = 'binance' AND right(s, 4) IN ('USDT', 'USDC') THEN right(s, 4) || '-' || s[:-5]
            WHEN exchange = 'binance' THEN 'UNKNOWN-' || s END AS market
    FROM watchlist) USING (exchange, market)"""

TICK_ARCHIVE_MERGE = f"""
SELECT seq, exchange, market, asset, price, acc_vol_24h, signed_change_rate, event_time_ms,
    make_timestamp(epoch_us(received_at)) AS received_at, epoch_ms(event_time_ms)::DATE AS event_date, origin
FROM (
    SELECT DISTINCT *, 'archive' AS origin FROM ticks
    UNION ALL BY NAME
    SELECT *, 'log' AS origin FROM {sql.TICKER_MESSAGES} ANTI JOIN ticks USING (seq)
    WHERE market IS NOT NULL AND event_time_ms IS NOT NULL)"""

_ALL_CANDLES = f"""(
SELECT * FROM candles UNION ALL BY NAME SELECT * FROM {sql.CANDLE_MESSAGES} ANTI JOIN candles USING (seq))"""

FINAL_CANDLE_UPSERT = f"""
SELECT market, epoch_ms({floor("event_time_ms", 1000)}) AS second_ts, seq, exchange, {CANDLE_COLUMNS}
FROM {sql.final_candles(_ALL_CANDLES)}"""

MINUTE_CLOSE_REFRESH = f"""
SELECT market, epoch_ms({floor("event_time_ms", 60_000)}) AS minute_ts,
    last(price {ORDER_BY_EVENT}) FILTER (NOT is_new) AS old_close, last(price {ORDER_BY_EVENT}) AS new_close,
    if(old_close IS NULL, 'insert', 'update') AS change_type
FROM (
    SELECT *, false AS is_new FROM {VALID_TICKS}
    UNION ALL BY NAME SELECT *, true AS is_new FROM {sql.VALID_TICKER_MESSAGES} ANTI JOIN ticks USING (seq))
GROUP BY market, minute_ts HAVING last(is_new {ORDER_BY_EVENT})"""

_FINITE_TICKS = (
    "(SELECT DISTINCT * FROM ticks WHERE event_time_ms IS NOT NULL AND isfinite(price))"
)

TICKER_BARS_10S = f"""
SELECT exchange, asset, market, epoch_ms(t) AS window_start, epoch_ms(t + 10000) AS window_end,
    first_price, last_price, min_price, max_price, n_ticks, r AS return_10s, spread AS range_10s,
    {sql.direction("r")} AS direction, abs(r) >= 0.003 AS price_spike
FROM {sql.bars(_FINITE_TICKS, keys="exchange, asset, market")}"""

CANDLE_BARS_10S = f"""
WITH messages AS (
    SELECT *, {floor("event_time_ms", 10_000)} AS t, {floor("event_time_ms", 60_000)} AS m,
        {finite_or_null("candle_acc_trade_volume")} AS v, {finite_or_null("candle_acc_trade_price")} AS q,
        row_number() OVER (
            PARTITION BY asset, market, {floor("event_time_ms", 1000)} ORDER BY event_time_ms DESC, seq DESC) AS age
    FROM (SELECT DISTINCT * FROM candles)),
minutes AS (
    SELECT asset, market, m, coalesce(sum(v), 0) AS baseline_vol_1m, coalesce(sum(q), 0) AS baseline_notional_1m
    FROM messages GROUP BY ALL)
SELECT asset, market, epoch_ms(t) AS window_start, count(*) AS n_messages, sum(v) AS vol_10s, sum(q) AS notional_10s,
    baseline_vol_1m, baseline_notional_1m, baseline_vol_1m > 0 AND vol_10s >= baseline_vol_1m * 0.3 AS volume_confirm,
    sum(v) FILTER (age = 1) AS final_vol_10s
FROM messages JOIN minutes USING (asset, market, m)
GROUP BY asset, market, t, baseline_vol_1m, baseline_notional_1m"""

MINUTE_RETURNS = f"""
SELECT exchange, asset, epoch_ms(t) AS minute_ts, close_price, prev_close, r AS ret_1m
FROM {sql.returns(f"(SELECT * REPLACE ({finite_or_null('price')} AS price) FROM ticks)", keys="exchange, asset")}"""

OHLCV_ROLLUP = f"""
SELECT market, bar_seconds, epoch_ms({floor("event_time_ms", "bar_seconds * 1000")}) AS bar_start,
    first(opening_price {ORDER_BY_EVENT}) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    last(trade_price {ORDER_BY_EVENT}) AS close_price, sum(candle_acc_trade_volume) AS volume,
    sum(candle_acc_trade_price) AS notional, {sql.safe_divide("notional", "volume")} AS vwap, count(*) AS n_seconds
FROM (
    SELECT *, unnest([60, 300, 3600]) AS bar_seconds FROM {sql.final_candles()}
    WHERE isfinite({CANDLE_COLUMNS.replace(",", " +")})
        AND least(opening_price, high_price, low_price, trade_price) > 0
        AND least(candle_acc_trade_volume, candle_acc_trade_price) >= 0)
GROUP BY market, bar_seconds, bar_start"""

MARKET_DAY_SUMMARY = f"""
SELECT market, epoch_ms(event_time_ms)::DATE AS trade_date, count(*) AS n_ticks,
    first(price {ORDER_BY_EVENT}) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price {ORDER_BY_EVENT}) AS close_price,
    last(acc_vol_24h {ORDER_BY_EVENT}) FILTER (isfinite(acc_vol_24h)) AS acc_vol_24h,
    last(signed_change_rate {ORDER_BY_EVENT}) FILTER (isfinite(signed_change_rate)) AS signed_change_rate
FROM {VALID_TICKS} GROUP BY market, trade_date"""

FILLED_MINUTE_CLOSES = f"""
WITH closes AS {sql.bars(VALID_TICKS, 60_000)}
SELECT market, epoch_ms(t + age * 60000) AS minute_ts, arg_min(last_price, age) AS close_price,
    min(age)::INT AS age_minutes
FROM (SELECT *, unnest(range(11)) AS age FROM closes)
WHERE t + age * 60000 <= (SELECT max(t) FROM closes) GROUP BY market, minute_ts"""

TICK_ARCHIVE_RETENTION = f"""
WITH aged AS (
    SELECT DISTINCT ON (seq) *,
        coalesce(event_time_ms < (SELECT {floor("max(epoch_ms(received_at))", 86_400_000)} FROM ticks), false) AS is_old
    FROM ticks),
defining AS (
    SELECT unnest([
        first(seq {ORDER_BY_EVENT}), last(seq {ORDER_BY_EVENT}),
        first(seq ORDER BY price, event_time_ms, seq), first(seq ORDER BY price DESC, event_time_ms, seq)]) AS seq
    FROM aged WHERE is_old AND isfinite(price) GROUP BY exchange, asset, market, {floor("event_time_ms", 10_000)})
SELECT seq, exchange, market, asset, price, acc_vol_24h, signed_change_rate, event_time_ms,
    make_timestamp(epoch_us(received_at)) AS received_at, if(is_old, 'thinned', 'full') AS tier
FROM aged WHERE NOT is_old OR seq IN (SELECT seq FROM defining)"""
