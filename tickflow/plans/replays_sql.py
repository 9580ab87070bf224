"""DuckDB reference queries that compute the expected final results of the jobs in ``replays``."""

from tickflow.plans import common_sql as sql
from tickflow.plans.common_sql import (
    CANDLE_MESSAGES,
    ORDER_BY_EVENT,
    VALID_TICKER_MESSAGES,
    TICKER_MESSAGES,
    floor,
)
from tickflow.sources.schemas import CANDLE_VALUE_COLUMNS, TICKER_VALUE_COLUMNS

_MINUTE = floor("event_time_ms", 60_000)


def _ingest_query(frames: str) -> str:
    def select_for_route(route: str, *columns: str) -> str:
        return ", ".join(
            f"CASE WHEN route = '{route}' THEN {column} END AS {column}"
            for column in columns
        )

    return f"""
    SELECT seq, if(route = 'ticker', 'market-ticker', 'market-candle-1s') AS topic, exchange, market,
        if(route = 'ticker', base, candle_asset) AS asset, event_time_ms,
        {select_for_route("ticker", *TICKER_VALUE_COLUMNS, "event_time", "minute_ts")}, {select_for_route("candle", "candle_type", *CANDLE_VALUE_COLUMNS)}
    FROM (SELECT *, {sql.iso_timestamp("event_time_ms")} AS event_time, {sql.iso_timestamp(_MINUTE)} AS minute_ts FROM {frames})
    WHERE route IN ('ticker', 'candle') AND reason IS NULL"""


UPBIT_FEED_INGEST = _ingest_query(sql.UPBIT_FRAMES)

BINANCE_FEED_INGEST = _ingest_query(sql.BINANCE_FRAMES)

TICKER_DECODE_STREAM = f"""
SELECT seq, market_key, exchange, market, asset, price, acc_vol_24h, signed_change_rate, event_time_ms,
    epoch_ms(event_time_ms) AS event_ts, epoch_ms({_MINUTE}) AS minute_ts,
    event_time_ms IS NOT NULL AND price IS NOT NULL AS usable
FROM {TICKER_MESSAGES}"""

CANDLE_DECODE_STREAM = f"""
SELECT seq, exchange, candle_type, market, asset, {sql.CANDLE_COLUMNS}, epoch_ms(event_time_ms) AS event_ts
FROM {CANDLE_MESSAGES} WHERE event_time_ms IS NOT NULL"""

TICK_DEDUP_STREAM = f"""
SELECT DISTINCT exchange, market, asset, event_time_ms, price, acc_vol_24h, signed_change_rate
FROM {TICKER_MESSAGES} WHERE market IS NOT NULL AND event_time_ms IS NOT NULL"""

SPIKE_DECISION_STREAM = sql.spike_decisions(TICKER_MESSAGES, CANDLE_MESSAGES)

SPIKE_EVENTS_STREAM = sql.spike_events(TICKER_MESSAGES, CANDLE_MESSAGES)

SPIKE_TOPICS_STREAM = f"""
WITH candidates AS (
    SELECT * FROM {sql.bars(TICKER_MESSAGES, keys="asset, market")}
    WHERE abs(r) >= 0.003 AND asset IS NOT NULL AND market IS NOT NULL AND t IS NOT NULL),
minutes AS (
    SELECT asset, market, {floor("t", 60_000)} AS m, sum(volume) > 0 AND max(volume) >= sum(volume) * 0.3 AS confirms
    FROM {sql.volumes(CANDLE_MESSAGES, 10_000, "asset, market")} GROUP BY ALL)
SELECT 'events.spike_candidate' AS topic, asset, market, epoch_ms(t) AS window_start, r AS return_10s,
    'candidate' AS status
FROM candidates
UNION ALL
SELECT 'events.spike_decision', asset, market, epoch_ms(t), r, if(confirms, 'confirmed', 'cancelled')
FROM (SELECT *, {floor("t", 60_000)} AS m FROM candidates) LEFT JOIN minutes USING (asset, market, m)"""

RETURN_GAP_STREAM = sql.return_gaps(TICKER_MESSAGES)

RAW_FEEDS_TO_RETURN_GAP = sql.return_gaps(
    f"(SELECT *, base AS asset FROM {sql.FRAMES} WHERE route = 'ticker' AND reason IS NULL)"
)

MINUTE_CLOSE_UPSERT_STREAM = f"""
SELECT exchange, asset, epoch_ms({_MINUTE}) AS minute_ts,
    last(price {ORDER_BY_EVENT}) AS close_price, max(event_time_ms) AS close_time_ms
FROM {TICKER_MESSAGES} WHERE exchange IS NOT NULL AND asset IS NOT NULL AND event_time_ms IS NOT NULL
GROUP BY ALL"""

LATEST_QUOTE_STREAM = f"""
SELECT market, seq, exchange, price, acc_vol_24h, signed_change_rate, event_time_ms,
    count(*) OVER (PARTITION BY market) AS n_messages
FROM {VALID_TICKER_MESSAGES} QUALIFY row_number() OVER (PARTITION BY market ORDER BY event_time_ms DESC, seq DESC) = 1"""

ON_TIME_BARS_STREAM = f"""
SELECT market, epoch_ms(t) AS window_start, n_ticks, first_price, last_price, r AS return_10s
FROM {sql.bars(sql.on_time_ticks(VALID_TICKER_MESSAGES))}"""

FINAL_VOLUME_BARS_STREAM = f"""
SELECT market, epoch_ms(t) AS window_start, kept.n AS n_seconds, sent.n - kept.n AS n_replaced,
    coalesce(kept.volume, 0) AS vol_10s, coalesce(kept.notional, 0) AS notional_10s,
    CASE WHEN vol_10s > 0 THEN notional_10s / vol_10s END AS vwap
FROM {sql.volumes(sql.final_candles(CANDLE_MESSAGES), 10_000)} kept
JOIN {sql.volumes(CANDLE_MESSAGES, 10_000)} sent USING (market, t)"""

SLIDING_SHOCK_STREAM = f"""
SELECT market, epoch_ms(t) AS window_start, epoch_ms(t + 60000) AS window_end,
    first(price {ORDER_BY_EVENT}) AS first_price, last(price {ORDER_BY_EVENT}) AS last_price,
    (last_price - first_price) / first_price AS return_60s, (max(price) - min(price)) / min(price) AS range_60s,
    count(*) AS n_ticks
FROM (SELECT *, {floor("event_time_ms", 10_000)} - unnest(range(6)) * 10000 AS t FROM {VALID_TICKER_MESSAGES})
GROUP BY market, t HAVING abs(return_60s) >= 0.005 OR range_60s >= 0.005"""

BUSIEST_MARKETS_STREAM = f"""
SELECT period_start, market, (sum(n) OVER (PARTITION BY period_start))::BIGINT AS n_total, n AS approx_messages
FROM (
    SELECT epoch_ms({floor("epoch_us(received_at) // 1000", 600_000)}) AS period_start, decode(msg_key) AS market,
        count(*) AS n
    FROM ticker_log WHERE msg_key IS NOT NULL GROUP BY ALL)
QUALIFY n * 50 >= n_total"""

ALERT_COOLDOWN_STREAM = f"""
WITH RECURSIVE spikes AS (
    SELECT market, t, r, row_number() OVER (PARTITION BY market ORDER BY t) AS i FROM {sql.spikes(VALID_TICKER_MESSAGES)}),
walk AS (
    SELECT *, t AS alerted FROM spikes WHERE i = 1
    UNION ALL
    SELECT s.*, if(s.t - alerted >= 300000, s.t, alerted)
    FROM walk w JOIN spikes s ON s.market = w.market AND s.i = w.i + 1)
SELECT market, epoch_ms(t) AS window_start, r AS return_10s, row_number() OVER alerts AS alert_number,
    i - lag(i, 1, 0) OVER alerts - 1 AS n_suppressed_before
FROM walk WHERE t = alerted WINDOW alerts AS (PARTITION BY market ORDER BY t)"""

CROSS_EXCHANGE_SPIKE_STREAM = f"""
WITH spikes AS {sql.spikes(VALID_TICKER_MESSAGES)},
u AS (SELECT market[5:] AS asset, t, r FROM spikes WHERE starts_with(market, 'KRW-')),
b AS (SELECT market[6:] AS asset, t, r FROM spikes WHERE starts_with(market, 'USDT-'))
SELECT coalesce(u.asset, b.asset) AS asset, epoch_ms(u.t) AS upbit_window_start,
    epoch_ms(b.t) AS binance_window_start, u.r AS upbit_return, b.r AS binance_return,
    CASE WHEN u.t < b.t THEN 'upbit' WHEN u.t > b.t THEN 'binance' WHEN u.t = b.t THEN 'same' ELSE 'local' END
        AS first_mover
FROM u FULL JOIN b ON u.asset = b.asset AND sign(u.r) = sign(b.r) AND abs(u.t - b.t) <= 30000"""

SILENT_MARKET_STREAM = f"""
SELECT market, t AS last_seen_ms, lead(t) OVER (PARTITION BY market ORDER BY t) AS resumed_ms,
    coalesce(resumed_ms, max(t) OVER ()) - t AS silent_ms
FROM (SELECT DISTINCT market, event_time_ms AS t FROM {TICKER_MESSAGES} WHERE market IS NOT NULL AND t IS NOT NULL)
QUALIFY silent_ms > 60000"""

_IS_NAMED = "exchange IS NOT NULL AND asset IS NOT NULL AND market IS NOT NULL"
_NAMED_CANDLES = f"(SELECT * FROM {CANDLE_MESSAGES} WHERE {_IS_NAMED})"

SHOCK_DIGEST_STREAM = f"""
WITH used AS (SELECT * FROM {VALID_TICKER_MESSAGES} WHERE {_IS_NAMED}),
minutes AS (
    SELECT asset, market, {floor("t", 60_000)} AS m, sum(volume) > 0 AND max(volume) >= sum(volume) * 0.3 AS confirms
    FROM {sql.volumes(_NAMED_CANDLES, 10_000, "asset, market")} GROUP BY ALL),
findings AS (
    SELECT asset, market, {floor("t", 60_000)} AS m, true AS is_event
    FROM {sql.bars("used", keys="exchange, asset, market")} WHERE exchange = 'binance' AND spread >= 0.001
    UNION ALL
    SELECT asset, market, {floor("t", 60_000)}, false
    FROM {sql.bars("used", keys="asset, market")} WHERE abs(r) >= 0.003),
counts AS (
    SELECT asset, epoch_ms(m) AS minute_ts, count(*) FILTER (is_event) AS n_events,
        count(*) FILTER (NOT is_event) AS n_candidates, count(*) FILTER (NOT is_event AND confirms) AS n_confirmed
    FROM findings LEFT JOIN minutes USING (asset, market, m) GROUP BY ALL)
SELECT counts.*, ret_gap_pp FROM counts LEFT JOIN ({sql.return_gaps("used")}) USING (asset, minute_ts)"""

PROVISIONAL_SPIKE_STREAM = f"""
WITH ends AS (
    SELECT *, (min(tick) OVER arrived).price AS first_price, (max(tick) OVER arrived).price AS last_price
    FROM (
        SELECT *, {floor("event_time_ms", 10_000)} AS t, struct_pack(event_time_ms, seq, price) AS tick
        FROM {VALID_TICKER_MESSAGES})
    WINDOW arrived AS (PARTITION BY market, t ORDER BY seq)),
states AS (
    SELECT *, (last_price - first_price) / first_price AS r,
        CASE WHEN r >= 0.003 THEN 'UP' WHEN r <= -0.003 THEN 'DOWN' ELSE 'NONE' END AS new_state
    FROM ends)
SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at, market, epoch_ms(t) AS window_start,
    row_number() OVER (PARTITION BY market, t ORDER BY seq) AS revision, old_state, new_state, r AS running_return
FROM (SELECT *, lag(new_state, 1, 'NONE') OVER (PARTITION BY market, t ORDER BY seq) AS old_state FROM states)
WHERE old_state <> new_state"""
