"""DuckDB reference queries that reproduce the exact results of the jobs in ``shocks``."""

from tickflow.plans import common_sql as sql
from tickflow.plans.common_sql import VALID_TICKS, finite_or_null, floor
from tickflow.plans.feeds_sql import BAD_TICK_DETECTION

_BARS, _SPIKES = sql.bars(), sql.spikes()
_ON_EXCHANGES = f"(SELECT * FROM {VALID_TICKS} WHERE exchange IS NOT NULL)"
_FINAL_TRADES = sql.traded_candles(sql.final_candles())
_TICKS = f"(SELECT * REPLACE ({finite_or_null('price')} AS price) FROM ticks)"
_CANDLES = f"""(
SELECT DISTINCT * REPLACE ({finite_or_null("candle_acc_trade_volume")} AS candle_acc_trade_volume,
    {finite_or_null("candle_acc_trade_price")} AS candle_acc_trade_price) FROM candles)"""


def _spikes_with_volume(candles: str) -> str:
    return f"""(
    SELECT s.*, coalesce(w.volume, 0) AS vol_10s, coalesce(m.volume, 0) AS baseline_vol_1m
    FROM {_SPIKES} s
    LEFT JOIN {sql.volumes(candles, 10_000)} w ON w.market = s.market AND w.t = s.t
    LEFT JOIN {sql.volumes(candles, 60_000)} m ON m.market = s.market AND m.t = {floor("s.t", 60_000)})"""


SPIKE_EVENTS = sql.spike_events(_TICKS, _CANDLES)

SPIKE_DECISION = sql.spike_decisions(_TICKS, _CANDLES)

RETURN_GAP = sql.return_gaps(_TICKS)

_ON_BINANCE = "(SELECT * FROM ticks WHERE exchange = 'binance' AND event_time_ms IS NOT NULL AND isfinite(price))"

LATEST_SPIKES = f"""
SELECT (row_number() OVER (ORDER BY t DESC, market NULLS LAST, asset NULLS LAST))::INT AS list_position,
    market, asset, epoch_ms(t) AS window_start, first_price, last_price, r AS return_10s, spread AS range_10s,
    {sql.direction("r")} AS direction
FROM {sql.bars(_ON_BINANCE, keys="market, asset")}
WHERE abs(r) >= 0.001 OR spread >= 0.001 QUALIFY list_position <= 50"""

SPIKE_DECISION_ALIGNED = f"""
SELECT market, epoch_ms(t) AS window_start, r AS return_10s, vol_10s, baseline_vol_1m,
    baseline_vol_1m > 0 AND vol_10s >= baseline_vol_1m * 0.3 AS is_spike
FROM {_spikes_with_volume(_FINAL_TRADES)}"""

SPIKE_THRESHOLD_SWEEP = f"""
SELECT setting_id, count(t) AS n_windows, count(*) FILTER (fires) AS n_events,
    count(*) FILTER (fires AND NOT by_return) AS n_range_only, count(*) FILTER (fires AND r >= 0) AS n_up,
    count(DISTINCT market) FILTER (fires) AS n_markets
FROM (
    SELECT *, abs(r) >= coalesce(th_return, 0.001) AS by_return,
        by_return OR (coalesce(use_range, true) AND spread >= coalesce(th_range, th_return, 0.001)) AS fires
    FROM detector_settings
    LEFT JOIN {sql.bars(keys="exchange, market")} ON exchange = 'binance' OR NOT coalesce(only_binance, true))
GROUP BY setting_id"""

SPIKE_EPISODES = f"""
WITH marked AS (SELECT *, t - lag(t) OVER (PARTITION BY market ORDER BY t) > 60000 AS opens FROM {_SPIKES})
SELECT market, epoch_ms(min(t)) AS episode_start, epoch_ms(max(t) + 10000) AS episode_end, count(*) AS n_spikes,
    count(*) FILTER (r > 0) AS n_up, max(abs(r)) AS peak_abs_return,
    (arg_max(last_price, t) - arg_min(first_price, t)) / arg_min(first_price, t) AS net_return
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY market ORDER BY t) AS episode FROM marked)
GROUP BY market, episode"""

SPIKE_RATE_ROLLUP = f"""
SELECT CASE grouping(exchange, market, hour_start) WHEN 0 THEN 'market_hour' WHEN 1 THEN 'market'
        WHEN 2 THEN 'exchange_hour' WHEN 3 THEN 'exchange' ELSE 'total' END AS grain,
    exchange, market, hour_start, count(*) AS n_windows, count(*) FILTER (abs(r) >= 0.003) AS n_spikes,
    count(DISTINCT market) FILTER (abs(r) >= 0.003) AS n_spiking_markets, n_spikes / n_windows AS spike_rate,
    max(abs(r)) AS max_abs_return
FROM (SELECT *, epoch_ms({floor("t", 3_600_000)}) AS hour_start FROM {sql.bars(_ON_EXCHANGES, keys="exchange, market")})
GROUP BY GROUPING SETS ((exchange, market, hour_start), (exchange, market), (exchange, hour_start), (exchange), ())
HAVING n_windows > 0"""

ADAPTIVE_SPIKES = f"""
SELECT market, epoch_ms(t) AS window_start, r AS return_10s, count(*) OVER history AS n_history,
    sqrt(avg(r * r) OVER history) AS sigma, r / sigma AS score
FROM {_BARS} WINDOW history AS (PARTITION BY market ORDER BY t RANGE BETWEEN 1800000 PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 20 AND sigma > 0 AND abs(r) >= 0.001 AND abs(score) >= 4"""

MARKET_WIDE_SHOCKS = f"""
SELECT epoch_ms(t) AS window_start, count(*) AS n_active, count(*) FILTER (abs(r) >= 0.003) AS n_spikes,
    count(*) FILTER (r >= 0.003) AS n_up, median(r) AS median_return,
    first(market ORDER BY abs(r) DESC, market) AS top_market, first(r ORDER BY abs(r) DESC, market) AS top_return
FROM {_BARS} GROUP BY t HAVING n_spikes >= 3 AND n_spikes * 10 >= n_active"""

TOP_MOVERS = f"""
SELECT exchange, epoch_ms(t) AS hour_start, if(r > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY exchange, t, r > 0 ORDER BY abs(r) DESC, market))::INT AS place,
    market, first_price, last_price, r AS hour_return
FROM {sql.bars(_ON_EXCHANGES, 3_600_000, "exchange, market")} WHERE r <> 0 QUALIFY place <= 5"""

TRAILING_TICK_SHOCKS = f"""
SELECT seq, market, event_time_ms, price, min(price) OVER recent AS low_before, max(price) OVER recent AS high_before,
    (price - low_before) / low_before AS rise, (price - high_before) / high_before AS fall
FROM {VALID_TICKS}
WINDOW recent AS (PARTITION BY market ORDER BY event_time_ms RANGE BETWEEN 10000 PRECEDING AND 1 PRECEDING)
QUALIFY rise >= 0.003 OR fall <= -0.003"""

VOLUME_SURGES = f"""
SELECT market, epoch_ms(t) AS minute_ts, volume, baseline, volume / baseline AS ratio, r AS price_move
FROM (
    SELECT *, sum(volume) OVER history / 10 AS baseline FROM {sql.volumes(_FINAL_TRADES, 60_000)}
    WINDOW history AS (PARTITION BY market ORDER BY t RANGE BETWEEN 600000 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER history >= 5 AND volume / baseline >= 5)
LEFT JOIN {sql.bars(VALID_TICKS, 60_000)} USING (market, t)"""

LATE_SPIKE_IMPACT = f"""
SELECT market, epoch_ms(t) AS window_start, whole.r AS return_10s, live.r AS on_time_return,
    if(abs(live.r) >= 0.003, if(abs(whole.r) >= 0.003, 'caught', 'false'), 'missed') AS outcome
FROM {_BARS} whole LEFT JOIN {sql.bars(sql.on_time_ticks(VALID_TICKS))} live USING (market, t)
WHERE abs(whole.r) >= 0.003 OR abs(live.r) >= 0.003"""

BAD_TICK_IMPACT = f"""
SELECT market, epoch_ms(t) AS window_start, whole.r AS return_10s, clean.r AS clean_return,
    if(abs(clean.r) >= 0.003, if(abs(whole.r) >= 0.003, 'genuine', 'masked'), 'false') AS outcome
FROM {_BARS} whole
LEFT JOIN {sql.bars(f"(SELECT * FROM {VALID_TICKS} ANTI JOIN ({BAD_TICK_DETECTION}) USING (seq))")} clean USING (market, t)
WHERE abs(whole.r) >= 0.003 OR abs(clean.r) >= 0.003"""

SPIKE_FORWARD_RETURNS = f"""
SELECT s.market, epoch_ms(t) AS window_start, horizon_s, r AS return_10s,
    last(price ORDER BY event_time_ms, seq) AS later_price, (later_price - last_price) / last_price AS forward_return,
    CASE sign(forward_return) * sign(r) WHEN 1 THEN 'continued' WHEN -1 THEN 'reversed' WHEN 0 THEN 'flat'
        ELSE 'unknown' END AS outcome
FROM (SELECT *, unnest([10, 60, 300]) AS horizon_s FROM {_SPIKES}) s
LEFT JOIN {VALID_TICKS} p
    ON p.market = s.market AND event_time_ms >= t + 10000 AND event_time_ms < t + 10000 + horizon_s * 1000
GROUP BY s.market, t, horizon_s, r, last_price"""

VOLUME_CONFIRMATION_BACKTEST = f"""
SELECT ratio_pct, baseline_vol_1m > 0 AND vol_10s * 100 >= baseline_vol_1m * ratio_pct AS confirmed,
    count(*) AS n_spikes, count(*) FILTER (held) AS n_held, n_held / n_spikes AS held_share
FROM (
    SELECT *, unnest([10, 20, 30, 40, 50]) AS ratio_pct, if(r > 0, later > first_price, later < first_price) AS held
    FROM (
        SELECT s.*, last(price ORDER BY event_time_ms, seq) AS later
        FROM {_spikes_with_volume(sql.traded_candles(_CANDLES))} s
        JOIN {VALID_TICKS} p ON p.market = s.market AND event_time_ms >= t AND event_time_ms < t + 70000 GROUP BY ALL))
GROUP BY ratio_pct, confirmed"""

SPIKE_RECOVERY_TIME = f"""
SELECT s.market, epoch_ms(t) AS window_start, {sql.direction("r")} AS direction, first_price,
    first(seq ORDER BY event_time_ms, seq) AS recovery_seq, min(event_time_ms) - t - 10000 AS recovery_ms
FROM {_SPIKES} s
LEFT JOIN {VALID_TICKS} p
    ON p.market = s.market AND event_time_ms >= t + 10000 AND if(r > 0, price <= first_price, price >= first_price)
GROUP BY s.market, t, r, first_price"""

_BASE = (
    "CASE WHEN contains(market, '-') THEN market[instr(market, '-') + 1:] END AS base"
)

SPIKE_CONTEXT_TICKS = f"""
SELECT s.market, epoch_ms(t) AS window_start, seq, p.market AS tick_market, event_time_ms - t AS offset_ms, price
FROM (SELECT *, {_BASE} FROM {_SPIKES}) s
JOIN (SELECT *, {_BASE} FROM {VALID_TICKS}) p
    ON p.base = s.base AND event_time_ms >= t - 30000 AND event_time_ms < t + 40000"""

SPIKE_TRADE_BACKTEST = f"""
WITH RECURSIVE numbered AS (SELECT *, row_number() OVER (PARTITION BY market {sql.ORDER_BY_EVENT}) AS n FROM {VALID_TICKS}),
entries AS (
    SELECT market, t, if(r > 0, 1, -1) AS side, n AS entry_n, seq AS entry_seq, price AS entry_price,
        event_time_ms AS entry_ms
    FROM {_SPIKES} JOIN numbered USING (market) WHERE event_time_ms >= t + 10000
    QUALIFY row_number() OVER (PARTITION BY market, t ORDER BY n) = 1),
exits AS (
    SELECT market, t, n AS exit_n, seq AS exit_seq, price AS exit_price,
        side * (price - entry_price) / entry_price AS gain,
        CASE WHEN gain >= 0.003 THEN 'target' WHEN gain <= -0.003 THEN 'stop' ELSE 'timeout' END AS outcome
    FROM entries JOIN numbered USING (market)
    WHERE n > entry_n AND (abs(gain) >= 0.003 OR event_time_ms - entry_ms >= 300000)
    QUALIFY row_number() OVER (PARTITION BY market, t ORDER BY n) = 1),
possible AS (SELECT * FROM entries LEFT JOIN exits USING (market, t)),
taken AS (
    SELECT market, min(t) AS t FROM possible GROUP BY market
    UNION ALL
    SELECT market, min(later.t) FROM taken JOIN possible held USING (market, t) JOIN possible later USING (market)
    WHERE later.entry_n > held.exit_n GROUP BY market)
SELECT market, epoch_ms(t) AS window_start, side, entry_seq, entry_price, exit_seq, exit_price,
    coalesce(outcome, 'open') AS outcome, gain
FROM taken JOIN possible USING (market, t)"""
