"""DuckDB reference queries that compute the exact expected results of the jobs in ``markets``."""

from tickflow.plans import common_sql as sql
from tickflow.plans.common_sql import ORDER_BY_EVENT, VALID_TICKS, floor


def _filter_by_market_prefix(relation: str, prefix: str) -> str:
    return f"(SELECT *, market[{len(prefix) + 1}:] AS base FROM {relation} WHERE starts_with(market, '{prefix}'))"


def _correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


REALIZED_VOLATILITY = f"""
WITH moves AS (
    SELECT market, t, epoch_ms({floor("t", 3_600_000)}) AS hour_start,
        ln(last_price / lag(last_price) OVER (PARTITION BY market ORDER BY t)) AS x
    FROM {sql.bars()} QUALIFY x IS NOT NULL)
SELECT market, hour_start, count(*) AS n_returns, sum(x * x) AS realized_var,
    pi() / 2 * sum(abs(x) * abs(earlier)) AS bipower_var,
    CASE WHEN realized_var > 0 THEN greatest(0, 1 - bipower_var / realized_var) END AS jump_share
FROM (SELECT *, lag(x) OVER (PARTITION BY market, hour_start ORDER BY t) AS earlier FROM moves)
GROUP BY market, hour_start HAVING n_returns >= 2"""

EWMA_VOLATILITY = f"""
WITH RECURSIVE moves AS (
    SELECT market, t, r, row_number() OVER (PARTITION BY market ORDER BY t) AS i FROM {sql.returns()}),
walk AS (
    SELECT *, r * r AS v, NULL::DOUBLE AS earlier FROM moves WHERE i = 1
    UNION ALL
    SELECT m.*, 0.94 * v + 0.06 * m.r * m.r, v FROM walk w JOIN moves m ON m.market = w.market AND m.i = w.i + 1)
SELECT market, epoch_ms(t) AS minute_ts, r AS ret_1m, sqrt(v) AS volatility, {sql.safe_divide("r", "sqrt(earlier)")} AS score
FROM walk"""

MAX_DRAWDOWN = f"""
WITH falls AS (SELECT *, max(price) OVER (PARTITION BY market {ORDER_BY_EVENT}) AS peak FROM {VALID_TICKS})
SELECT market, (peak - price) / peak AS max_drawdown, peak AS peak_price,
    min(event_time_ms) OVER (PARTITION BY market, peak) AS peak_ms, price AS trough_price, event_time_ms AS trough_ms
FROM falls QUALIFY row_number() OVER (PARTITION BY market ORDER BY max_drawdown DESC, event_time_ms, seq) = 1"""

_PAID = f"""(
    SELECT * FROM {sql.traded_candles(sql.final_candles())}
    WHERE isfinite(low_price + high_price + candle_acc_trade_price) AND candle_acc_trade_price > 0
        AND candle_acc_trade_price / candle_acc_trade_volume BETWEEN 0.99 * low_price AND 1.01 * high_price)"""

PRICE_IMPACT = f"""
SELECT market, epoch_ms({floor("t", 3_600_000)}) AS hour_start, count(*) AS n_minutes, sum(notional) AS notional,
    sum(abs(r)) AS total_abs_return, {sql.safe_divide("sum(notional) * 0.003", "sum(abs(r))")} AS notional_per_spike
FROM {sql.bars(VALID_TICKS, 60_000)} JOIN {sql.volumes(_PAID, 60_000)} USING (market, t) GROUP BY market, hour_start"""

_MEDIAN_RATE = (
    "list_median(if(count(*) % 2 = 0, list_append(list(rate), 1), list(rate)))"
)

STABLECOIN_PEG = f"""
WITH closes AS {sql.bars()},
pairs AS (
    SELECT base, {floor("t", 60_000)} AS minute, a.last_price / b.last_price AS rate
    FROM {_filter_by_market_prefix("closes", "USDT-")} a JOIN {_filter_by_market_prefix("closes", "USDC-")} b USING (base, t))
SELECT epoch_ms(minute) AS minute_ts, count(*) AS n_assets, {_MEDIAN_RATE} AS usdt_per_usdc,
    min(rate) AS min_rate, max(rate) AS max_rate, n_assets > 1 AND abs(usdt_per_usdc - 1) >= 0.003 AS is_depegged
FROM (SELECT minute, {_MEDIAN_RATE} AS rate FROM pairs GROUP BY base, minute)
GROUP BY minute"""

EXCHANGE_PREMIUM_ASOF = f"""
WITH quotes AS (SELECT market, event_time_ms AS t, last(price ORDER BY seq) AS quote FROM {VALID_TICKS} GROUP BY ALL)
SELECT seq, k.base AS asset, event_time_ms, price AS krw_price,
    CASE WHEN event_time_ms - u.t <= 60000 THEN u.quote END AS usdt_price,
    CASE WHEN event_time_ms - x.t <= 60000 THEN x.quote END AS krw_per_usdt,
    price / (usdt_price * krw_per_usdt) AS price_ratio
FROM {_filter_by_market_prefix(VALID_TICKS, "KRW-")} k
ASOF LEFT JOIN {_filter_by_market_prefix("quotes", "USDT-")} u ON u.base = k.base AND event_time_ms >= u.t
ASOF LEFT JOIN (SELECT * FROM quotes WHERE market = 'KRW-USDT') x ON event_time_ms >= x.t
WHERE k.base <> 'USDT'"""

RETURN_GAP_EPISODES = f"""
WITH moves AS {sql.returns()},
wide AS (
    SELECT base, t, (u.r - b.r) * 100 AS gap, t - 60000 * row_number() OVER (PARTITION BY base ORDER BY t) AS run
    FROM {_filter_by_market_prefix("moves", "KRW-")} u JOIN {_filter_by_market_prefix("moves", "USDT-")} b USING (base, t) WHERE abs(gap) >= 0.2)
SELECT base AS asset, epoch_ms(min(t)) AS first_minute, epoch_ms(max(t)) AS last_minute, count(*) AS n_minutes,
    first(gap ORDER BY abs(gap) DESC, t) AS peak_gap_pp, epoch_ms(first(t ORDER BY abs(gap) DESC, t)) AS peak_minute
FROM wide GROUP BY base, run"""

EXCHANGE_LEAD_LAG = f"""
WITH moves AS {sql.returns(VALID_TICKS, 10_000)}
SELECT u.base AS asset, lag_s, count(*) AS n_pairs, {_correlation("u.r", "b.r")} AS correlation
FROM (SELECT *, unnest([-30, -20, -10, 0, 10, 20, 30]) AS lag_s FROM {_filter_by_market_prefix("moves", "KRW-")}) u
JOIN {_filter_by_market_prefix("moves", "USDT-")} b ON b.base = u.base AND b.t = u.t - lag_s * 1000
GROUP BY u.base, lag_s HAVING n_pairs >= 10"""

GAP_REVERSION = f"""
WITH closes AS {sql.bars(VALID_TICKS, 60_000)},
spreads AS (
    SELECT base, t, ln(u.last_price / b.last_price) AS s
    FROM {_filter_by_market_prefix("closes", "KRW-")} u JOIN {_filter_by_market_prefix("closes", "USDT-")} b USING (base, t))
SELECT y.base AS asset, count(*) AS n_pairs, avg(y.s) AS mean_spread,
    CASE WHEN min(x.s) < max(x.s) THEN regr_slope(y.s, x.s) END AS slope,
    CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5) / ln(slope) END AS half_life_minutes
FROM spreads y JOIN spreads x ON x.base = y.base AND x.t = y.t - 60000
GROUP BY y.base HAVING n_pairs >= 10"""

EXCHANGE_VOLUME_SHARE = f"""
SELECT market[instr(market, '-') + 1:] AS asset, epoch_ms(t) AS hour_start,
    coalesce(sum(volume) FILTER (starts_with(market, 'KRW-')), 0) AS upbit_volume,
    coalesce(sum(volume) FILTER (NOT starts_with(market, 'KRW-')), 0) AS binance_volume,
    upbit_volume / (upbit_volume + binance_volume) AS upbit_share
FROM {sql.volumes(sql.traded_candles(sql.final_candles()), 3_600_000)}
WHERE regexp_matches(market, '^(KRW|USDT|USDC)-') GROUP BY 1, 2"""

MARKET_BETA = f"""
WITH moves AS (SELECT *, market[:4] AS quote FROM {sql.returns()} WHERE regexp_matches(market, '^(KRW|USDT)-'))
SELECT market, count(*) AS n_minutes, CASE WHEN min(peer) < max(peer) THEN regr_slope(own, peer) END AS beta,
    {_correlation("own", "peer")} AS correlation
FROM (
    SELECT a.market, a.r AS own, avg(b.r) AS peer
    FROM moves a JOIN moves b ON a.quote = b.quote AND a.t = b.t AND a.market <> b.market GROUP BY a.market, a.t, a.r)
GROUP BY market HAVING n_minutes >= 10"""

CORRELATED_MARKETS = f"""
WITH moves AS {_filter_by_market_prefix(sql.returns(), "USDT-")}
SELECT market,
    (row_number() OVER (PARTITION BY market ORDER BY round(correlation, 12) DESC, other_market))::INT AS place,
    other_market, n_minutes, correlation
FROM (
    SELECT a.market, b.market AS other_market, count(*) AS n_minutes, {_correlation("a.r", "b.r")} AS correlation
    FROM moves a JOIN moves b ON a.t = b.t AND a.market <> b.market GROUP BY a.market, b.market)
WHERE n_minutes >= 10 AND correlation IS NOT NULL QUALIFY place <= 5"""

SHOCK_GROUPS = f"""
WITH RECURSIVE minutes AS (
    SELECT *, count(*) OVER (PARTITION BY market) AS n
    FROM (SELECT DISTINCT market, {floor("t", 60_000)} AS m FROM {sql.spikes()})),
links AS (
    SELECT a.market, b.market AS other FROM minutes a JOIN minutes b ON a.m = b.m AND a.market <> b.market
    GROUP BY a.market, b.market, a.n, b.n HAVING count(*) >= 2 AND count(*) * 3 >= a.n + b.n - count(*)),
reach AS (
    SELECT DISTINCT market, n, market AS reached FROM minutes
    UNION
    SELECT reach.market, n, other FROM reach JOIN links ON links.market = reached)
SELECT market, n AS n_spike_minutes, (SELECT count(*) FROM links WHERE links.market = reach.market) AS n_links,
    min(reached) AS group_market, count(*) AS group_size
FROM reach GROUP BY market, n"""

MOVE_DISTRIBUTION_DRIFT = f"""
WITH messages AS (
    SELECT market, event_time_ms, seq, price FROM {VALID_TICKS}
    UNION ALL SELECT market, event_time_ms, seq, price FROM {sql.VALID_TICKER_MESSAGES} ANTI JOIN ticks USING (seq)),
moves AS (
    SELECT market, abs(r) AS move, t * 1000 <= (SELECT max(epoch_us(received_at)) FROM ticks) AS is_baseline
    FROM {sql.bars("messages")}),
shares AS (
    SELECT market, count(*) FILTER (is_baseline) OVER whole AS n_baseline,
        count(*) FILTER (NOT is_baseline) OVER whole AS n_current,
        count(*) FILTER (is_baseline) OVER up_to / n_baseline
            - count(*) FILTER (NOT is_baseline) OVER up_to / n_current AS gap
    FROM moves WINDOW whole AS (PARTITION BY market), up_to AS (PARTITION BY market ORDER BY move))
SELECT market, n_baseline, n_current, max(abs(gap)) AS ks_distance,
    1.628 * sqrt(1 / n_baseline + 1 / n_current) AS critical_value, ks_distance > critical_value AS drifted
FROM shares WHERE n_baseline >= 20 AND n_current >= 20 GROUP BY market, n_baseline, n_current"""
