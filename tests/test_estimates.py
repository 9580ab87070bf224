"""Check that sketch-based estimates match the exact values within their stated error bounds."""

import math

import pytest

from tests import samples
from tests.compare import run_sql
from tickflow.plans import common_sql as sql
from tickflow.plans import feeds, markets


def query_values_by_period(query: str, data_dir: str) -> dict[tuple, object]:
    """Run a query returning (keys..., period in epoch milliseconds or null, value) and index it by keys and period."""
    rows = (list(row.values()) for row in run_sql(query, data_dir).to_pylist())
    return {
        (*keys, start_ms and samples.to_utc_datetime(start_ms)): value
        for *keys, start_ms, value in rows
    }


def assert_within_rank_error(
    estimates: dict[float, float], values: list[float], error: float
) -> None:
    values, n = sorted(values), len(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        min_rank = max(math.floor((quantile - error) * n), 1)
        max_rank = min(math.ceil((quantile + error) * n) + 1, n)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_return_quantiles(spark, data_dir):
    bars = sql.bars(keys="exchange, market")
    exact = query_values_by_period(
        f"""SELECT exchange, {sql.floor("t", 3_600_000)} AS hour, list(abs(r)) FROM {bars}
        WHERE exchange IS NOT NULL GROUP BY exchange, ROLLUP (hour)""",
        data_dir,
    )
    for row in markets.return_quantiles(spark, data_dir).toArrow().to_pylist():
        abs_returns = exact.pop((row["exchange"], row["hour_start"]))
        assert row["n_windows"] == len(abs_returns)
        estimates = {
            0.5: row["p50"],
            0.9: row["p90"],
            0.99: row["p99"],
            0.999: row["p999"],
        }
        assert_within_rank_error(estimates, abs_returns, 0.0005)
    assert not exact


def test_feed_latency_quantiles(spark, data_dir):
    exact = query_values_by_period(
        f"""SELECT feed, exchange, {sql.floor("arrival", 3_600_000)}, list(arrival - event_time_ms)
        FROM (SELECT *, epoch_us(received_at) // 1000 AS arrival FROM (
            SELECT *, 'ticker' AS feed FROM ticks UNION ALL BY NAME SELECT *, 'candle' AS feed FROM candles))
        WHERE event_time_ms IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    for row in feeds.feed_latency_quantiles(spark, data_dir).toArrow().to_pylist():
        latencies = exact.pop((row["feed"], row["exchange"], row["hour_start"]))
        assert (row["n_rows"], row["max_ms"]) == (len(latencies), max(latencies))
        assert row["n_over_30s"] == sum(latency > 30_000 for latency in latencies)
        assert_within_rank_error(
            {0.5: row["p50_ms"], 0.95: row["p95_ms"], 0.99: row["p99_ms"]},
            latencies,
            0.001,
        )
    assert not exact


def test_active_market_counts(spark, data_dir):
    hour, day, second = (
        sql.floor("event_time_ms", interval_ms)
        for interval_ms in (3_600_000, 86_400_000, 1000)
    )
    exact = query_values_by_period(
        f"""SELECT exchange, grain, period, [count(*), count(DISTINCT market), count(DISTINCT (market, {second}))]
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain, unnest([{hour}, {day}, NULL]) AS period FROM ticks)
        WHERE exchange IS NOT NULL AND market IS NOT NULL AND event_time_ms IS NOT NULL GROUP BY 1, 2, 3""",
        data_dir,
    )
    for row in feeds.active_market_counts(spark, data_dir).toArrow().to_pylist():
        n_rows, *distinct_counts = exact.pop(
            (row["exchange"], row["grain"], row["period_start"])
        )
        assert row["n_rows"] == n_rows
        assert [row["approx_markets"], row["approx_market_seconds"]] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert not exact
