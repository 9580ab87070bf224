"""Test the trade backtest and drift detection against hand-calculated results."""

import pytest

from tests import samples
from tests.compare import collect_rows
from tests.samples import at, make_log_row, make_tick
from tickflow.plans.markets import move_distribution_drift
from tickflow.plans.shocks import spike_trade_backtest


def test_backtest_allows_one_open_position_per_market(spark, tmp_path):
    prices = {
        # Up spike: long at 1000. The next spike is skipped because its entry tick is the one that hits the target.
        0: 900,
        1: 990,
        10: 1000,
        20: 998,
        21: 1002,
        30: 1003,
        # Down spike: short at 1000 after a gap, timing out on the tick exactly five minutes later.
        40: 1100,
        41: 1000,
        105: 1000,
        404.999: 1001,
        405: 999,
        # Up spike: stopped out the next day.
        410: 900,
        411: 1000,
        420: 1000,
        90_000: 500,
        # Up spike: the position is still open when the data ends, so the last spike is skipped.
        90_001: 1000,
        90_010: 1000,
        90_020: 998,
        90_021: 1002,
        90_030: 1000,
    }
    rows = [
        make_tick(seq, seconds, float(price))
        for seq, (seconds, price) in enumerate(prices.items())
    ]
    samples.append_table_file(tmp_path, "ticks", rows * 2)
    trades = spike_trade_backtest(spark, str(tmp_path), str(tmp_path))
    assert collect_rows(
        trades, "window_start", "side", "entry_seq", "exit_seq", "outcome", "gain"
    ) == [
        (at(0), 1, 2, 5, "target", 0.003),
        (at(40), -1, 8, 10, "timeout", 0.001),
        (at(410), 1, 13, 14, "stop", -0.5),
        (at(90_000), 1, 16, None, "open", None),
    ]
    totals = collect_rows(
        spark.read.parquet(str(tmp_path / "trade_totals")),
        "scope",
        "market",
        "n_trades",
        "total_gain",
    )
    assert totals == [
        ("market", "USDT-AAA", 4, pytest.approx(-0.496)),
        ("overall", None, 4, pytest.approx(-0.496)),
    ]


def test_drift_handles_ties_and_excludes_short_histories(spark, tmp_path):
    closes = {
        "USDT-SAME": [100, 101] * 20,
        "USDT-WILD": [100, 101] * 10 + [101, 110, 110, 110] * 5,
        "USDT-NEW": [100] * 39,
    }
    rows = [
        make_tick(
            100 * window + 2 * market_index + second,
            10 * window + second,
            float(price),
            market,
        )
        for market_index, (market, prices) in enumerate(closes.items())
        for window, close in enumerate(prices)
        for second, price in enumerate((100, close))
    ]
    archived = [row for row in rows if row["seq"] < 2000]
    samples.append_table_file(tmp_path, "ticks", archived)
    overlap = [make_log_row(row, price=7.0) for row in archived[::2]]
    samples.append_table_file(
        tmp_path,
        "ticker_log",
        overlap + [make_log_row(row) for row in rows if row["seq"] >= 2000],
    )
    actual = collect_rows(
        move_distribution_drift(spark, str(tmp_path)),
        "market",
        "n_current",
        "ks_distance",
        "drifted",
    )
    assert actual == [("USDT-SAME", 20, 0, False), ("USDT-WILD", 20, 0.75, True)]
