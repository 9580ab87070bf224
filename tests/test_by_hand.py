"""Each job on a few rows that lie on the borders of its rules, against results worked out by hand."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests import samples
from tests.compare import collect_rows
from tests.samples import at, make_candle, make_log_row, to_epoch_ms, make_tick
from tickflow.plans import feeds, markets, shocks, tables
from tickflow.sources.schemas import NOTIONAL_COLUMN, TABLE_SCHEMAS


def path(
    prices: dict[float, float], market: str = "USDT-AAA", first_seq: int = 0
) -> list[dict]:
    """A market's ticks, from its prices by second."""
    return [
        make_tick(seq, second, price, market)
        for seq, (second, price) in enumerate(prices.items(), first_seq)
    ]


def make_ticks_from_returns(
    returns: list[float], step_s: int, market: str, first_seq: int = 0
) -> list[dict]:
    prices = [
        math.prod(1 + move for move in returns[:count])
        for count in range(len(returns) + 1)
    ]
    return path(
        {step_s * number: price for number, price in enumerate(prices)},
        market,
        first_seq,
    )


def binance_frames(*messages) -> list[dict]:
    return [
        {**make_tick(n, 59.5 + n / 2, 1.0), "payload": json.dumps(sent).encode()}
        for n, sent in enumerate(messages)
    ]


SPIKE_PRICES = {0: 100.0, 9.999: 101.0}
SAMPLE_RETURNS = [0.01, -0.02, 0.005, 0.0, 0.03, -0.01, 0.002, -0.004, 0.02, -0.03]
NO_SETTINGS = dict.fromkeys(["th_return", "th_range", "use_range", "only_binance"])

# For each job: its tables, the columns to look at, and their rows in ascending order.
CASES = {
    feeds.frame_routing_counts: (
        {
            "binance_frames": binance_frames(
                {"e": "kline"}, {"data": {"e": "Kline"}}, {"data": None, "e": "kline"}
            )
        },
        "minute_ts route message_type total_bytes",
        [
            (at(0), "candle", "kline", 14),
            (at(60), "ignored", "Kline", 24),
            (at(60), "unreadable", None, 28),
        ],
    ),
    feeds.symbol_mapping: (
        {
            "binance_frames": binance_frames(
                {"s": "AUSDT"}, {"s": "AUSDC"}, {"s": "USDTA"}
            )
        },
        "market candle_asset assets_agree",
        [
            ("UNKNOWN-USDTA", "A", False),
            ("USDC-A", "AUSDC", False),
            ("USDT-A", "A", True),
        ],
    ),
    feeds.late_message_audit: (
        {
            "ticks": path(
                {130: 1.0, 9.999: 1.0, 10: 1.0, 99.999: 1.0, 95: 1.0, 100: 1.0}
            )
        },
        "lateness_s n_late n_windows_hit",
        [(30, 4, 3), (120, 1, 1), (600, 0, 0)],
    ),
    feeds.exchange_outages: (
        {
            "ticks": [
                *path({0: 1.0, 30: 1.0, 60.001: 1.0}),
                make_tick(9, 45, 1.0, received_at=at(61)),
            ]
        },
        "silent_from silent_ms n_delivered_later",
        [(at(30), 30_001, 1)],
    ),
    feeds.candle_validation: (
        {
            "candles": [
                make_candle(seq, 0, 1.0, price=100.0, **{NOTIONAL_COLUMN: paid})
                for seq, paid in enumerate((101, 102, -1))
            ]
        },
        "seq rule_name",
        [(1, "bad_notional"), (2, "bad_notional"), (2, "negative_amount")],
    ),
    feeds.bad_tick_detection: (
        {
            "ticks": path({0: 99.5, 1: 99.5, 2: 103.0, 3: 100.5, 9_000: 100.5})
            + path({0: 1.0, 1: 9.0}, "KRW-B", 9)
        },
        "seq neighbour_median deviation",
        [(2, 100, 0.03)],
    ),
    feeds.frozen_price_runs: (
        {
            "ticks": path(
                {0: 1.0, 1: 1.0, 2: -5.0, 3: 1.0, 4: 1.0, 60: 1.0}
                | dict.fromkeys((70, 71, 72, 73, 129), 2.0)
            )
        },
        "start_ms end_ms n_ticks",
        [(to_epoch_ms(0), to_epoch_ms(60), 5)],
    ),
    feeds.tick_candle_reconciliation: (
        {
            "ticks": path({0: 2.005, 60: 2.007, 179.999: 2.0}),
            "candles": [make_candle(s, s, 1.0) for s in (0, 60, 180)],
        },
        "minute_ts status",
        [
            (at(0), "agrees"),
            (at(60), "differs"),
            (at(120), "ticks_only"),
            (at(180), "candles_only"),
        ],
    ),
    tables.watchlist_ticks: (
        {
            "ticks": [make_tick(1, 0, None)] * 2 + [make_tick(2, 0, 1.0, "KRW-AAA")],
            "watchlist": [{"exchange": "binance", "symbol": "aaausdt"}] * 2
            + [{"exchange": "upbit", "symbol": "krw-aaa"}],
        },
        "seq",
        [(1,), (1,)],
    ),
    tables.ticker_bars_10s: (
        {"ticks": path({0: 0.0, 9.999: 5.0, 10: 1000.0, 11: 997.0}) * 2},
        "window_start n_ticks return_10s direction price_spike",
        [(at(0), 2, None, "DOWN", None), (at(10), 2, -0.003, "DOWN", True)],
    ),
    tables.candle_bars_10s: (
        {
            "candles": [
                make_candle(1, 0.1, 1.0),
                make_candle(2, 0.9, 2.0),
                make_candle(3, 10, 2.5),
                make_candle(4, 59, 4.5),
            ]
            * 2
        },
        "window_start vol_10s final_vol_10s volume_confirm",
        [(at(0), 3, 2, True), (at(10), 2.5, 2.5, False), (at(50), 4.5, 4.5, True)],
    ),
    tables.minute_returns: (
        {"ticks": path({-1: 4.0, 0: 5.0, 60: None, 120: 2.0, 240: 3.0})},
        "minute_ts ret_1m",
        [(at(0), 0.25), (at(60), None)],
    ),
    tables.final_candle_upsert: (
        {
            "candles": [make_candle(1, 0.5, 1.0), make_candle(2, 1.5, 2.0)],
            "candle_log": [
                make_log_row(row)
                for row in (
                    make_candle(1, 0.9, 7.0),
                    make_candle(3, 0.4, 8.0),
                    make_candle(4, 1.5, 9.0),
                )
            ],
        },
        "second_ts candle_acc_trade_volume",
        [(at(0), 1), (at(1), 9)],
    ),
    tables.minute_close_refresh: (
        {
            "ticks": path({30: 1.0, 90: 2.0}),
            "ticker_log": [
                make_log_row(row)
                for row in path({29: 7.0, 90: 2.0, 120: 3.0}, first_seq=5)
            ],
        },
        "minute_ts old_close new_close change_type",
        [(at(60), 2, 2, "update"), (at(120), None, 3, "insert")],
    ),
    tables.ohlcv_rollup: (
        {
            "candles": [
                make_candle(1, 0, 9.0, price=9.0),
                make_candle(2, 0.5, 1.0),
                make_candle(3, 60, 3.0, price=6.0),
            ]
        },
        "bar_seconds open_price close_price volume vwap",
        [(60, 2, 2, 1, 2), (60, 6, 6, 3, 6), (300, 2, 6, 4, 5), (3600, 2, 6, 4, 5)],
    ),
    tables.market_day_summary: (
        {
            "ticks": [
                *path({-0.001: 9.0, 0: 2.0}),
                make_tick(5, 1, 3.0, acc_vol_24h=None, signed_change_rate=0.5),
            ]
            * 2
        },
        "trade_date n_ticks open_price close_price acc_vol_24h signed_change_rate",
        [(date(2025, 2, 28), 1, 9, 9, 5, 0.25), (date(2025, 3, 1), 2, 2, 3, 5, 0.5)],
    ),
    tables.filled_minute_closes: (
        {"ticks": path({0: 1.0, 720: 2.0})},
        "minute_ts close_price age_minutes",
        [*((at(60 * age), 1, age) for age in range(11)), (at(720), 2, 0)],
    ),
    shocks.latest_spikes: (
        {
            "ticks": path(
                {
                    0: 1000.0,
                    1: 1001.0,
                    10: 5.0,
                    11: 6.0,
                    12: 5.0,
                    20: 1000.0,
                    21: 1000.5,
                }
            )
        },
        "list_position window_start direction",
        [(1, at(10), "UP"), (2, at(0), "UP")],
    ),
    shocks.spike_threshold_sweep: (
        {
            "ticks": path({0: 100.0, 1: 102.0, 2: 100.0})
            + path(SPIKE_PRICES, "KRW-AAA", 9),
            "detector_settings": [
                {**NO_SETTINGS, "setting_id": number, **changes}
                for number, changes in enumerate(
                    (
                        {},
                        {"th_return": 0.03},
                        {"use_range": False, "only_binance": False},
                    )
                )
            ],
        },
        "setting_id n_windows n_events n_range_only",
        [(0, 1, 1, 1), (1, 1, 0, 0), (2, 2, 1, 0)],
    ),
    shocks.spike_rate_rollup: (
        {
            "ticks": path(SPIKE_PRICES | {10: 1.0, 20: 1.0})
            + path({0: 1.0}, "USDT-B", 9)
        },
        "grain n_windows spike_rate",
        [
            ("exchange", 4, 0.25),
            ("exchange_hour", 4, 0.25),
            ("market", 1, 0),
            ("market", 3, 1 / 3),
        ]
        + [("market_hour", 1, 0), ("market_hour", 3, 1 / 3), ("total", 4, 0.25)],
    ),
    shocks.adaptive_spikes: (
        {
            "ticks": path(
                SPIKE_PRICES
                | dict.fromkeys(range(10, 250, 10), 1.0)
                | {1800: 100.0, 1801: 101.0}
            )
        },
        "window_start n_history sigma score",
        [(at(1800), 25, 0.002, 5)],
    ),
    shocks.market_wide_shocks: (
        {
            "ticks": [
                row
                for n, (first, second) in enumerate(
                    [(102, 101), (98, 101), (101, 100), (100, 100)]
                )
                for row in path(
                    {0: 100.0, 1: first, 10: 100.0, 11: second}, f"USDT-{n}", 4 * n
                )
            ]
        },
        "window_start n_active n_spikes n_up median_return top_market",
        [(at(0), 4, 3, 2, 0.005, "USDT-0")],
    ),
    shocks.top_movers: (
        {
            "ticks": [
                row
                for n in range(8)
                for row in path({0: 4.0, 3599: min(3.0 + n, 5)}, f"USDT-{n}", 2 * n)
            ]
        },
        "side place market",
        [
            *(("gainer", place, f"USDT-{place + 1}") for place in range(1, 6)),
            ("loser", 1, "USDT-0"),
        ],
    ),
    shocks.trailing_tick_shocks: (
        {
            "ticks": [
                *path({5: 1000.0, 15: 1003.0, 25.001: 2000.0}),
                make_tick(7, 15, 1001.0),
                make_tick(8, 25.001, 1.0),
            ]
            * 2
        },
        "seq low_before high_before rise",
        [(1, 1000, 1000, 0.003)],
    ),
    shocks.volume_surges: (
        {
            "candles": [make_candle(n, 60 * n, 2.0) for n in range(5)]
            + [make_candle(9, 600, 5.0), make_candle(10, 900, 99.0)]
        },
        "minute_ts baseline ratio price_move",
        [(at(600), 1, 5, None)],
    ),
    shocks.late_spike_impact: (
        {
            "ticks": path({0: 100.0, 10: 100.0})
            + [
                make_tick(5, 1, 101.0, received_at=at(40)),
                make_tick(6, 11, 101.0, received_at=at(50.001)),
            ]
        },
        "window_start outcome",
        [(at(0), "caught"), (at(10), "missed")],
    ),
    shocks.bad_tick_impact: (
        {"ticks": path({0: 100.0, 1: 100.0, 2: 105.0, 10: 100.0, 11: 101.0})},
        "window_start clean_return outcome",
        [(at(0), 0, "false"), (at(10), 0.01, "genuine")],
    ),
    shocks.spike_forward_returns: (
        {"ticks": path(SPIKE_PRICES | {20: 202.0, 70: 101.0, 310: 1.0})},
        "horizon_s forward_return outcome",
        [(10, None, "unknown"), (60, 1, "continued"), (300, 0, "flat")],
    ),
    shocks.volume_confirmation_backtest: (
        {
            "ticks": path(SPIKE_PRICES | {69: 100.5, 70: 1.0}),
            "candles": [make_candle(1, 0, 3.0), make_candle(2, 10, 7.0)],
        },
        "ratio_pct confirmed n_held",
        [(10, True, 1), (20, True, 1), (30, True, 1), (40, False, 1), (50, False, 1)],
    ),
    shocks.spike_recovery_time: (
        {"ticks": path({0: 100.0, 5: 99.0, 9: 101.0, 20: 100.5, 90_000: 100.0})},
        "direction recovery_seq recovery_ms",
        [("UP", 4, 89_990_000)],
    ),
    shocks.spike_context_ticks: (
        {
            "ticks": path(SPIKE_PRICES)
            + path(dict.fromkeys((-30.001, -30, 39.999, 40), 1.0), "KRW-AAA", 9)
        },
        "offset_ms tick_market",
        [
            (-30_000, "KRW-AAA"),
            (0, "USDT-AAA"),
            (9_999, "USDT-AAA"),
            (39_999, "KRW-AAA"),
        ],
    ),
    markets.realized_volatility: (
        {"ticks": path({-1: 1.0, 0: math.exp(0.1), 500: math.exp(0.4), 3600: 1.0})},
        "hour_start realized_var bipower_var jump_share",
        [(at(0), 0.1, 0.015 * math.pi, 1 - 0.15 * math.pi)],
    ),
    markets.ewma_volatility: (
        {"ticks": path({0: 10.0, 60: 11.0, 600: 10.0, 660: 8.0})},
        "minute_ts volatility score",
        [(at(60), 0.1, None), (at(660), math.sqrt(0.0118), -2)],
    ),
    markets.max_drawdown: (
        {"ticks": path({0: 4.0, 1: 8.0, 2: 8.0, 900: 4.0, 901: 16.0, 902: 8.0})},
        "max_drawdown peak_ms trough_ms",
        [(0.5, to_epoch_ms(1), to_epoch_ms(900))],
    ),
    markets.price_impact: (
        {
            "ticks": path(SPIKE_PRICES),
            "candles": [
                make_candle(1, 1, 50.0),
                make_candle(2, 2, 1.0, **{NOTIONAL_COLUMN: 1e9}),
            ],
        },
        "notional notional_per_spike",
        [(100, 30)],
    ),
    markets.stablecoin_peg: (
        {
            "ticks": [
                row
                for n, wrong in enumerate((1.0, 1.0, 1.0, 1.05))
                for row in path({0: wrong, 55: 1.5, 60: 0.99}, f"USDT-{n}", 9 * n)
                + path({9: 1.0, 69: 1.0}, f"USDC-{n}", 9 * n + 5)
            ]
        },
        "minute_ts n_assets usdt_per_usdc is_depegged",
        [(at(0), 4, 1, False), (at(60), 4, 0.99, True)],
    ),
    markets.exchange_premium_asof: (
        {
            "ticks": path({0: 30.0, 1: 30.0, 60: 30.0, 60.001: 30.0}, "KRW-AAA")
            + [
                make_tick(7, 0, 9.0),
                make_tick(8, 0, 2.0),
                make_tick(9, 1, 10.0, "KRW-USDT"),
            ]
        },
        "seq usdt_price krw_per_usdt price_ratio",
        [(0, 2, None, None), (1, 2, 10, 1.5), (2, 2, 10, 1.5), (3, None, 10, None)],
    ),
    markets.return_gap_episodes: (
        {
            "ticks": make_ticks_from_returns([0.01, -0.02, 0.001, 0.003], 60, "KRW-A")
            + make_ticks_from_returns([0.0] * 4, 60, "USDT-A", 9)
        },
        "first_minute n_minutes peak_gap_pp",
        [(at(60), 2, -2), (at(240), 1, 0.3)],
    ),
    markets.exchange_lead_lag: (
        {
            "ticks": make_ticks_from_returns([0.0, 0.0, *SAMPLE_RETURNS], 10, "KRW-A")[
                2:
            ]
            + make_ticks_from_returns(SAMPLE_RETURNS, 10, "USDT-A", 20)
        },
        "lag_s n_pairs correlation",
        [(20, 10, 1)],
    ),
    markets.gap_reversion: (
        {
            "ticks": path({60 * n: math.exp(0.5**n) for n in range(11)}, "KRW-A")
            + make_ticks_from_returns([0.0] * 10, 60, "USDT-A", 20)
        },
        "n_pairs slope half_life_minutes",
        [(10, 0.5, 1)],
    ),
    markets.exchange_volume_share: (
        {
            "candles": [
                make_candle(n, 0, 1.0 + n, market)
                for n, market in enumerate(("KRW-A", "KRW-A", "USDT-A", "USDC-A"))
            ]
        },
        "upbit_volume binance_volume upbit_share",
        [(2, 7, 2 / 9)],
    ),
    markets.market_beta: (
        {
            "ticks": make_ticks_from_returns(SAMPLE_RETURNS, 60, "USDT-A")
            + make_ticks_from_returns(
                [-2 * move for move in SAMPLE_RETURNS], 60, "USDT-B", 20
            )
        },
        "market beta correlation",
        [("USDT-A", -0.5, -1), ("USDT-B", -2, -1)],
    ),
    markets.correlated_markets: (
        {
            "ticks": [
                row
                for n, returns in enumerate(
                    (
                        SAMPLE_RETURNS,
                        [-move for move in SAMPLE_RETURNS],
                        SAMPLE_RETURNS[:9],
                        [0.0] * 10,
                    )
                )
                for row in make_ticks_from_returns(returns, 60, f"USDT-{n}", 20 * n)
            ]
        },
        "market other_market n_minutes correlation",
        [("USDT-0", "USDT-1", 10, -1), ("USDT-1", "USDT-0", 10, -1)],
    ),
    markets.shock_groups: (
        {
            "ticks": [
                make_tick(
                    1000 * n + 60 * minute + second,
                    60 * minute + second,
                    1.0 + second,
                    f"M{n}",
                )
                for n, minutes in enumerate(
                    ([0, 1], [0, 1], range(6), range(7), [0], [0])
                )
                for minute in minutes
                for second in (0, 1)
            ]
        },
        "market n_links group_market group_size",
        [("M0", 2, "M0", 4), ("M1", 2, "M0", 4), ("M2", 3, "M0", 4), ("M3", 1, "M0", 4)]
        + [("M4", 0, "M4", 1), ("M5", 0, "M5", 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """The selected jobs' rows as futures, several at a time."""

    def run(job, folder):
        given, columns, _ = CASES[job]
        for name in TABLE_SCHEMAS:
            samples.append_table_file(folder, name, given.get(name, []))
        return collect_rows(job(spark, str(folder)), *columns.split())

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_gives_the_rows_worked_out_by_hand(results, job):
    def up_to_rounding(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert list(map(up_to_rounding, results[job].result())) == CASES[job][2]
