"""Test the detectors on synthetic rows against manually calculated results."""

import pytest

from tests import samples
from tests.compare import collect_rows
from tests.samples import at, make_candle, make_tick
from tickflow.operators import detectors, spikes
from tickflow.operators.messages import with_event_ts
from tickflow.rules import EventRule


def create_feed_dfs(spark, ticks, candles=()):
    tables = {"ticks": ticks, "candles": list(candles)}
    return [
        with_event_ts(samples.create_df(spark, table_name, rows))
        for table_name, rows in tables.items()
    ]


def test_seq_breaks_timestamp_ties_across_full_int64_range(spark):
    ticks = [
        make_tick(2**63 - 1, 1, 3.0),
        make_tick(-(2**63), 1, 1.0),
        make_tick(0, 1, 2.0),
        make_tick(-(2**63) + 1, 1.001, 4.0),
    ]
    assert collect_rows(
        detectors.spike_events(*create_feed_dfs(spark, ticks)),
        "first_price",
        "last_price",
    ) == [(1.0, 4.0)]


@pytest.mark.parametrize(
    "rule, markets",
    [
        (EventRule(), ["USDT-EDGE", "USDT-SWING", "USDT-ZERO"]),
        (EventRule(use_range=False), ["USDT-EDGE", "USDT-ZERO"]),
        (EventRule(th_return=2.0, th_range=0.01), ["USDT-SWING"]),
        (EventRule(th_return=0.5, only_binance=False), ["KRW-AAA", "USDT-ZERO"]),
    ],
)
def test_spike_detection_respects_event_rule_settings(spark, rule, markets):
    prices = {
        "USDT-EDGE": [1000.0, 1001.0],
        "USDT-CALM": [1000.0, 1000.99],
        "USDT-SWING": [100.0, 101.0, 100.0],
        "USDT-ZERO": [5.0, 0.0],
        "USDT-FROMZERO": [0.0, 5.0],
        "KRW-AAA": [1.0, 2.0],
    }
    ticks = [
        make_tick(i, i, price, market)
        for market, series in prices.items()
        for i, price in enumerate(series)
    ]
    assert collect_rows(
        detectors.spike_events(*create_feed_dfs(spark, ticks), rule), "market"
    ) == [(name,) for name in markets]


def test_spike_events_join_volume_on_window_and_non_null_instrument_keys(spark):
    ticks = [
        make_tick(1, 0, 1.0),
        make_tick(2, 9.999, 2.0),
        make_tick(3, 0, 1.0, asset=None),
        make_tick(4, 1, 2.0, asset=None),
    ]
    candles = [
        make_candle(1, 3, 1.0),
        make_candle(2, 3, 2.0),
        make_candle(3, 10, 50.0),
        make_candle(4, 3, 9.0, asset=None),
    ]
    events_df = detectors.spike_events(*create_feed_dfs(spark, ticks, candles))
    assert collect_rows(events_df, "asset", "vol_10s", "notional_10s") == [
        (None, 0, 0),
        ("AAA", 3, 6),
    ]


def test_spike_decisions_join_each_price_window_to_all_volume_windows_in_same_minute(
    spark,
):
    ticks = [
        make_tick(1, 0, 100.0),
        make_tick(2, 1, 99.0),
        make_tick(3, 10, None),
        make_tick(4, 11, 5.0),
        make_tick(5, 60, 1.0),
    ]
    candles = [
        make_candle(1, 20, 3.0),
        make_candle(2, 30, 2.0),
        make_candle(3, 59, 5.0),
    ]
    decisions_df = detectors.spike_decisions(*create_feed_dfs(spark, ticks, candles))
    assert collect_rows(
        decisions_df,
        "window_start",
        "candle_window_start",
        "direction",
        "baseline_vol_1m",
        "is_spike",
    ) == [
        (at(0), at(20), "DOWN", 10, True),
        (at(0), at(30), "DOWN", 10, False),
        (at(0), at(50), "DOWN", 10, True),
        (at(10), at(20), "DOWN", 10, None),
        (at(10), at(30), "DOWN", 10, False),
        (at(10), at(50), "DOWN", 10, None),
    ]


def test_return_gaps_require_non_null_nonzero_close_in_previous_minute(spark):
    upbit_closes = {0: 100.0, 1: 150.0, 2: None, 3: 10.0, 5: 0.0, 6: 4.0, 7: 2.0}
    ticks = [
        make_tick(minute, minute * 60, price, "KRW-AAA")
        for minute, price in upbit_closes.items()
    ]
    ticks += [make_tick(10 + minute, minute * 60, 8.0) for minute in range(8)]
    gaps_df = detectors.return_gaps(create_feed_dfs(spark, ticks)[0])
    assert collect_rows(gaps_df, "minute_ts", "ret_gap_pp") == [
        (at(60), 50),
        (at(120), None),
        (at(420), -50),
    ]


def test_spikes_exactly_one_minute_apart_share_an_episode(spark):
    ticks = [
        make_tick(start + step, start + step, 1.0 + step)
        for start in (0, 60, 130)
        for step in (0, 1)
    ]
    episodes_df = spikes.sessionize_spikes(samples.create_df(spark, "ticks", ticks))
    assert collect_rows(episodes_df, "episode_start", "episode_end", "n_spikes") == [
        (at(0), at(70), 2),
        (at(130), at(140), 1),
    ]
