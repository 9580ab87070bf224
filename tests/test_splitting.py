"""Tests that results match the reference SQL regardless of block or tile size."""

import random
from functools import partial
from itertools import accumulate

import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from tickflow.operators import (
    aftermath,
    comovement,
    contagion,
    exchanges,
    tick_scans,
    volatility,
)
from tickflow.operators.blocks import (
    TickBlocks,
    Timeline,
    fill_as_of,
    with_prefix_max,
    with_previous_value,
)
from tickflow.operators.tiles import Tiling
from tickflow.plans import feeds_sql, markets_sql, shocks_sql

CASES = [
    (
        partial(tick_scans.bad_ticks, blocks=TickBlocks(block_ms=1_000)),
        feeds_sql.BAD_TICK_DETECTION,
    ),
    (
        partial(tick_scans.bad_ticks, blocks=TickBlocks(block_ticks=23)),
        feeds_sql.BAD_TICK_DETECTION,
    ),
    (
        partial(tick_scans.frozen_runs, blocks=TickBlocks(7_000, block_ticks=2)),
        feeds_sql.FROZEN_PRICE_RUNS,
    ),
    (
        partial(tick_scans.max_drawdowns, blocks=TickBlocks(3_000, block_ticks=3)),
        markets_sql.MAX_DRAWDOWN,
    ),
    (
        partial(aftermath.recovery_times, spans_ms=(640_000, 80_000, 20_000)),
        shocks_sql.SPIKE_RECOVERY_TIME,
    ),
    (partial(exchanges.premiums, lane_rows=7), markets_sql.EXCHANGE_PREMIUM_ASOF),
    (
        partial(volatility.ewma_volatility, block_ms=240_000),
        markets_sql.EWMA_VOLATILITY,
    ),
    (
        partial(comovement.correlated_markets, tiling=Tiling(2, block_markets=1)),
        markets_sql.CORRELATED_MARKETS,
    ),
    (
        partial(contagion.shock_groups, tiling=Tiling(3, block_markets=2)),
        markets_sql.SHOCK_GROUPS,
    ),
]


@pytest.mark.parametrize(
    "operator, statement", CASES, ids=[case[0].func.__name__ for case in CASES]
)
def test_operator_matches_reference_sql_with_small_blocks(
    odd_ticks, odd_dir, operator, statement
):
    assert_same_rows(operator(odd_ticks), run_sql(statement, odd_dir))


@pytest.fixture
def times():
    return sorted(random.Random(1).sample(range(-200, 200), 90))


def test_time_window_lookups_span_multiple_blocks(spark, times):
    df = spark.createDataFrame(
        [("m", time) for time in times], "market string, start_ms bigint"
    )
    window = Timeline(back_ms=25, ahead_ms=3, block_ms=10)
    actual = window.add(
        df, {"earlier": window.at("start_ms", -25), "later": window.at("start_ms", 3)}
    )
    expected = [
        (
            time,
            *(
                time + offset_ms if time + offset_ms in times else None
                for offset_ms in (-25, 3)
            ),
        )
        for time in times
    ]
    assert collect_rows(actual, "start_ms", "earlier", "later") == expected


def test_previous_value_is_found_across_empty_blocks(spark, times):
    df = spark.createDataFrame(
        [("m", time, time) for time in times], "key string, time bigint, value bigint"
    )
    actual = with_previous_value(df, ["key"], "time", "value", "previous", block_ms=4)
    assert collect_rows(actual, "time", "previous") == list(zip(times, [None, *times]))


def test_prefix_max_spans_all_block_levels(spark):
    rng = random.Random(2)
    seq_values = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (5, 24, 46, 63)
            for _ in range(25)
        }
    )
    values = [rng.randrange(20) + index for index in range(len(seq_values))]
    duplicated_rows = [("a", *row) for row in zip(seq_values, values)] * 2
    df = spark.createDataFrame(duplicated_rows, "key string, seq bigint, value bigint")
    actual = with_prefix_max(df, ["key"], "value", "earlier")
    assert collect_rows(actual, "seq", "earlier") == list(
        zip(seq_values, [None, *accumulate(values, max)])
    )


@pytest.mark.parametrize("block_ms, lane_rows", [(2, 1000), (7, 3), (1000, 50)])
def test_fill_as_of_respects_max_age_and_ignores_arrival_order(
    spark, times, block_ms, lane_rows
):
    quotes = [(time, seq, float(seq)) for seq, time in enumerate(times * 2, start=1000)]
    ticks = [(time, time + 200, None) for time in range(-200, 200)]
    df = spark.createDataFrame(
        ticks * 2 + quotes, "event_time_ms bigint, seq bigint, quote double"
    )
    actual = fill_as_of(
        df, {"quote": []}, max_age_ms=5, block_ms=block_ms, lane_rows=lane_rows
    )
    eligible_quotes = {
        time: [quote for quote in quotes if 0 <= time - quote[0] <= 5]
        for time, _, _ in ticks
    }
    assert collect_rows(actual, "event_time_ms", "quote") == [
        (t, max(q)[2] if q else None) for t, q in eligible_quotes.items()
    ]
