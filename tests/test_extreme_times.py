"""Check replays of logs with near-epoch or microsecond timestamps against hand-computed results."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import unix_millis

from tests import samples
from tests.compare import collect_rows
from tests.samples import make_candle, make_log_row, make_tick
from tests.test_restarts import CASES, replay_with_a_crash
from tickflow.streaming import alerts, boards, detection, ingest, windows

MIDNIGHT_US = 1000 * samples.MIDNIGHT_MS
MIDNIGHT_NS = 1000 * MIDNIGHT_US
# Prices on both exchanges rise in the window before the epoch and again at the epoch.
# Binance also sends microsecond and nanosecond timestamps.
PRICES = {
    "USDT-AAA": {
        -2: 4.0,
        -1: 5.0,
        0: 10.0,
        MIDNIGHT_US: 2.0,
        MIDNIGHT_US + 1: 3.0,
        MIDNIGHT_NS: 7.0,
    },
    "KRW-AAA": {-2: 8.0, -1: 16.0, 0: 20.0},
}
TICKS = [
    (market, time, price)
    for market, prices in PRICES.items()
    for time, price in prices.items()
]
VOLUMES = {-1: 6.0, 0: 1.0, MIDNIGHT_US: 9.0}
SPIKES = [
    ("KRW-AAA", -10_000, 1.0),
    ("USDT-AAA", -10_000, 0.25),
    ("USDT-AAA", MIDNIGHT_US, 0.5),
]

EXPECTED = {
    ingest.ingest_binance: (
        "event_time_ms",
        [(time,) for time in PRICES["USDT-AAA"] if time != MIDNIGHT_NS],
    ),
    ingest.land_tickers: (
        "market event_time_ms event_ts usable",
        [
            (market, time, None if time == MIDNIGHT_NS else time, True)
            for market, time, _ in sorted(TICKS)
        ],
    ),
    ingest.land_candles: ("event_ts candle_acc_trade_volume", list(VOLUMES.items())),
    ingest.deduplicate_ticks: ("market event_time_ms price", sorted(TICKS)),
    detection.decide_spikes: (
        "window_start vol_10s is_spike",
        [(-10_000, 6, True), (0, 1, False), (MIDNIGHT_US, 9, True)],
    ),
    detection.emit_spike_events: (
        "window_start window_end vol_10s",
        [(-10_000, 0, 6), (MIDNIGHT_US, MIDNIGHT_US + 10_000, 9)],
    ),
    detection.publish_spike_topics: (
        "status market window_start return_10s",
        [("cancelled", *SPIKES[0])]
        + [("candidate", *spike) for spike in SPIKES]
        + [("confirmed", *spike) for spike in SPIKES[1:]],
    ),
    detection.compare_returns: ("minute_ts ret_gap_pp", [(0, -75)]),
    detection.compare_raw_feeds: ("minute_ts ret_gap_pp", [(0, -75)]),
    boards.track_minute_closes: (
        "minute_ts close_price",
        [(-60_000, 5), (-60_000, 16), (0, 10), (0, 20), (MIDNIGHT_US, 3)],
    ),
    boards.track_latest_quotes: (
        "market event_time_ms n_messages",
        [("KRW-AAA", 0, 3), ("USDT-AAA", MIDNIGHT_NS, 6)],
    ),
    windows.build_on_time_bars: (
        "window_start n_ticks",
        [(-10_000, 2), (-10_000, 2), (0, 1), (0, 1), (MIDNIGHT_US, 2)],
    ),
    windows.build_final_volume_bars: (
        "window_start vol_10s",
        [(-10_000, 6), (0, 1), (MIDNIGHT_US, 9)],
    ),
    windows.detect_sliding_shocks: (
        "market window_start return_60s",
        [
            ("KRW-AAA", -10_000 * offset, 1.0 if offset == 6 else 1.5)
            for offset in range(6, 0, -1)
        ]
        + [
            ("USDT-AAA", -10_000 * offset, 0.25 if offset == 6 else 1.5)
            for offset in range(6, 0, -1)
        ]
        + [
            ("USDT-AAA", MIDNIGHT_US - 10_000 * offset, 0.5)
            for offset in range(5, -1, -1)
        ],
    ),
    windows.find_busiest_markets: (
        "period_start approx_messages",
        [(-600_000, 3), (-600_000, 6)],
    ),
    alerts.raise_alerts: ("market window_start return_10s", SPIKES),
    alerts.match_exchange_spikes: (
        "binance_window_start first_mover",
        [(-10_000, "same"), (MIDNIGHT_US, "local")],
    ),
    alerts.watch_silent_markets: (
        "market last_seen_ms resumed_ms",
        [
            ("KRW-AAA", 0, None),
            ("USDT-AAA", 0, MIDNIGHT_US),
            ("USDT-AAA", MIDNIGHT_US + 1, MIDNIGHT_NS),
        ],
    ),
}


@pytest.fixture(scope="module")
def replayed(request, spark, tmp_path_factory):
    """Yield a replay future per selected job. Each replay is stopped after a third of its input and resumed."""
    source_dir = tmp_path_factory.mktemp("extreme")
    received_at = samples.to_utc_datetime(-1)
    ticks = [
        (make_tick(seq, 0, price, market, received_at=received_at), time)
        for seq, (market, time, price) in enumerate(TICKS)
    ]

    def make_frames(to_message, exchange):
        exchange_ticks = [
            {**row, "event_time_ms": time}
            for row, time in ticks
            if row["exchange"] == exchange
        ]
        return [
            {**row, "payload": json.dumps(to_message(row)).encode()}
            for row in exchange_ticks
        ]

    tables = {
        "ticker_log": [make_log_row(row, event_time_ms=time) for row, time in ticks],
        "candle_log": [
            make_log_row(make_candle(seq, 0, VOLUMES[time]), timestamp=time)
            for seq, time in enumerate(VOLUMES)
        ],
        "upbit_frames": make_frames(samples.upbit_message, "upbit"),
        "binance_frames": make_frames(samples.binance_message, "binance"),
    }
    for name, rows in tables.items():
        for part in (2, 1, 0):
            samples.append_table_file(source_dir, name, rows[part::3])
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(
            replay_with_a_crash, spark, job, source_dir, tmp_path_factory.mktemp("run")
        )
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_resumed_replay_handles_extreme_timestamps(replayed, job):
    (_, output, _), (columns, expected), run = (
        CASES[job],
        EXPECTED[job],
        replayed[job].result(),
    )
    actual_df = run.table(output) if isinstance(output, str) else output(run)
    epoch_ms_df = actual_df.withColumns(
        {
            name: unix_millis(name)
            for name, dtype in actual_df.dtypes
            if dtype == "timestamp"
        }
    )
    assert collect_rows(epoch_ms_df, *columns.split()) == expected
