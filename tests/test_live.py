"""Tests for streaming jobs on incrementally arriving messages, using their live watermark delays."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error

from tests import samples
from tests.compare import collect_rows
from tests.samples import at, make_candle, make_log_row, to_epoch_ms, make_tick
from tickflow import session, storage
from tickflow.sources.schemas import CANDLE_TOPIC, TICKER_TOPIC
from tickflow.sources.topics import Topic
from tickflow.streaming import alerts, boards, detection, ingest, windows
from tickflow.streaming.replay import IncompleteReplayError
from tickflow.streaming.run import StreamRun
from tickflow.streaming.settings import (
    Mode,
    Start,
    StreamSettings,
    get_default_spark_conf,
)


class StreamHarness:
    """Appends messages to the ticker and candle topics, restarting a job to catch up after each append."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.tickers = Topic(
            samples.append_table_file(folder, "ticker_log", []), TICKER_TOPIC
        )
        self.candles = Topic(
            samples.append_table_file(folder, "candle_log", []), CANDLE_TOPIC
        )

    def deliver(
        self, job, ticks, candles=None, mode=Mode.CATCH_UP, **settings
    ) -> StreamRun:
        samples.append_table_file(
            self.folder, "ticker_log", [make_log_row(row) for row in ticks]
        )
        samples.append_table_file(
            self.folder, "candle_log", [make_log_row(row) for row in candles or ()]
        )
        run = StreamRun(
            self.spark, StreamSettings(str(self.folder), mode=mode, **settings)
        )
        job(run, self.tickers, *([] if candles is None else [self.candles]))
        return run


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_spike_ticks(seconds: int, market: str = "USDT-AAA") -> list[dict]:
    return [
        make_tick(seconds, seconds, 100.0, market),
        make_tick(seconds + 1, seconds + 1, 101.0, market),
    ]


def make_watermark_ticks(seconds: int) -> list[dict]:
    """Return a single tick for an unrelated market to advance the watermark."""
    return [make_tick(seconds, seconds, 1.0, "USDT-CLOCK")]


def test_spike_events_allow_30s_lateness_and_are_reported(feed, tmp_path):
    job = detection.emit_spike_events
    assert (
        feed.deliver(
            job,
            make_spike_ticks(0) + make_watermark_ticks(39),
            [make_candle(1, 39, 1.0)],
        )
        .table("spike_events")
        .isEmpty()
    )
    feed.deliver(
        job,
        [make_tick(5, 5, 102.0), *make_watermark_ticks(41)],
        [make_candle(2, 5, 7.0), make_candle(3, 41, 1.0)],
    )
    events_df = feed.deliver(
        job,
        [make_tick(6, 6, 500.0), *make_watermark_ticks(100)],
        [make_candle(4, 100, 1.0)],
    ).table("spike_events")
    assert collect_rows(events_df, "window_start", "last_price", "vol_10s") == [
        (at(0), 102, 7)
    ]
    assert events_df.filter(col("event_created_at").isNull()).isEmpty()

    reports = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("reports/*.json"))
    ]
    assert [report["batch_id"] for report in reports] == list(range(len(reports)))
    (report,) = [report for report in reports if report["rows"]]
    assert (
        report["rows"],
        report["th_return"],
        report["th_range"],
        report["use_range"],
    ) == (1, 0.001, 0.001, True)
    assert [event["last_price"] for event in report["newest_events"]] == [102]


def test_decisions_wait_for_both_feeds_and_parsed_messages_are_stored(feed):
    job = detection.decide_spikes
    run = feed.deliver(
        job,
        make_spike_ticks(0) + make_watermark_ticks(91),
        [make_candle(1, 5, 3.0), make_candle(2, 179, 1.0)],
    )
    assert run.table("spike_decisions").isEmpty()
    run = feed.deliver(
        job,
        make_watermark_ticks(92),
        [make_candle(3, 55, 7.0), make_candle(4, 181, 1.0)],
    )
    decisions = collect_rows(
        run.table("spike_decisions"),
        "candle_window_start",
        "vol_10s",
        "baseline_vol_1m",
        "is_spike",
    )
    assert decisions == [(at(0), 3, 10, True), (at(50), 7, 10, True)]
    assert collect_rows(run.table("parsed_tickers"), "seq", "price") == [
        (0, 100),
        (1, 101),
        (91, 1),
        (92, 1),
    ]
    assert collect_rows(
        run.table("parsed_candles"), "seq", "candle_acc_trade_volume"
    ) == [(1, 3), (2, 1), (3, 7), (4, 1)]


def test_quarantines_future_dated_ticks_and_reports_late_ticks(feed, tmp_path):
    job = detection.compare_returns
    feed.deliver(
        job, [make_tick(1, 0, 1.0), make_tick(2, 86_400, 9.0, received_at=at(1))]
    )
    feed.deliver(job, [make_tick(3, 60, 2.0), make_tick(4, 3600, 3.0)])
    assert not any(tmp_path.glob("dropped/*.json"))
    run = feed.deliver(job, [make_tick(5, 120, 4.0, received_at=at(3601))])
    assert collect_rows(run.table("minute_closes"), "minute_ts", "close_price") == [
        (at(0), 1),
        (at(60), 2),
        (at(3600), 3),
    ]
    assert collect_rows(run.table("ahead_of_time_1"), "seq") == [(2,)]
    assert [
        json.loads(path.read_text())["dropped_rows"]
        for path in tmp_path.glob("dropped/*.json")
    ] == [1, 1]


def test_console_sink_prints_only_selected_output(spark, feed, tmp_path):
    jvm = spark._jvm
    captured_out = jvm.java.io.ByteArrayOutputStream()
    console = getattr(getattr(jvm.scala, "Console$"), "MODULE$")
    original_out = console.out()
    console.setOutDirect(jvm.java.io.PrintStream(captured_out))
    try:
        ticks = [make_tick(1, 0, 123.5), make_tick(2, 1, 678.5, received_at=at(100))]
        feed.deliver(
            windows.build_on_time_bars,
            ticks,
            console_rows=5,
            console_output="late_ticks",
        )
    finally:
        console.setOutDirect(original_out)
    assert "678.5" in captured_out.toString() and "123.5" not in captured_out.toString()
    assert [path.name for path in tmp_path.glob("checkpoints/*_console")] == [
        "late_ticks_console"
    ]


def test_candidates_do_not_wait_for_candles_and_state_is_evicted(spark, feed, tmp_path):
    job = detection.publish_spike_topics
    run = feed.deliver(job, make_spike_ticks(0) + make_watermark_ticks(41), [])
    assert collect_rows(
        detection.decode_spike_messages(run.table("candidates")), "status"
    ) == [("candidate",)]
    assert (
        feed.deliver(job, make_watermark_ticks(179), [make_candle(1, 179, 1.0)])
        .table("decisions")
        .isEmpty()
    )
    run = feed.deliver(
        job,
        make_watermark_ticks(900),
        [make_candle(2, 50, 1.0), make_candle(3, 900, 1.0)],
    )
    assert collect_rows(
        detection.decode_spike_messages(run.table("decisions")), "status"
    ) == [("confirmed",)]
    assert collect_rows(run.table("decisions"), "msg_key") == [(b"USDT-AAA",)]

    def count_state_rows(operator_id: int) -> int:
        reader = spark.read.format("statestore").option("operatorId", operator_id)
        return reader.load(str(tmp_path / "checkpoints" / "decisions")).count()

    with session.defaults(spark, get_default_spark_conf(spark, run.settings)):
        assert count_state_rows(0) + count_state_rows(1) == 2


def test_running_close_updates_immediately_and_ignores_older_ticks(feed):
    def deliver_and_collect_closes(ticks):
        return collect_rows(
            feed.deliver(boards.track_minute_closes, ticks).table("minute_closes"),
            "close_price",
        )

    assert deliver_and_collect_closes([make_tick(1, 20, 5.0)]) == [(5,)]
    assert deliver_and_collect_closes([make_tick(2, 10, 4.0)]) == [(5,)]
    assert deliver_and_collect_closes(
        [make_tick(3, 20, 6.0), make_tick(4, 3600, 7.0)]
    ) == [(6,), (7,)]


def test_clock_skew_does_not_mark_on_time_ticks_late(feed):
    job = windows.build_on_time_bars
    feed.deliver(
        job, [make_tick(1, 1, 1.0), make_tick(2, 9000, 1.0, received_at=at(2))]
    )
    feed.deliver(job, make_watermark_ticks(20))
    feed.deliver(
        job,
        [
            make_tick(30, 2, 2.0, received_at=at(40)),
            make_tick(31, 3, 9.0, received_at=at(40.001)),
        ],
    )
    run = feed.deliver(job, make_watermark_ticks(55))
    assert collect_rows(
        run.table("on_time_bars"), "window_start", "n_ticks", "last_price"
    ) == [(at(0), 2, 2)]
    assert collect_rows(run.table("late_ticks"), "seq") == [(31,)]


def test_deduplicates_across_restarts(feed):
    feed.deliver(
        ingest.deduplicate_ticks, [make_tick(1, 0, 0.0), make_tick(2, 0, None)]
    )
    run = feed.deliver(
        ingest.deduplicate_ticks,
        [make_tick(3, 0, -0.0), make_tick(4, 0, None), make_tick(5, 0, 2.0)],
    )
    assert collect_rows(run.table("distinct_ticks"), "price") == [(None,), (0,), (2,)]


def test_cooldowns_survive_restarts(feed):
    feed.deliver(
        alerts.raise_alerts,
        make_spike_ticks(0) + make_spike_ticks(100) + make_watermark_ticks(150),
    )
    feed.deliver(alerts.raise_alerts, make_spike_ticks(290) + make_watermark_ticks(331))
    run = feed.deliver(
        alerts.raise_alerts, make_spike_ticks(300) + make_watermark_ticks(400)
    )
    actual = collect_rows(
        run.table("alerts"), "window_start", "alert_number", "n_suppressed_before"
    )
    assert actual == [(at(0), 1, 0), (at(300), 2, 2)]


def test_spikes_are_matched_across_batches(feed):
    job = alerts.match_exchange_spikes
    assert (
        feed.deliver(job, make_spike_ticks(0) + make_watermark_ticks(45))
        .table("spike_matches")
        .isEmpty()
    )
    run = feed.deliver(
        job,
        make_spike_ticks(30, "KRW-AAA")
        + make_spike_ticks(40, "KRW-AAA")
        + make_watermark_ticks(200),
    )
    actual = collect_rows(
        run.table("spike_matches"),
        "upbit_window_start",
        "binance_window_start",
        "first_mover",
    )
    assert actual == [(at(30), at(0), "binance"), (at(40), None, "local")]


def test_silence_alarm_is_emitted_before_market_resumes(feed):
    def deliver_and_collect_alarms(ticks):
        alarms_df = feed.deliver(alerts.watch_silent_markets, ticks).table(
            "silence_alarms"
        )
        return collect_rows(
            alarms_df.filter(col("market") == "USDT-AAA"), "last_seen_ms", "resumed_ms"
        )

    assert (
        deliver_and_collect_alarms(
            [
                make_tick(1, 5, None),
                *make_watermark_ticks(65),
                *make_watermark_ticks(121),
            ]
        )
        == []
    )
    assert deliver_and_collect_alarms(make_watermark_ticks(181)) == [
        (to_epoch_ms(5), None)
    ]
    assert deliver_and_collect_alarms(
        [make_tick(2, 200, 1.0), *make_watermark_ticks(241)]
    ) == [(to_epoch_ms(5), None), (to_epoch_ms(5), to_epoch_ms(200))]


def test_latest_start_position_applies_only_to_first_run(feed):
    for seq in (1, 2, 3):
        run = feed.deliver(
            ingest.land_tickers, [make_tick(seq, seq, 1.0)], start=Start.LATEST
        )
    assert collect_rows(run.table("tickers"), "seq") == [(2,), (3,)]


def test_replay_in_small_batches_waits_for_last_file(feed, tmp_path):
    for ticks in (
        make_watermark_ticks(9000),
        make_watermark_ticks(9001),
        make_spike_ticks(0)[:1],
    ):
        samples.append_table_file(
            tmp_path, "ticker_log", [make_log_row(row) for row in ticks]
        )
    run = feed.deliver(
        alerts.match_exchange_spikes,
        make_spike_ticks(0)[1:],
        mode=Mode.REPLAY,
        replay_batch_bytes=1,
    )
    assert collect_rows(run.table("spike_matches"), "binance_window_start") == [
        (at(0),)
    ]
    assert len(list(tmp_path.glob("checkpoints/spike_matches/commits/[0-9]*"))) > 4


def test_long_replay_has_bounded_state_and_recovers_without_data_loss(
    spark, feed, tmp_path, monkeypatch
):
    def replay(ticks):
        return feed.deliver(
            alerts.raise_alerts, ticks, mode=Mode.REPLAY, max_files_per_batch=1
        )

    def fail_after_two_moves(*args):
        if len(list(tmp_path.glob("checkpoints/*/*/*/released/*"))) == 2:
            raise OSError("stopped")
        original_move(*args)

    # Each file spans the log's full time range, so reading them sequentially would close no window until the last file.
    ticks = [row for window in range(40) for row in make_spike_ticks(10 * window)]
    original_move = storage.move
    samples.append_table_file(
        tmp_path, "ticker_log", [make_log_row(row) for row in ticks[::2]]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "move", fail_after_two_moves)
        replay(ticks[1::2])
    run = replay([])
    assert collect_rows(run.table("spikes"), "start_ms") == [
        (to_epoch_ms(10 * window),) for window in range(40)
    ]

    checkpoint = tmp_path / "checkpoints" / "spikes"
    with session.defaults(spark, get_default_spark_conf(spark, run.settings)):
        reader = spark.read.format("statestore")
        batch_ids = [path.name for path in checkpoint.glob("commits/[0-9]*")]
        assert (
            max(
                reader.option("batchId", batch_id).load(str(checkpoint)).count()
                for batch_id in batch_ids
            )
            <= 16
        )


def test_bounded_out_of_order_replay_emits_early_and_fails_on_dropped_rows(feed):
    def replay(ticks):
        settings = {
            "mode": Mode.REPLAY,
            "replay_disorder_ms": 600_000,
            "more_input": True,
        }
        return feed.deliver(windows.detect_sliding_shocks, ticks, **settings).table(
            "sliding_shocks"
        )

    assert replay(make_spike_ticks(0) + make_watermark_ticks(700)).count() == 6
    with pytest.raises(IncompleteReplayError):
        replay(make_spike_ticks(10))


def test_small_replay_limits_state_partitions_and_restores_session_conf(
    spark, feed, tmp_path
):
    with session.temporarily(spark, {"spark.sql.shuffle.partitions": "5000"}):
        original_conf = spark.conf.getAll
        feed.deliver(boards.track_latest_quotes, make_spike_ticks(0), mode=Mode.REPLAY)
        assert spark.conf.getAll == original_conf
    state_partitions = list(tmp_path.glob("checkpoints/latest_quotes/state/0/[0-9]*"))
    assert len(state_partitions) == spark.sparkContext.defaultParallelism


def test_query_failure_stops_other_queries(spark, feed, tmp_path):
    samples.append_table_file(
        tmp_path, "ticker_log", [make_log_row(make_tick(1, 1, 1.0))]
    )
    run = StreamRun(spark, StreamSettings(str(tmp_path), console_rows=1))
    run.append("sound", run.subscribe(feed.tickers))
    run.append(
        "broken",
        run.subscribe(feed.tickers).filter(raise_error(lit("out of order")).isNull()),
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        run.wait()
    assert not spark.streams.active


def test_live_pipeline_runs_stages_concurrently(spark, tmp_path):
    def make_frames(to_message, market, prices):
        ticks = [
            make_tick(seconds, seconds, price, market)
            for seconds, price in zip((0, 60, 1000), prices)
        ]
        return [
            {**row, "payload": json.dumps(to_message(row)).encode()} for row in ticks
        ]

    def collect_return_gaps():
        commits = tmp_path.glob("return_gaps/_spark_metadata/[0-9]*")
        return (
            collect_rows(run.table("return_gaps"), "minute_ts", "ret_gap_pp")
            if any(commits)
            else []
        )

    paths = [
        samples.append_table_file(tmp_path, name, [])
        for name in ("upbit_frames", "binance_frames")
    ]
    run = StreamRun(spark, StreamSettings(str(tmp_path), batch_interval_ms=200))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(detection.compare_raw_feeds, run, *paths)
        try:
            while len(spark.streams.active) < 2 and not future.done():
                time.sleep(0.1)
            samples.append_table_file(
                tmp_path,
                "upbit_frames",
                make_frames(samples.upbit_message, "KRW-AAA", (2.0, 3.0, 1.0)),
            )
            samples.append_table_file(
                tmp_path,
                "binance_frames",
                make_frames(samples.binance_message, "USDT-AAA", (4.0, 5.0, 1.0)),
            )
            deadline = time.monotonic() + 120
            while (
                not collect_return_gaps()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert collect_return_gaps() == [(at(60), 25)]
