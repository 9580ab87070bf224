"""Tests for the arrival-order jobs and the combined detector digest, using synthetic messages."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests import samples
from tests.compare import assert_same_rows, collect_rows
from tests.samples import at, make_candle, make_log_row, make_tick
from tests.test_live import StreamHarness, make_watermark_ticks, make_spike_ticks
from tests.test_restarts import simulate_crash_before_commit
from tickflow.operators import provisional
from tickflow.operators.bars import filter_valid_ticks
from tickflow.plans import replays
from tickflow.sinks.topics import repartition_and_sort_by_key
from tickflow.sources.schemas import CANDLE_TOPIC, TICKER_TOPIC
from tickflow.sources.topics import Topic
from tickflow.streaming import arrivals, detection
from tickflow.streaming.run import StreamRun
from tickflow.streaming.settings import Mode, StreamSettings


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def simulate_crash_before_receipt(folder, output_name: str) -> None:
    """Simulate a crash after the last batch is published but before its publish marker or commit is written."""
    simulate_crash_before_commit(folder)
    max(
        folder.glob(f"{output_name}/_published/[0-9]*"), key=lambda path: int(path.name)
    ).unlink()


def test_unordered_logs_are_published_completely_and_in_order(spark, odd_dir, tmp_path):
    topics = Topic(f"{odd_dir}/ticker_log.parquet", TICKER_TOPIC), Topic(
        f"{odd_dir}/candle_log.parquet", CANDLE_TOPIC
    )
    run = StreamRun(
        spark, StreamSettings(str(tmp_path), mode=Mode.REPLAY, max_files_per_batch=2)
    )
    arrivals.publish_in_order(run, *topics)
    for name, topic in zip(("tickers", "candles"), topics):
        log = pq.read_table(topic.location)
        assert_same_rows(run.table(name).select(*log.column_names), log)

    positions = arrivals.get_message_positions(
        run.table("tickers").union(run.table("candles"))
    ).toArrow()
    offsets_by_partition = defaultdict(list)
    positions_by_key = defaultdict(list)
    for row in positions.sort_by("seq").to_pylist():
        offsets_by_partition[row["topic"], row["topic_partition"]].append(
            row["topic_offset"]
        )
        positions_by_key[row["topic"], row["market_key"]].append(
            (row["topic_partition"], row["key_position"])
        )
    assert len(offsets_by_partition) > 4 and all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    for (_, key), key_positions in positions_by_key.items():
        if key is None:
            assert {position for _, position in key_positions} == {None}
        else:
            assert key_positions == [
                (key_positions[0][0], n + 1) for n in range(len(key_positions))
            ]


def test_offsets_resume_after_crash_unaffected_by_console_output(
    feed, tmp_path, capsys
):
    feed.deliver(
        arrivals.publish_in_order,
        [make_tick(2, 0, 1.5), make_tick(1, 9, 2.5)],
        [make_candle(1, 1, 777.0)],
    )
    simulate_crash_before_receipt(tmp_path, "tickers")
    new_ticks = [make_tick(seq, 0, 3.5) for seq in range(3, 40)]
    run = feed.deliver(
        arrivals.publish_in_order,
        new_ticks,
        [make_candle(2, 1, 777.0)],
        console_output="tickers",
    )
    assert collect_rows(run.table("tickers"), "seq", "topic_offset") == [
        (n + 1, n) for n in range(39)
    ]
    assert collect_rows(run.table("candles"), "seq", "topic_offset") == [(1, 0), (2, 1)]
    stdout = capsys.readouterr().out
    assert stdout.count('"price": 3.5') == 30 and "777.0" not in stdout
    assert not list(tmp_path.glob("checkpoints/*_console"))


def test_each_key_is_sorted_within_a_single_partition(spark):
    rows = [
        make_log_row(make_tick(seq * 7 % 40, 0, 1.0, f"USDT-{seq % 3}"))
        for seq in range(40)
    ]
    partitioned_df = repartition_and_sort_by_key(
        samples.create_df(spark, "ticker_log", rows)
    ).selectExpr("*", "spark_partition_id() AS task")
    seqs_by_key_partition = defaultdict(list)
    for row in partitioned_df.toArrow().to_pylist():
        seqs_by_key_partition[row["msg_key"], row["task"]].append(row["seq"])
    assert len(seqs_by_key_partition) == 3 and all(
        seqs == sorted(seqs) for seqs in seqs_by_key_partition.values()
    )


def test_provisional_spike_is_emitted_immediately_and_retractable_until_state_eviction(
    spark, feed, tmp_path
):
    def process_ticks(ticks):
        run = feed.deliver(arrivals.announce_provisional_spikes, ticks)
        return collect_rows(
            arrivals.decode_state_changes(run.table("state_changes")),
            "seq",
            "revision",
            "new_state",
        )

    future_dated_tick = make_tick(3, 86_400, 1.0, received_at=at(6))
    assert process_ticks(
        [make_tick(1, 4, 100.0), make_tick(2, 5, 101.0), future_dated_tick]
    ) == [(2, 1, "UP")]
    expected_after_retraction = [(2, 1, "UP"), (4, 2, "NONE")]
    assert (
        process_ticks([make_tick(4, 1, 101.0), *make_watermark_ticks(40)])
        == expected_after_retraction
    )
    simulate_crash_before_receipt(tmp_path, "state_changes")
    assert process_ticks([make_tick(41, 9, 50.0)]) == expected_after_retraction
    assert collect_rows(spark.read.parquet(str(tmp_path / "late_ticks")), "seq") == [
        (41,)
    ]
    open_windows_df = spark.read.parquet(
        str(tmp_path / "checkpoints/carried_by_state_changes/turn=0")
    )
    assert collect_rows(open_windows_df, "start_ms") == [
        (samples.to_epoch_ms(40),),
        (samples.to_epoch_ms(86_400),),
    ]


@pytest.mark.parametrize("block_bits", [1, 20])
def test_state_changes_are_independent_of_block_size(spark, block_bits):
    rows = [
        make_tick(seq, 1, price)
        for seq, price in enumerate(
            (1000.0, 1003.0, 1004.0, 997.0, 998.0, 1000.0), start=-3
        )
    ]
    ticks_df = provisional.with_window_start(
        filter_valid_ticks(samples.create_df(spark, "ticks", rows), "received_at")
    )
    changes_df = provisional.state_changes(
        ticks_df,
        spark.createDataFrame([], provisional.OPEN_WINDOWS_SCHEMA),
        0.003,
        block_bits,
    )
    expected = [(-2, 1, "NONE", "UP"), (0, 2, "UP", "DOWN"), (1, 3, "DOWN", "NONE")]
    assert (
        collect_rows(changes_df, "seq", "revision", "old_state", "new_state")
        == expected
    )


def test_streaming_digest_matches_side_outputs(feed, tmp_path):
    upbit_ticks = [
        make_tick(2, 2, 200.0, "KRW-AAA"),
        make_tick(70, 70, 200.0, "KRW-AAA"),
    ]
    ticks = [
        make_tick(1, 1, 100.0),
        *upbit_ticks,
        *make_spike_ticks(60),
        *make_watermark_ticks(300),
    ]
    candles = [make_candle(1, 61, 5.0), make_candle(2, 300, 1.0)]
    run = feed.deliver(detection.digest_shocks, ticks, candles)
    digest_df = run.table("shock_digest")
    assert collect_rows(digest_df, *digest_df.columns) == [
        ("AAA", at(60), 1, 1, 1, pytest.approx(-1))
    ]
    assert collect_rows(run.table("spike_events"), "window_start", "vol_10s") == [
        (at(60), 5)
    ]
    assert collect_rows(run.table("spike_decisions"), "window_start", "is_spike") == [
        (at(60), True)
    ]
    assert collect_rows(run.table("return_gaps"), "ret_gap_pp") == [
        (pytest.approx(-1),)
    ]
    assert [path.read_text() for path in tmp_path.glob("notices/*.txt")] == [
        "digest_shocks succeeded\n"
    ]


def test_failed_digest_writes_error_notification(spark, feed, tmp_path):
    run = StreamRun(spark, StreamSettings(str(tmp_path), mode=Mode.CATCH_UP))
    with pytest.raises(AnalysisException):
        detection.digest_shocks(
            run, Topic(str(tmp_path / "nowhere"), TICKER_TOPIC), feed.candles
        )
    (notification_path,) = tmp_path.glob("notices/*.txt")
    assert (
        notification_path.read_text().startswith("digest_shocks failed")
        and "nowhere" in notification_path.read_text()
    )


def test_pre_epoch_and_microsecond_timestamps_are_not_dropped(spark, tmp_path):
    window_starts = [-60_000, 0, samples.MIDNIGHT_MS * 1000]
    price_points = [
        (start + step, price)
        for start in window_starts
        for step, price in enumerate((100.0, 101.0))
    ]
    log_rows = [
        make_log_row(make_tick(seq, 0, price), event_time_ms=time_ms)
        for seq, (time_ms, price) in enumerate(price_points)
    ]
    samples.append_table_file(tmp_path, "ticker_log", log_rows)
    samples.append_table_file(tmp_path, "candle_log", [])
    for job, time_column in (
        (replays.shock_digest_stream, "minute_ts"),
        (replays.provisional_spike_stream, "window_start"),
    ):
        result_df = job(spark, str(tmp_path)).selectExpr(
            f"unix_millis({time_column}) AS start_ms"
        )
        assert collect_rows(result_df, "start_ms") == [
            (start,) for start in window_starts
        ]
