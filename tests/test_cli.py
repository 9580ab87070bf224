"""Tests for the command-line interface."""

import pytest

from tests import samples
from tests.compare import collect_rows
from tests.samples import make_log_row, make_tick
from tickflow import cli
from tickflow.rules import EventRule
from tickflow.sources.topics import Topic
from tickflow.streaming.settings import Mode, Start, StreamSettings


def test_parses_options_into_settings_and_job_arguments():
    options = cli.build_parser().parse_args(
        "stream emit_spike_events --output out --mode catch-up --start latest --tickers kafka://broker:9092"
        " --tickers-topic prices --candles log --th-return 0.002 --no-only-binance --candle-lateness-ms 5".split()
    )
    settings = StreamSettings(**cli.build_kwargs(StreamSettings, options))
    assert settings == StreamSettings("out", mode=Mode.CATCH_UP, start=Start.LATEST)
    assert cli.build_kwargs(options.job, options) == {
        "tickers": Topic("kafka://broker:9092", "prices"),
        "candles": Topic("log", "market-candle-1s"),
        "rule": EventRule(th_return=0.002, only_binance=False),
        "ticker_lateness_ms": 30_000,
        "candle_lateness_ms": 5,
        "reported_events": 50,
    }


@pytest.mark.parametrize(
    "kind, jobs", [("stream", cli.STREAM_JOBS), ("batch", cli.BATCH_JOBS)]
)
def test_help_shows_each_job_description(capsys, kind, jobs):
    parser = cli.build_parser()
    for job in jobs:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([kind, job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_republished_archive_can_be_replayed(spark, run_command, tmp_path):
    samples.append_table_file(
        tmp_path, "ticks", [make_tick(1, 1, 100.0), make_tick(2, 2, 101.0)]
    )
    samples.append_table_file(tmp_path, "candles", [samples.make_candle(1, 1, 4.0)])
    run_command(
        f"batch archive_republish --data-dir {tmp_path} --output {tmp_path} --show 0"
    )
    topic_args = f"--tickers {tmp_path}/messages --candles {tmp_path}/messages"
    run_command(
        f"stream emit_spike_events --mode replay {topic_args} --output {tmp_path}/out"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/spike_events"), "pct_10s_round", "vol_10s"
    ) == [(1, 4)]


def test_save_option_writes_batch_result(spark, run_command, tmp_path):
    samples.append_table_file(
        tmp_path, "ticker_log", [make_log_row(make_tick(1, 1, 1.0))]
    )
    run_command(
        f"batch minute_stamp_audit --data-dir {tmp_path} --pattern yyyy --save {tmp_path}/audit"
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/audit"), "seq", "problem") == [
        (1, "unparsable")
    ]
