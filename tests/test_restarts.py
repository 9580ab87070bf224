"""Tests that streaming jobs restarted from a checkpoint produce the same result as an uninterrupted run."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, run_sql
from tickflow.operators.messages import decode_published
from tickflow.plans import replays_sql
from tickflow.sources.schemas import CANDLE_TOPIC, TICKER_TOPIC
from tickflow.sources.topics import Topic
from tickflow.streaming import alerts, arrivals, boards, detection, ingest, windows
from tickflow.streaming.run import StreamRun
from tickflow.streaming.settings import Mode, StreamSettings

TOPICS = {"ticker_log": TICKER_TOPIC, "candle_log": CANDLE_TOPIC}
TICKERS = ["ticker_log"]
CANDLES = ["candle_log"]
BOTH = list(TOPICS)
FRAME_TABLES = ["upbit_frames", "binance_frames"]


def published_messages(run):
    return decode_published(run.table("messages"))


def published_spikes(run):
    return detection.decode_spike_messages(
        run.table("candidates").unionByName(run.table("decisions"))
    )


def busiest(run):
    return run.table("busiest_markets").withColumnRenamed(
        "n_messages", "approx_messages"
    )


def silences(run):
    return alerts.summarize_feed_gaps(
        run.table("silence_alarms"), run.table("activity")
    )


def state_changes(run):
    return arrivals.decode_state_changes(run.table("state_changes"))


CASES = {
    ingest.ingest_upbit: (
        FRAME_TABLES[:1],
        published_messages,
        replays_sql.UPBIT_FEED_INGEST,
    ),
    ingest.ingest_binance: (
        FRAME_TABLES[1:],
        published_messages,
        replays_sql.BINANCE_FEED_INGEST,
    ),
    ingest.land_tickers: (TICKERS, "tickers", replays_sql.TICKER_DECODE_STREAM),
    ingest.land_candles: (CANDLES, "candles", replays_sql.CANDLE_DECODE_STREAM),
    ingest.deduplicate_ticks: (
        TICKERS,
        "distinct_ticks",
        replays_sql.TICK_DEDUP_STREAM,
    ),
    detection.decide_spikes: (
        BOTH,
        "spike_decisions",
        replays_sql.SPIKE_DECISION_STREAM,
    ),
    detection.emit_spike_events: (
        BOTH,
        "spike_events",
        replays_sql.SPIKE_EVENTS_STREAM,
    ),
    detection.publish_spike_topics: (
        BOTH,
        published_spikes,
        replays_sql.SPIKE_TOPICS_STREAM,
    ),
    detection.compare_returns: (TICKERS, "return_gaps", replays_sql.RETURN_GAP_STREAM),
    detection.compare_raw_feeds: (
        FRAME_TABLES,
        "return_gaps",
        replays_sql.RAW_FEEDS_TO_RETURN_GAP,
    ),
    detection.digest_shocks: (BOTH, "shock_digest", replays_sql.SHOCK_DIGEST_STREAM),
    arrivals.announce_provisional_spikes: (
        TICKERS,
        state_changes,
        replays_sql.PROVISIONAL_SPIKE_STREAM,
    ),
    boards.track_minute_closes: (
        TICKERS,
        "minute_closes",
        replays_sql.MINUTE_CLOSE_UPSERT_STREAM,
    ),
    boards.track_latest_quotes: (
        TICKERS,
        "latest_quotes",
        replays_sql.LATEST_QUOTE_STREAM,
    ),
    windows.build_on_time_bars: (
        TICKERS,
        "on_time_bars",
        replays_sql.ON_TIME_BARS_STREAM,
    ),
    windows.build_final_volume_bars: (
        CANDLES,
        "final_volume_bars",
        replays_sql.FINAL_VOLUME_BARS_STREAM,
    ),
    windows.detect_sliding_shocks: (
        TICKERS,
        "sliding_shocks",
        replays_sql.SLIDING_SHOCK_STREAM,
    ),
    windows.find_busiest_markets: (
        TICKERS,
        busiest,
        replays_sql.BUSIEST_MARKETS_STREAM,
    ),
    alerts.raise_alerts: (TICKERS, "alerts", replays_sql.ALERT_COOLDOWN_STREAM),
    alerts.match_exchange_spikes: (
        TICKERS,
        "spike_matches",
        replays_sql.CROSS_EXCHANGE_SPIKE_STREAM,
    ),
    alerts.watch_silent_markets: (TICKERS, silences, replays_sql.SILENT_MARKET_STREAM),
}


def simulate_crash_before_commit(output_dir: Path) -> None:
    """Delete each query's latest commit file to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def replay_with_a_crash(spark, job, source: Path, folder: Path) -> StreamRun:
    """Replay the first of three shuffled files, simulate a crash, then replay the rest at one file per micro-batch."""
    paths = {name: folder / f"{name}.parquet" for name in CASES[job][0]}
    inputs = [
        Topic(str(path), TOPICS[name]) if name in TOPICS else str(path)
        for name, path in paths.items()
    ]
    for file_pattern, more_input in (("part-000*", True), ("part-00[12]*", False)):
        for path in paths.values():
            path.mkdir(exist_ok=True)
            for file in (source / path.name).glob(file_pattern):
                shutil.copy2(file, path)
        simulate_crash_before_commit(folder)
        settings = StreamSettings(
            str(folder), mode=Mode.REPLAY, max_files_per_batch=1, more_input=more_input
        )
        run = StreamRun(spark, settings)
        job(run, *inputs)
    return run


@pytest.fixture(scope="module")
def resumed(request, spark, odd_dir, tmp_path_factory):
    """Run the selected jobs concurrently through a crash and restart, and yield their futures keyed by job."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(
            replay_with_a_crash,
            spark,
            job,
            Path(odd_dir),
            tmp_path_factory.mktemp(job.__name__),
        )
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_restart_causes_no_data_loss_or_duplicates(resumed, odd_dir, job):
    _, output, reference_sql = CASES[job]
    run = resumed[job].result()
    expected = run_sql(reference_sql, odd_dir)
    actual = run.table(output) if isinstance(output, str) else output(run)
    assert_same_rows(actual.select(*expected.column_names), expected)
