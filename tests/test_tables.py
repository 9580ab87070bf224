"""Tests for table writes: idempotent reruns, upserts, and recovery from interrupted writes."""

import shutil
from types import SimpleNamespace

import pytest

from tests import samples
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.samples import make_log_row, make_tick
from tickflow import storage
from tickflow.plans import feeds, tables, tables_sql
from tickflow.sinks import tables as sinks
from tickflow.sinks.tables import KeyedTable
from tickflow.sources.tables import Dates

SCHEMA = "key string, version int, value string, part int"


@pytest.mark.parametrize(
    "job",
    [
        tables.ticker_bars_10s,
        tables.market_day_summary,
        tables.tick_archive_merge,
        tables.final_candle_upsert,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_result)


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    samples.append_table_file(
        tmp_path / "first",
        "ticks",
        [make_tick(1, -5, 1.0), make_tick(2, 5, 2.0), make_tick(3, 15, 3.0)],
    )
    samples.append_table_file(tmp_path / "second", "ticks", [make_tick(2, 5, 4.0)])
    for source in ("first", "second"):
        bars = tables.ticker_bars_10s(spark, str(tmp_path / source), str(tmp_path))
    assert collect_rows(bars, "last_price") == [(1,), (4,)]
    assert sorted(path.name for path in tmp_path.glob("ticker_bars/date=*")) == [
        "date=2025-02-28",
        "date=2025-03-01",
    ]


@pytest.mark.parametrize(
    "job, statement",
    [
        (tables.minute_returns, tables_sql.MINUTE_RETURNS),
        (tables.ohlcv_rollup, tables_sql.OHLCV_ROLLUP),
    ],
    ids=["minute_returns", "ohlcv_rollup"],
)
def test_daily_backfills_match_full_load(spark, odd_dir, tmp_path, job, statement):
    expected = run_sql(statement, odd_dir)
    assert (
        0
        < job(spark, odd_dir, str(tmp_path), Dates(last_date="2025-02-28")).count()
        < len(expected)
    )
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path), Dates("2025-03-01", "2025-03-01")), expected
    )


def test_merges_accumulate_ticks_and_quarantine_malformed_messages(spark, tmp_path):
    malformed_row = {**make_log_row(make_tick(4, 4, 4.0)), "msg_value": b"{"}
    logs = {
        "first": [
            make_log_row(make_tick(1, 1, 9.0)),
            make_log_row(make_tick(2, 2, 2.0)),
        ],
        "second": [make_log_row(make_tick(3, 3, 3.0)), malformed_row],
    }
    for name, log in logs.items():
        samples.append_table_file(tmp_path / name, "ticks", [make_tick(1, 1, 1.0)] * 2)
        samples.append_table_file(tmp_path / name, "ticker_log", log)
        merged = tables.tick_archive_merge(spark, str(tmp_path / name), str(tmp_path))
    assert collect_rows(merged, "seq", "price", "origin") == [
        (1, 1, "archive"),
        (2, 2, "log"),
        (3, 3, "log"),
    ]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "rejected_ticks")), "seq", "msg_value"
    ) == [(4, b"{")]


def test_merge_does_not_rewrite_unchanged_partitions(spark, tmp_path):
    def run_merge(name, log):
        samples.append_table_file(
            tmp_path / name, "ticks", [make_tick(1, -5, 1.0), make_tick(2, 5, 2.0)]
        )
        samples.append_table_file(tmp_path / name, "ticker_log", log)
        merged = tables.tick_archive_merge(spark, str(tmp_path / name), str(tmp_path))
        return merged.count(), [
            set(tmp_path.glob(f"ticks/event_date=2025-{day}/*"))
            for day in ("02-28", "03-01")
        ]

    log = [
        make_log_row(make_tick(3, 6, 3.0)),
        make_log_row(make_tick(4, 6, 3.0), event_time_ms=1000 * samples.to_epoch_ms(6)),
    ]
    (_, first_files), (row_count, second_files), rerun_result = (
        run_merge("first", []),
        run_merge("second", log),
        run_merge("third", log),
    )
    assert (
        row_count == 4
        and second_files[0] == first_files[0]
        and second_files[1] != first_files[1]
    )
    assert rerun_result == (row_count, second_files)


def test_quarantine_accumulates_across_same_day_captures(spark, tmp_path):
    # Both frames are deliberately truncated.
    for name, seq, payload in (
        ("first", 1, b"{"),
        ("second", 2, b"[1"),
        ("again", 2, b"[1"),
    ):
        samples.append_table_file(
            tmp_path / name,
            "upbit_frames",
            [{**make_tick(seq, seq, 1.0), "payload": payload}],
        )
        samples.append_table_file(tmp_path / name, "binance_frames", [])
        quarantined = feeds.frame_quarantine(spark, str(tmp_path / name), str(tmp_path))
    assert collect_rows(quarantined, "seq", "payload_bytes") == [(1, 1), (2, 2)]


def test_minute_close_refresh_is_idempotent(spark, odd_dir, tmp_path):
    changes = tables.minute_close_refresh(spark, odd_dir, str(tmp_path))
    closes = spark.read.parquet(str(tmp_path / "closes"))
    snapshot = closes.toArrow()
    applied = changes.withColumnRenamed("new_close", "close_price")
    assert applied.join(
        closes, ["market", "minute_ts", "close_price"], "left_anti"
    ).isEmpty()
    assert tables.minute_close_refresh(spark, odd_dir, str(tmp_path)).isEmpty()
    assert_same_rows(spark.read.parquet(str(tmp_path / "closes")), snapshot)


def test_every_candle_is_either_clean_or_rejected(spark, odd_dir, tmp_path):
    feeds.candle_validation(spark, odd_dir, str(tmp_path))
    clean, rejected = (
        spark.read.parquet(str(tmp_path / f"{name}_candles"))
        for name in ("clean", "rejected")
    )
    combined = clean.select("seq").union(rejected.select("seq"))
    assert_same_rows(combined, run_sql("SELECT DISTINCT seq FROM candles", odd_dir))


def test_quarantine_preserves_frame_payloads(spark, medium_dir, tmp_path):
    feeds.frame_quarantine(spark, medium_dir, str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "quarantined_frames")).filter(
        "exchange = 'upbit'"
    )
    source_frames = {
        (row["seq"], row["payload"])
        for row in run_sql("SELECT * FROM upbit_frames", medium_dir).to_pylist()
    }
    assert set() < set(collect_rows(quarantined, "seq", "payload")) < source_frames


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "keyed"), ["key"], ["version"], "part")
    rows = [
        ("a", 2, "kept", 1),
        ("b", 1, "old", 1),
        ("c", 1, "apart", 2),
        ("d", 1, "old", None),
    ]
    table.upsert(spark.createDataFrame(rows, SCHEMA))
    return table


def test_upsert_preserves_newer_rows_and_unaffected_partitions(spark, keyed, tmp_path):
    unaffected_files = set(tmp_path.glob("keyed/part=2/*"))
    keyed.upsert(
        spark.createDataFrame(
            [("a", 1, "stale", 1), ("b", 2, "new", 1), ("d", 2, "new", None)], SCHEMA
        )
    )
    actual = collect_rows(spark.read.parquet(keyed.path), "key", "value")
    assert actual == [("a", "kept"), ("b", "new"), ("c", "apart"), ("d", "new")]
    assert set(tmp_path.glob("keyed/part=2/*")) == unaffected_files
    assert not any(tmp_path.glob("keyed/_pending/*/*"))


def test_upsert_retry_restores_partition_lost_in_failed_write(
    spark, keyed, tmp_path, monkeypatch
):
    def fail_between_delete_and_rename(*_):
        shutil.rmtree(tmp_path / "keyed" / "part=1")
        raise OSError("stopped")

    changes = spark.createDataFrame([("b", 2, "new", 1)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(sinks, "write_partitions", fail_between_delete_and_rename)
        keyed.upsert(changes)
    keyed.upsert(changes)
    actual = collect_rows(spark.read.parquet(keyed.path), "key", "value")
    assert actual == [("a", "kept"), ("b", "new"), ("c", "apart"), ("d", "old")]


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_materialize_writes_to_shared_folder(spark):
    df = storage.materialize(spark.range(3))
    assert all(
        storage.shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )
    assert collect_rows(df, "id") == [(0,), (1,), (2,)]


def test_release_deletes_only_temporary_tables(spark, tmp_path):
    source_df = spark.read.parquet(
        samples.append_table_file(tmp_path, "ticks", [make_tick(1, 1, 1.0)])
    )
    materialized_df = storage.materialize(source_df)
    files = source_df.inputFiles() + materialized_df.inputFiles()
    storage.release(source_df, materialized_df)
    assert [storage.exists(spark, path) for path in files] == [True, False]
