"""Tests for encoding and decoding canonical messages. The malformed messages are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, explode, lit, when

from tests import samples
from tests.compare import collect_rows, run_sql
from tests.samples import make_log_row, make_tick
from tests.work import measure_job_io
from tickflow.functions.times import CALENDAR_RANGE_MS, format_iso_timestamp, utc_date
from tickflow.operators.messages import build_ticker_table
from tickflow.operators.quality import find_invalid_minute_timestamps
from tickflow.plans.tables import archive_republish
from tickflow.session import temporarily
from tickflow.sinks.topics import to_kafka_records
from tickflow.sources.topics import Topic, from_kafka_records


def test_republished_messages_match_archive(spark, data_dir):
    expected = {
        (topic, row["seq"]): samples.make_message(row)
        for topic, table in (
            ("market-ticker", "ticks"),
            ("market-candle-1s", "candles"),
        )
        for row in run_sql(f"SELECT * FROM {table}", data_dir).to_pylist()
        if row["market"] is not None and row["event_time_ms"] is not None
    }
    published = archive_republish(spark, data_dir).collect()
    assert len(published) == len(expected)
    for row in published:
        expected_message = expected[row.topic, row.seq]
        assert json.loads(row.msg_value) == expected_message
        assert row.msg_key == expected_message["market"]
        assert (row.event_time, row.minute_ts) == (
            expected_message.get("event_time"),
            expected_message.get("minute_ts"),
        )


def test_republish_deduplicates_once_and_splits_large_partitions(spark, tmp_path):
    ticks = [
        make_tick(0, -1, None),
        *(make_tick(seq, 1, 2.0) for seq in range(1, 2_000)),
    ]
    invalid_ticks = [
        {**make_tick(2_000, 1, 2.0), "market": None},
        make_tick(2_001, 1, 2.0, event_time_ms=None),
    ]
    samples.append_table_file(tmp_path, "ticks", ticks * 2 + invalid_ticks)
    samples.append_table_file(tmp_path, "candles", [])
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with temporarily(spark, small_partition_conf):
        metrics = measure_job_io(
            spark,
            tmp_path,
            lambda: archive_republish(spark, str(tmp_path), str(tmp_path)),
        )
    assert metrics.rows_fetched == metrics.rows_shuffled
    assert collect_rows(spark.read.parquet(f"{tmp_path}/messages"), "seq") == [
        (seq,) for seq in range(2_000)
    ]
    small_partition, large_partition = sorted(
        (tmp_path / "messages/topic=market-ticker").iterdir()
    )
    assert (
        len([*small_partition.glob("*.parquet")])
        == 1
        < len([*large_partition.glob("*.parquet")])
    )


def test_iso_timestamp_and_utc_date_match_python(spark):
    dst_gap_ms = 1_741_487_400_000
    times = [
        CALENDAR_RANGE_MS[0],
        -1,
        0,
        10,
        samples.to_epoch_ms(-0.001),
        samples.to_epoch_ms(0),
        dst_gap_ms,
        CALENDAR_RANGE_MS[1],
    ]
    converted = spark.range(1).select(explode(lit(times)).alias("ms"))
    converted = converted.withColumns(
        {"text": format_iso_timestamp("ms"), "date": utc_date("ms")}
    )
    expected = [
        (
            time,
            samples.to_utc_datetime(time).isoformat(),
            samples.to_utc_datetime(time).date(),
        )
        for time in times
    ]
    assert collect_rows(converted, "ms", "text", "date") == expected


def test_invalid_field_does_not_affect_other_fields(spark):
    valid_row = make_log_row(make_tick(4, 0, 2.0))
    log = [
        make_log_row(make_tick(0, 0, 2.0), price="2.0"),
        make_log_row(make_tick(1, 0, 2.0), price="NaN"),
        make_log_row(make_tick(2, 0, 2.0), event_time_ms=2**62),
        make_log_row(make_tick(3, 0, 2.0), event_time_ms=2**70, price=3),
        {**valid_row, "msg_value": valid_row["msg_value"][:-1]},
    ]
    decoded = build_ticker_table(samples.create_df(spark, "ticker_log", log))
    assert collect_rows(decoded, "seq", "market", "price", "event_ts", "usable") == [
        (0, "USDT-AAA", None, samples.at(0), False),
        (1, "USDT-AAA", None, samples.at(0), False),
        (2, "USDT-AAA", 2.0, None, True),
        (3, "USDT-AAA", 3.0, None, False),
        (4, None, None, None, False),
    ]


TIMESTAMP_CASES = {
    "2025-03-01T00:00:00+00:00": None,
    "2025-03-01T00:00:00Z": None,
    "2025-02-28T20:30:00-03:30": None,
    "2025-03-01T00:01:00Z": "mismatch",
    "2025-03-01T00:00:00+09:00": "mismatch",
    None: "missing",
    **dict.fromkeys(
        [
            "",
            "n/a",
            "2025-03-01T00:00:00",
            "2025-03-01T00:00:00.000Z",
            "2025-03-01 00:00:00Z",
            " 2025-03-01T00:00:00Z",
            "2025-03-01T00:00:00Z ",
            "2025-03-01t00:00:00z",
            "2025-3-1T00:00:00Z",
            "2025-02-30T00:00:00Z",
            "2025-02-28T24:00:00Z",
            "2025-03-01T00:00:00+0000",
            "2025-03-01T00:00:00+00:00:00",
        ],
        "unparsable",
    ),
}


@pytest.mark.parametrize(
    "settings, stamps",
    [
        ({}, TIMESTAMP_CASES),
        (
            {"pattern": "yyyy-MM-dd HH:mmX"},
            {"2025-03-01 00:00Z": None, "2025-03-01T00:00Z": "unparsable"},
        ),
    ],
)
def test_minute_timestamps_must_match_pattern_exactly(spark, settings, stamps):
    log = [
        make_log_row(make_tick(seq, 5, 1.0), minute_ts=timestamp)
        for seq, timestamp in enumerate(stamps)
    ]
    problems = find_invalid_minute_timestamps(
        samples.create_df(spark, "ticker_log", log), **settings
    )
    expected = {timestamp: problem for timestamp, problem in stamps.items() if problem}
    assert dict(collect_rows(problems, "minute_text", "problem")) == expected


def test_kafka_source_options():
    assert Topic("kafka://one:9092,two:9092", "prices").kafka_options(
        "latest", 500
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "prices",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "maxRecordsPerPartition": "200000",
        "maxOffsetsPerTrigger": "500",
    }


def test_seq_round_trips_through_kafka_header(spark):
    sent = make_log_row(make_tick(2**40, 0, 1.0))
    records = to_kafka_records(
        samples.create_df(spark, "ticker_log", [sent]).withColumn(
            "topic", lit("prices")
        )
    )
    delivered = records.withColumns(
        {"offset": lit(3).cast("bigint"), "timestamp": lit(sent["received_at"])}
    )
    assert collect_rows(from_kafka_records(delivered), *sent) == [tuple(sent.values())]
    without_headers = delivered.withColumn("headers", when(lit(False), col("headers")))
    assert collect_rows(from_kafka_records(without_headers), "seq") == [(3,)]
