"""Tests for tick archive retention and downsampling."""

import math

import pytest

from tests import samples
from tests.compare import collect_rows
from tests.samples import make_tick
from tests.work import measure_job_io
from tickflow.operators import retention
from tickflow.plans.tables import tick_archive_retention

YESTERDAY_TICKS = [
    make_tick(seq, seq - 10, price)
    for seq, price in enumerate((math.nan, 5.0, 9.0, -1.0, 9.0, -1.0, 6.0, 7.0))
]
OTHER_TICKS = [
    make_tick(8, 0, None),
    make_tick(9, 1, 1.0, event_time_ms=None),
    make_tick(10, 1, 1.0, event_time_ms=-(2**63)),
]
EXPECTED_RETAINED = [
    (1, "thinned"),
    (2, "thinned"),
    (3, "thinned"),
    (7, "thinned"),
    (8, "full"),
    (9, "full"),
    (10, "thinned"),
]


def test_retention_is_idempotent_and_writes_each_tick_to_one_table(spark, tmp_path):
    samples.append_table_file(tmp_path, "ticks", YESTERDAY_TICKS * 2 + OTHER_TICKS)
    for _ in range(2):
        retained = tick_archive_retention(spark, str(tmp_path), str(tmp_path / "out"))
        assert collect_rows(retained, "seq", "tier") == EXPECTED_RETAINED
        assert collect_rows(
            spark.read.parquet(str(tmp_path / "out/cold_ticks")), "seq"
        ) == [(0,), (4,), (5,), (6,)]
    assert (
        collect_rows(
            retention.assign_tiers(retained.drop("tier"), samples.MIDNIGHT_MS),
            "seq",
            "tier",
        )
        == EXPECTED_RETAINED
    )


def test_bar_mismatch_aborts_without_writing_output(spark, tmp_path, monkeypatch):
    samples.append_table_file(tmp_path, "ticks", YESTERDAY_TICKS + OTHER_TICKS)
    assign_tiers = retention.assign_tiers
    monkeypatch.setattr(
        retention, "assign_tiers", lambda *args: assign_tiers(*args).filter("seq <> 2")
    )
    with pytest.raises(retention.BarMismatchError):
        tick_archive_retention(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_scans_of_retained_ticks_skip_cold_ticks(spark, tmp_path):
    ticks = [make_tick(seq, seq / 100 - 20, 1.0 + seq % 7) for seq in range(2_001)]
    samples.append_table_file(tmp_path, "ticks", ticks)
    metrics = measure_job_io(
        spark, tmp_path, lambda: tick_archive_retention(spark, str(tmp_path))
    )
    # Nearly all ticks are cold: they are scanned four times in the input and twice to write the cold table.
    assert metrics.rows_read < 6.1 * len(ticks)


NULL_KEY_TICKS = [
    {**make_tick(seq, seq - 9, 1.0), "exchange": None, "market": None, "asset": None}
    for seq in range(3)
]


@pytest.mark.parametrize(
    "ticks, kept, cold",
    [
        ([], [], []),
        ([make_tick(1, 1, 1.0)] * 2, [(1, "full")], []),
        ([make_tick(1, -1, None, received_at=samples.at(1))] * 2, [], [(1,)]),
        (
            [*NULL_KEY_TICKS * 2, make_tick(3, 1, None)],
            [(0, "thinned"), (2, "thinned"), (3, "full")],
            [(1,)],
        ),
    ],
    ids=["no ticks", "none old", "all cold", "null instrument"],
)
def test_retention_handles_empty_tiers(spark, tmp_path, ticks, kept, cold):
    samples.append_table_file(tmp_path, "ticks", ticks)
    assert (
        collect_rows(
            tick_archive_retention(spark, str(tmp_path), str(tmp_path / "out")),
            "seq",
            "tier",
        )
        == kept
    )
    assert (
        collect_rows(
            spark.read.schema("seq long").parquet(str(tmp_path / "out/cold_ticks")),
            "seq",
        )
        == cold
    )
