"""Tests for the physical plan properties that the jobs rely on to scale."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, spark_partition_id, when

from tickflow.cli import BATCH_JOBS
from tickflow.operators import bars, cusum, frames, medians, messages, tick_scans
from tickflow.operators.blocks import TickBlocks, partition_by_lane
from tickflow.session import temporarily
from tickflow.sinks.tables import cluster_for_write
from tickflow.sources.tables import read_table

READ_ONLY_JOBS = [
    job for job in BATCH_JOBS if "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_broadcast_cross_join_or_row_udf(
    spark, empty_dir, as_if_large, plan_of, job
):
    assert not re.findall(
        "Broadcast|Cartesian|BatchEvalPython", plan_of(job(spark, empty_dir))
    )


def test_bars_use_one_shuffle_with_predicate_pushdown_and_column_pruning(
    odd_ticks, plan_of
):
    plan = plan_of(bars.build_spike_bars(odd_ticks), "formatted")
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "SortAggregate" not in plan
    assert "GreaterThan(price,0.0)" in plan
    assert "struct<seq:bigint,market:string,price:double,event_time_ms:bigint>" in plan


def test_filters_do_not_duplicate_json_parsing(spark, odd_dir, plan_of):
    ticks = bars.filter_valid_ticks(
        messages.decode_tickers(read_table(spark, odd_dir, "ticker_log"))
    )
    published = frames.to_messages(
        frames.normalize_binance(read_table(spark, odd_dir, "binance_frames"))
    )
    assert [
        plan_of(df).count("from_json(StructField(values") for df in (ticks, published)
    ] == [1, 1]


@pytest.mark.parametrize("spacing_ms", [1, 1000], ids=["one burst", "many hours"])
def test_single_market_is_distributed_across_partitions(spark, as_if_large, spacing_ms):
    event_time = (col("id") * spacing_ms).alias("event_time_ms")
    ticks = spark.range(50_000).select(
        lit("USDT-HOT").alias("market"), col("id").alias("seq"), event_time
    )
    for partitioned in (
        TickBlocks(block_ticks=100).assign_once(ticks),
        cluster_for_write(ticks, "market"),
    ):
        partition_sizes = (
            partitioned.select("*", spark_partition_id().alias("task"))
            .toPandas()
            .task.value_counts()
        )
        assert partition_sizes.max() < 50_000 / 4


BURST_ROWS = 120_000


@pytest.fixture
def burst(spark):
    """Return skewed ticks: a single market and a single ten-second window, with varying prices."""
    return spark.range(BURST_ROWS).select(
        lit("KRW-HOT").alias("market"),
        col("id").alias("seq"),
        (col("id") % 10_000).alias("event_time_ms"),
        (100 + F.hash("id") / 2**31).alias("price"),
    )


def max_partition_rows(df) -> int:
    return (
        df.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
        .max()
    )


def test_as_of_join_limits_partition_skew(burst, as_if_large):
    quote_cols = {
        name: when(col("seq") % 200 == remainder, col("price"))
        for remainder, name in enumerate(["own", "common"])
    }
    partitioned = partition_by_lane(
        burst.withColumns(quote_cols),
        {"own": ["market"], "common": []},
        max_age_ms=60_000,
        block_ms=120_000,
    )
    assert max_partition_rows(partitioned.where(~col("is_quote"))) < BURST_ROWS / 4
    assert (
        partitioned.groupBy("block_ms", "lane").count().agg(F.max("count")).first()[0]
        < BURST_ROWS / 4
    )


def test_trailing_shock_scan_limits_partition_skew(burst, as_if_large):
    assert (
        max_partition_rows(tick_scans.find_shock_candidates(burst, 0.003, 10_000))
        == 10_000
    )


def test_exact_median_limits_partition_skew(burst, as_if_large):
    price_changes = burst.select(
        "market",
        when(col("seq") % 3 == 0, 0).otherwise(col("price") - 99.3).alias("move"),
    )
    assert (
        max_partition_rows(
            medians.find_median_candidates(price_changes, "market", "move")
        )
        < BURST_ROWS / 100
    )
    assert (
        medians.compute_exact_medians(price_changes, "market", "move").first().median
        == price_changes.toPandas().move.median()
    )


def test_cusum_segment_size_is_bounded_for_identical_timestamps(burst):
    segments = cusum.build_price_segments(
        burst.withColumn("event_time_ms", lit(0).cast("long")), 1_000
    )
    assert segments.agg(F.max(size("price"))).first()[0] == 1_000


def test_cusum_arrow_batch_size_is_bounded_for_long_segments(spark, monkeypatch):
    n_ticks = 1_000_000
    price_expr = "double(100 + id % 2) AS price"
    ticks = spark.range(n_ticks).selectExpr(
        "'KRW-HOT' AS market", "id AS seq", "id AS event_time_ms", price_expr
    )
    n_batches = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)
    map_in_arrow = type(ticks).mapInArrow

    def count_batch(batch):
        n_batches.add(1)
        n_oversized.add(int(batch.nbytes > 2**20))
        return batch

    def map_and_count(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(count_batch, batches)), schema)

    monkeypatch.setattr(type(ticks), "mapInArrow", map_and_count)
    with temporarily(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        assert cusum.detect_cusum_shifts(ticks).count() == n_ticks - 1
    assert n_batches.value > 0
    assert n_oversized.value == 0
