"""Data quality audits of the raw feeds, the topics and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tickflow.operators import frame_profile, frames, quality, tick_scans
from tickflow.operators.blocks import TickBlocks
from tickflow.sinks.tables import (
    KeyedTable,
    read_or_empty,
    write_and_reload_by_date,
    with_date,
)
from tickflow.sources.tables import read_table, read_tables
from tickflow.storage import create_temp_directory


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.normalize_all_frames(
        *read_tables(spark, data_dir, "upbit_frames", "binance_frames")
    )


def frame_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert raw frames that fail normalization into ``quarantined_frames``, with the rejection reason.

    Frames from earlier captures are preserved, including those in the same date partition.
    """
    rejected_df = with_date(
        frames.filter_rejected(_frames(spark, data_dir)), "received_at"
    )
    path = f"{output or create_temp_directory(spark)}/quarantined_frames"
    # seq may restart at 0 for each capture, so the upsert key also includes received_at.
    KeyedTable(path, ["exchange", "seq", "received_at"], ["reason"], "date").upsert(
        rejected_df
    )
    return read_or_empty(spark, path, rejected_df.schema).drop("payload", "date")


def frame_routing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames by exchange, minute, route and message type to surface new or malformed types."""
    return frames.count_by_route(_frames(spark, data_dir))


def symbol_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw symbol to its base, quote and market, and flag whether its ticker and candle assets match."""
    return frames.build_symbol_map(_frames(spark, data_dir))


def minute_stamp_audit(
    spark: SparkSession, data_dir: str, pattern: str = quality.MINUTE_PATTERN
) -> DataFrame:
    """Find tickers whose minute timestamp is missing, does not match ``pattern`` or conflicts with event time."""
    return quality.find_invalid_minute_timestamps(
        read_table(spark, data_dir, "ticker_log"), pattern
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each candidate watermark delay would drop, to tune the streaming jobs."""
    return quality.compute_watermark_losses(
        *read_tables(spark, data_dir, "ticks", "candles")
    )


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the latency from event time to arrival per feed, exchange and hour."""
    return quality.compute_latency_quantiles(
        *read_tables(spark, data_dir, "ticks", "candles")
    )


def exchange_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect exchange-wide feed outages, distinguishing delayed delivery from data loss."""
    return quality.detect_outages(*read_tables(spark, data_dir, "ticks", "candles"))


def active_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct market and market-second counts for each ticker feed per hour, per day and overall."""
    return quality.estimate_coverage(read_table(spark, data_dir, "ticks"))


def candle_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split candles into ``clean_candles`` and ``rejected_candles``, and return one row per rule violation."""
    output = output or create_temp_directory(spark)
    valid_df, rejected_df = quality.validate_candles(
        read_table(spark, data_dir, "candles")
    )
    write_and_reload_by_date(valid_df, f"{output}/clean_candles", "received_at")
    quarantined_df = write_and_reload_by_date(
        rejected_df, f"{output}/rejected_candles", "received_at"
    )
    return quarantined_df.select(
        "seq", explode("broken_rules").alias("rule_name"), "market"
    )


def bad_tick_detection(
    spark: SparkSession, data_dir: str, blocks: TickBlocks = TickBlocks()
) -> DataFrame:
    """Detect isolated price outliers, over 2% from their neighbors' median, that would trigger false spikes."""
    return tick_scans.bad_ticks(read_table(spark, data_dir, "ticks"), blocks=blocks)


def frozen_price_runs(
    spark: SparkSession, data_dir: str, blocks: TickBlocks = TickBlocks()
) -> DataFrame:
    """Find runs where a market's price is unchanged for at least a minute, which can mask real shocks."""
    return tick_scans.frozen_runs(read_table(spark, data_dir, "ticks"), blocks=blocks)


def tick_candle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ticker and candle feeds by minute, flagging missing data and mismatched close prices."""
    return quality.reconcile_feeds(*read_tables(spark, data_dir, "ticks", "candles"))


def frame_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of each raw message type to detect schema drift."""
    return frame_profile.profile_fields(_frames(spark, data_dir))
