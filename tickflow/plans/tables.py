"""Idempotent jobs that maintain the archive and its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickflow.functions.ordering import EVENT_ORDER
from tickflow.functions.times import MINUTE_MS, utc_date
from tickflow.operators import archive, bars, candles, messages, retention
from tickflow.sinks.tables import (
    KeyedTable,
    cluster_for_write,
    read_or_empty,
    write_and_reload,
    write_and_reload_by_date,
    concurrent_partition_writes,
    with_date,
    with_hour,
)
from tickflow.sources.schemas import INSTRUMENT_COLUMNS
from tickflow.sources.tables import Dates, read_table, read_tables
from tickflow.storage import materialize, release, create_temp_directory


def watchlist_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived ticks for markets on the watchlist."""
    filtered_ticks = archive.filter_by_watchlist(
        *read_tables(spark, data_dir, "ticks", "watchlist")
    )
    return filtered_ticks.select("seq", *INSTRUMENT_COLUMNS, "price", "event_time_ms")


def archive_republish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the archive as keyed messages and write them to ``messages`` for replay by the streaming jobs."""
    encoded = with_date(
        messages.encode_archive(*read_tables(spark, data_dir, "ticks", "candles")),
        "received_at",
    )
    with concurrent_partition_writes(spark):
        stored = write_and_reload(
            encoded,
            f"{output or create_temp_directory(spark)}/messages",
            "topic",
            "date",
        )
    string_columns = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return stored.select("topic", "seq", *string_columns, "event_time", "minute_ts")


def tick_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the tick archive and the ticker log into ``ticks``, deduplicated by ``seq``.

    New log rows that are not valid ticks are quarantined unchanged in ``rejected_ticks``. Only date partitions
    with inserted or updated rows are rewritten.
    """
    output = output or create_temp_directory(spark)
    merged, rejected = archive.merge_ticks(
        *read_tables(spark, data_dir, "ticks", "ticker_log")
    )
    table = KeyedTable(
        f"{output}/ticks", ["seq"], ["is_archived", "received_at"], "event_date"
    )
    versioned = merged.withColumn("is_archived", col("origin") == "archive")
    table.upsert(
        cluster_for_write(table.news(versioned).distinct(), "event_date", "seq")
    )
    quarantine = KeyedTable(
        f"{output}/rejected_ticks", ["seq"], ["received_at"], "date"
    )
    quarantine.upsert(quarantine.news(with_date(rejected, "received_at")))
    return read_or_empty(spark, table.path, merged.schema)


def tick_archive_retention(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample days before the latest to the ticks that define their price bars; upsert the rest into ``cold_ticks``.

    The downsampled archive is published as ``kept_ticks/cutoff_date=<day>`` only after its bars are validated and the
    cold ticks are written. The input and earlier snapshots are left unchanged.
    """
    output = output or create_temp_directory(spark)
    ticks = read_table(spark, data_dir, "ticks")
    cutoff_ms = retention.last_midnight_ms(ticks)
    # Partition by tier to enable partition pruning: each later scan reads either retained or cold ticks.
    with concurrent_partition_writes(spark):
        tiered = materialize(
            retention.assign_tiers(ticks, cutoff_ms), partition_by="tier"
        )
    is_cold = col("tier") == retention.COLD
    retention.check_same_bars(ticks, tiered.filter(~is_cold))

    cold_table = KeyedTable(f"{output}/cold_ticks", ["seq"], ["received_at"], "date")
    cold_table.upsert(
        cluster_for_write(
            cold_table.news(
                with_date(tiered.filter(is_cold).drop("tier"), "received_at")
            ),
            "date",
            "seq",
        )
    )
    cutoff_date = utc_date(lit(cutoff_ms))
    snapshot = cluster_for_write(tiered.filter(~is_cold), "event_time_ms").withColumn(
        "cutoff_date", cutoff_date
    )
    snapshots = write_and_reload(snapshot, f"{output}/kept_ticks", "cutoff_date")
    release(tiered)
    return snapshots.filter(col("cutoff_date") == cutoff_date).drop("cutoff_date")


def final_candle_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Dates = Dates(),
) -> DataFrame:
    """Backfill ``final_candles`` with the latest archived candle per market and second, then upsert from the log.

    ``dates`` limits the backfill when the table already contains the rest of the archive.
    """
    output = output or create_temp_directory(spark)
    archived, log = read_tables(spark, data_dir, "candles", "candle_log")
    table = KeyedTable(
        f"{output}/final_candles", ["market", "second_ts"], EVENT_ORDER, "hour_ms"
    )
    final_candles = with_hour(
        archive.get_final_candle_rows(dates.select(archived)), "second_ts"
    )
    table.upsert(cluster_for_write(final_candles, "hour_ms", "second_ts"))
    new_candles = messages.decode_candles(archive.filter_unarchived(log, archived))
    table.upsert(with_hour(archive.get_final_candle_rows(new_candles), "second_ts"))
    return read_or_empty(spark, table.path, final_candles.schema).drop(
        "event_time_ms", "hour_ms"
    )


def minute_close_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Dates = Dates(),
) -> DataFrame:
    """Backfill ``closes`` with archived minute closes, upsert from the ticker log, and return only the changed rows.

    ``dates`` limits the backfill when the table already contains the rest of the archive.
    """
    output = output or create_temp_directory(spark)
    ticks, log = read_tables(spark, data_dir, "ticks", "ticker_log")
    table = KeyedTable(
        f"{output}/closes", ["market", "minute_ts"], EVENT_ORDER, "hour_ms"
    )
    closes = with_hour(archive.get_close_rows(dates.select(ticks)), "minute_ts")
    table.upsert(cluster_for_write(closes, "hour_ms", "minute_ts"))

    new_ticks = messages.decode_tickers(
        archive.filter_unarchived(log, ticks), ("market", "price")
    )
    new_closes = materialize(with_hour(archive.get_close_rows(new_ticks), "minute_ts"))
    existing_closes = read_or_empty(spark, table.path, closes.schema).filter(
        table.touched_by(new_closes)
    )
    changes = materialize(archive.get_close_changes(existing_closes, new_closes))
    table.upsert(changes.select(*closes.columns))
    return changes.select(
        "market",
        "minute_ts",
        "old_close",
        col("close_price").alias("new_close"),
        "change_type",
    )


def ticker_bars_10s(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Dates = Dates(),
) -> DataFrame:
    """Backfill ``ticker_bars``: every market's 10-second price bars with their spike features."""
    rows = bars.build_ticker_bars(dates.select(read_table(spark, data_dir, "ticks")))
    return write_and_reload_by_date(
        rows, f"{output or create_temp_directory(spark)}/ticker_bars", "window_start"
    )


def candle_bars_10s(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Dates = Dates(),
) -> DataFrame:
    """Backfill ``candle_bars``: 10-second volume bars with their one-minute baseline and confirmation flag."""
    rows = candles.build_volume_bars(
        dates.select(read_table(spark, data_dir, "candles"))
    )
    return write_and_reload_by_date(
        rows, f"{output or create_temp_directory(spark)}/candle_bars", "window_start"
    )


def minute_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Dates = Dates(),
) -> DataFrame:
    """Backfill ``minute_returns``: close prices and returns per asset and exchange."""
    rows = bars.compute_asset_minute_returns(
        dates.select(read_table(spark, data_dir, "ticks"), lead_in_ms=MINUTE_MS)
    )
    return write_and_reload_by_date(
        rows, f"{output or create_temp_directory(spark)}/minute_returns", "minute_ts"
    )


def ohlcv_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Dates = Dates(),
) -> DataFrame:
    """Backfill ``ohlcv_bars``: 1-minute, 5-minute and hourly candles with volume-weighted average price (VWAP)."""
    rows = candles.build_ohlcv_bars(
        dates.select(read_table(spark, data_dir, "candles"))
    )
    return write_and_reload_by_date(
        rows, f"{output or create_temp_directory(spark)}/ohlcv_bars", "bar_start"
    )


def market_day_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Dates = Dates(),
) -> DataFrame:
    """Backfill ``market_days``: each market's daily OHLC prices, tick count, and latest 24-hour volume and change rate."""
    rows = bars.build_daily_summaries(
        dates.select(read_table(spark, data_dir, "ticks"))
    )
    return write_and_reload(
        cluster_for_write(rows, "trade_date"),
        f"{output or create_temp_directory(spark)}/market_days",
        "trade_date",
    )


def filled_minute_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular one-minute price series per market, forward-filling closes for up to 10 minutes."""
    return bars.forward_fill_closes(read_table(spark, data_dir, "ticks"))
