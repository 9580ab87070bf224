"""Incremental updates to the archive and its derived tables from a log.

A log overlaps the end of its archive. When both contain the same ``seq``, the archived row takes precedence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, upper, when

from tickflow.functions.ordering import EVENT_ORDER, latest
from tickflow.functions.symbols import BINANCE, UPBIT, binance_market
from tickflow.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    is_valid_epoch_ms,
    floor_to_timestamp,
    utc_date,
)
from tickflow.functions.values import all_not_null
from tickflow.operators.bars import filter_valid_ticks
from tickflow.operators.messages import decode_tickers
from tickflow.operators.versions import get_latest_rows
from tickflow.sources.schemas import CANDLE_VALUE_COLUMNS
from tickflow.storage import materialize


def filter_by_watchlist(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter ticks to the markets in a watchlist, whose symbols use each exchange's native format."""
    exchange = col("exchange")
    symbol = col("symbol")
    market = when(exchange == UPBIT, symbol).when(
        exchange == BINANCE, binance_market(upper(symbol))
    )
    return ticks.join(
        watchlist.select(exchange, market.alias("market")),
        ["exchange", "market"],
        "left_semi",
    )


def filter_unarchived(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the log rows whose ``seq`` is not in the archive.

    Only archived rows within the log's ``seq`` range can match, so the rest are pruned using Parquet statistics.
    The overlap is usually small enough to broadcast, which avoids shuffling either table.
    """
    min_seq, max_seq = log.agg(F.min("seq"), F.max("seq")).first()
    overlap = materialize(
        archive.select("seq").filter(col("seq").between(min_seq, max_seq))
    )
    return log.join(overlap, "seq", "left_anti")


def merge_ticks(ticks: DataFrame, ticker_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the archive (duplicates included) merged with the log's new ticks, and the rejected new log rows.

    Messages without a market or event time are rejected. Merged rows gain ``event_date`` and ``origin`` columns.
    """
    is_tick = all_not_null("market", "event_time_ms")
    # Parse the log once for both outputs, keeping the raw bytes only for rejected rows.
    raw_if_rejected = {
        name: when(~is_tick, col(name)) for name in ("msg_key", "msg_value")
    }
    decoded = materialize(
        decode_tickers(filter_unarchived(ticker_log, ticks)).withColumns(
            raw_if_rejected
        )
    )
    new_ticks = decoded.filter(is_tick).select(
        *ticks.columns, lit("log").alias("origin")
    )
    merged = ticks.withColumn("origin", lit("archive")).unionByName(new_ticks)
    event_date = when(is_valid_epoch_ms(), utc_date("event_time_ms")).alias(
        "event_date"
    )
    return merged.select(*ticks.columns, event_date, "origin"), decoded.filter(
        ~is_tick
    ).select(*ticker_log.columns)


def get_final_candle_rows(candles: DataFrame) -> DataFrame:
    """Return the latest candle message per market and second (``second_ts``), with its event time and ``seq``."""
    second_ts = floor_to_timestamp("event_time_ms", SECOND_MS).alias("second_ts")
    versions = candles.filter(all_not_null("market") & is_valid_epoch_ms())
    versions = versions.select(
        "market", second_ts, *EVENT_ORDER, "exchange", *CANDLE_VALUE_COLUMNS
    )
    return get_latest_rows(versions, ["market", "second_ts"], EVENT_ORDER)


def get_close_rows(ticks: DataFrame) -> DataFrame:
    """Return the close per market and minute (``minute_ts``), with the closing tick's event time and ``seq``."""
    ticks_by_minute = filter_valid_ticks(ticks).groupBy(
        "market", floor_to_timestamp("event_time_ms", MINUTE_MS).alias("minute_ts")
    )
    return ticks_by_minute.agg(
        latest("price", MINUTE_MS).alias("close_price"),
        F.max("event_time_ms").alias("event_time_ms"),
        latest("seq", MINUTE_MS).alias("seq"),
    )


def get_close_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming`` closes that are new or supersede ``existing`` ones, with ``old_close`` and ``change_type``."""
    join_keys = ["market", "minute_ts"]
    old_closes = existing.select(
        *join_keys,
        col("close_price").alias("old_close"),
        struct(*EVENT_ORDER).alias("old_order")
    )
    is_insert = col("old_order").isNull()
    upserts = incoming.join(old_closes, join_keys, "left").filter(
        is_insert | (struct(*EVENT_ORDER) > col("old_order"))
    )
    return upserts.withColumn(
        "change_type", when(is_insert, "insert").otherwise("update")
    ).drop("old_order")
