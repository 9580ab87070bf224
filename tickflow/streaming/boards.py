"""Streaming jobs that maintain tables of latest values through upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct

from tickflow.functions.ordering import EVENT_ORDER
from tickflow.functions.values import is_positive
from tickflow.operators.detectors import minute_closes
from tickflow.rules import CLOSE_LATENESS_MS
from tickflow.sinks.tables import with_hour
from tickflow.sources.schemas import TICKER_VALUE_COLUMNS
from tickflow.sources.topics import Topic
from tickflow.streaming.inputs import read_market_stream, read_tick_stream
from tickflow.streaming.run import StreamRun


def upsert_minute_closes(run: StreamRun, ticks: DataFrame) -> None:
    """Register the ``minute_closes`` output for watermarked ticks, partitioned by hour to limit per-batch rewrites."""
    closes = minute_closes(ticks).select(
        "exchange",
        "asset",
        col("window.start").alias("minute_ts"),
        "close_price",
        "close_time_ms",
        "close_seq",
    )
    key_columns = ["exchange", "asset", "minute_ts"]
    version_columns = ["close_time_ms", "close_seq"]
    run.upsert(
        "minute_closes",
        with_hour(run.real_times(closes), "minute_ts"),
        key_columns,
        version_columns,
        "hour_ms",
    )


def track_minute_closes(
    run: StreamRun, tickers: Topic, lateness_ms: int = CLOSE_LATENESS_MS
) -> None:
    """Upsert the running close for each exchange, asset and minute into ``minute_closes``."""
    ticks = read_tick_stream(run, tickers, "exchange", "asset", "price")
    upsert_minute_closes(run, run.watermarked(ticks, lateness_ms, closes_windows=False))
    run.wait()


def track_latest_quotes(run: StreamRun, tickers: Topic, buckets: int = 4) -> None:
    """Upsert each market's latest quote by event time, along with its message count, into ``latest_quotes``.

    The state is one row per market. The table is hash-partitioned, and ``buckets`` must never change between runs.
    """
    ticks = read_market_stream(run, tickers, "exchange", *TICKER_VALUE_COLUMNS).filter(
        is_positive("price")
    )
    latest_quote = F.max(struct(*EVENT_ORDER, "exchange", *TICKER_VALUE_COLUMNS))
    quotes = ticks.groupBy("market").agg(
        *(
            latest_quote[name].alias(name)
            for name in ("seq", "exchange", *TICKER_VALUE_COLUMNS, "event_time_ms")
        ),
        count("*").alias("n_messages"),
        pmod(F.hash("market"), lit(buckets)).alias("bucket"),
    )
    run.upsert("latest_quotes", quotes, ["market"], ["n_messages"], "bucket")
    run.wait()
