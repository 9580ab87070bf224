"""Downsample past days of the tick archive to the ticks that define their 10-second OHLC bars."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    try_subtract,
    unix_millis,
    when,
)

from tickflow.functions.ordering import EVENT_ORDER
from tickflow.functions.times import BAR_MS, DAY_MS, floor_ms
from tickflow.functions.values import is_finite
from tickflow.operators.bars import price_aggregates
from tickflow.sources.schemas import INSTRUMENT_COLUMNS

FULL, THINNED, COLD = "full", "thinned", "cold"


class BarMismatchError(RuntimeError):
    """Raised when a downsampled archive produces different price bars than the full archive."""


def last_midnight_ms(ticks: DataFrame) -> int:
    """Return the UTC midnight at or before the latest arrival, or 0 for an empty archive."""
    return (
        ticks.agg(floor_ms(unix_millis(F.max("received_at")), DAY_MS)).first()[0] or 0
    )


def _group_by_bar(ticks: DataFrame) -> GroupedData:
    """Group ticks that have an event time and a finite price by bar. A bar start that underflows bigint is null."""
    event_time = col("event_time_ms")
    bar_start = try_subtract(event_time, pmod(event_time, lit(BAR_MS))).alias(
        "start_ms"
    )
    return ticks.filter(event_time.isNotNull() & is_finite("price")).groupBy(
        *INSTRUMENT_COLUMNS, bar_start
    )


def _first_seq_by(*order: Column) -> Column:
    return F.min(struct(*order, *EVENT_ORDER))["seq"]


def assign_tiers(ticks: DataFrame, cutoff_ms: int) -> DataFrame:
    """Deduplicate ticks by ``seq`` and assign each a retention ``tier``.

    Before the cutoff, each bar's first and last ticks and the earliest ticks at its low and high are ``thinned``.
    All other ticks before the cutoff are ``cold``. The rest, including those without an event time, are ``full``.
    """
    is_before_cutoff = col("event_time_ms") < cutoff_ms
    price = col("price")
    ohlc_seqs = array(
        _first_seq_by(),
        F.max(struct(*EVENT_ORDER))["seq"],
        _first_seq_by(price),
        _first_seq_by(-price),
    )
    bars = _group_by_bar(ticks.filter(is_before_cutoff)).agg(
        array_distinct(ohlc_seqs).alias("defining")
    )
    ohlc_ticks = bars.select(
        explode("defining").alias("seq"), lit(THINNED).alias("tier")
    )
    tier = coalesce("tier", when(is_before_cutoff, COLD).otherwise(FULL))
    return (
        ticks.dropDuplicates(["seq"])
        .join(ohlc_ticks, "seq", "left")
        .withColumn("tier", tier)
    )


def check_same_bars(ticks: DataFrame, kept: DataFrame) -> None:
    """Raise ``BarMismatchError`` unless ``ticks`` and ``kept`` produce the same OHLC prices in every window."""
    full_bars, thinned_bars = (
        _group_by_bar(df).agg(*price_aggregates(BAR_MS)).drop("n_ticks")
        for df in (ticks, kept)
    )
    unmatched = (
        full_bars.union(thinned_bars)
        .groupBy(*full_bars.columns)
        .count()
        .filter(col("count") != 2)
    )
    if example := unmatched.drop("count").first():
        raise BarMismatchError(
            f"thinning would change price bars, such as {example.asDict()}"
        )
