"""Tick-level analyses that depend on event order within a market.

Each analysis processes time blocks in parallel, then reconciles block boundaries using a few rows per block.
This keeps results exact and mitigates skew by spreading high-volume markets across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tickflow.functions.ordering import EVENT_ORDER
from tickflow.functions.statistics import array_median
from tickflow.functions.times import BAR_MS, MINUTE_MS
from tickflow.functions.values import relative_change, close_return
from tickflow.operators.bars import build_market_bars, filter_valid_ticks
from tickflow.operators.blocks import (
    TickBlocks,
    Timeline,
    TrailingAggregator,
    preceding_frame,
    cumulative_frame,
)
from tickflow.rules import SPIKE_RETURN_THRESHOLD
from tickflow.storage import materialize

# Relax block-pruning bounds by this tolerance so that floating-point rounding never drops a valid result.
_ROUNDING_TOLERANCE = 1e-12


def _with_outlier_neighbours(
    ticks: DataFrame, window: WindowSpec, reach: int, max_deviation: float
) -> DataFrame:
    """Add sorted ``neighbours`` prices to ticks that deviate from any neighbour by more than ``max_deviation``.

    Only these ticks can deviate that much from their neighbours' median, so most ticks skip the sort.
    """
    neighbour_prices = {
        f"neighbour_{i}": lag("price", i - reach).over(window)
        for i in range(2 * reach + 1)
        if i != reach
    }
    too_high = close_return(least(*neighbour_prices), "price") > max_deviation
    too_low = close_return(greatest(*neighbour_prices), "price") < -max_deviation
    neighbours = when(
        too_high | too_low, sort_array(array_compact(array(*neighbour_prices)))
    )
    return (
        ticks.withColumns(neighbour_prices)
        .withColumn("neighbours", neighbours)
        .drop(*neighbour_prices)
    )


def bad_ticks(
    ticks: DataFrame,
    max_deviation: float = 0.02,
    reach: int = 5,
    min_neighbours: int = 4,
    blocks: TickBlocks = TickBlocks(),
) -> DataFrame:
    """Return ticks that deviate by more than ``max_deviation`` from the median of the ``reach`` ticks on each side."""
    block_window = blocks.in_order

    def is_interior(margin: int) -> Column:
        return (
            lag("seq", margin).over(block_window).isNotNull()
            & lead("seq", margin).over(block_window).isNotNull()
        )

    block_ticks = blocks.assign_once(filter_valid_ticks(ticks))
    block_ticks = block_ticks.withColumns(
        {"settled": is_interior(reach), "deep": is_interior(2 * reach)}
    )
    first_pass = _with_outlier_neighbours(
        block_ticks, block_window, reach, max_deviation
    ).withColumnRenamed("neighbours", "near")
    # A tick within `reach` rows of a block boundary has all its neighbours within `2 * reach` rows of a boundary.
    boundary_window = Window.partitionBy(
        "market", when(col("deep"), col("block_ms"))
    ).orderBy(*EVENT_ORDER)
    candidates = first_pass.filter(~col("deep") | col("near").isNotNull())
    second_pass = _with_outlier_neighbours(
        candidates, boundary_window, reach, max_deviation
    )
    neighbours = when(col("settled"), col("near")).otherwise(col("neighbours"))
    with_median = second_pass.filter(size(neighbours) >= min_neighbours).select(
        "seq",
        "market",
        "event_time_ms",
        "price",
        array_median(neighbours).alias("neighbour_median"),
    )
    with_deviation = with_median.withColumn(
        "deviation", close_return("neighbour_median", "price")
    )
    return with_deviation.filter(F.abs("deviation") > max_deviation)


def _merge_runs(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive equal-price segments into runs numbered from 1, and flag the last run.

    A segment is a tick or a partial run. ``adjoins`` is true if no tick lies between it and the previous segment.
    """
    window = Window.partitionBy(*keys).orderBy(*EVENT_ORDER)
    continues_run = col("adjoins") & lag("price").over(window).eqNullSafe(col("price"))
    flagged_segments = segments.withColumns(
        {"opens": ~continues_run, "is_last": lead("seq").over(window).isNull()}
    )
    runs = flagged_segments.withColumn(
        "run", count_if("opens").over(cumulative_frame(window))
    )
    return runs.groupBy(*keys, "run", "price").agg(
        F.max(when(col("opens"), col("seq"))).alias("seq"),
        F.min("event_time_ms").alias("event_time_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("n_ticks").alias("n_ticks"),
        bool_or("is_last").alias("is_last"),
    )


def frozen_runs(
    ticks: DataFrame,
    min_ms: int = MINUTE_MS,
    min_ticks: int = 5,
    blocks: TickBlocks = TickBlocks(),
) -> DataFrame:
    """Return runs of at least ``min_ticks`` consecutive ticks with the same price that last ``min_ms`` or longer."""
    is_frozen = (col("n_ticks") >= min_ticks) & (
        col("end_ms") - col("event_time_ms") >= min_ms
    )
    tick_segments = blocks.assign_once(filter_valid_ticks(ticks)).withColumns(
        {"end_ms": col("event_time_ms"), "n_ticks": lit(1), "adjoins": lit(True)}
    )
    block_runs = _merge_runs(tick_segments, "market", "block_ms").withColumn(
        "adjoins", col("run") == 1
    )
    # Only the first and last runs of a block can cross a block boundary.
    merged_runs = _merge_runs(
        block_runs.filter(col("adjoins") | col("is_last") | is_frozen), "market"
    )
    return merged_runs.filter(is_frozen).select(
        "market",
        col("seq").alias("first_seq"),
        col("event_time_ms").alias("start_ms"),
        "end_ms",
        "price",
        "n_ticks",
    )


def find_shock_candidates(
    ticks: DataFrame, threshold: float, span_ms: int
) -> DataFrame:
    """Return current and trailing price extremes per market and millisecond for blocks that may contain a shock.

    Bar ranges prune low-volatility blocks. The rest are pre-aggregated, so tasks sort at most one row per
    market and millisecond regardless of tick volume.
    """
    time_window = Timeline(back_ms=span_ms)
    two_bar_frame = time_window.between(-span_ms, 0)
    bars = time_window.add(
        build_market_bars(ticks, span_ms),
        {
            "low": F.min("min_price").over(two_bar_frame),
            "high": F.max("max_price").over(two_bar_frame),
        },
    )
    max_change = greatest(
        relative_change("low", "max_price"), -relative_change("high", "min_price")
    )
    candidate_blocks = bars.filter(
        max_change >= threshold - _ROUNDING_TOLERANCE
    ).select("market", col("start_ms").alias("block_ms"))

    aggregator = TrailingAggregator(span_ms, time="event_time_ms")
    candidate_ticks = aggregator.split(filter_valid_ticks(ticks)).join(
        materialize(candidate_blocks), ["market", "block_ms"], "left_semi"
    )
    by_millisecond = candidate_ticks.groupBy("market", "block_ms", "event_time_ms")
    trailing_extremes = {
        "low_before": least(*aggregator.parts(F.min, "low")),
        "high_before": greatest(*aggregator.parts(F.max, "high")),
    }
    return aggregator.add_to_split(
        by_millisecond.agg(F.min("price").alias("low"), F.max("price").alias("high")),
        trailing_extremes,
    )


def detect_trailing_shocks(
    ticks: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD, span_ms: int = BAR_MS
) -> DataFrame:
    """Detect ticks at least ``threshold`` above the low or below the high of the preceding ``span_ms``."""

    def is_shock(high_col: str, low_col: str) -> Column:
        return (relative_change("low_before", high_col) >= threshold) | (
            relative_change("high_before", low_col) <= -threshold
        )

    shock_times = materialize(
        find_shock_candidates(ticks, threshold, span_ms).filter(is_shock("high", "low"))
    )
    shocks = (
        filter_valid_ticks(ticks)
        .join(shock_times, ["market", "event_time_ms"])
        .filter(is_shock("price", "price"))
    )
    change_exprs = relative_change("low_before", "price").alias(
        "rise"
    ), relative_change("high_before", "price").alias("fall")
    return shocks.select(
        "seq",
        "market",
        "event_time_ms",
        "price",
        "low_before",
        "high_before",
        *change_exprs,
    ).distinct()


def max_drawdowns(ticks: DataFrame, blocks: TickBlocks = TickBlocks()) -> DataFrame:
    """Return each market's maximum drawdown with its peak and trough.

    Block highs and lows bound the drawdown in each block. Only blocks that may contain the maximum,
    usually one or two per market, are then scanned at tick level.
    """

    def compute_drawdown(peak: Column, price_col: str) -> Column:
        return (peak["price"] - col(price_col)) / peak["price"]

    # Break ties between equal peak prices by earliest event time.
    peak_key = struct("price", (-col("event_time_ms")).alias("earliness"))
    block_ticks = blocks.assign(filter_valid_ticks(ticks))
    block_ranges = block_ticks.groupBy("market", "block_ms").agg(
        F.max(peak_key).alias("high"), F.min("price").alias("low")
    )
    market_window = Window.partitionBy("market")
    earlier_peak = col("earlier_peak")
    block_bounds = block_ranges.withColumn(
        "earlier_peak",
        F.max("high").over(preceding_frame(market_window.orderBy("block_ms"))),
    ).withColumns(
        {
            "certain": F.max(compute_drawdown(earlier_peak, "low")).over(market_window),
            "possible": compute_drawdown(greatest(earlier_peak, "high"), "low"),
        }
    )
    is_candidate = (col("possible") > 0) & (
        col("possible") >= col("certain") - _ROUNDING_TOLERANCE
    )
    candidate_blocks = materialize(
        block_bounds.filter(earlier_peak.isNull() | is_candidate).select(
            "market", "block_ms", earlier_peak
        )
    )

    running_peak = greatest(
        earlier_peak, F.max(peak_key).over(cumulative_frame(blocks.in_order))
    )
    candidate_ticks = block_ticks.join(
        candidate_blocks, ["market", "block_ms"]
    ).withColumn("peak", running_peak)
    drawdown = compute_drawdown(col("peak"), "price")
    drawdown_details = struct(
        drawdown.alias("max_drawdown"),
        col("peak.price").alias("peak_price"),
        (-col("peak.earliness")).alias("peak_ms"),
        col("price").alias("trough_price"),
        col("event_time_ms").alias("trough_ms"),
    )
    max_drawdown = min_by(drawdown_details, struct(-drawdown, *EVENT_ORDER)).alias(
        "deepest"
    )
    return (
        candidate_ticks.groupBy("market")
        .agg(max_drawdown)
        .select("market", "deepest.*")
    )
