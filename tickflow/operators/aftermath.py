"""Analysis of price behaviour around and after spikes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    last,
    lit,
    map_from_arrays,
    signum,
    when,
)

from tickflow.functions.ordering import earliest
from tickflow.functions.symbols import market_base
from tickflow.functions.times import (
    BAR_MS,
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_ms,
    steps,
)
from tickflow.functions.values import relative_change, direction
from tickflow.operators.bars import (
    build_market_bars,
    filter_valid_ticks,
    build_spike_bars,
    bar_start_timestamp,
)
from tickflow.operators.blocks import Timeline
from tickflow.operators.candles import get_raw_volumes, with_volume
from tickflow.rules import SPIKE_RETURN_THRESHOLD, is_spike
from tickflow.storage import materialize


def compute_forward_returns(
    ticks: DataFrame,
    horizons_s: Sequence[int] = (10, 60, 300),
    threshold: float = SPIKE_RETURN_THRESHOLD,
) -> DataFrame:
    """Compute the last price, forward return and outcome within each horizon after each spike.

    Horizons must be multiples of the bar length so that the result can be computed from bars alone.
    """
    if any(horizon <= 0 or horizon * SECOND_MS % BAR_MS for horizon in horizons_s):
        raise ValueError(
            f"horizons must be positive multiples of {BAR_MS // SECOND_MS} seconds"
        )
    window = Timeline(ahead_ms=max(horizons_s) * SECOND_MS)
    horizon_prices = {
        f"after_{horizon}s": last("last_price").over(
            window.between(BAR_MS, horizon * SECOND_MS)
        )
        for horizon in horizons_s
    }
    spikes = window.add(build_market_bars(ticks), horizon_prices).filter(
        is_spike("bar_return", threshold)
    )
    price_by_horizon = map_from_arrays(lit(list(horizons_s)), array(*horizon_prices))
    forward_return = relative_change("last_price", "later_price")
    sign_product = signum(forward_return) * signum("bar_return")
    outcome = (
        when(sign_product > 0, "continued")
        .when(sign_product < 0, "reversed")
        .when(forward_return == 0, "flat")
    )
    return spikes.select(
        "*", explode(price_by_horizon).alias("horizon_s", "later_price")
    ).select(
        "market",
        bar_start_timestamp("window_start"),
        "horizon_s",
        col("bar_return").alias("return_10s"),
        "later_price",
        forward_return.alias("forward_return"),
        outcome.otherwise("unknown").alias("outcome"),
    )


def backtest_confirmation(
    ticks: DataFrame,
    candles: DataFrame,
    ratios_pct: Sequence[int] = (10, 20, 30, 40, 50),
    threshold: float = SPIKE_RETURN_THRESHOLD,
) -> DataFrame:
    """Count the confirmed and unconfirmed spikes still sustained a minute later, per volume confirmation ratio."""
    window = Timeline(ahead_ms=MINUTE_MS)
    bars = window.add(
        build_market_bars(ticks),
        {"later_price": last("last_price").over(window.between(0, MINUTE_MS))},
    )
    spikes = with_volume(
        bars.filter(is_spike("bar_return", threshold)), get_raw_volumes(candles)
    )
    is_sustained = signum(col("later_price") - col("first_price")) == signum(
        "bar_return"
    )
    baseline = col("baseline_vol_1m")
    is_confirmed = (baseline > 0) & (
        col("vol_10s") * 100 >= baseline * col("ratio_pct")
    )
    trials = spikes.withColumn("ratio_pct", explode(lit(list(ratios_pct))))
    return trials.groupBy("ratio_pct", is_confirmed.alias("confirmed")).agg(
        count("*").alias("n_spikes"),
        count_if(is_sustained).alias("n_held"),
        (count_if(is_sustained) / count("*")).alias("held_share"),
    )


def _reverts_spike(low_col: str, high_col: str) -> Column:
    first_price = col("first_price")
    return when(col("direction") == "UP", col(low_col) <= first_price).otherwise(
        col(high_col) >= first_price
    )


def _find_recovery_bars(
    spikes: DataFrame, bars: DataFrame, spans_ms: Sequence[int]
) -> DataFrame:
    """Find the first subsequent bar (``within_ms``) that reverts each spike, omitting spikes that never revert.

    Searches from coarse to fine time buckets, pruning by price range. Each level keeps at most two candidates
    per spike: the bucket containing it and the first later bucket that reaches its opening price.
    """
    candidates = spikes.withColumn("within_ms", lit(0))
    parent_start = lit(0)
    for span_ms in (*spans_ms, BAR_MS):
        buckets = bars.select(
            "market",
            floor_ms("start_ms", span_ms).alias("from_ms"),
            "min_price",
            "max_price",
        )
        if span_ms > BAR_MS:
            price_bounds = F.min("min_price").alias("min_price"), F.max(
                "max_price"
            ).alias("max_price")
            buckets = buckets.groupBy("market", "from_ms").agg(*price_bounds)
        ends_after_spike = col("from_ms") + span_ms > col("start_ms") + BAR_MS
        candidates = (
            candidates.join(
                buckets.withColumn("within_ms", parent_start), ["market", "within_ms"]
            )
            .filter(ends_after_spike & _reverts_spike("min_price", "max_price"))
            .groupBy(*spikes.columns, col("from_ms") > col("start_ms"))
            .agg(F.min("from_ms").alias("within_ms"))
            .select(*spikes.columns, "within_ms")
        )
        parent_start = floor_ms("from_ms", span_ms)
    return candidates


def recovery_times(
    ticks: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    spans_ms: Sequence[int] = (DAY_MS, 15 * MINUTE_MS),
) -> DataFrame:
    """Find the first tick after each spike that reverts to its opening price, with no time limit.

    Each spike is joined only to the ticks in its recovery bar. ``spans_ms`` lists the bucket sizes
    used to search for that bar; each must be a multiple of the next.
    """
    columns = (
        "market",
        "start_ms",
        "first_price",
        "min_price",
        "max_price",
        "bar_return",
    )
    bars = materialize(build_market_bars(ticks).select(*columns))
    spikes = bars.filter(is_spike("bar_return", threshold)).select(
        "market", "start_ms", direction("bar_return").alias("direction"), "first_price"
    )
    candidates = filter_valid_ticks(ticks).withColumn(
        "within_ms", floor_ms("event_time_ms", BAR_MS)
    )
    recoveries = (
        candidates.join(
            materialize(_find_recovery_bars(spikes, bars, spans_ms)),
            ["market", "within_ms"],
        )
        .filter(_reverts_spike("price", "price"))
        .groupBy("market", "start_ms")
        .agg(
            earliest("seq", BAR_MS).alias("recovery_seq"),
            F.min("event_time_ms").alias("recovered_ms"),
        )
    )
    return spikes.join(recoveries, ["market", "start_ms"], "left").select(
        "market",
        bar_start_timestamp("window_start"),
        "direction",
        "first_price",
        "recovery_seq",
        (col("recovered_ms") - col("start_ms") - BAR_MS).alias("recovery_ms"),
    )


def get_context_ticks(
    ticks: DataFrame,
    margin_ms: int = 30 * SECOND_MS,
    threshold: float = SPIKE_RETURN_THRESHOLD,
) -> DataFrame:
    """Return the ticks within ``margin_ms`` of each spike's window, across all markets with the same base asset.

    Each spike is exploded to one row per bar in its context range, turning the range join into an equi-join.
    """
    start = col("start_ms")
    first_ms = start - margin_ms
    last_ms = start + BAR_MS + margin_ms - 1
    spikes = materialize(
        build_spike_bars(ticks, threshold).select(
            "market", "start_ms", market_base().alias("base")
        )
    )
    context_bars = spikes.withColumn(
        "bar_ms", steps(floor_ms(first_ms, BAR_MS), last_ms, BAR_MS)
    )
    candidates = filter_valid_ticks(ticks).withColumns(
        {"base": market_base(), "bar_ms": floor_ms("event_time_ms", BAR_MS)}
    )
    candidates = candidates.withColumnRenamed("market", "tick_market").join(
        context_bars, ["base", "bar_ms"], "left_semi"
    )
    pairs = candidates.distinct().join(context_bars, ["base", "bar_ms"])
    return pairs.filter(col("event_time_ms").between(first_ms, last_ms)).select(
        "market",
        bar_start_timestamp("window_start"),
        "seq",
        "tick_market",
        (col("event_time_ms") - start).alias("offset_ms"),
        "price",
    )
