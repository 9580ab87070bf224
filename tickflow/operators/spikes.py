"""Spike detection, aggregation and ranking over archived ticks."""

from collections.abc import Iterator
from dataclasses import fields
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    session_window,
    sqrt,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from tickflow.functions.times import (
    BAR_MS,
    HOUR_MS,
    MINUTE_MS,
    format_duration,
    is_valid_epoch_ms,
    floor_to_timestamp,
)
from tickflow.functions.values import (
    relative_change,
    direction,
    is_finite,
    or_zero,
    square,
)
from tickflow.operators.bars import (
    build_exchange_bars,
    build_market_bars,
    build_price_bars,
    filter_valid_ticks,
    build_spike_bars,
    bar_start_timestamp,
)
from tickflow.operators.blocks import TrailingAggregator
from tickflow.operators.candles import get_final_volumes, with_volume
from tickflow.operators.detectors import newest_first
from tickflow.operators.medians import compute_exact_medians
from tickflow.rules import (
    CONFIRM_RATIO,
    EVENT_RETURN_THRESHOLD,
    MAX_REPORTED_EVENTS,
    SPIKE_RETURN_THRESHOLD,
    EventRule,
    is_confirmed,
    is_spike,
)
from tickflow.storage import materialize

_SWEEP_COUNTS = ("n_windows", "n_events", "n_range_only", "n_up", "n_markets")
_RULES_PER_PASS = 24


def get_latest_events(
    ticks: DataFrame, rule: EventRule = EventRule(), limit: int = MAX_REPORTED_EVENTS
) -> DataFrame:
    """Return the latest ``limit`` windows that trigger ``rule``, numbered from 1."""
    covered_ticks = ticks.filter(
        rule.covers() & is_valid_epoch_ms() & is_finite("price")
    )
    events = build_price_bars(covered_ticks, BAR_MS, ("market", "asset")).filter(
        rule.fires("bar_return", "bar_range")
    )
    latest_events = (
        events.select("*", bar_start_timestamp("window_start"))
        .orderBy(*newest_first())
        .limit(limit)
    )
    # The unpartitioned window is safe because it processes at most `limit` rows.
    return latest_events.select(
        row_number().over(Window.orderBy(*newest_first())).alias("list_position"),
        "market",
        "asset",
        "window_start",
        "first_price",
        "last_price",
        col("bar_return").alias("return_10s"),
        col("bar_range").alias("range_10s"),
        direction("bar_return").alias("direction"),
    )


def compute_aligned_decisions(
    ticks: DataFrame,
    candles: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    ratio: float = CONFIRM_RATIO,
) -> DataFrame:
    """Return each spike with a volume confirmation flag based on the final candles of the same window."""
    return with_volume(
        build_spike_bars(ticks, threshold), get_final_volumes(candles)
    ).select(
        "market",
        bar_start_timestamp("window_start"),
        col("bar_return").alias("return_10s"),
        "vol_10s",
        "baseline_vol_1m",
        is_confirmed("vol_10s", "baseline_vol_1m", ratio).alias("is_spike"),
    )


def _iter_rule_batches(settings: DataFrame) -> Iterator[dict[int, EventRule]]:
    """Yield batches of rules keyed by ``setting_id``. Null settings fall back to the rule's defaults."""
    field_names = [field.name for field in fields(EventRule)]
    rows = settings.toLocalIterator()
    while batch := list(islice(rows, _RULES_PER_PASS)):
        yield {
            row.setting_id: EventRule(
                **{name: row[name] for name in field_names if row[name] is not None}
            )
            for row in batch
        }


def _count_events(bars: DataFrame, rules: dict[int, EventRule]) -> DataFrame:
    def build_market_counts(rule: EventRule) -> Column:
        is_event = rule.covers() & rule.fires("bar_return", "bar_range")
        return struct(
            count_if(rule.covers()).alias("n_windows"),
            count_if(is_event).alias("n_events"),
            count_if(is_event & ~is_spike("bar_return", rule.th_return)).alias(
                "n_range_only"
            ),
            count_if(is_event & (col("bar_return") >= 0)).alias("n_up"),
            least(count_if(is_event), lit(1)).alias("n_markets"),
        )

    def build_totals(setting_id: int) -> Column:
        sum_exprs = [
            or_zero(F.sum(col(f"rule {setting_id}")[name])).alias(name)
            for name in _SWEEP_COUNTS
        ]
        return struct(lit(setting_id).cast("bigint").alias("setting_id"), *sum_exprs)

    count_exprs = [
        build_market_counts(rule).alias(f"rule {setting_id}")
        for setting_id, rule in rules.items()
    ]
    totals = (
        bars.groupBy("market")
        .agg(*count_exprs)
        .agg(array(*map(build_totals, rules)).alias("totals"))
    )
    return totals.select(inline("totals"))


def sweep_thresholds(ticks: DataFrame, settings: DataFrame) -> DataFrame:
    """Count the events the live detector would have emitted for each row of ``settings``.

    Rules are evaluated as conditional counts in a shared aggregation to avoid duplicating bars per setting.
    """
    bars = build_price_bars(
        filter_valid_ticks(ticks, "exchange"), BAR_MS, ("exchange", "market")
    )
    empty_result = settings.limit(0).select(
        "setting_id", *(lit(0).cast("bigint").alias(name) for name in _SWEEP_COUNTS)
    )
    return reduce(
        DataFrame.unionByName,
        (_count_events(bars, rules) for rules in _iter_rule_batches(settings)),
        empty_result,
    )


def sessionize_spikes(
    ticks: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    max_gap_ms: int = MINUTE_MS,
) -> DataFrame:
    """Group each market's spikes into sessions in which consecutive spikes start at most ``max_gap_ms`` apart."""
    session = session_window(timestamp_millis("start_ms"), format_duration(max_gap_ms))
    episodes = (
        build_spike_bars(ticks, threshold)
        .groupBy("market", session)
        .agg(
            timestamp_millis(F.min("start_ms")).alias("episode_start"),
            timestamp_millis(F.max("start_ms") + BAR_MS).alias("episode_end"),
            count("*").alias("n_spikes"),
            count_if(col("bar_return") > 0).alias("n_up"),
            F.max(F.abs("bar_return")).alias("peak_abs_return"),
            relative_change(
                min_by("first_price", "start_ms"), max_by("last_price", "start_ms")
            ).alias("net_return"),
        )
    )
    return episodes.drop("session_window")


def detect_adaptive_spikes(
    ticks: DataFrame,
    min_score: float = 4,
    history_ms: int = 30 * MINUTE_MS,
    min_history: int = 20,
    min_return: float = EVENT_RETURN_THRESHOLD,
) -> DataFrame:
    """Detect 10-second returns whose magnitude is at least ``min_score`` times the market's trailing RMS return."""
    aggregator = TrailingAggregator(history_ms)
    n_history, sum_squares = (
        sum(map(or_zero, aggregator.parts(agg_func, square("bar_return"))))
        for agg_func in (count, F.sum)
    )
    scored_bars = aggregator.add(
        build_market_bars(ticks),
        {"n_history": n_history, "squares": sum_squares},
        {"sigma": sqrt(try_divide("squares", "n_history"))},
        {"score": try_divide("bar_return", "sigma")},
    )
    is_outlier = (col("n_history") >= min_history) & (F.abs("score") >= min_score)
    return scored_bars.filter(is_outlier & is_spike("bar_return", min_return)).select(
        "market",
        bar_start_timestamp("window_start"),
        col("bar_return").alias("return_10s"),
        "n_history",
        "sigma",
        "score",
    )


def detect_market_wide_shocks(
    ticks: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    min_spikes: int = 3,
    min_percent: int = 10,
) -> DataFrame:
    """Detect windows with spikes in at least ``min_spikes`` markets and ``min_percent`` percent of active markets.

    Windows are filtered by count first, so exact medians are computed only for those that qualify.
    """
    bars = materialize(
        build_market_bars(ticks).select("start_ms", "market", "bar_return")
    )
    is_spike_bar = is_spike("bar_return", threshold)
    n_spikes = col("n_spikes")
    window_counts = bars.groupBy("start_ms").agg(
        count("*").alias("n_active"),
        count_if(is_spike_bar).alias("n_spikes"),
        count_if(is_spike_bar & (col("bar_return") > 0)).alias("n_up"),
    )
    shock_windows = materialize(
        window_counts.filter(
            (n_spikes >= min_spikes) & (n_spikes * 100 >= col("n_active") * min_percent)
        )
    )
    shock_bars = bars.join(shock_windows, "start_ms", "left_semi")
    top_movers = shock_bars.groupBy("start_ms").agg(
        F.min(struct(-F.abs("bar_return"), "market", "bar_return")).alias("top")
    )
    shock_stats = shock_windows.join(
        compute_exact_medians(shock_bars, "start_ms", "bar_return"), "start_ms"
    ).join(top_movers, "start_ms")
    return shock_stats.select(
        bar_start_timestamp("window_start"),
        *window_counts.columns[1:],
        col("median").alias("median_return"),
        col("top.market").alias("top_market"),
        col("top.bar_return").alias("top_return"),
    )


def get_top_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top gainers and losers per exchange and hour. Each task shuffles only its local top N for ranking."""
    bar_return = col("bar_return")
    movers = build_exchange_bars(ticks, HOUR_MS).filter(bar_return != 0)
    labeled_movers = movers.withColumn(
        "side", when(bar_return > 0, "gainer").otherwise("loser")
    )
    rank_window = Window.partitionBy("exchange", "start_ms", "side").orderBy(
        F.abs(bar_return).desc(), "market"
    )
    top_movers = labeled_movers.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    return top_movers.select(
        "exchange",
        bar_start_timestamp("hour_start"),
        "side",
        "place",
        "market",
        "first_price",
        "last_price",
        bar_return.alias("hour_return"),
    )


def compute_spike_rates(
    ticks: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD
) -> DataFrame:
    """How often windows spike, by exchange, market and hour, with subtotals named in ``grain``."""
    keys = ("exchange", "market", "hour_start")
    bars = build_exchange_bars(ticks).withColumn(
        "hour_start", floor_to_timestamp("start_ms", HOUR_MS)
    )
    hourly_stats = bars.groupBy(*keys).agg(
        count("*").alias("windows"),
        count_if(is_spike("bar_return", threshold)).alias("spikes"),
        F.max(F.abs("bar_return")).alias("peak"),
    )
    grouping_sets = [
        keys,
        ("exchange", "market"),
        ("exchange", "hour_start"),
        ("exchange",),
        (),
    ]
    totals = hourly_stats.groupingSets(grouping_sets, *keys).agg(
        F.sum("windows").alias("n_windows"),
        F.sum("spikes").alias("n_spikes"),
        count_distinct(when(col("spikes") > 0, col("market"))).alias(
            "n_spiking_markets"
        ),
        (F.sum("spikes") / F.sum("windows")).alias("spike_rate"),
        F.max("peak").alias("max_abs_return"),
    )
    by_exchange, by_market, by_hour = (col(key).isNotNull() for key in keys)
    grain_prefix = (
        when(by_market, "market").when(by_exchange, "exchange").otherwise("total")
    )
    return totals.select(
        concat_ws("_", grain_prefix, when(by_hour, "hour")).alias("grain"), "*"
    )
