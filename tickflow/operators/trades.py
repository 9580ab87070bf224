"""Backtest of trading in the direction of each spike, with at most one open position per market.

Entries are always the first tick of a bar, and a bar's low, high and last event time show whether it contains an exit.
Trades are therefore selected from bars alone, and only the ticks in each trade's exit bar are re-examined.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    lit,
    max_by,
    struct,
    when,
)

from tickflow.functions.ordering import earliest
from tickflow.functions.times import BAR_MS, MINUTE_MS, floor_ms, steps
from tickflow.functions.values import relative_change
from tickflow.operators.bars import (
    price_aggregates,
    filter_valid_ticks,
    bar_start_timestamp,
)
from tickflow.operators.blocks import with_previous_value
from tickflow.rules import SPIKE_RETURN_THRESHOLD, is_spike
from tickflow.storage import materialize, release


def _trade_return(price_col: str) -> Column:
    return col("side") * relative_change("entry_price", price_col)


@dataclass(frozen=True)
class ExitRule:
    """Trade exit conditions: take-profit at ``target``, stop-loss at ``stop``, or the first tick after ``timeout_ms``."""

    target: float = 0.003
    stop: float = 0.003
    timeout_ms: int = 5 * MINUTE_MS

    def __post_init__(self):
        if min(self.target, self.stop, self.timeout_ms) <= 0:
            raise ValueError("target, stop and timeout_ms must be positive")

    def outcome(self, price_col: str, time_col: str) -> Column:
        """Return the exit reason triggered by a tick, or null if the trade stays open."""
        timed_out = col(time_col) - col("entry_ms") >= self.timeout_ms
        price_outcome = when(_trade_return(price_col) >= self.target, "target").when(
            _trade_return(price_col) <= -self.stop, "stop"
        )
        return price_outcome.when(timed_out, "timeout")


def _build_bars_with_next_tick(ticks: DataFrame) -> DataFrame:
    """Build bars per market with ``next`` set to the first tick after each bar, regardless of the time gap."""
    first_tick = struct(
        F.min("event_time_ms").alias("entry_ms"),
        earliest("seq", BAR_MS).alias("entry_seq"),
        earliest("price", BAR_MS).alias("entry_price"),
    )
    bars = ticks.groupBy(
        "market", floor_ms("event_time_ms", BAR_MS).alias("bar_ms")
    ).agg(
        *price_aggregates(BAR_MS),
        F.max("event_time_ms").alias("last_ms"),
        first_tick.alias("opening")
    )
    reversed_bars = materialize(bars.withColumn("backwards_ms", -col("bar_ms")))
    bars_with_next = with_previous_value(
        reversed_bars, ["market"], "backwards_ms", "opening", "next"
    )
    bar_return = relative_change("first_price", "last_price").alias("bar_return")
    bars_with_next = materialize(
        bars_with_next.select(
            "market", "bar_ms", bar_return, "min_price", "max_price", "last_ms", "next"
        )
    )
    release(reversed_bars)
    return bars_with_next


def _build_candidate_trades(
    bars: DataFrame, threshold: float, rule: ExitRule
) -> DataFrame:
    """Build a candidate trade per spike. ``exit_bar_ms`` is the start of its exit bar, or null if it never exits."""
    side = when(col("bar_return") > 0, 1).otherwise(-1).alias("side")
    spikes = bars.filter(is_spike("bar_return", threshold) & col("next").isNotNull())
    entries = spikes.select("market", col("bar_ms").alias("start_ms"), side, "next.*")
    holding_bar_starts = steps(
        floor_ms("entry_ms", BAR_MS), col("entry_ms") + rule.timeout_ms, BAR_MS
    )
    holding_bars = entries.withColumn("bar_ms", holding_bar_starts).join(
        bars, ["market", "bar_ms"]
    )
    has_exit = coalesce(
        rule.outcome("min_price", "last_ms"), rule.outcome("max_price", "last_ms")
    ).isNotNull()
    bar_after_timeout = floor_ms(max_by("next.entry_ms", "bar_ms"), BAR_MS)
    exit_bar = coalesce(F.min(when(has_exit, col("bar_ms"))), bar_after_timeout)
    return holding_bars.groupBy(*entries.columns).agg(exit_bar.alias("exit_bar_ms"))


def _drop_overlapping_trades(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep trades that enter after the market's last accepted trade exits. Input must be sorted by market and time."""
    last_market, last_exit_bar_ms = None, None
    for batch in batches:
        keep_mask = []
        columns = (
            batch[name].to_pylist() for name in ("market", "entry_ms", "exit_bar_ms")
        )
        for market, entry_ms, exit_bar_ms in zip(*columns):
            can_enter = (
                market != last_market
                or last_exit_bar_ms is not None
                and entry_ms >= last_exit_bar_ms + BAR_MS
            )
            if can_enter:
                last_market = market
                last_exit_bar_ms = exit_bar_ms
            keep_mask.append(can_enter)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def simulate_spike_trades(
    ticks: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    rule: ExitRule = ExitRule(),
) -> DataFrame:
    """Return one row per simulated trade, entered at the first tick after its spike window.

    A trade that never exits has the outcome ``open`` and blocks further trades in its market.
    """
    ticks = filter_valid_ticks(ticks)
    bars = _build_bars_with_next_tick(ticks)
    candidates = _build_candidate_trades(bars, threshold, rule)
    sorted_candidates = candidates.repartition("market").sortWithinPartitions(
        "market", "start_ms"
    )
    trades = materialize(
        sorted_candidates.mapInArrow(_drop_overlapping_trades, candidates.schema)
    )
    release(bars)

    exit_bar_ticks = ticks.withColumn(
        "exit_bar_ms", floor_ms("event_time_ms", BAR_MS)
    ).join(trades, ["market", "exit_bar_ms"])
    exit_candidates = exit_bar_ticks.filter(
        rule.outcome("price", "event_time_ms").isNotNull()
    )
    exits = exit_candidates.groupBy("market", "start_ms").agg(
        earliest("seq", BAR_MS).alias("exit_seq"),
        earliest("price", BAR_MS).alias("exit_price"),
        F.min("event_time_ms").alias("exit_ms"),
    )
    return trades.join(exits, ["market", "start_ms"], "left").select(
        "market",
        bar_start_timestamp("window_start"),
        "side",
        "entry_seq",
        "entry_price",
        "exit_seq",
        "exit_price",
        coalesce(rule.outcome("exit_price", "exit_ms"), lit("open")).alias("outcome"),
        _trade_return("exit_price").alias("gain"),
    )


def trade_totals(trades: DataFrame) -> DataFrame:
    """Compute the trade count and total gain per market (``scope`` 'market') and across all markets ('overall')."""
    scope = when(grouping("market") == 1, "overall").otherwise("market")
    return trades.rollup("market").agg(
        count("*").alias("n_trades"),
        coalesce(F.sum("gain"), lit(0.0)).alias("total_gain"),
        scope.alias("scope"),
    )
