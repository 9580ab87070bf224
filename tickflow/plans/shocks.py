"""Batch jobs that detect price spikes and other shocks in the archive and analyze subsequent price moves."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.ordering import EVENT_ORDER
from tickflow.functions.values import finite_or_null
from tickflow.operators import (
    aftermath,
    candles,
    cusum,
    detectors,
    reliability,
    similarity,
    spikes,
    tick_scans,
)
from tickflow.operators.messages import with_event_ts
from tickflow.operators.trades import ExitRule, simulate_spike_trades, trade_totals
from tickflow.rules import (
    BAR_LATENESS_MS,
    CONFIRM_RATIO,
    MAX_REPORTED_EVENTS,
    SPIKE_RETURN_THRESHOLD,
    EventRule,
)
from tickflow.sinks.tables import write_partitions
from tickflow.sources.schemas import INSTRUMENT_COLUMNS, NOTIONAL_COLUMN, VOLUME_COLUMN
from tickflow.sources.tables import read_table, read_tables
from tickflow.storage import materialize, create_temp_directory


def _as_messages(rows: DataFrame, *numeric_columns: str) -> DataFrame:
    """Convert archived rows to the streaming message format. NaN and infinity become null, as JSON supports neither."""
    return with_event_ts(
        rows.select(
            *INSTRUMENT_COLUMNS,
            *EVENT_ORDER,
            *(finite_or_null(name).alias(name) for name in numeric_columns),
        )
    )


def _load_archived_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load ticks and deduplicated candles for the detectors. Duplicates do not affect prices but would inflate volume."""
    ticks_df, candles_df = read_tables(spark, data_dir, "ticks", "candles")
    return (
        _as_messages(ticks_df, "price"),
        _as_messages(candles_df, VOLUME_COLUMN, NOTIONAL_COLUMN).distinct(),
    )


def spike_events(
    spark: SparkSession, data_dir: str, rule: EventRule = EventRule()
) -> DataFrame:
    """Compute the streaming detector's spike events and their volume over the full archive."""
    return detectors.spike_events(*_load_archived_feeds(spark, data_dir), rule)


def spike_decision(
    spark: SparkSession,
    data_dir: str,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    ratio: float = CONFIRM_RATIO,
) -> DataFrame:
    """Compute the streaming detector's volume-confirmed spike decisions over the full archive."""
    return detectors.spike_decisions(
        *_load_archived_feeds(spark, data_dir), threshold, ratio
    )


def return_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming detector's cross-exchange gaps in one-minute returns over the full archive."""
    return detectors.return_gaps(
        _as_messages(read_table(spark, data_dir, "ticks"), "price")
    )


def latest_spikes(
    spark: SparkSession,
    data_dir: str,
    rule: EventRule = EventRule(),
    limit: int = MAX_REPORTED_EVENTS,
) -> DataFrame:
    """Return the latest spike events on Binance, in the same order as the live report."""
    return spikes.get_latest_events(read_table(spark, data_dir, "ticks"), rule, limit)


def spike_decision_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each spike against the volume of its own window, deduplicating updates to the same candle."""
    return spikes.compute_aligned_decisions(
        *read_tables(spark, data_dir, "ticks", "candles")
    )


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each stored detector configuration would have triggered."""
    return spikes.sweep_thresholds(
        *read_tables(spark, data_dir, "ticks", "detector_settings")
    )


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each market's closely spaced spikes into episodes so that each shock is counted once."""
    return spikes.sessionize_spikes(read_table(spark, data_dir, "ticks"))


def spike_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """An overview of how often spikes occur by exchange, market and hour, with subtotals."""
    return spikes.compute_spike_rates(read_table(spark, data_dir, "ticks"))


def adaptive_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 10-second returns that are large relative to the market's trailing 30-minute volatility."""
    return spikes.detect_adaptive_spikes(read_table(spark, data_dir, "ticks"))


def market_wide_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows in which many markets spike together, as opposed to single-asset shocks."""
    return spikes.detect_market_wide_shocks(read_table(spark, data_dir, "ticks"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per exchange and hour."""
    return spikes.get_top_movers(read_table(spark, data_dir, "ticks"))


def trailing_tick_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect moves of at least 0.3% in a sliding 10-second window, including those that tumbling windows miss."""
    return tick_scans.detect_trailing_shocks(read_table(spark, data_dir, "ticks"))


def cusum_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual shifts with CUSUM, returning the ticks at which a market's cumulative move reaches 0.5%."""
    return cusum.detect_cusum_shifts(read_table(spark, data_dir, "ticks"))


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes with at least five times the market's trailing average volume, along with their price move."""
    return candles.detect_volume_surges(
        *read_tables(spark, data_dir, "candles", "ticks")
    )


def late_spike_impact(
    spark: SparkSession, data_dir: str, lateness_ms: int = BAR_LATENESS_MS
) -> DataFrame:
    """Classify spikes as caught, missed or false positives when a streaming detector drops late-arriving ticks."""
    return reliability.compute_late_spike_impact(
        read_table(spark, data_dir, "ticks"), lateness_ms
    )


def bad_tick_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify spikes as genuine, or as caused or masked by an isolated price outlier."""
    return reliability.compute_bad_tick_impact(read_table(spark, data_dir, "ticks"))


def spike_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spike's 10-second, 1-minute and 5-minute forward returns, labeling continuations and reversals."""
    return aftermath.compute_forward_returns(read_table(spark, data_dir, "ticks"))


def volume_confirmation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether volume-confirmed spikes persist more often than others, across several confirmation ratios."""
    return aftermath.backtest_confirmation(
        *read_tables(spark, data_dir, "ticks", "candles")
    )


def spike_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time until the price returns to its pre-spike level after each spike."""
    return aftermath.recovery_times(read_table(spark, data_dir, "ticks"))


def spike_context_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks around each spike from all markets of the same asset, for cross-exchange analysis."""
    return aftermath.get_context_ticks(read_table(spark, data_dir, "ticks"))


def similar_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each spike, find the five spikes in other markets with the most similar surrounding price path."""
    return similarity.find_similar_shocks(read_table(spark, data_dir, "ticks"))


def spike_trade_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    rule: ExitRule = ExitRule(),
) -> DataFrame:
    """Backtest a strategy that trades in the direction of each spike unless its market has an open position.

    Returns the trades and writes their count and total gain, per market and overall, to ``trade_totals``.
    """
    trades = materialize(
        simulate_spike_trades(read_table(spark, data_dir, "ticks"), threshold, rule)
    )
    write_partitions(
        trade_totals(trades),
        f"{output or create_temp_directory(spark)}/trade_totals",
        "scope",
    )
    return trades
