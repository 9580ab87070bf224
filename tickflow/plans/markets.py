"""Per-market risk metrics, plus cross-market and cross-exchange analytics."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import (
    candles,
    comovement,
    contagion,
    drift,
    exchanges,
    factor,
    reliability,
    tick_scans,
    volatility,
)
from tickflow.operators.blocks import TickBlocks
from tickflow.sources.tables import read_table, read_tables


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's hourly realized variance and the share attributable to jumps."""
    return volatility.compute_realized_volatility(read_table(spark, data_dir, "ticks"))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's EWMA volatility by minute and standardize each return by the previous estimate."""
    return volatility.ewma_volatility(read_table(spark, data_dir, "ticks"))


def clipped_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a spike threshold for each market from its returns after removing outliers."""
    return volatility.compute_clipped_thresholds(read_table(spark, data_dir, "ticks"))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of 10-second return magnitudes per exchange and hour for threshold calibration."""
    return volatility.compute_return_quantiles(read_table(spark, data_dir, "ticks"))


def max_drawdown(
    spark: SparkSession, data_dir: str, blocks: TickBlocks = TickBlocks()
) -> DataFrame:
    """Compute each market's maximum drawdown over the full archive."""
    return tick_scans.max_drawdowns(read_table(spark, data_dir, "ticks"), blocks)


def price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the notional needed for a spike-sized move per market and hour, to identify illiquid markets."""
    return reliability.compute_price_impact(
        *read_tables(spark, data_dir, "ticks", "candles")
    )


def stablecoin_peg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-minute USDC-to-USDT rate implied by Binance prices; the return gap assumes it is 1."""
    return reliability.estimate_stablecoin_peg(read_table(spark, data_dir, "ticks"))


def exchange_premium_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Upbit tick's premium using an as-of join to the latest Binance price and FX rate."""
    return exchanges.premiums(read_table(spark, data_dir, "ticks"))


def return_gap_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive minutes in which an asset's returns diverge between the two exchanges."""
    return exchanges.find_gap_episodes(read_table(spark, data_dir, "ticks"))


def exchange_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return cross-correlations at several lags to show which exchange leads for each asset."""
    return exchanges.compute_lead_lag(read_table(spark, data_dir, "ticks"))


def gap_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean-reversion speed of each asset's cross-exchange price gap."""
    return exchanges.estimate_gap_reversion(read_table(spark, data_dir, "ticks"))


def exchange_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split of trading volume between the exchanges per asset and hour."""
    return candles.compute_exchange_volume_share(read_table(spark, data_dir, "candles"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's beta against the other markets with the same quote currency."""
    return comovement.compute_market_betas(read_table(spark, data_dir, "ticks"))


def correlated_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five peers of each USDT market by one-minute return correlation."""
    return comovement.correlated_markets(read_table(spark, data_dir, "ticks"))


def common_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's loading on the common factor of one-minute returns."""
    return factor.common_factor(read_table(spark, data_dir, "ticks"))


def shock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets that tend to spike in the same minutes."""
    return contagion.shock_groups(read_table(spark, data_dir, "ticks"))


def shock_leader_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by how strongly their spikes lead spikes in other markets."""
    return contagion.shock_leaders(read_table(spark, data_dir, "ticks"))


def move_distribution_drift(
    spark: SparkSession, data_dir: str, min_moves: int = drift.MIN_MOVES
) -> DataFrame:
    """Detect per-market drift in 10-second returns between the archive and the log, to flag stale thresholds."""
    return drift.detect_return_drift(
        *read_tables(spark, data_dir, "ticks", "ticker_log"), min_moves
    )
