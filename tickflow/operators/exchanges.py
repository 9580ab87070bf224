"""Cross-exchange comparisons. For asset X, markets KRW-X (Upbit) and USDT-X (Binance) are matched by name only."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    log,
    map_from_arrays,
    session_window,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from tickflow.functions.ordering import EVENT_ORDER, latest
from tickflow.functions.statistics import correlation, slope
from tickflow.functions.symbols import (
    BINANCE,
    FX_RATE_MARKET,
    UPBIT,
    UPBIT_PREFIX,
    is_comparison_market,
    market_base,
)
from tickflow.functions.times import (
    BAR_MS,
    MINUTE_MS,
    SECOND_MS,
    format_duration,
    floor_ms,
)
from tickflow.functions.values import all_not_null, close_return
from tickflow.operators.bars import filter_valid_ticks
from tickflow.operators.blocks import LANE_ROWS, Timeline, fill_as_of


def build_paired_closes(ticks: DataFrame, interval_ms: int) -> DataFrame:
    """Return ``upbit_close`` and ``binance_close`` per asset and interval (``start_ms``); either may be null."""
    on_upbit = col("market").startswith(UPBIT_PREFIX)
    grouped_ticks = (
        filter_valid_ticks(ticks)
        .filter(is_comparison_market())
        .groupBy(
            market_base().alias("asset"),
            floor_ms("event_time_ms", interval_ms).alias("start_ms"),
        )
    )
    return grouped_ticks.agg(
        latest("price", interval_ms, where=on_upbit).alias("upbit_close"),
        latest("price", interval_ms, where=~on_upbit).alias("binance_close"),
    )


def paired_returns(window: Timeline, interval_ms: int) -> dict[str, Column]:
    """Build ``upbit_return`` and ``binance_return`` from paired closes; each needs the preceding interval's close."""
    return {
        f"{exchange}_return": close_return(
            window.at(f"{exchange}_close", -interval_ms), f"{exchange}_close"
        )
        for exchange in (UPBIT, BINANCE)
    }


def log_spread() -> Column:
    return log(col("upbit_close") / col("binance_close"))


def premiums(
    ticks: DataFrame,
    max_age_ms: int = MINUTE_MS,
    block_ms: int = 2 * MINUTE_MS,
    lane_rows: int = LANE_ROWS,
) -> DataFrame:
    """Compare each KRW tick with the asset's USDT price and the KRW-per-USDT rate as of that tick.

    A ``price_ratio`` above 1 means Upbit trades at a premium. Quotes older than ``max_age_ms`` are ignored.
    """
    market, price = col("market"), col("price")
    is_krw = market.startswith(UPBIT_PREFIX)
    is_fx_rate = market == FX_RATE_MARKET
    quotes = filter_valid_ticks(ticks.filter(is_comparison_market())).select(
        market_base().alias("asset"),
        *EVENT_ORDER,
        when(is_krw & ~is_fx_rate, price).alias("krw_price"),
        when(~is_krw, price).alias("usdt_price"),
        when(is_fx_rate, price).alias("krw_per_usdt"),
    )
    filled_quotes = fill_as_of(
        quotes,
        {"usdt_price": ["asset"], "krw_per_usdt": []},
        max_age_ms,
        block_ms,
        lane_rows,
    )
    ratio = try_divide("krw_price", col("usdt_price") * col("krw_per_usdt"))
    return filled_quotes.select(
        "seq",
        "asset",
        "event_time_ms",
        "krw_price",
        "usdt_price",
        "krw_per_usdt",
        ratio.alias("price_ratio"),
    )


def find_gap_episodes(ticks: DataFrame, min_gap_pp: float = 0.2) -> DataFrame:
    """Sessionise consecutive minutes where an asset's absolute return gap reaches ``min_gap_pp`` percentage points."""
    window = Timeline(["asset"], back_ms=MINUTE_MS)
    returns = window.add(
        build_paired_closes(ticks, MINUTE_MS), paired_returns(window, MINUTE_MS)
    )
    gaps = returns.select(
        "asset",
        timestamp_millis("start_ms").alias("minute"),
        ((col("upbit_return") - col("binance_return")) * 100).alias("gap"),
    )
    peak = F.min(struct(-F.abs("gap"), "minute", "gap"))
    sessions = gaps.filter(F.abs("gap") >= min_gap_pp).groupBy(
        "asset", session_window("minute", format_duration(MINUTE_MS))
    )
    return sessions.agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        count("*").alias("n_minutes"),
        peak["gap"].alias("peak_gap_pp"),
        peak["minute"].alias("peak_minute"),
    ).drop("session_window")


def compute_lead_lag(
    ticks: DataFrame, lags_s: Sequence[int] = range(-30, 31, 10), min_pairs: int = 10
) -> DataFrame:
    """Correlate Upbit's 10-second returns with Binance's from ``lag_s`` seconds earlier, per asset and lag.

    A peak at a positive lag means Binance leads.
    """
    max_lag_ms = max(map(abs, lags_s)) * SECOND_MS
    window = Timeline(["asset"], back_ms=max_lag_ms + BAR_MS, ahead_ms=max_lag_ms)
    shifted = array(*(window.at("binance_return", -lag * SECOND_MS) for lag in lags_s))
    returns = window.add(
        build_paired_closes(ticks, BAR_MS),
        paired_returns(window, BAR_MS),
        {"shifted": shifted},
    )
    by_lag = explode(map_from_arrays(lit(list(lags_s)), "shifted")).alias(
        "lag_s", "shifted_return"
    )
    pairs = returns.filter(all_not_null("upbit_return")).select(
        "asset", "upbit_return", by_lag
    )
    grouped_pairs = pairs.filter(all_not_null("shifted_return")).groupBy(
        "asset", "lag_s"
    )
    return grouped_pairs.agg(
        count("*").alias("n_pairs"),
        correlation("upbit_return", "shifted_return").alias("correlation"),
    ).filter(col("n_pairs") >= min_pairs)


def estimate_gap_reversion(ticks: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Estimate the one-minute AR(1) coefficient (``slope``) and half-life of each asset's log price spread."""
    spreads = (
        build_paired_closes(ticks, MINUTE_MS)
        .withColumn("spread", log_spread())
        .filter(all_not_null("spread"))
    )
    window = Timeline(["asset"], back_ms=MINUTE_MS)
    pairs = window.add(spreads, {"earlier": window.at("spread", -MINUTE_MS)}).filter(
        all_not_null("earlier")
    )
    fits = pairs.groupBy("asset").agg(
        count("*").alias("n_pairs"),
        avg("spread").alias("mean_spread"),
        slope("spread", "earlier").alias("slope"),
    )
    is_mean_reverting = (col("slope") > 0) & (col("slope") < 1)
    half_life = when(is_mean_reverting, math.log(0.5) / log("slope"))
    return fits.filter(col("n_pairs") >= min_pairs).withColumn(
        "half_life_minutes", half_life
    )
