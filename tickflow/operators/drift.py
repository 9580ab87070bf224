"""Detect distribution drift in each market's absolute returns using the two-sample Kolmogorov-Smirnov (KS) test."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    timestamp_millis,
)

from tickflow.functions.values import or_zero
from tickflow.operators.archive import filter_unarchived
from tickflow.operators.bars import build_price_bars, filter_valid_ticks
from tickflow.operators.blocks import preceding_frame, cumulative_frame
from tickflow.operators.messages import decode_tickers
from tickflow.storage import materialize

# KS coefficient at the 1% significance level, and the minimum size of each sample for it to be considered valid.
KS_COEFFICIENT = 1.628
MIN_MOVES = 20

_SIDES = ("baseline", "current")
_BANDS_PER_DOUBLING = 4


def _compute_abs_returns(ticks: DataFrame, ticker_log: DataFrame) -> DataFrame:
    """Compute absolute 10-second returns per market. Windows starting by the archive's end form the baseline."""
    new_ticks = decode_tickers(
        filter_unarchived(ticker_log, ticks), ("market", "price")
    )
    bars = build_price_bars(
        filter_valid_ticks(ticks).unionByName(filter_valid_ticks(new_ticks))
    )
    is_baseline = (
        timestamp_millis("start_ms") <= ticks.agg(F.max("received_at")).scalar()
    )
    return bars.select(
        "market",
        F.abs("bar_return").alias("move"),
        is_baseline.eqNullSafe(True).alias("is_baseline"),
    )


def compute_ks_distances(
    abs_returns: DataFrame, min_sample_size: int = MIN_MOVES
) -> DataFrame:
    """Compute the KS distance between the baseline and current distributions of ``move`` per ``market``.

    Values are sorted only within log-scale buckets. Cumulative offsets come from one summary row per bucket.
    """
    is_baseline = col("is_baseline")
    counts = abs_returns.groupBy("market", "move").agg(
        count_if(is_baseline).alias("baseline"), count_if(~is_baseline).alias("current")
    )
    magnitude = log2(least(greatest("move", lit(1e-12)), lit(1e12)))
    counts = materialize(
        counts.withColumn("band", floor(magnitude * _BANDS_PER_DOUBLING))
    )

    market_window = Window.partitionBy("market")
    buckets = counts.groupBy("market", "band").agg(
        *(F.sum(sample).alias(sample) for sample in _SIDES)
    )
    buckets = buckets.select(
        "market",
        "band",
        *(
            or_zero(
                F.sum(sample).over(preceding_frame(market_window.orderBy("band")))
            ).alias(f"{sample}_below")
            for sample in _SIDES
        ),
        *(F.sum(sample).over(market_window).alias(f"n_{sample}") for sample in _SIDES),
    ).filter(least("n_baseline", "n_current") >= max(min_sample_size, 1))

    bucket_window = cumulative_frame(
        Window.partitionBy("market", "band").orderBy("move")
    )
    baseline_cdf, current_cdf = (
        (col(f"{sample}_below") + F.sum(sample).over(bucket_window))
        / col(f"n_{sample}")
        for sample in _SIDES
    )
    cdf_diffs = counts.join(buckets, ["market", "band"]).withColumn(
        "gap", F.abs(baseline_cdf - current_cdf)
    )
    return cdf_diffs.groupBy("market", "n_baseline", "n_current").agg(
        F.max("gap").alias("ks_distance")
    )


def detect_return_drift(
    ticks: DataFrame,
    ticker_log: DataFrame,
    min_sample_size: int = MIN_MOVES,
    coefficient: float = KS_COEFFICIENT,
) -> DataFrame:
    """Test post-archive absolute returns for drift from the baseline, for markets with enough data in both samples."""
    critical_value = coefficient * sqrt(1 / col("n_baseline") + 1 / col("n_current"))
    distances = compute_ks_distances(
        _compute_abs_returns(ticks, ticker_log), min_sample_size
    )
    return distances.withColumns(
        {
            "critical_value": critical_value,
            "drifted": col("ks_distance") > critical_value,
        }
    )
