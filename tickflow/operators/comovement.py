"""Betas and pairwise correlations of one-minute market returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tickflow.functions.statistics import correlation, slope
from tickflow.functions.symbols import is_comparison_market, comparison_exchange
from tickflow.operators.bars import compute_market_returns
from tickflow.operators.python_tasks import top_k_per_row
from tickflow.operators.tiles import Tile, TilePair, Tiling, compare_markets
from tickflow.storage import materialize

# Relative variation below this tolerance is rounding error, so the series is treated as constant.
_ROUNDING_TOLERANCE = 1e-13
# Correlations equal to this many decimals count as ties, so ranking does not depend on summation order.
_TIE_DECIMALS = 12


def compute_market_betas(ticks: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Compute each KRW and USDT market's beta and correlation against the mean return of its quote-currency peers.

    The peer mean is derived from the minute's total minus the market's own return, which avoids a pairwise join.
    """
    returns = materialize(
        compute_market_returns(ticks.filter(is_comparison_market())).withColumn(
            "exchange", comparison_exchange()
        )
    )
    join_keys = ["exchange", "start_ms"]
    totals = returns.groupBy(*join_keys).agg(
        F.sum("ret").alias("total"), (F.count("*") - 1).alias("n_peers")
    )
    joined = returns.join(totals.filter(col("n_peers") > 0), join_keys)
    joined = joined.withColumn("peer", (col("total") - col("ret")) / col("n_peers"))
    peer_varies = F.max("peer") - F.min("peer") > _ROUNDING_TOLERANCE * F.max(
        F.abs("total") / col("n_peers")
    )
    betas = joined.groupBy("market").agg(
        F.count("*").alias("n_minutes"),
        when(peer_varies, slope("ret", "peer")).alias("beta"),
        when(peer_varies, correlation("ret", "peer")).alias("correlation"),
    )
    return betas.filter(col("n_minutes") >= min_minutes)


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_minutes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared minute count and correlation of each market pair. Ineligible pairs get a correlation of -inf."""
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    has_x = 1.0 - np.isnan(left)
    has_y = 1.0 - np.isnan(right)
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    squares_x = n * ((x * x) @ has_y.T)
    squares_y = n * (has_x @ (y * y).T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    is_eligible = (
        (n >= min_minutes)
        & (scaled_var_x > _ROUNDING_TOLERANCE * squares_x)
        & (scaled_var_y > _ROUNDING_TOLERANCE * squares_y)
    )
    denominator = np.sqrt(np.where(is_eligible, scaled_var_x * scaled_var_y, 1))
    return n, np.where(
        is_eligible,
        np.clip((n * (x @ y.T) - sum_x * sum_y) / denominator, -1, 1),
        -np.inf,
    )


class _TopCorrelations:
    """Running top-k correlations of one tile's markets with another's. Candidates must be added in market order."""

    def __init__(self, own: Tile, others: Tile, count: int):
        self._own = own
        self._others = others
        self._count = count
        self._correlations = np.full((len(own.markets), count), -np.inf)
        self._n_minutes, self._partners = np.zeros(
            (2, len(own.markets), count), np.int64
        )

    def offer(
        self, own: slice, others: slice, n_minutes: np.ndarray, correlations: np.ndarray
    ) -> None:
        partners = np.broadcast_to(
            others.start + np.arange(correlations.shape[1]), correlations.shape
        )
        scores = np.hstack([self._correlations[own], correlations]).round(_TIE_DECIMALS)
        rows, columns = top_k_per_row(scores, self._count)
        row_order = np.argsort(rows, kind="stable")
        rows = rows[row_order]
        columns = columns[row_order]
        positions = np.arange(len(rows)) - np.searchsorted(rows, rows)
        for top_k, candidates in (
            (self._correlations, correlations),
            (self._n_minutes, n_minutes),
            (self._partners, partners),
        ):
            top_k[own][rows, positions] = np.hstack([top_k[own], candidates])[
                rows, columns
            ]

    def table(self) -> pa.Table:
        is_valid = self._correlations > -np.inf
        return pa.table(
            {
                "market": self._own.markets.take(np.nonzero(is_valid)[0]),
                "other_market": self._others.markets.take(self._partners[is_valid]),
                "n_minutes": self._n_minutes[is_valid],
                "correlation": self._correlations[is_valid],
            }
        )


def _find_top_correlations(pair: TilePair, partners: int, min_minutes: int) -> pa.Table:
    left_top_k = _TopCorrelations(pair.left, pair.right, partners)
    right_top_k = (
        left_top_k
        if pair.is_diagonal
        else _TopCorrelations(pair.right, pair.left, partners)
    )
    for left, right, is_diagonal_block in pair.blocks():
        n, correlations = _pairwise_correlations(
            pair.left.values[left], pair.right.values[right], min_minutes
        )
        if is_diagonal_block:
            correlations = np.minimum(correlations, correlations.T)
            np.fill_diagonal(correlations, -np.inf)
        else:
            right_top_k.offer(right, left, n.T, correlations.T)
        left_top_k.offer(left, right, n, correlations)
    return (
        left_top_k.table()
        if pair.is_diagonal
        else pa.concat_tables([left_top_k.table(), right_top_k.table()])
    )


def correlated_markets(
    ticks: DataFrame,
    quote: str = "USDT",
    partners: int = 5,
    min_minutes: int = 10,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """For each market quoted in ``quote``, find the top ``partners`` other markets by return correlation.

    Each correlation uses only the minutes in which both markets have a return. Markets with too few returns or
    constant returns cannot qualify and are filtered out before the comparison.
    """
    returns = compute_market_returns(
        ticks.filter(col("market").startswith(f"{quote}-"))
    )
    points = returns.groupBy("market").agg(
        sort_array(collect_list(struct("start_ms", "ret"))).alias("points")
    )
    series = points.select(
        "market",
        col("points.start_ms").alias("minutes"),
        col("points.ret").alias("values"),
    )
    is_eligible = (size("values") >= min_minutes) & (
        array_min("values") < array_max("values")
    )
    candidates = compare_markets(
        series.filter(is_eligible).withColumn("band", lit(0)),
        lambda pair: _find_top_correlations(pair, partners, min_minutes),
        "market string, other_market string, n_minutes bigint, correlation double",
        tiling,
    )
    rank_window = Window.partitionBy("market").orderBy(
        F.round("correlation", _TIE_DECIMALS).desc(), "other_market"
    )
    ranked = candidates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= partners
    )
    return ranked.select("market", "place", "other_market", "n_minutes", "correlation")
