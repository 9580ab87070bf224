"""Volatility regime detection using a two-state hidden Markov model of each market's one-minute returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickflow.functions.times import DAY_MS, floor_ms
from tickflow.operators.bars import compute_market_returns, bar_start_timestamp
from tickflow.operators.python_tasks import repartition_and_group

# Weak priors, as pseudo-counts in minutes: regimes are persistent, and the turbulent one has the higher variance
# (as a multiple of the market's overall variance). They prevent degenerate fits on short or mostly flat series.
_PRIOR_TRANSITIONS = np.array([[19.0, 1.0], [2.0, 8.0]])
_PRIOR_VARIANCES = np.array([0.5, 3.0])
_PRIOR_MINUTES = 2.0


def _cumulative_matrix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of 2 x 2 matrices stacked along the last axis, each up to a scale factor."""
    products = matrices.copy()
    stride = 1
    while stride < products.shape[-1]:
        combined = np.einsum(
            "ijt,jkt->ikt", products[..., :-stride], products[..., stride:]
        )
        products[..., stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


def _transition_posteriors(
    squared_returns: np.ndarray, variances: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run forward-backward. Entry ``[i, j, t]`` is the posterior of a transition from regime i to j at minute t."""
    log_density = -0.5 * (
        np.log(variances)[:, None] + squared_returns / variances[:, None]
    )
    step_matrices = transitions[..., None] * np.exp(
        log_density - log_density.max(axis=0)
    )
    stationary = np.array([transitions[1, 0], transitions[0, 1]])
    forward = np.column_stack(
        [
            stationary,
            np.einsum(
                "i,ijt->jt",
                stationary,
                _cumulative_matrix_products(step_matrices[..., :-1]),
            ),
        ]
    )
    suffix_products = _cumulative_matrix_products(
        step_matrices[..., :0:-1].transpose(1, 0, 2)
    )
    backward = np.column_stack([suffix_products.sum(axis=0)[:, ::-1], np.ones(2)])
    joint = forward[:, None] * step_matrices * backward
    return joint / joint.sum(axis=(0, 1))


def _fit_and_label_regimes(returns: pa.Table, max_iterations: int) -> pa.Table:
    """Fit one market by expectation-maximisation (Baum-Welch) and append the regime probability and volatilities."""
    returns = returns.sort_by("start_ms")
    squared_returns = returns["ret"].to_numpy() ** 2
    scale = squared_returns.mean()
    squared_returns = squared_returns / (scale or 1)
    variances = _PRIOR_VARIANCES
    counts = _PRIOR_TRANSITIONS
    for _ in range(max_iterations):
        posteriors = _transition_posteriors(
            squared_returns, variances, counts / counts.sum(axis=1, keepdims=True)
        )
        occupancy = posteriors.sum(axis=0)
        counts = posteriors.sum(axis=2) + _PRIOR_TRANSITIONS
        prev_variances = variances
        variances = (
            occupancy @ squared_returns + _PRIOR_MINUTES * _PRIOR_VARIANCES
        ) / (occupancy.sum(axis=1) + _PRIOR_MINUTES)
        if np.allclose(variances, prev_variances, rtol=1e-3, atol=0):
            break
    calm_state, turbulent_state = np.argsort(variances)
    fitted = {
        "turbulent_probability": occupancy[turbulent_state].clip(0, 1),
        "calm_volatility": np.full(
            len(squared_returns), np.sqrt(variances[calm_state] * scale)
        ),
        "turbulent_volatility": np.full(
            len(squared_returns), np.sqrt(variances[turbulent_state] * scale)
        ),
    }
    return pa.table({**dict(zip(returns.column_names, returns.columns)), **fitted})


def detect_volatility_regimes(
    ticks: DataFrame, period_ms: int = 90 * DAY_MS, max_iterations: int = 100
) -> DataFrame:
    """Label each one-minute return 'calm' or 'turbulent', using both earlier and later observations.

    Baseline volatility drifts over the years, so a separate model is fitted per market and ``period_ms``.
    This also bounds task memory to one value per minute of the period.
    """
    returns = compute_market_returns(ticks).withColumn(
        "period_ms", floor_ms("start_ms", period_ms)
    )
    fitted = repartition_and_group(returns, "market", "period_ms").applyInArrow(
        lambda group: _fit_and_label_regimes(
            group.drop_columns("period_ms"), max_iterations
        ),
        "market string, start_ms bigint, ret double,"
        " turbulent_probability double, calm_volatility double, turbulent_volatility double",
    )
    return fitted.select(
        "market",
        bar_start_timestamp("minute_ts"),
        col("ret").alias("ret_1m"),
        when(col("turbulent_probability") > 0.5, "turbulent")
        .otherwise("calm")
        .alias("regime"),
        "turbulent_probability",
        "calm_volatility",
        "turbulent_volatility",
    )
