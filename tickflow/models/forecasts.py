"""Short-term forecasting models, trained on the first 70% of the time range and evaluated on the rest.

Features only use data available at the end of their bar, which prevents look-ahead bias.
"""

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    try_divide,
    when,
)

from tickflow.functions.times import BAR_MS, HOUR_MS, MINUTE_MS, floor_ms
from tickflow.functions.values import all_not_null, clip, or_zero, square
from tickflow.operators.bars import build_market_bars, bar_start_timestamp
from tickflow.operators.blocks import Timeline
from tickflow.operators.candles import compute_minute_volumes
from tickflow.operators.exchanges import log_spread, build_paired_closes, paired_returns
from tickflow.rules import SPIKE_RETURN_THRESHOLD, is_spike
from tickflow.storage import materialize

TRAINING_TENTHS = 7
VOLATILITY_BLOCK_MS = 5 * MINUTE_MS

# Outlier threshold: a larger 10-second move is more likely a bad tick than a real price change.
_PLAUSIBLE_MOVE = 0.01


@dataclass(frozen=True)
class Forecast:
    """Test set predictions and evaluation metrics. ``model`` is None if the training set was empty."""

    predictions: DataFrame
    model: PipelineModel | None
    quality: dict[str, float | None]


def _fit_and_predict(
    dataset: DataFrame,
    step_ms: int,
    feature_cols: list[str],
    estimator: Estimator,
    output: Column,
    fallback: Column,
) -> tuple[PipelineModel | None, DataFrame]:
    """Train on rows before the time cutoff and return the model and the remaining rows with ``predicted`` added."""
    dataset = materialize(dataset)
    first_ms, last_ms = dataset.agg(
        or_zero(F.min("start_ms")), or_zero(F.max("start_ms"))
    ).first()
    cutoff_ms = (
        first_ms + (last_ms - first_ms) // step_ms * TRAINING_TENTHS // 10 * step_ms
    )
    test_df = dataset.filter(col("start_ms") >= cutoff_ms)
    if cutoff_ms == first_ms:
        return None, test_df.withColumn("predicted", fallback)
    stages = [VectorAssembler(inputCols=feature_cols, outputCol="features"), estimator]
    model = Pipeline(stages=stages).fit(dataset.filter(col("start_ms") < cutoff_ms))
    return model, model.transform(test_df).withColumn("predicted", output)


def _compute_error_metrics(
    predictions: DataFrame, label_col: str, naive: Column
) -> dict[str, float | None]:
    metrics = predictions.agg(
        count("*").alias("n_rows"),
        avg(square(col("predicted") - col(label_col))).alias("mean_squared_error"),
        avg(square(naive - col(label_col))).alias("naive_mean_squared_error"),
    )
    return metrics.first().asDict()


def build_spike_features(
    ticks: DataFrame, candles: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD
) -> DataFrame:
    """Build the spike model's features (``f_*``) and label (``spiked_next``) per market and minute with ticks.

    A saved model can score these rows directly. ``is_final`` marks the last minute, whose label is unknown.
    """
    minute_stats = build_market_bars(ticks).groupBy(
        "market", floor_ms("start_ms", MINUTE_MS).alias("start_ms")
    )
    minute_stats = minute_stats.agg(
        F.max(is_spike("bar_return", threshold).cast("int")).alias("spiked"),
        F.sum(square(clip("bar_return", threshold))).alias("variance"),
        F.max(clip("bar_range", _PLAUSIBLE_MOVE)).alias("widest"),
        count_if(col("bar_range") > 0).alias("n_moving"),
    ).transform(materialize)
    spike_shares = minute_stats.groupBy("start_ms").agg(
        avg("spiked").alias("spiking_share")
    )
    joined = minute_stats.join(spike_shares, "start_ms").join(
        compute_minute_volumes(candles), ["market", "start_ms"], "left"
    )

    window = Timeline(back_ms=HOUR_MS, ahead_ms=MINUTE_MS)
    last_5_minutes = window.between(-4 * MINUTE_MS, 0)
    last_hour = window.between(-HOUR_MS, 0)
    volume = or_zero("volume")
    columns = {
        "spiked_next": or_zero(window.at("spiked", MINUTE_MS)) == 1,
        "f_spiked": col("spiked"),
        "f_spike_rate": log(
            (F.sum("spiked").over(last_hour) + 0.5) / (count("*").over(last_hour) + 10)
        ),
        "f_volatility": sqrt("variance"),
        "f_recent_volatility": sqrt(avg("variance").over(last_5_minutes)),
        "f_hour_volatility": sqrt(avg("variance").over(last_hour)),
        "f_range": col("widest"),
        "f_activity": avg("n_moving").over(last_5_minutes),
        "f_volume_surge": log1p(
            or_zero(try_divide(volume, avg(volume).over(last_hour)))
        ),
        "f_spiking_share": col("spiking_share"),
    }
    is_final = col("start_ms") == minute_stats.agg(F.max("start_ms")).scalar()
    return window.add(joined, columns).select(
        "market", "start_ms", is_final.alias("is_final"), *columns
    )


def forecast_spikes(
    ticks: DataFrame, candles: DataFrame, threshold: float = SPIKE_RETURN_THRESHOLD
) -> Forecast:
    """Predict the probability that a market spikes in the next minute using logistic regression."""
    dataset = build_spike_features(ticks, candles, threshold).filter(~col("is_final"))
    model, scored = _fit_and_predict(
        dataset.withColumn("label", col("spiked_next").cast("double")),
        MINUTE_MS,
        [name for name in dataset.columns if name.startswith("f_")],
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
        output=vector_to_array(col("probability"))[1],
        fallback=exp("f_spike_rate"),
    )
    metrics = scored.agg(
        count("*").alias("n_rows"),
        count_if("spiked_next").alias("n_spiked"),
        avg(square(col("predicted") - col("label"))).alias("brier_score"),
    ).first()
    has_both_classes = 0 < metrics.n_spiked < metrics.n_rows
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="predicted").evaluate(scored)
        if has_both_classes
        else None
    )
    predictions = scored.select(
        "market",
        bar_start_timestamp("minute_ts"),
        "spiked_next",
        col("predicted").alias("probability"),
    )
    return Forecast(predictions, model, {**metrics.asDict(), "area_under_roc": auc})


def forecast_volatility(ticks: DataFrame) -> Forecast:
    """Predict each market's next five-minute volatility by regressing on volatility over several lookback windows.

    The naive baseline predicts that volatility stays unchanged.
    """
    block_start = floor_ms("start_ms", VOLATILITY_BLOCK_MS)
    squared_clipped_return = square(clip("bar_return", SPIKE_RETURN_THRESHOLD))
    in_last_minute = col("start_ms") - block_start >= VOLATILITY_BLOCK_MS - MINUTE_MS
    blocks = build_market_bars(ticks).groupBy("market", block_start.alias("start_ms"))
    blocks = blocks.agg(
        sqrt(F.sum(square("bar_return"))).alias("current_vol"),
        sqrt(F.sum(square(clip("bar_return", _PLAUSIBLE_MOVE)))).alias("plausible_vol"),
        sqrt(F.sum(squared_clipped_return)).alias("calm_vol"),
        sqrt(or_zero(F.sum(when(in_last_minute, squared_clipped_return)))).alias(
            "closing_vol"
        ),
    )
    window = Timeline(back_ms=4 * HOUR_MS, ahead_ms=VOLATILITY_BLOCK_MS)
    rolling_features = {
        "recent_vol": avg("calm_vol").over(window.between(-30 * MINUTE_MS, 0)),
        "usual_vol": avg("plausible_vol").over(window.between(-window.back_ms, 0)),
    }
    dataset = window.add(
        blocks,
        {**rolling_features, "next_vol": window.at("current_vol", VOLATILITY_BLOCK_MS)},
    )
    model, scored = _fit_and_predict(
        dataset.filter(all_not_null("next_vol")),
        VOLATILITY_BLOCK_MS,
        ["plausible_vol", "calm_vol", "closing_vol", *rolling_features],
        LinearRegression(labelCol="next_vol", solver="normal", regParam=1e-4),
        output=greatest("prediction", lit(0.0)),
        fallback=col("usual_vol"),
    )
    predictions = scored.select(
        "market",
        bar_start_timestamp("block_start"),
        "current_vol",
        "next_vol",
        col("predicted").alias("predicted_vol"),
    )
    return Forecast(
        predictions,
        model,
        _compute_error_metrics(scored, "next_vol", naive=col("current_vol")),
    )


def forecast_follower_returns(ticks: DataFrame) -> Forecast:
    """Predict each asset's next 10-second Upbit return from both exchanges' latest returns and their spread.

    The naive baseline predicts a zero return.
    """
    lookback_ms = 5 * MINUTE_MS
    window = Timeline(["asset"], back_ms=lookback_ms, ahead_ms=BAR_MS)
    upbit_return = col("upbit_return")
    binance_return = col("binance_return")
    spread_deviation = col("gap")

    def zero_if_outlier(change: Column) -> Column:
        return or_zero(when(F.abs(change) <= _PLAUSIBLE_MOVE, change))

    # An Upbit-only jump that opens a wide spread is usually a bad price that reverts on the next tick.
    is_isolated_jump = (F.abs(upbit_return) > _PLAUSIBLE_MOVE) & (
        signum(upbit_return) * spread_deviation > _PLAUSIBLE_MOVE
    )
    features = {
        "upbit_move": zero_if_outlier(upbit_return),
        "binance_move": zero_if_outlier(binance_return),
        "earlier_binance_move": zero_if_outlier(window.at("binance_return", -BAR_MS)),
        "open_gap": zero_if_outlier(spread_deviation),
        "lone_jump": or_zero(
            when(is_isolated_jump, clip(upbit_return, 10 * _PLAUSIBLE_MOVE))
        ),
    }
    mean_spread = avg(log_spread()).over(window.between(-lookback_ms, -BAR_MS))
    dataset = window.add(
        build_paired_closes(ticks, BAR_MS),
        {**paired_returns(window, BAR_MS), "gap": log_spread() - mean_spread},
        {**features, "next_return": window.at("upbit_return", BAR_MS)},
    ).filter(all_not_null("upbit_return", "binance_return", "next_return"))
    model, scored = _fit_and_predict(
        dataset.select("asset", "start_ms", "next_return", *features),
        BAR_MS,
        list(features),
        LinearRegression(
            labelCol="next_return", solver="normal", regParam=1e-4, fitIntercept=False
        ),
        output=col("prediction"),
        fallback=lit(0.0),
    )
    predictions = scored.select(
        "asset",
        bar_start_timestamp("window_start"),
        "next_return",
        col("predicted").alias("predicted_return"),
    )
    return Forecast(
        predictions,
        model,
        _compute_error_metrics(scored, "next_return", naive=lit(0.0)),
    )
