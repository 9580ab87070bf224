"""Jobs that fit models on archived market data."""

import json
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickflow.models import anomalies, forecasts, garch, regimes, segments
from tickflow.sources.tables import read_table, read_tables
from tickflow.storage import create_temp_directory, write_text

log = logging.getLogger(__name__)


def _report_metrics(
    spark: SparkSession, output: str | None, name: str, forecast: forecasts.Forecast
) -> str:
    """Log holdout metrics, write them to a new ``<name>/<time>`` directory and return its path."""
    run_dir = f"{output or create_temp_directory(spark)}/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    write_text(spark, f"{run_dir}/quality.json", json.dumps(forecast.quality) + "\n")
    log.info("%s on held-out data: %s", name, forecast.quality)
    return run_dir


def spike_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each market's next-minute spike probability, saving holdout metrics and any fitted model."""
    forecast = forecasts.forecast_spikes(
        *read_tables(spark, data_dir, "ticks", "candles")
    )
    run_dir = _report_metrics(spark, output, "spike_forecast", forecast)
    if forecast.model is not None:
        forecast.model.save(f"{run_dir}/model")
    return forecast.predictions


def volatility_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each market's volatility over the next five minutes so thresholds can be adjusted in advance."""
    forecast = forecasts.forecast_volatility(read_table(spark, data_dir, "ticks"))
    _report_metrics(spark, output, "volatility_forecast", forecast)
    return forecast.predictions


def follower_return_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each asset's next 10-second return on Upbit from recent price moves on both exchanges."""
    forecast = forecasts.forecast_follower_returns(read_table(spark, data_dir, "ticks"))
    _report_metrics(spark, output, "follower_return_forecast", forecast)
    return forecast.predictions


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into four segments by activity and shock behavior to support per-segment thresholds."""
    return segments.cluster_markets(read_table(spark, data_dir, "ticks"))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per market to estimate the impact and persistence of volatility shocks."""
    return garch.fit_garch(read_table(spark, data_dir, "ticks"))


def shock_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint anomaly score per market-minute from price move, volume, message rate and exchange gap."""
    return anomalies.compute_anomaly_scores(
        *read_tables(spark, data_dir, "ticks", "candles")
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each market-minute as calm or turbulent using a model fitted to that market's returns."""
    return regimes.detect_volatility_regimes(read_table(spark, data_dir, "ticks"))
