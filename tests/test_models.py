"""Tests for the models: holdout accuracy, no look-ahead bias, and recovery of known patterns in synthetic data."""

import json
import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, desc, lit, pmod, unix_millis, when

from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_candle, make_tick
from tickflow.models import anomalies, forecasts, garch, regimes, segments
from tickflow.operators.bars import bar_start_timestamp
from tickflow.plans import common_sql as sql
from tickflow.plans import learning
from tickflow.sources.tables import read_tables

EXAMPLES = {
    "spike_forecast": (
        60_000,
        "market, epoch_ms(t) AS minute_ts, spiked_next",
        f"""SELECT market, t, (market, t + 60000) IN (SELECT (market, {sql.floor("t", 60_000)}) FROM {sql.spikes()})
            AS spiked_next
        FROM {sql.bars(span_ms=60_000)} QUALIFY t < max(t) OVER ()""",
    ),
    "volatility_forecast": (
        300_000,
        "market, epoch_ms(t) AS block_start, current_vol, next_vol",
        f"""WITH blocks AS (
            SELECT market, {sql.floor("t", 300_000)} AS b, sqrt(sum(r * r)) AS vol FROM {sql.bars()} GROUP BY ALL)
        SELECT x.market, x.b AS t, x.vol AS current_vol, y.vol AS next_vol
        FROM blocks x JOIN blocks y ON y.market = x.market AND y.b = x.b + 300000""",
    ),
    "follower_return_forecast": (
        10_000,
        "asset, epoch_ms(t) AS window_start, next_return",
        f"""WITH moves AS {sql.returns(span_ms=10_000)}
        SELECT u.market[5:] AS asset, u.t, n.r AS next_return FROM moves u
        JOIN moves b ON b.market = 'USDT-' || u.market[5:] AND b.t = u.t
        JOIN moves n ON n.market = u.market AND n.t = u.t + 10000 WHERE starts_with(u.market, 'KRW-')""",
    ),
}

FORECASTS = {
    "spikes": (forecasts.forecast_spikes, 60_000),
    "volatility": (
        lambda ticks, candles: forecasts.forecast_volatility(ticks),
        300_000,
    ),
    "follower": (
        lambda ticks, candles: forecasts.forecast_follower_returns(ticks),
        10_000,
    ),
}


def read_quality_report(output_dir) -> dict:
    (report_path,) = output_dir.glob("*/*/quality.json")
    return json.loads(report_path.read_text())


@pytest.mark.parametrize("name", EXAMPLES)
def test_every_holdout_example_has_finite_forecast(spark, odd_dir, name):
    step_ms, columns, examples_sql = EXAMPLES[name]
    holdout_sql = f"""SELECT {columns} FROM ({examples_sql})
        QUALIFY t >= min(t) OVER () + 7 * ((max(t) OVER () - min(t) OVER ()) // {step_ms}) // 10 * {step_ms}"""
    actual = getattr(learning, name)(spark, odd_dir).toArrow()
    forecast_col = actual.column_names[-1]
    assert_same_rows(actual.drop_columns(forecast_col), run_sql(holdout_sql, odd_dir))
    assert np.isfinite(actual[forecast_col].to_numpy()).all()


@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_has_no_lookahead_bias(spark, odd_dir, name):
    forecast, step_ms = FORECASTS[name]
    ticks, candles = read_tables(spark, odd_dir, "ticks", "candles")
    cutoff_ms = samples.to_epoch_ms(1500)
    perturbation = when(
        col("event_time_ms") >= cutoff_ms, 1 + pmod("seq", lit(7)) / 500
    ).otherwise(1)
    perturbed_candles = candles.withColumn(
        "candle_acc_trade_volume", col("candle_acc_trade_volume") * perturbation
    )

    def collect_before_cutoff(predictions):
        key_col, time_col, *_, forecast_col = predictions.columns
        return (
            predictions.where(unix_millis(time_col) + step_ms <= cutoff_ms)
            .select(key_col, time_col, forecast_col)
            .toArrow()
        )

    original = collect_before_cutoff(forecast(ticks, candles).predictions)
    perturbed = collect_before_cutoff(
        forecast(
            ticks.withColumn("price", col("price") * perturbation), perturbed_candles
        ).predictions
    )
    assert len(original) > 0
    assert_same_rows(perturbed, original)


def test_spike_forecast_meets_min_auc_and_saved_model_reproduces_scores(
    spark, large_dir, tmp_path
):
    predictions = learning.spike_forecast(spark, large_dir, str(tmp_path))
    pdf = predictions.toPandas()
    n_positive = pdf.spiked_next.sum()
    n_negative = (~pdf.spiked_next).sum()
    auc = (
        pdf.probability.rank()[pdf.spiked_next].sum()
        - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert pdf.probability.between(0, 1).all()
    assert auc >= 0.65
    assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )

    model = PipelineModel.load(str(next(tmp_path.glob("*/*/model"))))
    scored = model.transform(
        forecasts.build_spike_features(
            *read_tables(spark, large_dir, "ticks", "candles")
        )
    )
    probability = vector_to_array("probability")[1].alias("probability")
    scored = scored.select(
        "market", bar_start_timestamp("minute_ts"), "spiked_next", probability
    )
    assert_same_rows(
        scored.join(predictions, ["market", "minute_ts"], "left_semi"), predictions
    )


def test_volatility_forecast_beats_persistence_baseline(spark, large_dir, tmp_path):
    pdf = learning.volatility_forecast(spark, large_dir, str(tmp_path)).toPandas()
    mse, baseline_mse = (
        ((pdf[name] - pdf.next_vol) ** 2).mean()
        for name in ("predicted_vol", "current_vol")
    )
    assert (pdf.predicted_vol >= 0).all()
    assert mse <= 0.8 * baseline_mse
    assert list(read_quality_report(tmp_path).values()) == pytest.approx(
        [len(pdf), mse, baseline_mse]
    )


def test_follower_forecast_beats_zero_return_baseline(spark, large_dir, tmp_path):
    pdf = learning.follower_return_forecast(spark, large_dir, str(tmp_path)).toPandas()
    mse = ((pdf.predicted_return - pdf.next_return) ** 2).mean()
    baseline_mse = (pdf.next_return**2).mean()
    assert mse <= 0.98 * baseline_mse
    assert list(read_quality_report(tmp_path).values()) == pytest.approx(
        [len(pdf), mse, baseline_mse]
    )


def test_market_clustering_converges_and_explains_half_the_variance(spark, data_dir):
    actual = learning.market_segments(spark, data_dir).toArrow()
    features_sql = f"""SELECT market, ln(count(*)) AS log_windows, avg(abs(r)) AS mean_abs_return,
        avg((abs(r) >= 0.003)::INT) AS spike_share FROM {sql.bars()} GROUP BY market HAVING count(*) >= 10"""
    assert_same_rows(actual.drop_columns("segment"), run_sql(features_sql, data_dir))
    points, labels = (
        actual.drop_columns(["market", "segment"]).to_pandas().to_numpy(),
        actual["segment"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    distances = np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).all()
    assert distances.min(axis=0).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize(
    "lengths, n_segments",
    [([10, 10, 10], 1), ([10, 10, 20], 2), ([10] * 9 + [11, 12, 40], 4)],
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, lengths, n_segments
):
    ticks = [
        make_tick(100 * i + bar, 10 * bar, 1.0, f"USDT-{i}")
        for i, n in enumerate(lengths)
        for bar in range(n)
    ]
    actual = segments.cluster_markets(samples.create_df(spark, "ticks", ticks))
    assert {row.segment for row in actual.collect()} == set(range(n_segments))


def garch_likelihood(returns: np.ndarray, alpha, beta):
    variance = mean_square = (returns**2).mean()
    total = 0
    for value in returns:
        total += np.log(variance) + value**2 / variance
        variance = mean_square * (1 - alpha - beta) + alpha * value**2 + beta * variance
    return -0.5 * total


def test_garch_likelihood_matches_or_beats_grid_search(spark, data_dir):
    closes = (
        run_sql(f"SELECT * FROM {sql.bars()} ORDER BY t", data_dir)
        .to_pandas()
        .groupby("market")
        .last_price
    )
    returns_by_market = {
        market: np.diff(np.log(prices))
        for market, prices in closes
        if len(prices) > 50 and prices.nunique() > 1
    }
    grid = (
        np.array([(a, b) for a, b in product(range(20), repeat=2) if a + b < 20]) * 0.05
    )
    for fit in learning.garch_fit(spark, data_dir).collect():
        returns = returns_by_market.pop(fit.market)
        assert (fit.n_returns, fit.mean_square) == (
            len(returns),
            pytest.approx((returns**2).mean(), rel=1e-9, abs=0),
        )
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.log_likelihood == pytest.approx(
            garch_likelihood(returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.log_likelihood >= garch_likelihood(returns, *grid.T).max() - 1e-6
    assert not returns_by_market


def test_chunked_garch_fit_recovers_simulated_parameters(spark):
    returns, variance = [], 1e-6
    for shock in np.random.default_rng(9).normal(size=50_000):
        returns.append(shock * math.sqrt(variance))
        variance = 0.03e-6 + 0.08 * returns[-1] ** 2 + 0.89 * variance
    ticks = [
        make_tick(i, 10 * i, math.exp(log_price))
        for i, log_price in enumerate(np.append(0, np.cumsum(returns)))
    ]
    (fit,) = garch.fit_garch(
        samples.create_df(spark, "ticks", ticks), chunk_returns=10_000
    ).collect()
    assert (fit.alpha, fit.beta) == pytest.approx((0.08, 0.89), abs=0.011)
    assert fit.log_likelihood == pytest.approx(
        garch_likelihood(np.array(returns), fit.alpha, fit.beta), rel=1e-11
    )


def test_injected_anomalies_score_highest(spark):
    rng = np.random.default_rng(6)
    ticks, candles = [], []
    for minute in range(120):
        common_return = rng.normal(0, 0.001)
        for market in ("KRW-AAA", "USDT-AAA"):
            minute_return = (
                0.01
                if (market, minute) == ("KRW-AAA", 30)
                else common_return + rng.normal(0, 0.0002)
            )
            n_ticks = (
                200 if (market, minute) == ("USDT-AAA", 60) else rng.integers(4, 8)
            )
            volume = (
                5000.0 if (market, minute) == ("USDT-AAA", 90) else rng.uniform(5, 10)
            )
            for fraction in np.linspace(0, 1, n_ticks):
                ticks.append(
                    make_tick(
                        len(ticks),
                        60 * minute + 59 * fraction,
                        100 * (1 + minute_return * fraction),
                        market,
                    )
                )
            candles.append(make_candle(len(candles), 60 * minute, volume, market))
    scores = anomalies.compute_anomaly_scores(
        samples.create_df(spark, "ticks", ticks),
        samples.create_df(spark, "candles", candles),
    )
    top_anomalies = scores.orderBy(desc("score")).limit(4).toArrow().to_pylist()
    assert {
        (row["market"], row["minute_ts"], row["main_signal"]) for row in top_anomalies
    } == {
        ("KRW-AAA", samples.at(1800), "exchange_gap"),
        ("USDT-AAA", samples.at(1800), "exchange_gap"),
        ("USDT-AAA", samples.at(3600), "message_rate"),
        ("USDT-AAA", samples.at(5400), "volume"),
    }


def test_low_or_missing_volume_is_anomalous_in_liquid_market(spark):
    rng = np.random.default_rng(9)
    volumes = {
        minute: rng.uniform(700, 1300) for minute in range(120) if minute != 80
    } | {40: 0.0, 60: 0.5}
    ticks = [make_tick(n, 12 * n, 100 + rng.normal(0, 0.05)) for n in range(600)]
    candles = [
        make_candle(minute, 60 * minute, volume) for minute, volume in volumes.items()
    ]
    scores = anomalies.compute_anomaly_scores(
        samples.create_df(spark, "ticks", ticks),
        samples.create_df(spark, "candles", candles),
    )
    top_anomalies = scores.orderBy(desc("score")).limit(3).toArrow().to_pylist()
    assert {
        (row["minute_ts"], row["main_signal"], row["no_candles"])
        for row in top_anomalies
    } == {
        (samples.at(2400), "volume", False),
        (samples.at(3600), "volume", False),
        (samples.at(4800), "volume", True),
    }


@pytest.mark.parametrize(
    "job, value, minutes",
    [
        (learning.shock_anomaly_scores, "score", sql.bars(span_ms=60_000)),
        (learning.volatility_regimes, "turbulent_probability", sql.returns()),
    ],
    ids=["anomalies", "regimes"],
)
def test_every_minute_of_edge_case_data_has_finite_score(
    spark, odd_dir, job, value, minutes
):
    actual = job(spark, odd_dir).toArrow()
    expected = run_sql(
        f"SELECT market, epoch_ms(t) AS minute_ts FROM {minutes}", odd_dir
    )
    assert_same_rows(actual.select(["market", "minute_ts"]), expected)
    assert np.isfinite(actual[value].to_numpy()).all()


def test_recovers_simulated_volatility_regimes(spark):
    is_turbulent = np.repeat(
        [False, True] * 6, [400, 60, 250, 120, 500, 200, 300, 40, 700, 150, 300, 90]
    )
    returns = np.random.default_rng(8).normal(0, np.where(is_turbulent, 0.004, 0.001))
    ticks = [
        make_tick(i, 60 * i, math.exp(log_price))
        for i, log_price in enumerate(np.append(0, returns.cumsum()))
    ]
    actual = (
        regimes.detect_volatility_regimes(samples.create_df(spark, "ticks", ticks))
        .orderBy("minute_ts")
        .toPandas()
    )
    assert ((actual.regime == "turbulent") == is_turbulent).mean() >= 0.98
    assert actual.calm_volatility[0] == pytest.approx(0.001, rel=0.1)
    assert actual.turbulent_volatility[0] == pytest.approx(0.004, rel=0.1)
