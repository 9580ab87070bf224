"""Check iterative and search jobs against brute-force references, on both unpartitioned and partitioned input."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import samples
from tests.compare import assert_same_rows, collect_rows, run_sql
from tickflow import storage
from tickflow.operators import contagion, cusum, factor, graphs, similarity, volatility
from tickflow.plans import common_sql as sql
from tickflow.session import temporarily
from tickflow.sources.tables import read_table


def query_to_pandas(
    relation: str, data_dir: str, order_by: str = "market, t"
) -> pd.DataFrame:
    return run_sql(
        f"SELECT * FROM {relation} ORDER BY {order_by}", data_dir
    ).to_pandas()


def table(rows: list[tuple], columns: list[str]) -> pa.Table:
    assert rows
    return pa.table(list(zip(*rows)), names=columns)


def reference_cusum(data_dir: str) -> list[tuple]:
    shifts = []
    for market, ticks in query_to_pandas(
        sql.VALID_TICKS, data_dir, "event_time_ms, seq"
    ).groupby("market"):
        pos_sum = neg_sum = 0.0
        for prev_price, tick in zip(ticks.price, ticks[1:].itertuples()):
            log_return = math.log(tick.price / prev_price)
            pos_sum = max(0.0, pos_sum + log_return)
            neg_sum = min(0.0, neg_sum + log_return)
            if pos_sum >= 0.005 or neg_sum <= -0.005:
                signal = ("UP", pos_sum) if pos_sum >= 0.005 else ("DOWN", neg_sum)
                shifts.append(
                    (tick.seq, market, tick.event_time_ms, tick.price, *signal)
                )
                pos_sum = neg_sum = 0.0
    return shifts


@pytest.mark.parametrize("segment_ticks", [700, 10**6])
def test_cusum_shifts(spark, data_dir, segment_ticks):
    actual_df = cusum.detect_cusum_shifts(
        read_table(spark, data_dir, "ticks"), segment_ticks=segment_ticks
    )
    assert_same_rows(actual_df, table(reference_cusum(data_dir), actual_df.columns))


def test_cusum_is_exact_when_segment_states_never_converge(spark, tmp_path):
    samples.append_table_file(
        tmp_path,
        "ticks",
        [samples.make_tick(i, i, math.exp(0.00075 * i)) for i in range(50)],
    )
    actual_df = cusum.detect_cusum_shifts(
        read_table(spark, str(tmp_path), "ticks"), segment_ticks=10
    )
    assert_same_rows(
        actual_df, table(reference_cusum(str(tmp_path)), actual_df.columns)
    )


@pytest.mark.parametrize("batch_rows", [1, 2, 5])
def test_cusum_preserves_state_across_arrow_batches(spark, tmp_path, batch_rows):
    rng = random.Random(3)
    ticks = [
        samples.make_tick(
            i, i, 100 + rng.randrange(7) / 10, f"USDT-{rng.choice('AAAABC')}"
        )
        for i in range(200)
    ]
    samples.append_table_file(
        tmp_path,
        "ticks",
        [*ticks, *ticks[::9], samples.make_tick(200, 0, 5.0, "USDT-ALONE")],
    )
    with temporarily(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        actual_df = cusum.detect_cusum_shifts(
            read_table(spark, str(tmp_path), "ticks"), segment_ticks=33
        )
        assert_same_rows(
            actual_df, table(reference_cusum(str(tmp_path)), actual_df.columns)
        )


def test_clipped_thresholds(spark, data_dir):
    expected = []
    for market, returns in query_to_pandas(sql.returns(), data_dir).groupby("market"):
        values, n_passes = list(returns.r), 0
        while True:
            mean, stddev = statistics.mean(values), statistics.pstdev(values)
            inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
            if inliers == values:
                break
            values, n_passes = inliers, n_passes + 1
        if len(returns) >= 10:
            expected.append(
                (
                    market,
                    len(returns),
                    len(values),
                    n_passes,
                    stddev,
                    max(0.001, 4 * stddev),
                )
            )
    actual_df = volatility.compute_clipped_thresholds(
        read_table(spark, data_dir, "ticks")
    )
    assert_same_rows(actual_df, table(expected, actual_df.columns))


def reference_leader_rank(data_dir: str, damping: float = 0.85) -> list[tuple]:
    spikes = list(query_to_pandas(sql.spikes(), data_dir).itertuples())
    markets = sorted({spike.market for spike in spikes})
    edge_counts = Counter(
        (follower.market, leader.market)
        for follower in spikes
        for leader in spikes
        if leader.market != follower.market
        and leader.t == follower.t - 10_000
        and leader.r * follower.r > 0
    )
    weights = np.array(
        [[edge_counts[follower, leader] for leader in markets] for follower in markets]
    )
    n = len(markets)
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(n, 1 / n) for row in weights]
    )
    scores = np.linalg.solve(
        np.eye(n) - damping * transition_matrix.T, np.full(n, (1 - damping) / n)
    )
    return list(zip(markets, weights.sum(axis=0), scores))


def test_shock_leaders(spark, data_dir):
    actual_df = contagion.shock_leaders(read_table(spark, data_dir, "ticks"))
    assert_same_rows(
        actual_df, table(reference_leader_rank(data_dir), actual_df.columns)
    )


@pytest.mark.parametrize(
    "job", [contagion.shock_leaders, factor.common_factor], ids=lambda job: job.__name__
)
def test_iterative_jobs_use_multiple_tasks_and_delete_intermediates(
    spark, odd_ticks, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    assert len(job(odd_ticks).inputFiles()) > 2
    assert len(list(tmp_path.iterdir())) <= 3


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(3).sample(range(1000), 90)
    chains = [nodes[:60], nodes[60:88], nodes[88:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    actual_df = graphs.connected_components(
        spark.createDataFrame(edges, "node int, root int")
    )
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert collect_rows(actual_df, "node", "root") == expected


def reference_factor(data_dir: str) -> list[tuple]:
    returns = query_to_pandas(sql.returns(), data_dir).pivot(
        index="t", columns="market", values="r"
    )
    returns = returns.loc[:, (returns.count() >= 10) & (returns.nunique() > 1)]
    z = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
    _, singular_values, components = np.linalg.svd(z, full_matrices=False)
    loadings = components[0] * np.sign(components[0].sum())
    variance_ratio = singular_values[0] ** 2 / (z**2).sum()
    return [
        (*row, variance_ratio)
        for row in zip(returns.columns, returns.count(), loadings)
    ]


def test_common_factor(spark, data_dir):
    actual_df = factor.common_factor(read_table(spark, data_dir, "ticks"))
    assert_same_rows(actual_df, table(reference_factor(data_dir), actual_df.columns))


def test_common_factor_with_more_markets_than_minutes(spark, tmp_path):
    rng = np.random.default_rng(4)
    log_returns = np.outer(
        rng.choice([1, 1, -1], 30), rng.normal(0, 0.01, 16)
    ) + rng.normal(0, 0.002, (30, 16))
    prices = np.ndenumerate(np.exp(log_returns.cumsum(axis=1)))
    ticks = [
        samples.make_tick(seq, 60 * minute, price, f"USDT-{i}")
        for seq, ((i, minute), price) in enumerate(prices)
    ]
    samples.append_table_file(tmp_path, "ticks", ticks)
    actual_df = factor.common_factor(
        read_table(spark, str(tmp_path), "ticks"), links_per_task=40
    )
    assert_same_rows(
        actual_df, table(reference_factor(str(tmp_path)), actual_df.columns)
    )


def neighbour_recall(shapes: dict[tuple, np.ndarray], rows: list[tuple]) -> float:
    """Validate (market, time, rank, other market, other time, distance) rows and return their recall."""
    points = np.array(list(shapes.values()))
    markets = np.array([market for market, _ in shapes])
    assert [row[:3] for row in rows] == [
        (*spike, rank) for spike in sorted(shapes) for rank in range(1, 6)
    ]
    hits = 0
    for offset in range(0, len(rows), 5):
        neighbours = rows[offset : offset + 5]
        spike, distances = neighbours[0][:2], [row[5] for row in neighbours]
        assert len({row[3:5] for row in neighbours if row[3] != spike[0]}) == 5
        assert distances == sorted(distances)
        assert distances == pytest.approx(
            [np.linalg.norm(shapes[spike] - shapes[row[3:5]]) for row in neighbours]
        )
        kth_distance = np.sort(
            np.linalg.norm(points[markets != spike[0]] - shapes[spike], axis=1)
        )[4]
        hits += sum(distance <= kth_distance + 1e-12 for distance in distances)
    return hits / len(rows)


def test_similar_shocks(spark, data_dir):
    returns = {
        (bar.market, bar.t): bar.r
        for bar in query_to_pandas(sql.bars(), data_dir).itertuples()
    }
    shapes = {
        (market, samples.to_utc_datetime(t)): np.array(
            [returns.get((market, t + 10_000 * step), 0) for step in range(-6, 7)]
        )
        for (market, t), bar_return in returns.items()
        if abs(bar_return) >= 0.003
    }
    actual_df = similarity.find_similar_shocks(read_table(spark, data_dir, "ticks"))
    assert neighbour_recall(shapes, collect_rows(actual_df, *actual_df.columns)) >= 0.9


@pytest.mark.parametrize(
    "settings, least_recall", [({"thoroughness": 1.0}, 1), ({}, 0.97)]
)
def test_nearest_shapes_with_many_cells_and_duplicate_points(
    spark, settings, least_recall
):
    rng = np.random.default_rng(5)
    points = rng.normal(0, 0.001, (1500, 13)) * rng.lognormal(0, 0.7, (1500, 1))
    points[::3] = points[0]
    shapes = {(f"USDT-{i % 7}", i): point for i, point in enumerate(points)}
    rows = [(*spike, shape.tolist()) for spike, shape in shapes.items()]
    shapes_df = spark.createDataFrame(
        rows, "market string, start_ms bigint, shape array<double>"
    )
    actual_df = similarity.find_nearest_shapes(shapes_df, shard_size=40, **settings)
    columns = (
        "market",
        "start_ms",
        "place",
        "other_market",
        "other_start_ms",
        "distance",
    )
    assert neighbour_recall(shapes, collect_rows(actual_df, *columns)) >= least_recall
