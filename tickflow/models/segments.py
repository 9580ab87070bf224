"""Market segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
    when,
)

from tickflow.functions.statistics import has_variation
from tickflow.operators.bars import build_market_bars
from tickflow.rules import SPIKE_RETURN_THRESHOLD, is_spike
from tickflow.storage import materialize

_FEATURES = ("log_windows", "mean_abs_return", "spike_share")
_MARKETS_PER_TASK = 100_000


def _fit_kmeans(
    dataset: DataFrame, n_clusters: int, target_cost: float, max_attempts: int
) -> KMeansModel:
    """Restart k-means until no cluster is empty and ``target_cost`` is met, falling back to the best attempt."""
    attempts = []
    for seed in range(max_attempts):
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=300, tol=1e-4, predictionCol="segment"
        ).fit(dataset)
        n_empty_clusters = n_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        attempts.append((n_empty_clusters, model.summary.trainingCost, seed, model))
        if not n_empty_clusters and model.summary.trainingCost <= target_cost:
            break
    return min(attempts)[-1]


def cluster_markets(
    ticks: DataFrame,
    n_clusters: int = 4,
    min_windows: int = 10,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    max_attempts: int = 10,
) -> DataFrame:
    """Cluster markets by trading activity, mean absolute return and spike frequency.

    The three features are standardised to give them equal weight. A clustering is accepted once
    it explains half of their variance.
    """
    profiles = (
        build_market_bars(ticks)
        .groupBy("market")
        .agg(
            count("*").alias("n_windows"),
            log(count("*")).alias("log_windows"),
            avg(F.abs("bar_return")).alias("mean_abs_return"),
            avg(is_spike("bar_return", threshold).cast("int")).alias("spike_share"),
        )
    )
    markets = materialize(
        profiles.filter(col("n_windows") >= min_windows).drop("n_windows")
    )
    n_markets, n_distinct, means, stddevs = markets.agg(
        count("*"),
        count_distinct(*_FEATURES),
        array(*map(avg, _FEATURES)),
        array(*(when(has_variation(name), stddev_pop(name)) for name in _FEATURES)),
    ).first()
    if min(n_clusters, n_distinct) < 2:
        return markets.withColumn("segment", lit(0))
    z_scores = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(_FEATURES, means, stddevs)
        if stddev
    ]
    # k-means samples initial centroids per partition, so partitioning and row order must depend only on the data.
    partitioned = markets.repartition(
        2 + n_markets // _MARKETS_PER_TASK, "market"
    ).sortWithinPartitions("market")
    dataset = partitioned.withColumn("features", array_to_vector(array(*z_scores)))
    model = _fit_kmeans(
        dataset,
        min(n_clusters, n_distinct),
        n_markets * len(z_scores) / 2,
        max_attempts,
    )
    return model.transform(dataset).drop("features")
