"""Nearest-neighbour search over the price paths around spikes.

The n shape vectors are partitioned into O(sqrt(n)) k-means cells, and each cell is split into shards of
bounded size. Searching a spike's own shard gives an upper bound on the distance to its neighbours. That radius
determines which cells are close enough to probe, with no limit on the number of probes.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    timestamp_millis,
    xxhash64,
)

from tickflow.functions.times import BAR_MS
from tickflow.functions.values import or_zero
from tickflow.operators.bars import build_market_bars, bar_start_timestamp
from tickflow.operators.blocks import Timeline
from tickflow.operators.python_tasks import top_k_per_row, repartition_and_group
from tickflow.rules import SPIKE_RETURN_THRESHOLD, is_spike
from tickflow.storage import materialize

_QUERIES_PER_PRODUCT = 512
_SPIKE_KEYS = ["market", "start_ms"]
_SHARD_KEYS = ["cell", "part"]


def build_spike_shapes(
    ticks: DataFrame, n_windows: int = 6, threshold: float = SPIKE_RETURN_THRESHOLD
) -> DataFrame:
    """Build each spike's ``shape``: its market's returns within ``n_windows`` bars on either side, with gaps as 0."""
    max_offset_ms = n_windows * BAR_MS
    time_window = Timeline(back_ms=max_offset_ms, ahead_ms=max_offset_ms)
    return_columns = {
        f"return_{index}": time_window.at("bar_return", offset_ms)
        for index, offset_ms in enumerate(
            range(-max_offset_ms, max_offset_ms + 1, BAR_MS)
        )
    }
    spikes = time_window.add(build_market_bars(ticks), return_columns).filter(
        is_spike("bar_return", threshold)
    )
    return spikes.select(
        *_SPIKE_KEYS, array(*map(or_zero, return_columns)).alias("shape")
    )


def _to_shape_matrix(spikes: pa.Table) -> np.ndarray:
    return pc.list_flatten(spikes["shape"]).to_numpy().reshape(len(spikes), -1)


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and distances for each query's nearest neighbours in other markets."""
    markets = candidates["market"].unique()
    query_market_ids, candidate_market_ids = (
        pc.index_in(table["market"], markets).fill_null(-1).to_numpy()
        for table in (queries, candidates)
    )
    query_vectors = _to_shape_matrix(queries)
    candidate_vectors = _to_shape_matrix(candidates)
    half_squared_norms = (candidate_vectors**2).sum(axis=1) / 2
    matches = []
    for start in range(0, len(query_vectors), _QUERIES_PER_PRODUCT):
        batch = slice(start, start + _QUERIES_PER_PRODUCT)
        scores = query_vectors[batch] @ candidate_vectors.T - half_squared_norms
        scores[query_market_ids[batch, None] == candidate_market_ids] = -np.inf
        query_indices, candidate_indices = top_k_per_row(scores, count)
        matches.append((query_indices + start, candidate_indices))
    query_indices, candidate_indices = np.hstack(matches)
    return (
        query_indices,
        candidate_indices,
        np.linalg.norm(
            query_vectors[query_indices] - candidate_vectors[candidate_indices], axis=1
        ),
    )


def _plan_cell_probes(
    shard: pa.Table, centroids: np.ndarray, count: int, thoroughness: float
) -> pa.Table:
    """Return a shard's spikes with their search ``radius`` and the cells to probe."""
    query_indices, _, distances = _find_nearest_neighbours(shard, shard, count)
    radius = np.where(
        np.bincount(query_indices, minlength=len(shard)) < count, np.inf, 0
    )
    np.maximum.at(radius, query_indices, distances)

    cell_id = shard["cell"][0].as_py()
    centroid_offsets = centroids - centroids[cell_id]
    residuals = _to_shape_matrix(shard) - centroids[cell_id]
    centroid_distances = np.linalg.norm(centroid_offsets, axis=1)
    probes = []
    for start in range(0, len(residuals), _QUERIES_PER_PRODUCT):
        batch = slice(start, start + _QUERIES_PER_PRODUCT)
        # The distance to the hyperplane bisecting two centroids is a lower bound on the distance to the other cell.
        boundary_distances = centroid_distances / 2 - residuals[
            batch
        ] @ centroid_offsets.T / np.where(centroid_distances > 0, centroid_distances, 1)
        probe_mask = boundary_distances < thoroughness * radius[batch, None]
        probe_mask[:, cell_id] = True
        probes.append(
            pa.ListArray.from_arrays(
                np.append(0, probe_mask.sum(axis=1).cumsum()), np.nonzero(probe_mask)[1]
            )
        )
    probe_plan = shard.select([*_SPIKE_KEYS, "shape"]).append_column(
        "radius", pa.array(radius)
    )
    return probe_plan.append_column(
        "visits", pa.concat_arrays(probes).cast(pa.list_(pa.int32()))
    )


def _search_shard(queries: pa.Table, shard: pa.Table, count: int) -> pa.Table:
    query_indices, candidate_indices, distances = _find_nearest_neighbours(
        queries, shard, count
    )
    match_columns = {name: queries[name].take(query_indices) for name in _SPIKE_KEYS}
    match_columns |= {
        f"other_{name}": shard[name].take(candidate_indices) for name in _SPIKE_KEYS
    }
    return pa.table({**match_columns, "distance": distances}).filter(
        distances <= queries["radius"].to_numpy()[query_indices] * (1 + 1e-6) + 1e-9
    )


def _assign_cells(shapes: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Fit k-means on all shapes and return the shapes with their assigned ``cell``, along with the centroids."""
    if not (n_shapes := shapes.count()):
        return materialize(shapes.withColumn("cell", lit(0))), np.zeros((1, 0))
    features = shapes.withColumn("features", array_to_vector(col("shape")))
    n_cells = max(2, math.isqrt(n_shapes) // 4)
    model = KMeans(
        k=n_cells, initMode="random", maxIter=5, seed=0, predictionCol="cell"
    ).fit(features)
    return materialize(model.transform(features).drop("features")), np.array(
        model.clusterCenters()
    )


def _split_cells(
    spikes: DataFrame, bucket_size: int, bucket_col: str
) -> tuple[DataFrame, DataFrame]:
    """Hash each cell's spikes into buckets of about ``bucket_size``. Return the spikes and all (cell, bucket) pairs."""
    bucket_counts = materialize(
        spikes.groupBy("cell").agg(ceil(F.count("*") / bucket_size).alias("n_groups"))
    )
    bucketed = (
        spikes.join(bucket_counts, "cell")
        .withColumn(bucket_col, pmod(xxhash64(*_SPIKE_KEYS), "n_groups"))
        .drop("n_groups")
    )
    return bucketed, bucket_counts.select(
        "cell", explode(sequence(lit(0), col("n_groups") - 1)).alias(bucket_col)
    )


def find_nearest_shapes(
    shapes: DataFrame,
    count: int = 5,
    thoroughness: float = 0.5,
    shard_size: int = 2_048,
) -> DataFrame:
    """Find each shape's ``count`` nearest neighbours in other markets by Euclidean distance, ranked in ``place``.

    A cell is probed if its boundary is within ``thoroughness`` times the search radius. A value of 1 gives
    exact results; the default skips cells near the edge of the radius, which rarely contain a neighbour.
    """
    clustered, centroids = _assign_cells(materialize(shapes))
    candidates, shard_ids = _split_cells(clustered, shard_size, "part")
    n_shards = shard_ids.count()
    probe_plan = repartition_and_group(
        candidates, *_SHARD_KEYS, n_groups=n_shards
    ).applyInArrow(
        lambda shard: _plan_cell_probes(shard, centroids, count, thoroughness),
        "market string, start_ms bigint, shape array<double>, radius double, visits array<int>",
    )
    # Salt heavily probed cells to limit skew, replicating their candidates for each salt value ("lane").
    probes = (
        materialize(probe_plan).withColumn("cell", explode("visits")).drop("visits")
    )
    salted_probes, salts = _split_cells(probes, 16 * shard_size, "lane")

    # Both sides share the same lineage; toDF gives each distinct column references, as cogroup requires.
    cogroup_inputs = [
        df.toDF(*df.columns)
        for df in (
            salted_probes.join(shard_ids, "cell"),
            candidates.join(salts, "cell"),
        )
    ]
    left, right = (
        repartition_and_group(df, *_SHARD_KEYS, "lane", n_groups=n_shards)
        for df in cogroup_inputs
    )
    neighbours = left.cogroup(right).applyInArrow(
        lambda queries, shard: _search_shard(queries, shard, count),
        "market string, start_ms bigint, other_market string, other_start_ms bigint, distance double",
    )
    rank_window = Window.partitionBy(*_SPIKE_KEYS).orderBy(
        "distance", "other_market", "other_start_ms"
    )
    return neighbours.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= count
    )


def find_similar_shocks(
    ticks: DataFrame, count: int = 5, thoroughness: float = 0.5
) -> DataFrame:
    """For each spike, find the ``count`` spikes in other markets with the most similar surrounding price path."""
    return find_nearest_shapes(build_spike_shapes(ticks), count, thoroughness).select(
        "market",
        bar_start_timestamp("window_start"),
        "place",
        "other_market",
        timestamp_millis("other_start_ms").alias("other_window_start"),
        "distance",
    )
