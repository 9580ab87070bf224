"""Cluster markets by co-occurring price spikes and rank the markets that lead them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    size,
    sort_array,
)

from tickflow.functions.times import BAR_MS, MINUTE_MS, floor_ms
from tickflow.functions.values import or_zero
from tickflow.operators.bars import build_spike_bars
from tickflow.operators.graphs import connected_components, hub_pagerank
from tickflow.operators.krylov import LINKS_PER_TASK
from tickflow.operators.tiles import TilePair, Tiling, compare_markets
from tickflow.rules import SPIKE_RETURN_THRESHOLD
from tickflow.storage import materialize


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges by union-find and return the updated ``roots``, the smallest node in each node's component."""
    while np.any(roots[src] != roots[dst]):
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots


def _link_tiles(pair: TilePair, min_shared: int, one_in: int) -> pa.Table:
    """Return the linked market count and component root of each spike-minute set that has links in the tile pair."""
    markets = pa.concat_arrays([pair.left.markets, pair.right.markets]).unique().sort()
    tiles = pair.left, pair.right
    node_ids = [pc.index_in(tile.markets, markets).to_numpy() for tile in tiles]
    spikes = [np.nan_to_num(tile.values).astype(np.float32) for tile in tiles]
    set_sizes = [matrix.sum(axis=1) for matrix in spikes]
    market_counts = [tile.rows["n_alike"].to_numpy() for tile in tiles]
    n_links = np.zeros(len(markets), np.int64)
    roots = np.arange(len(markets))
    for left, right, is_diagonal_block in pair.blocks():
        n_shared = spikes[0][left] @ spikes[1][right].T
        is_linked = (n_shared >= min_shared) & (
            n_shared * (one_in + 1)
            >= np.add.outer(set_sizes[0][left], set_sizes[1][right])
        )
        rows, columns = np.nonzero(
            np.triu(is_linked, 1) if is_diagonal_block else is_linked
        )
        src = node_ids[0][left][rows]
        dst = node_ids[1][right][columns]
        np.add.at(n_links, src, market_counts[1][right][columns])
        np.add.at(n_links, dst, market_counts[0][left][rows])
        roots = _merge_components(roots, src, dst)
    return pa.table(
        {"market": markets, "n_links": n_links, "root": markets.take(roots)}
    ).filter(n_links > 0)


def _size_band(one_in: int) -> Column:
    """Bucket set sizes into bands by powers of ``one_in``. Sets two bands apart differ too much in size to link."""
    factor = max(one_in, 2)
    boundaries = lit([factor**band for band in range(1, 32) if factor**band < 2**31])
    return size(F.filter(boundaries, lambda boundary: boundary <= size("minutes")))


def shock_groups(
    ticks: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    min_shared: int = 2,
    one_in: int = 3,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Find connected components of markets that spike in the same minutes.

    Two markets are linked if they share at least ``min_shared`` spike minutes, with a Jaccard similarity of at least
    ``1 / one_in``. Markets with too few minutes skip the comparison, and identical minute sets are deduplicated
    before it. Links are counted and contracted within the task that finds them.
    """
    spike_minutes = sort_array(collect_set(floor_ms("start_ms", MINUTE_MS))).alias(
        "minutes"
    )
    markets = materialize(
        build_spike_bars(ticks, threshold).groupBy("market").agg(spike_minutes)
    )
    by_minute_set = markets.filter(size("minutes") >= min_shared).groupBy("minutes")
    minute_sets = materialize(
        by_minute_set.agg(F.min("market").alias("node"), count("*").alias("n_alike"))
    )
    tile_links = compare_markets(
        minute_sets.withColumnRenamed("node", "market").withColumn(
            "band", _size_band(one_in)
        ),
        lambda pair: _link_tiles(pair, min_shared, one_in),
        "market string, n_links bigint, root string",
        tiling,
    )
    tile_links = materialize(tile_links.withColumnRenamed("market", "node"))
    roots = connected_components(
        tile_links.filter(col("root") != col("node")).select("node", "root")
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_other"))
    grouped = markets.join(
        minute_sets.join(link_counts, "node", "left").join(roots, "node", "left"),
        "minutes",
        "left",
    ).select(
        "market",
        size("minutes").cast("bigint").alias("n_spike_minutes"),
        (or_zero("n_other") + or_zero(col("n_alike") - 1)).alias("n_links"),
        coalesce("root", "node", "market").alias("group_market"),
    )
    group_sizes = grouped.groupBy("group_market").agg(count("*").alias("group_size"))
    return grouped.join(group_sizes, "group_market").select(
        *grouped.columns, "group_size"
    )


def shock_leaders(
    ticks: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    damping: float = 0.85,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Rank markets by PageRank, where each spike links to the other markets that spiked in the same direction in
    the previous window. ``n_followed`` counts a market's incoming links, and the scores sum to 1.
    """
    # A hub ID encodes a window and a direction. Window starts are even, so the lowest bit holds the direction.
    hub_id = col("start_ms") + (col("bar_return") > 0).cast("int")
    roles = build_spike_bars(ticks, threshold).select(
        col("market").alias("node"),
        posexplode(array(hub_id, hub_id + BAR_MS)).alias("leads", "hub"),
    )
    memberships = roles.groupBy("node", "hub").agg(
        (1 - F.min("leads")).alias("sends"), F.max("leads").alias("receives")
    )
    return hub_pagerank(memberships, damping, links_per_task=links_per_task).toDF(
        "market", "n_followed", "score"
    )
