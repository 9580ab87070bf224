"""Exact pairwise market comparison without materializing a row per pair.

Markets are hash-partitioned into tiles. Each tile is shuffled once per tile it is compared with, so tiles are as large
as a task can hold. One task per tile pair compares them using blocked matrix multiplication and returns only
reduced results, such as each market's top matches.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
)

from tickflow.operators.python_tasks import repartition_and_group
from tickflow.storage import materialize


@dataclass(frozen=True)
class Tiling:
    """Limits on markets per tile, cells (markets x minutes) per tile, and markets per matrix multiplication block."""

    tile_markets: int = 32_768
    tile_cells: int = 16_000_000
    block_markets: int = 512


class Tile:
    """A tile's ``rows`` sorted by market, and its ``values`` as a markets x minutes matrix with NaN for missing data."""

    def __init__(self, rows: pa.Table, minutes: pa.Array):
        self.rows = rows.sort_by("market")
        self.markets = self.rows["market"].combine_chunks()
        market_minutes = self.rows["minutes"].combine_chunks()
        self.values = np.full((len(rows), len(minutes)), np.nan)
        cell_indices = (
            market_minutes.value_parent_indices().to_numpy(),
            pc.index_in(market_minutes.flatten(), minutes).to_numpy(),
        )
        self.values[cell_indices] = (
            pc.list_flatten(self.rows["values"]).to_numpy()
            if "values" in rows.column_names
            else 1
        )


class TilePair:
    """Two tiles aligned on the same minutes. A diagonal pair compares a tile with itself."""

    def __init__(self, rows: pa.Table, block_markets: int):
        self._block_markets = block_markets
        self.is_diagonal = rows["left"][0] == rows["right"][0]
        minutes = pc.list_flatten(rows["minutes"]).unique().sort()
        is_left = pc.equal(rows["tile"], rows["left"])
        self.left = Tile(rows.filter(is_left), minutes)
        self.right = (
            self.left
            if self.is_diagonal
            else Tile(rows.filter(pc.invert(is_left)), minutes)
        )

    def blocks(self) -> Iterator[tuple[slice, slice, bool]]:
        """Yield ``(left_slice, right_slice, is_diagonal)`` once per unordered pair of blocks, in market order."""
        size = self._block_markets
        for left in range(0, len(self.left.markets), size):
            for right in range(
                left if self.is_diagonal else 0, len(self.right.markets), size
            ):
                yield slice(left, left + size), slice(
                    right, right + size
                ), self.is_diagonal and left == right


def _tiles_per_band(series: DataFrame, tiling: Tiling) -> list[int]:
    """Compute tile counts per band so that each tile fits in a task and there are enough pairs to use all cores."""
    cells = series.select("band", posexplode("minutes").alias("position", "minute"))
    band_stats = (
        cells.groupBy("band")
        .agg(count_if(col("position") == 0), approx_count_distinct("minute"))
        .collect()
    )
    tiles_for_parallelism = math.isqrt(
        2 * series.sparkSession.sparkContext.defaultParallelism - 1
    )
    tile_counts = [0] * max((band + 1 for band, _, _ in band_stats), default=0)
    total_markets = sum(n for _, n, _ in band_stats)
    for band, n_markets, n_minutes in band_stats:
        tiles_per_market = max(1 / tiling.tile_markets, n_minutes / tiling.tile_cells)
        tile_counts[band] = max(
            math.ceil(n_markets * tiles_per_market),
            round(tiles_for_parallelism * n_markets / total_markets),
        )
    return tile_counts


def compare_markets(
    series: DataFrame,
    compare: Callable[[TilePair], pa.Table],
    schema: str,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Apply ``compare`` to each unordered pair of tiles in the same or adjacent bands, including self-pairs.

    ``series`` has one row per ``market`` with its ``minutes`` and optional ``values``, which default to 1. Markets are
    compared only if their ``band``, a small zero-based index, differs by at most one.
    """
    series = materialize(series)
    tile_counts = _tiles_per_band(series, tiling)
    first_tile_ids = lit(list(accumulate([0, 0, *tile_counts, 0])))

    def get_first_tile(band_offset: int) -> Column:
        return get(first_tile_ids, col("band") + (band_offset + 1))

    tiled = series.withColumn(
        "tile",
        get_first_tile(0)
        + pmod(F.hash("market"), get_first_tile(1) - get_first_tile(0)),
    )
    replicated = tiled.withColumn(
        "partner", explode(sequence(get_first_tile(-1), get_first_tile(2) - 1))
    )
    paired = replicated.withColumns(
        {"left": least("tile", "partner"), "right": greatest("tile", "partner")}
    )

    def compare_unless_empty(rows: pa.Table) -> pa.Table:
        pair = TilePair(rows, tiling.block_markets)
        return (
            compare(pair)
            if len(pair.left.markets) and len(pair.right.markets)
            else pa.table({})
        )

    by_tile_pair = repartition_and_group(
        paired, "left", "right", n_groups=math.comb(sum(tile_counts) + 1, 2)
    )
    return by_tile_pair.applyInArrow(compare_unless_empty, schema)
