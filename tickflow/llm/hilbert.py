"""Shard documents by Hilbert curve clustering on multiple metadata columns.

Rows that are close on the curve are close in every dimension, so each shard has a small bounding box, and
a reader that filters on any of the columns can skip most files.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tickflow.functions.values import all_of
from tickflow.llm.arrays import from_lists
from tickflow.llm.frames import (
    make_batch_udf,
    with_row_key,
    store,
    restore_input_columns,
)
from tickflow.storage import release

_RESULT_SCHEMA = "curve_index long, shard int, slot long"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, with ``bits`` bits per coordinate.

    Uses the method of Skilling, "Programming the Hilbert Curve" (2004): undo each level's reflections and
    axis swaps, interleave the bits, and decode them as a Gray code.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_bits)
            axis ^= swap_bits
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _add_running_totals(df: DataFrame, *order_by: str) -> tuple[DataFrame, int]:
    """Add a zero-based ``rank`` and the sum of preceding weights as ``before``. Also return the total weight.

    Rows are range-partitioned, and only per-partition totals are collected to compute each partition's offsets.
    """
    ranged = store(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    totals = sorted(
        ranged.groupBy("range")
        .agg(count("*").alias("n"), F.sum("weight").alias("weight"))
        .collect()
    )
    ranks = accumulate((total.n for total in totals), initial=0)
    weights = list(accumulate((total.weight for total in totals), initial=0))
    offsets = pa.table(
        {
            "range": [total.range for total in totals],
            "first_rank": list(ranks)[:-1],
            "first_weight": weights[:-1],
        },
        pa.schema(
            {"range": pa.int32(), "first_rank": pa.int64(), "first_weight": pa.int64()}
        ),
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = ranged.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "range"
    ).select(
        *df.columns,
        (col("first_rank") + count("*").over(cumulative_window) - 1).alias("rank"),
        (
            col("first_weight")
            + F.sum("weight").over(cumulative_window)
            - col("weight")
        ).alias("before"),
    )
    ranked = store(ranked)
    release(ranged)
    return ranked, weights[-1]


def _bucket_index(value_expr: str, n_buckets: int, total: int) -> Column:
    """Map a value to one of ``n_buckets`` equal-width buckets spanning ``total``, using exact arithmetic."""
    return expr(
        f"cast(cast({value_expr} as decimal(20, 0)) * {n_buckets} div {max(total, 1)} as int)"
    )


def _quantise_axes(points: DataFrame, axes: list[str], bits: int) -> list[Column]:
    """Bucket each axis into order-preserving cells with equal row counts, as far as ties allow."""
    grouped = points.groupingSets([[axis] for axis in axes], *axes)
    value_counts = grouped.agg(grouping_id().alias("which"), count("*").alias("weight"))
    ranked, total_weight = _add_running_totals(value_counts, "which", *axes)
    bucket = _bucket_index("2 * before + weight", len(axes) << bits, 2 * total_weight)
    boundaries = ranked.groupBy((bucket % 2**bits).alias("cell")).agg(
        *(F.min(axis).alias(axis) for axis in axes)
    )
    boundaries = sorted(boundaries.collect(), key=lambda boundary: -boundary.cell)
    release(ranked)

    def quantise_axis(axis: str) -> Column:
        cell = when(col(axis).isNull(), 0)
        for boundary in boundaries:
            if boundary[axis] is not None:
                cell = cell.when(col(axis) >= lit(boundary[axis]), boundary.cell)
        return cell.otherwise(0)

    return [quantise_axis(axis) for axis in axes]


def _compute_curve_indexes(cells: pa.ListArray, bits: int) -> list[np.ndarray]:
    return [hilbert_index(from_lists(cells)[0].reshape(len(cells), -1), bits)]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    bits: int = 6,
) -> DataFrame:
    """Sort documents along a Hilbert curve over ``dimensions`` and split them into ``n_shards`` contiguous shards.

    Each dimension, of any sortable type, is quantised by its exact quantiles into ``2 ** bits`` cells. Adds the
    columns ``curve_index``, ``shard`` and ``slot``, the gapless position in the shard. Row counts differ by at
    most one. If ``weight`` names a column of sizes, each shard's sum is within one row's weight of the mean instead.

    Null dimension values sort first, and null or negative weights count as zero. Rows in a cell are ordered by
    ``doc_id``, nulls last, and may be split across shards, so neither skewed values nor duplicates unbalance the
    shards. Each duplicate row gets its own slot. Text is not inspected. Existing columns with the output names are
    replaced, and empty input gives an empty result.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "sharding needs at least one shard, and between 1 and 63 bits over all dimensions"
        )
    keyed_docs = with_row_key(docs, _RESULT_SCHEMA)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    row_weight = greatest(col("doc")[weight], lit(0)) if weight else lit(1)
    coordinates = [col("doc")[name].alias(axis) for name, axis in zip(dimensions, axes)]
    points = store(
        keyed_docs.select("row", row_weight.cast("long").alias("weight"), *coordinates)
    )

    hilbert_udf = make_batch_udf(
        "index long", partial(_compute_curve_indexes, bits=bits)
    )
    curve_index = hilbert_udf(array(*_quantise_axes(points, axes, bits)))[
        "index"
    ].alias("curve_index")
    ranked, total_weight = _add_running_totals(
        points.select("row", "weight", curve_index), "curve_index", "row"
    )
    release(points)
    sharded = ranked.withColumn(
        "shard",
        least(_bucket_index("before", n_shards, total_weight), lit(n_shards - 1)),
    )
    shard_offsets = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    results = struct(
        "curve_index", "shard", (col("rank") - col("first_rank")).alias("slot")
    )
    return restore_input_columns(
        keyed_docs.join(sharded.join(broadcast(shard_offsets), "shard"), "row"), results
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, with sorted files and min/max statistics per shard."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(f"{folder}/shards")
    written_df = sharded.sparkSession.read.schema(sharded.schema).parquet(
        f"{folder}/shards"
    )
    bounds = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    written_df.groupBy("shard").agg(*bounds).write.parquet(f"{folder}/boxes")
    sharded.limit(0).write.parquet(f"{folder}/columns")


def find_shards_in_bounds(
    spark: SparkSession, folder: str, **bounds: tuple
) -> list[int]:
    """Return the shards whose min/max statistics overlap the ``(low, high)`` bounds of every named dimension."""
    shard_stats = spark.read.parquet(f"{folder}/boxes")
    for name, (low, high) in bounds.items():
        shard_stats = shard_stats.filter(
            (col(name)["low"] <= high) & (col(name)["high"] >= low)
        )
    return sorted(row.shard for row in shard_stats.select("shard").collect())


def read_within_bounds(spark: SparkSession, folder: str, **bounds: tuple) -> DataFrame:
    """Read the rows within each named dimension's ``(low, high)`` bounds, pruning shards that cannot match."""
    df = spark.read.schema(spark.read.parquet(f"{folder}/columns").schema).parquet(
        f"{folder}/shards"
    )
    predicates = [col(name).between(low, high) for name, (low, high) in bounds.items()]
    return df.filter(
        all_of(
            col("shard").isin(find_shards_in_bounds(spark, folder, **bounds)),
            *predicates,
        )
    )
