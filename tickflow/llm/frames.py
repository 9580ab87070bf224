"""Spark helpers shared by the operators: row keys, materialization and vectorized Arrow UDFs."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickflow.llm.arrays import changes, list_offsets, lengths_to_offsets, run_offsets
from tickflow.session import defaults
from tickflow.storage import materialize

SLICE_BYTES = 2**19
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

BatchCompute = Callable[..., Sequence[np.ndarray | pa.Array]]
Data, Built = TypeVar("Data"), TypeVar("Built")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with defaults(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def field_names(schema_ddl: str) -> list[str]:
    return StructType.fromDDL(schema_ddl).names


def with_row_key(docs: DataFrame, result_ddl: str) -> DataFrame:
    """Pack the columns not in ``result_ddl`` into a ``doc`` struct and add a unique ``row`` key in ``doc_id`` order.

    ``row`` is the ``doc_id`` if that column is unique and non-null. Otherwise a surrogate key is generated once and
    materialized, with null ids last and ties broken by a hash of the text.
    """
    df = docs.drop(*field_names(result_ddl)).select(struct("*").alias("doc"))
    doc_id = col("doc.doc_id")
    invalid_ids = (
        docs.groupBy("doc_id")
        .count()
        .where(col("doc_id").isNull() | (col("count") > 1))
    )
    if invalid_ids.count() == 0:
        return df.withColumn("row", doc_id.cast("long"))
    sort_columns = doc_id.asc_nulls_last(), xxhash64("doc.text")
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return store(sorted_df.withColumn("row", monotonically_increasing_id()))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is under ``limit``."""
    boundaries = run_offsets(changes(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, boundaries, boundaries[1:])


def get_row_sizes(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list."""
    if pa.types.is_list(column.type):
        return np.diff(list_offsets(column))
    return pc.binary_length(column).fill_null(0).to_numpy()


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of one column to keep intermediate NumPy arrays small."""
    for batch in batches:
        for row_slice in slice_by_size(get_row_sizes(batch[column]), limit):
            yield batch[row_slice]


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a getter for ``build(data)``, which each worker caches across tasks."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def make_task_udf(
    result_ddl: str, init: Callable[[], BatchCompute], limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Like ``make_batch_udf``, but call ``init`` once per task to get the compute function."""
    schema = StructType.fromDDL(result_ddl)
    result_type = to_arrow_type(schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = init()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_size(get_row_sizes(columns[0]), limit):
                results = compute(*(column[row_slice] for column in columns))
                yield pa.StructArray.from_arrays(results, names=schema.names).cast(
                    result_type
                )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each pushed-down filter.
    udf = arrow_udf(evaluate, schema).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def make_batch_udf(
    result_ddl: str, compute: BatchCompute, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the schema ``result_ddl``.

    ``compute`` takes Arrow slices of the input columns and returns one array per output field. Slices are sized so
    that the first column holds about ``limit`` bytes or elements.
    """
    return make_task_udf(result_ddl, lambda: compute, limit)


def with_struct_fields(docs: DataFrame, result_ddl: str, results: Column) -> DataFrame:
    """Add the fields of the ``results`` struct as columns, replacing existing columns named in ``result_ddl``."""
    base_df = docs.drop(*field_names(result_ddl))
    return base_df.select(struct("*").alias("doc"), results.alias("new")).select(
        "doc.*", "new.*"
    )


def restore_input_columns(df: DataFrame, results: Column) -> DataFrame:
    """Unpack the input columns from the ``doc`` struct (see ``with_row_key``) and append the fields of ``results``."""
    return df.select("doc", results.alias("new")).select("doc.*", "new.*")
