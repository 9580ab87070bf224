"""Idempotent writes to partitioned Parquet tables."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_millis
from pyspark.sql.types import StructType

from tickflow import storage
from tickflow.functions.times import HOUR_MS, floor_ms, utc_date
from tickflow.operators.versions import get_latest_rows
from tickflow.session import defaults

# Four writers with 32 MB row groups buffer no more than one writer with Parquet's default of 128 MB.
_SEVERAL_OPEN_FILES = {
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "parquet.block.size": str(32 * 2**20),
}


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a possibly empty Parquet table, with columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def write_and_reload(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` with ``write_partitions`` and return the full updated table."""
    write_partitions(rows, path, *partition_by)
    return read_or_empty(rows.sparkSession, path, rows.schema)


def concurrent_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent file writers so that tasks writing up to three partitions avoid a sort."""
    return defaults(spark, _SEVERAL_OPEN_FILES)


def cluster_for_write(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition ``rows`` evenly by ``order`` and sort within partitions before writing.

    Each task then writes to only one or two table partitions, large partitions are split across tasks, and
    readers can skip files using min/max statistics. Sampling the range boundaries recomputes the input's last stage.
    """
    # Break ties with a hash to avoid skew. Exclude doubles, since floating-point sums can differ on task retry.
    hash_columns = [
        name for name, dtype in rows.dtypes if dtype not in ("double", "boolean")
    ]
    return rows.repartitionByRange(*order, F.hash(*hash_columns)).sortWithinPartitions(
        *order
    )


def with_date(rows: DataFrame, timestamp: str) -> DataFrame:
    """Add the partition column ``date``: the UTC date of a timestamp column."""
    return rows.withColumn("date", utc_date(unix_millis(timestamp)))


def with_hour(rows: DataFrame, timestamp: str) -> DataFrame:
    """Add the partition column ``hour_ms``. Hourly partitions limit how much data an upsert rewrites."""
    return rows.withColumn("hour_ms", floor_ms(unix_millis(timestamp), HOUR_MS))


def write_and_reload_by_date(rows: DataFrame, path: str, timestamp: str) -> DataFrame:
    """Call ``write_and_reload``, partitioning by the UTC date of ``timestamp``. Reruns overwrite the dates they cover."""
    return write_and_reload(
        cluster_for_write(with_date(rows, timestamp), "date", timestamp), path, "date"
    ).drop("date")


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own ``batch_id`` partition. A retry overwrites the previous attempt."""
    write_partitions(rows.withColumn("batch_id", lit(batch_id)), path, "batch_id")


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps only the row with the highest ``version`` for each ``key``.

    All versions of a key must have the same value in the ``partition`` column. Upserts are idempotent and
    order-independent, so replayed or late changes are safe. Concurrent writers are not supported.
    """

    path: str
    key: Sequence[str]
    version: Sequence[str]
    partition: str

    def _partitions_of(self, rows: DataFrame) -> list[str | None]:
        """Collect distinct partition values as strings, to support dates outside Python's date range."""
        return [
            name
            for (name,) in rows.select(col(self.partition).cast("string"))
            .distinct()
            .collect()
        ]

    def _within(self, names: list[str | None]) -> Column:
        partition = col(self.partition).cast("string")
        return partition.isin(names) | (partition.isNull() & lit(None in names))

    def touched_by(self, rows: DataFrame) -> Column:
        """Build a partition pruning filter that matches the partitions present in ``rows``."""
        return self._within(self._partitions_of(rows))

    def news(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is new or stored with an older version. Only keys and versions are compared."""
        if not storage.exists(rows.sparkSession, self.path):
            return rows
        version = struct(*self.version)
        stored_versions = read_or_empty(
            rows.sparkSession, self.path, rows.schema
        ).select(*self.key, version.alias("stored"))
        joined = rows.select(*self.key, version.alias("offered")).join(
            stored_versions, list(self.key), "left"
        )
        changed_keys = joined.filter(
            col("stored").isNull() | (col("offered") > col("stored"))
        ).select(*self.key)
        return rows.join(storage.materialize(changed_keys), list(self.key), "left_semi")

    def upsert(self, changes: DataFrame) -> None:
        """Upsert ``changes``, rewriting only the affected partitions. Expects at most one row per key."""
        spark = changes.sparkSession
        if not storage.exists(spark, self.path):
            write_partitions(changes, self.path, self.partition)
            return

        def read(path: str) -> DataFrame:
            return read_or_empty(spark, path, changes.schema)

        # Partition overwrite is not atomic, so stage the new contents first. Data staged by a failed run
        # is retained and merged with the existing rows when the upsert is retried.
        staging_root = f"{self.path}/_pending/upserts"
        with storage.folder_kept_on_failure(spark, staging_root) as staging_dir:
            changes.write.parquet(f"{staging_dir}/changes")
            if not (
                affected_partitions := self._partitions_of(
                    read(f"{staging_dir}/changes")
                )
            ):
                return
            staged = spark.read.schema(changes.schema).parquet(
                staging_root, recursiveFileLookup=True
            )
            all_versions = (
                read(self.path)
                .unionByName(staged)
                .filter(self._within(affected_partitions))
            )
            get_latest_rows(all_versions, self.key, self.version).write.parquet(
                f"{staging_dir}/merged"
            )
            merged = cluster_for_write(
                read(f"{staging_dir}/merged"), self.partition, *self.version
            )
            write_partitions(merged, self.path, self.partition)
