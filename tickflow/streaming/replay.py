"""Watermark handling for replaying a stored log without dropping messages or leaving windows open.

A log that spans multiple micro-batches is first partitioned into event-time periods, so the watermark can advance
and evict state without making any message late. Otherwise, the watermark is delayed while the log is read.
In both cases, a far-future end-of-input marker then closes all windows.
"""

import math
import uuid
from collections.abc import Iterator
from functools import cached_property, reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickflow import storage
from tickflow.functions.times import DAY_MS, EARLIEST_MS, LATEST_MS, format_duration

# Spark's watermark starts at the Unix epoch, so replays shift event times by enough whole days to fall after it.
CLOCK_SHIFT_MS = (1 - EARLIEST_MS // DAY_MS) * DAY_MS
_LATEST_CLOCK_MS = LATEST_MS + CLOCK_SHIFT_MS
# A watermark delay that covers the full event-time range, and a marker timestamp that closes all windows despite it.
UNLIMITED_LATENESS_MS = _LATEST_CLOCK_MS
_END_OF_INPUT_MS = 2 * _LATEST_CLOCK_MS + 366 * DAY_MS
# By default, Spark ignores new files that are more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class IncompleteReplayError(RuntimeError):
    """Raised when a replay receives messages after their windows have closed."""


class EndOfInputMarker:
    """An additional source for replay queries that stays empty until ``release`` is called."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.n_attached = 0

    @cached_property
    def _stream(self) -> DataFrame:
        storage.make_directory(self._spark, self._folder)
        end_ts = timestamp_millis(lit(_END_OF_INPUT_MS))
        return self._spark.readStream.text(self._folder).select(
            end_ts.alias("event_ts")
        )

    def attach(self, df: DataFrame, lateness_ms: int) -> DataFrame:
        """Return ``df`` with a watermark that advances past all of its rows once the marker is released."""
        self.n_attached += 1
        with_marker_df = df.unionByName(self._stream, allowMissingColumns=True)
        watermarked_df = with_marker_df.withWatermark(
            "event_ts", format_duration(lateness_ms)
        )
        # observe() blocks predicate pushdown, so no filter can remove the marker before it advances the watermark.
        observed_df = watermarked_df.observe(
            f"replayed_input_{self.n_attached}", F.count("*").alias("rows")
        )
        return observed_df.filter(unix_millis("event_ts") != _END_OF_INPUT_MS)

    def release(self) -> None:
        storage.write_text(self._spark, f"{self._folder}/marker", "end of input\n")


class OrderedFeed:
    """Stages complete parsed logs and releases them to replay queries in order, one period at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._inputs: dict[str, StructType] = {}
        self._clocks: dict[str, Column] = {}
        self.writers: list[DataStreamWriter] = []

    def is_chosen(self, requested: bool) -> bool:
        """Return whether to use this feed. A resumed replay keeps its original choice, as its checkpoints depend on it."""
        ordered_path, unordered_path = (
            f"{self._folder}/{subdir}" for subdir in ("in_time_order", "as_read")
        )
        use_feed = (
            storage.exists(self._spark, ordered_path)
            or requested
            and not storage.exists(self._spark, unordered_path)
        )
        storage.make_directory(
            self._spark, ordered_path if use_feed else unordered_path
        )
        return use_feed

    def attach(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Return ``df`` batched in ``sort_key`` order. Rows arrive once ``writers`` have run and ``periods`` is iterated."""
        folder = f"{self._folder}/in_time_order/{len(self._inputs)}"
        self._inputs[folder], self._clocks[folder] = df.schema, sort_key
        writer = df.writeStream.format("parquet").option("path", f"{folder}/parsed")
        self.writers.append(writer.option("checkpointLocation", f"{folder}/checkpoint"))
        storage.make_directory(self._spark, f"{folder}/released")
        reader = self._spark.readStream.schema(df.schema).options(
            recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.parquet(f"{folder}/released")

    def _read(self, folder: str, table: str, **options: bool) -> DataFrame:
        return (
            self._spark.read.schema(self._inputs[folder])
            .options(**options)
            .parquet(f"{folder}/{table}")
        )

    def _timed(self, folder: str) -> DataFrame:
        return self._read(folder, "parsed").withColumn(
            "clock", self._clocks[folder].cast("double")
        )

    @cached_property
    def _into_periods(self) -> Bucketizer:
        """A bucketizer that splits rows into roughly equal-sized periods, one per micro-batch used to stage the logs."""
        commit_paths = storage.glob_paths(
            self._spark, f"{self._folder}/in_time_order/*/checkpoint/commits/[0-9]*"
        )
        n_periods = max(
            (int(path.rpartition("/")[2]) + 1 for path in commit_paths), default=1
        )
        sort_keys_df = reduce(
            DataFrame.union,
            (self._timed(folder).select("clock") for folder in self._inputs),
        )
        quantiles = sort_keys_df.approxQuantile(
            "clock", [(i + 1) / n_periods for i in range(n_periods)], 0.1 / n_periods
        )
        splits = sorted(
            {-math.inf, 0.0, *(quantile + 1 for quantile in quantiles), math.inf}
        )
        return Bucketizer(splits=splits, inputCol="clock", outputCol="period")

    def _waiting(self, folder: str) -> dict[int, str]:
        """Return an input's unreleased partition paths by period. Sort it from scratch if no earlier sort completed."""
        if not (
            completed_paths := storage.glob_paths(
                self._spark, f"{folder}/sorted/*/_SUCCESS"
            )
        ):
            attempt_path = f"{folder}/sorted/{uuid.uuid4().hex}"
            bucketed_df = self._into_periods.transform(self._timed(folder)).withColumn(
                "period", col("period").cast("int")
            )
            bucketed_df.drop("clock").hint("rebalance", "period").write.partitionBy(
                "period"
            ).parquet(attempt_path)
            completed_paths = [attempt_path]
        partition_paths = storage.glob_paths(
            self._spark, f"{completed_paths[0].removesuffix('/_SUCCESS')}/period=*"
        )
        return {int(path.rpartition("=")[2]): path for path in partition_paths}

    def periods(self) -> Iterator[int]:
        """Release and yield each pending period in order. Queries must process it before the iterator is advanced."""
        pending = {folder: self._waiting(folder) for folder in self._inputs}
        for period in sorted(set().union(*pending.values())):
            for folder, partition_paths in pending.items():
                if period in partition_paths:
                    storage.move(
                        self._spark,
                        partition_paths[period],
                        f"{folder}/released/{period}",
                    )
            yield period
        for folder in self._inputs:
            if (
                self._read(folder, "parsed").count()
                > self._read(folder, "released", recursiveFileLookup=True).count()
            ):
                raise IncompleteReplayError(
                    "the log has grown since its replay began; replay into a new output"
                )


def dropped_rows(query: StreamingQuery) -> dict[int, int]:
    """Return nonzero counts of dropped late rows by recent batch ID. Spark counts them after partial aggregation."""
    counts = {
        progress.batchId: sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        for progress in query.recentProgress
    }
    return {batch_id: count for batch_id, count in counts.items() if count}
