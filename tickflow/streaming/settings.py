"""Run modes, settings and Spark configuration for streaming jobs."""

from dataclasses import MISSING, dataclass, field
from enum import Enum
from typing import Any

from pyspark.sql import SparkSession

from tickflow import session, storage

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 16 * 2**20
_PREVIEW_ROWS = 30


class Mode(str, Enum):
    """Controls when a job terminates and how it handles late messages.

    ``LIVE`` runs until stopped and drops messages beyond the allowed lateness. ``CATCH_UP`` runs the same
    job on the same checkpoints, but stops after the available input and leaves its windows open.
    ``REPLAY`` drops nothing and closes all windows at the end, which finalizes its checkpoints.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    REPLAY = "replay"


class Start(str, Enum):
    """The initial read position for a job with no checkpoints."""

    EARLIEST = "earliest"
    LATEST = "latest"


def _setting_field(help_text: str, default: Any = MISSING) -> Any:
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class StreamSettings:
    """Settings common to all streaming jobs."""

    output: str = _setting_field("the folder for the job's tables, topics and reports")
    checkpoints: str | None = _setting_field(
        "the folder for positions and state, if not the output's", None
    )
    mode: Mode = _setting_field(
        "run live, catch up on the present input, or replay it to the end", Mode.LIVE
    )
    start: Start | None = _setting_field(
        "where to begin, if not at the job's own default", None
    )
    brokers: str | None = _setting_field(
        "Kafka servers to publish to, instead of the output folder", None
    )
    batch_interval_ms: int = _setting_field(
        "the time from one live micro-batch to the next", 5_000
    )
    max_files_per_batch: int | None = _setting_field(
        "how many input files a micro-batch may read", None
    )
    max_messages_per_batch: int | None = _setting_field(
        "how many Kafka messages a micro-batch may read", None
    )
    replay_batch_bytes: int = _setting_field(
        "a replay sorts a larger log by time, into batches of this size", 64 * 2**30
    )
    replay_disorder_ms: int | None = _setting_field(
        "how far a replayed log may be out of order; this saves the sort, and the replay fails if it is wrong",
        None,
    )
    more_input: bool = _setting_field(
        "in a replay, leave the windows open for a later instalment", False
    )
    console_rows: int = _setting_field(
        "also print this many rows of each output's micro-batches", 0
    )
    console_output: str | None = _setting_field(
        f"the one output to print, such as parsed_tickers; {_PREVIEW_ROWS} rows of it unless --console-rows is given",
        None,
    )

    def rows_to_print(self, output_name: str) -> int:
        """Return the number of rows to print per micro-batch for the given output."""
        if self.console_output is None:
            return self.console_rows
        return (
            (self.console_rows or _PREVIEW_ROWS)
            if output_name == self.console_output
            else 0
        )

    @property
    def checkpoint_folder(self) -> str:
        return self.checkpoints or f"{self.output}/checkpoints"


def get_default_spark_conf(
    spark: SparkSession, settings: StreamSettings
) -> dict[str, str]:
    """Return the default Spark configuration for streaming queries. Values set on the session take precedence."""
    defaults = {
        # Keep state on disk instead of the heap, upload only each batch's changelog, and skip the extra
        # lookup on every write that tracking the row count requires.
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # The JVM does not JIT-compile larger methods, and normalizing a frame in one method would exceed this limit.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if {
        storage.get_filesystem_scheme(spark, path)
        for path in (settings.output, settings.checkpoint_folder)
    } == {"file"}:
        # On mounted filesystems, Spark's default checkpoint file manager spawns several processes per file rename.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    if session.is_local(spark):
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    return defaults


def get_shuffle_partition_conf(
    spark: SparkSession, input_bytes: float
) -> dict[str, str]:
    """Return a configuration that caps the shuffle partition count based on the input size, if known.

    Spark never coalesces streaming partitions, and each has a state store that must commit on every batch.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes / _INPUT_BYTES_PER_PARTITION
    )
    return {
        _SHUFFLE_PARTITIONS_KEY: str(
            int(min(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))))
        )
    }
