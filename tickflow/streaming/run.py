"""Source, watermark and sink management for a streaming job."""

import json
import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickflow import session, storage
from tickflow.functions.times import format_duration
from tickflow.sinks.tables import (
    KeyedTable,
    read_or_empty,
    write_batch,
    write_partitions,
)
from tickflow.sinks.topics import (
    repartition_and_sort_by_key,
    to_kafka_records,
    to_log_records,
)
from tickflow.sources.schemas import PUBLISHED_LOG_SCHEMA
from tickflow.sources.tables import (
    has_json_column,
    skip_existing_files,
    repartition_for_parsing,
    read_file_stream,
)
from tickflow.sources.topics import (
    KAFKA_PREFIX,
    Topic,
    from_kafka_records,
    parse_bootstrap_servers,
)
from tickflow.streaming.replay import (
    UNLIMITED_FILE_AGE_OPTIONS,
    CLOCK_SHIFT_MS,
    UNLIMITED_LATENESS_MS,
    EndOfInputMarker,
    IncompleteReplayError,
    OrderedFeed,
    dropped_rows,
)
from tickflow.streaming.settings import (
    Mode,
    Start,
    StreamSettings,
    get_shuffle_partition_conf,
    get_default_spark_conf,
)

logger = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame], None]


class StreamRun:
    """Runs a job's streaming queries. Register named outputs, each with its own checkpoint, then call ``wait``."""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self.spark = spark
        self.settings = settings
        self._schemas: dict[str, StructType] = {}
        # The total input size is only known for a complete file-based replay.
        self._input_bytes = (
            0 if settings.mode == Mode.REPLAY and not settings.more_input else math.inf
        )
        self._reported_drops: dict[str, int] = {}
        self._n_watermarks = 0
        self.clock_shift_ms = CLOCK_SHIFT_MS if settings.mode == Mode.REPLAY else 0
        self._begin_stage(0)

    def _begin_stage(self, stage: int) -> None:
        self._stage = stage
        self._writers: list[DataStreamWriter] = []
        self._end_marker = EndOfInputMarker(
            self.spark, f"{self.settings.checkpoint_folder}/end_of_stage_{stage}"
        )
        self._feed = OrderedFeed(
            self.spark, f"{self.settings.checkpoint_folder}/input_of_stage_{stage}"
        )
        self._takes_several_batches = bool(self.settings.max_messages_per_batch)

    def path(self, name: str) -> str:
        return f"{self.settings.output}/{name}"

    def table(self, name: str) -> DataFrame:
        """Return the current contents of an output."""
        if not storage.exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], self._schemas[name])
        return read_or_empty(self.spark, self.path(name), self._schemas[name])

    def _start(self, live_start: Start) -> Start:
        return self.settings.start or (
            live_start if self.settings.mode == Mode.LIVE else Start.EARLIEST
        )

    def _read_files(
        self,
        name: str,
        path: str,
        schema: StructType,
        start: Start,
        max_files: int | None,
    ) -> DataFrame:
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        replayed_bytes = 0
        if self.settings.mode == Mode.REPLAY:
            replayed_bytes = storage.size_in_bytes(self.spark, path)
            self._input_bytes += replayed_bytes
            if not options and replayed_bytes > self.settings.replay_batch_bytes:
                options = {"maxBytesPerTrigger": self.settings.replay_batch_bytes}
            self._takes_several_batches |= bool(options)
            options |= UNLIMITED_FILE_AGE_OPTIONS
        stream_df = read_file_stream(self.spark, path, schema, **options)
        if start == Start.LATEST:
            stream_df = skip_existing_files(
                stream_df, path, f"{self.settings.checkpoint_folder}/start_of_{name}"
            )
        return (
            repartition_for_parsing(stream_df, replayed_bytes)
            if has_json_column(schema)
            else stream_df
        )

    def _read_topic(
        self, topic: Topic, start: Start, max_files: int | None
    ) -> DataFrame:
        if not parse_bootstrap_servers(topic.location):
            return topic.select_from(
                self._read_files(
                    topic.name, topic.location, PUBLISHED_LOG_SCHEMA, start, max_files
                )
            )
        self._input_bytes = math.inf
        options = topic.kafka_options(
            Start(start).value, self.settings.max_messages_per_batch
        )
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def read_files(self, name: str, path: str, schema: StructType) -> DataFrame:
        """Read the Parquet input ``name`` as a stream."""
        return self._read_files(
            name,
            path,
            schema,
            self._start(Start.EARLIEST),
            self.settings.max_files_per_batch,
        )

    def subscribe(self, topic: Topic, live_start: Start = Start.EARLIEST) -> DataFrame:
        """Read a topic as a stream of log records."""
        return self._read_topic(
            topic, self._start(live_start), self.settings.max_files_per_batch
        )

    def read_appended(self, name: str) -> DataFrame:
        """Read one of this job's tables as input to a downstream stage, in complete micro-batches."""
        self._finish_stage(name)
        return read_file_stream(self.spark, self.path(name), self._schemas[name])

    def read_published(self, name: str, topic: str) -> DataFrame:
        """Read a topic published by this job as input to a downstream stage."""
        self._finish_stage(name)
        location = (
            KAFKA_PREFIX + self.settings.brokers
            if self.settings.brokers
            else self.path(name)
        )
        return self._read_topic(Topic(location, topic), Start.EARLIEST, max_files=None)

    def _finish_stage(self, name: str) -> None:
        """Run a bounded stage to completion so the next stage sees all of its input. Live stages run concurrently."""
        storage.make_directory(self.spark, self.path(name))
        if self.settings.mode != Mode.LIVE:
            self.wait()

    def watermarked(
        self, df: DataFrame, lateness_ms: int, closes_windows: bool = True
    ) -> DataFrame:
        """Set the watermark on ``event_ts``. Results with window-derived timestamps must go through ``real_times``.

        Replays ignore ``lateness_ms``. In other modes, messages timestamped more than ``lateness_ms`` after their arrival
        would make on-time messages late, so they are routed to ``ahead_of_time_<n>`` (one table per watermark).

        Pass ``closes_windows=False`` for outputs that do not wait for windows to close. Their state is then
        left unchanged at the end of a replay.
        """
        if self.settings.mode == Mode.REPLAY:
            return self._replayed(df, closes_windows)
        if "received_at" in df.columns:
            self._n_watermarks += 1
            is_future_dated = (
                unix_millis("event_ts") - unix_millis("received_at") > lateness_ms
            )
            self.append(
                f"ahead_of_time_{self._n_watermarks}", df.filter(is_future_dated)
            )
            df = df.filter(~is_future_dated.eqNullSafe(True))
        return df.withWatermark("event_ts", format_duration(lateness_ms))

    def _replayed(self, df: DataFrame, closes_windows: bool) -> DataFrame:
        settings = self.settings
        df = df.withColumn(
            "event_ts", timestamp_millis(unix_millis("event_ts") + self.clock_shift_ms)
        )
        lateness_ms = settings.replay_disorder_ms or UNLIMITED_LATENESS_MS
        can_sort = not settings.more_input and not settings.replay_disorder_ms
        if self._feed.is_chosen(can_sort and self._takes_several_batches):
            df = self._feed.attach(df, unix_millis("event_ts"))
            lateness_ms = 0
        if closes_windows:
            return self._end_marker.attach(df, lateness_ms)
        return df.withWatermark("event_ts", format_duration(lateness_ms))

    def in_arrival_order(self, df: DataFrame) -> DataFrame:
        """Return a stream whose ``seq`` never decreases across micro-batches, like a live topic's per-key ordering.

        Stored logs may be unordered, so a multi-batch replay waits for the complete log and sorts it first.
        """
        is_multi_batch = self._takes_several_batches or self.settings.more_input
        if self.settings.mode == Mode.REPLAY and self._feed.is_chosen(is_multi_batch):
            return self._feed.attach(df, col("seq"))
        return df

    def real_times(self, df: DataFrame) -> DataFrame:
        """Undo the replay clock shift applied by ``watermarked`` on all timestamp columns."""
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        return df.withColumns(
            {
                name: timestamp_millis(unix_millis(name) - self.clock_shift_ms)
                for name in timestamp_cols
            }
        )

    def _add(
        self,
        name: str,
        df: DataFrame,
        writer: DataStreamWriter,
        output_mode: str = "append",
    ) -> None:
        self._schemas[name] = df.schema
        self._add_query(name, writer, output_mode)
        if n_rows := self.settings.rows_to_print(name):
            console_writer = df.writeStream.format("console").options(
                numRows=n_rows, truncate=False
            )
            self._add_query(f"{name}_console", console_writer, output_mode)

    def _add_query(
        self, name: str, writer: DataStreamWriter, output_mode: str = "append"
    ) -> None:
        job_name = self.settings.output.rstrip("/").rpartition("/")[2]
        writer.option("checkpointLocation", f"{self.settings.checkpoint_folder}/{name}")
        self._writers.append(
            writer.outputMode(output_mode).queryName(f"{job_name}.{name}")
        )

    def _print(self, name: str, batch_df: DataFrame) -> None:
        """Print a micro-batch if console output is enabled, without starting a separate console query."""
        if n_rows := self.settings.rows_to_print(name):
            binary_cols = [
                column for column, dtype in batch_df.dtypes if dtype == "binary"
            ]
            decoded_cols = {
                column: make_valid_utf8(col(column).cast("string"))
                for column in binary_cols
            }
            batch_df.withColumns(decoded_cols).show(n_rows, truncate=False)

    def append(self, name: str, df: DataFrame) -> None:
        """Append each row to a Parquet table exactly once."""
        self._add(
            name, df, df.writeStream.format("parquet").option("path", self.path(name))
        )

    def side_outputs(self, **streams: DataFrame) -> list[DataFrame]:
        """Append each stream to the table of the same name and return equivalent streams for downstream use.

        Replays read the tables back so the input is parsed only once. Other modes do not wait for the writes.
        """
        for name, df in streams.items():
            self.append(name, df)
        if self.settings.mode != Mode.REPLAY:
            return list(streams.values())
        is_multi_batch = self._takes_several_batches
        self.wait()
        self._takes_several_batches = is_multi_batch
        return [
            self._read_files(
                name, self.path(name), self._schemas[name], Start.EARLIEST, None
            )
            for name in streams
        ]

    def parsed_once(self, **streams: DataFrame) -> list[DataFrame]:
        """Materialize shared inputs with ``side_outputs`` in a replay; otherwise return the streams unchanged."""
        return (
            self.side_outputs(**streams)
            if self.settings.mode == Mode.REPLAY
            else list(streams.values())
        )

    def append_batches(
        self,
        name: str,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        report: Callable[[DataFrame, int], None] = lambda batch_df, batch_id: None,
    ) -> None:
        """Like ``append``, but for outputs that process a whole micro-batch at once.

        ``transform`` converts each batch into the rows to write. ``report`` is then called with those rows and
        the batch ID, and is called again if the batch is retried after a failure.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.cached(batch_df):
                output_df = transform(batch_df)
                write_batch(output_df, self.path(name), batch_id)
                report(output_df, batch_id)
                self._print(name, output_df)

        self._add_query(name, df.writeStream.foreachBatch(process_batch))
        self._schemas[name] = transform(
            self.spark.createDataFrame([], df.schema)
        ).schema

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: list[str],
        version_cols: list[str],
        partition_col: str,
    ) -> None:
        """Upsert the running results of an aggregation into a ``KeyedTable``."""
        table = KeyedTable(self.path(name), key_cols, version_cols, partition_col)
        self._add(
            name,
            df,
            df.writeStream.foreachBatch(lambda updates_df, _: table.upsert(updates_df)),
            "update",
        )

    @property
    def _producer_options(self) -> dict[str, str]:
        """Kafka producer options. Idempotence prevents retries from duplicating or reordering messages."""
        servers = self.settings.brokers
        return {
            "kafka.bootstrap.servers": servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def publish(self, name: str, messages_df: DataFrame) -> None:
        """Publish each message to its ``topic``, in an output subfolder (exactly once) or Kafka (at least once)."""
        log_df = to_log_records(messages_df)
        if self.settings.brokers:
            writer = (
                to_kafka_records(messages_df)
                .writeStream.format("kafka")
                .options(**self._producer_options)
            )
        else:
            writer = (
                log_df.writeStream.format("parquet")
                .partitionBy("topic")
                .option("path", self.path(name))
            )
        self._add(name, log_df, writer)

    def publish_batches(
        self,
        name: str,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int, BatchWriter], None],
        schema: StructType,
    ) -> None:
        """Like ``publish``, but builds messages from a whole micro-batch and preserves per-key ordering.

        ``batch_handler`` receives each batch, its ID and a callback to invoke once with messages matching
        ``schema``. Completed batches are never reprocessed.
        """

        def send_messages(messages_df: DataFrame, batch_id: int) -> None:
            if self.settings.brokers:
                to_kafka_records(repartition_and_sort_by_key(messages_df)).write.format(
                    "kafka"
                ).options(**self._producer_options).save()
            else:
                log_df = to_log_records(messages_df, schema).withColumn(
                    "batch_id", lit(batch_id)
                )
                write_partitions(log_df, self.path(name), "topic", "batch_id")
            self._print(name, messages_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            commit_marker_path = self.path(f"{name}/_published/{batch_id}")
            if not storage.exists(self.spark, commit_marker_path):
                with storage.cached(batch_df):
                    batch_handler(
                        batch_df,
                        batch_id,
                        lambda messages_df: send_messages(messages_df, batch_id),
                    )
                storage.write_text(self.spark, commit_marker_path, "")

        self._add_query(name, df.writeStream.foreachBatch(process_batch))
        self._schemas[name] = schema

    def wait(self) -> None:
        """Run the registered queries until they terminate. If one fails, stop the others and raise its error."""
        if self._feed.writers:
            self._run_queries(self._feed.writers)
            if self.settings.more_input:
                return self._begin_stage(self._stage + 1)
            for _ in self._feed.periods():
                self._run_queries(self._writers)
        if self._end_marker.n_attached and not self.settings.more_input:
            # Drain multi-batch input first, or the marker would advance the watermark past unread rows.
            if self._takes_several_batches:
                self._run_queries(self._writers)
            self._end_marker.release()
        self._run_queries(self._writers)
        self._begin_stage(self._stage + 1)

    def _report_drops(self, query: StreamingQuery) -> None:
        """Log each micro-batch that dropped late rows and record it under ``dropped``. Any drop fails a replay."""
        for batch_id, count in dropped_rows(query).items():
            if batch_id <= self._reported_drops.get(query.name, -1):
                continue
            self._reported_drops[query.name] = batch_id
            report_json = json.dumps(
                {"query": query.name, "batch_id": batch_id, "dropped_rows": count}
            )
            storage.write_text(
                self.spark,
                self.path(f"dropped/{query.name}-{batch_id:08d}.json"),
                report_json + "\n",
            )
            logger.warning("%s", report_json)
            if self.settings.mode == Mode.REPLAY:
                raise IncompleteReplayError(
                    f"{query.name} dropped late rows in batch {batch_id}: either its replay had already been"
                    " finished, or the log is further out of order than replay_disorder_ms; replay into a new output"
                )

    def _run_queries(self, writers: list[DataStreamWriter]) -> None:
        mode = self.settings.mode
        interval = format_duration(self.settings.batch_interval_ms)
        trigger = (
            {"processingTime": interval}
            if mode == Mode.LIVE
            else {"availableNow": True}
        )
        active_queries = []
        try:
            with (
                session.defaults(
                    self.spark, get_default_spark_conf(self.spark, self.settings)
                ),
                session.temporarily(
                    self.spark,
                    get_shuffle_partition_conf(self.spark, self._input_bytes),
                ),
            ):
                for writer in writers:
                    active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                for query in list(active_queries):
                    if query.awaitTermination(1):
                        active_queries.remove(query)
                    self._report_drops(query)
        finally:
            for query in active_queries:
                query.stop()
