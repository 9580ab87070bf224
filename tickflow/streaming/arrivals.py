"""Streaming jobs that process messages in arrival order rather than event-time order.

Spark's stateful operators would route all of a hot market's messages through a single task. These jobs instead scan
each micro-batch in blocks and persist a small state table for the next one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, when
from pyspark.sql.types import StructType

from tickflow import storage
from tickflow.functions.json_values import to_json_object, with_json_object
from tickflow.operators import provisional
from tickflow.operators.bars import bar_start_timestamp
from tickflow.operators.blocks import with_prefix_sum
from tickflow.operators.messages import key_as_string
from tickflow.rules import BAR_LATENESS_MS, SPIKE_RETURN_THRESHOLD
from tickflow.sinks.tables import read_or_empty, write_batch, write_partitions
from tickflow.sinks.topics import (
    NEXT_OFFSETS_SCHEMA,
    compute_next_offsets,
    with_offsets,
    with_topic_partition,
)
from tickflow.sources.schemas import (
    INTEGER,
    NUMBER,
    PARTITIONED_LOG_SCHEMA,
    PROVISIONAL_TOPIC,
    PUBLISHED_LOG_SCHEMA,
    TEXT,
    build_schema,
)
from tickflow.sources.topics import Topic
from tickflow.streaming.inputs import read_priced_tick_stream
from tickflow.streaming.replay import IncompleteReplayError
from tickflow.streaming.run import BatchWriter, StreamRun
from tickflow.streaming.settings import Mode

STATE_CHANGE_SCHEMA = build_schema(
    market=TEXT,
    start_ms=INTEGER,
    revision=INTEGER,
    old_state=TEXT,
    new_state=TEXT,
    running_return=NUMBER,
)


@dataclass(frozen=True)
class _MicroBatchState:
    """State table passed between micro-batches. Once it is non-empty, every batch must write at least one row.

    Batches alternate between two partitions, so a retried batch still reads the previous batch's state intact.
    """

    run: StreamRun
    name: str
    columns: str

    @property
    def _path(self) -> str:
        return f"{self.run.settings.checkpoint_folder}/carried_by_{self.name}"

    def into(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        spark = batch_df.sparkSession
        schema = StructType.fromDDL(f"{self.columns}, turn int")
        storage.make_directory(spark, self._path)
        return (
            read_or_empty(spark, self._path, schema)
            .filter(col("turn") == (batch_id - 1) % 2)
            .drop("turn")
        )

    def leave(self, state_df: DataFrame, batch_id: int) -> None:
        write_partitions(
            state_df.withColumn("turn", lit(batch_id % 2)), self._path, "turn"
        )


def _republish(
    run: StreamRun, name: str, topic: Topic, stream: DataFrame, partitions: int
) -> None:
    offset_state = _MicroBatchState(run, name, NEXT_OFFSETS_SCHEMA)

    def publish_batch(batch_df: DataFrame, batch_id: int, send: BatchWriter) -> None:
        if run.settings.brokers:
            send(batch_df)
            return
        messages = with_topic_partition(batch_df, partitions)
        offsets = offset_state.into(batch_df, batch_id)
        offset_state.leave(compute_next_offsets(messages, offsets), batch_id)
        send(with_offsets(messages, offsets))

    topic_messages = stream.withColumn("topic", lit(topic.name))
    run.publish_batches(
        name,
        run.in_arrival_order(topic_messages),
        publish_batch,
        PARTITIONED_LOG_SCHEMA,
    )


def publish_in_order(
    run: StreamRun, tickers: Topic, candles: Topic, partitions: int = 16
) -> None:
    """Republish both topics byte for byte, so that each market's offsets follow arrival order.

    The ``tickers`` and ``candles`` outputs assign offsets within each partition, and ``partitions`` must never change
    between runs. On Kafka, the topic's own partitions and offsets are used instead.
    """
    topics = {"tickers": tickers, "candles": candles}
    streams = {name: run.subscribe(topic) for name, topic in topics.items()}
    for name, topic in topics.items():
        _republish(run, name, topic, streams[name], partitions)
    run.wait()


def get_message_positions(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset and 1-based position within its key, ordered by offset only."""
    with_sizes = messages.withColumns(
        {"value_bytes": octet_length("msg_value").cast("bigint"), "one": lit(1)}
    )
    with_counts = with_prefix_sum(
        with_sizes,
        ["topic", "topic_partition", "msg_key"],
        "topic_offset",
        "one",
        "n_before",
    )
    key_position = when(col("msg_key").isNotNull(), col("n_before") + 1).alias(
        "key_position"
    )
    market_key = key_as_string().alias("market_key")
    return with_counts.select(
        "topic",
        "seq",
        market_key,
        "value_bytes",
        "topic_partition",
        "topic_offset",
        key_position,
    )


def _encode_state_changes(changes: DataFrame) -> DataFrame:
    return changes.select(
        lit(PROVISIONAL_TOPIC).alias("topic"),
        "seq",
        col("market").alias("msg_key"),
        to_json_object(*STATE_CHANGE_SCHEMA.names).alias("msg_value"),
        "received_at",
    )


def decode_state_changes(messages: DataFrame) -> DataFrame:
    """Decode published provisional spikes and retractions into typed rows."""
    decoded = with_json_object(
        messages, "msg_value", STATE_CHANGE_SCHEMA, "change"
    ).select("seq", "received_at", "change.*")
    return decoded.select(
        "seq",
        "received_at",
        "market",
        bar_start_timestamp("window_start"),
        *STATE_CHANGE_SCHEMA.names[2:],
    )


def announce_provisional_spikes(
    run: StreamRun,
    tickers: Topic,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    lateness_ms: int = BAR_LATENESS_MS,
) -> None:
    """Publish a spike to ``state_changes`` as soon as a tick triggers it, and retract it if a later tick reverses it.

    A window's state is evicted once the stream is ``lateness_ms`` past its end; its subsequent ticks go to
    ``late_ticks``. A replay retains one state row for every window unless ``replay_disorder_ms`` is set.
    """
    is_replay = run.settings.mode == Mode.REPLAY
    allowed_lateness_ms = run.settings.replay_disorder_ms if is_replay else lateness_ms
    window_state = _MicroBatchState(
        run, "state_changes", provisional.OPEN_WINDOWS_SCHEMA
    )

    def publish_batch(batch_df: DataFrame, batch_id: int, send: BatchWriter) -> None:
        windows = window_state.into(batch_df, batch_id)
        is_closed = provisional.is_closed(windows, allowed_lateness_ms)
        if not batch_df.filter(is_closed).isEmpty():
            if is_replay:
                raise IncompleteReplayError(
                    "the log is further out of order than replay_disorder_ms"
                )
            write_batch(batch_df.filter(is_closed), run.path("late_ticks"), batch_id)
        ticks = batch_df.filter(~is_closed)
        windows = windows.filter(~is_closed)
        with storage.cached(
            provisional.state_changes(ticks, windows, threshold)
        ) as changes:
            send(_encode_state_changes(changes))
            window_state.leave(
                provisional.update_windows(windows, ticks, changes), batch_id
            )

    ticks = provisional.with_window_start(
        read_priced_tick_stream(run, tickers).drop("event_ts")
    )
    run.publish_batches(
        "state_changes",
        run.in_arrival_order(ticks),
        publish_batch,
        PUBLISHED_LOG_SCHEMA,
    )
    run.wait()
