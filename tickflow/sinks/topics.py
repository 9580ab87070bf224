"""Record formatting, partitioning and offset assignment for Parquet logs and Kafka topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, struct, when
from pyspark.sql.types import StructType

from tickflow.functions.values import or_zero
from tickflow.operators.blocks import with_prefix_sum
from tickflow.sources.schemas import PUBLISHED_LOG_SCHEMA
from tickflow.sources.topics import SEQ_HEADER

NEXT_OFFSETS_SCHEMA = "topic_partition int, next_offset bigint"


def to_log_records(
    messages: DataFrame, schema: StructType = PUBLISHED_LOG_SCHEMA
) -> DataFrame:
    """Cast messages to the Parquet log schema, ready to be partitioned by ``topic``."""
    return messages.select(*(col(field.name).cast(field.dataType) for field in schema))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Multiple tasks publish a high-volume market in parallel, so its offsets may not follow arrival order. A header
    carries ``seq`` instead, avoiding a shuffle that would route the entire market through one task.
    """
    seq_header = struct(
        lit(SEQ_HEADER).alias("key"),
        col("seq").cast("string").cast("binary").alias("value"),
    )
    return messages.select(
        "topic",
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        array(seq_header).alias("headers"),
    )


def _key_hash() -> Column:
    """Hash the message key's bytes, falling back to ``seq`` to distribute messages with null keys."""
    return when(col("msg_key").isNull(), F.hash("seq")).otherwise(F.hash("msg_key"))


def repartition_and_sort_by_key(messages: DataFrame) -> DataFrame:
    """Repartition by key and sort each partition by ``seq``, since brokers only guarantee ordering per producer."""
    return messages.repartition(_key_hash()).sortWithinPartitions("seq")


def with_topic_partition(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``topic_partition`` by hash partitioning on the message key."""
    return messages.withColumn(
        "topic_partition", pmod(_key_hash(), lit(num_partitions))
    )


def with_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Assign ``topic_offset`` in ``seq`` order, starting at each partition's ``next_offset`` in ``offsets`` (default 0).

    A distributed prefix sum lets multiple tasks number a hot partition in parallel.
    """
    numbered = with_prefix_sum(
        messages.withColumn("one", lit(1)),
        ["topic_partition"],
        "seq",
        "one",
        "n_before",
    )
    offset = (or_zero("next_offset") + col("n_before")).alias("topic_offset")
    return numbered.join(offsets, "topic_partition", "left").select(
        *messages.columns, offset
    )


def compute_next_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute each partition's ``next_offset`` after appending ``messages``."""
    increments = messages.select("topic_partition", lit(1).alias("next_offset"))
    return (
        offsets.unionByName(increments)
        .groupBy("topic_partition")
        .agg(F.sum("next_offset").alias("next_offset"))
    )
