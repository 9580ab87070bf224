"""Message topics backed by Kafka or Parquet logs. Both are read into the columns of ``MESSAGE_LOG_SCHEMA``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get

KAFKA_PREFIX = "kafka://"
SEQ_HEADER = "seq"
# Topics are keyed by market, so a hot market skews one Kafka partition. This limit splits its read across tasks.
MESSAGES_PER_TASK = 200_000


def parse_bootstrap_servers(location: str) -> str | None:
    """Return the bootstrap servers in ``kafka://host:port[,host:port]``, or ``None`` for a non-Kafka location."""
    return (
        location.removeprefix(KAFKA_PREFIX)
        if location.startswith(KAFKA_PREFIX)
        else None
    )


@dataclass(frozen=True)
class Topic:
    """A named topic whose ``location`` is ``kafka://host:port`` or a Parquet file or directory."""

    location: str
    name: str

    def kafka_options(
        self, starting_offsets: str, max_messages: int | None = None
    ) -> dict[str, str]:
        """Build the options for Spark's Kafka source."""
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {}
        )
        return {
            "kafka.bootstrap.servers": parse_bootstrap_servers(self.location),
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
            **rate_limit_options,
        }

    def select_from(self, messages: DataFrame) -> DataFrame:
        """Filter a Parquet log to this topic. Rows with a null topic come from a single-topic log and are kept."""
        return messages.filter(
            col("topic").isNull() | (col("topic") == self.name)
        ).drop("topic")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to message log rows. ``seq`` comes from the producer's header, falling back to the offset."""
    seq_header = get(F.filter("headers", lambda header: header["key"] == SEQ_HEADER), 0)
    return records.select(
        coalesce(seq_header["value"].cast("string").try_cast("bigint"), "offset").alias(
            "seq"
        ),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("received_at"),
    )
