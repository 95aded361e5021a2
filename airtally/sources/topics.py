"""Topics: append-only logs of text messages, backed by Parquet files or Kafka.

Both backends are read with the ``MESSAGE_FIELDS`` schema. Messages published together share their
``sent_at``, which is how a consumer identifies the rows of one snapshot, and ``message_id``
distinguishes messages with the same ``sent_at``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.schema import Fields, to_ddl
from airtally.sinks.append import AppendLog
from airtally.sources.tables import stream_table

MESSAGE_FIELDS: Fields = {
    "message_id": "bigint",
    "topic": "string",
    "sent_at": "timestamp",
    "payload": "string",
}
KAFKA_SCHEME = "kafka://"
KAFKA_PARTITION_BITS = 16


class StoredTopic:
    """A topic backed by the Parquet files at or below ``path``.

    Several topics may share the folder. ``names`` selects which to read; by default all are read.
    """

    def __init__(
        self, spark: SparkSession, path: str, names: Sequence[str] = ()
    ) -> None:
        self.names = names
        self._log = AppendLog(spark, path, to_ddl(MESSAGE_FIELDS))

    def read(self) -> DataFrame:
        return self._own(self._log.read())

    def stream(self, max_bytes: int, max_messages: int) -> DataFrame:
        """Stream from the first message. Files are read whole, so only ``max_bytes`` applies."""
        return self._own(
            stream_table(self._log.spark, self._log.path, MESSAGE_FIELDS, max_bytes)
        )

    def create(self) -> None:
        """Create the log so that consumers can subscribe before anything is published."""
        self._log.create()

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append messages atomically and idempotently: repeating a ``label`` is a no-op.

        ``payload`` is required. ``message_id`` and ``sent_at`` are preserved if present.
        """
        self._log.append(_fill_message_metadata(messages, self.names), label)

    def _own(self, messages: DataFrame) -> DataFrame:
        return (
            messages.where(F.col("topic").isin(*self.names)) if self.names else messages
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    brokers: str
    names: Sequence[str]

    def read(self) -> DataFrame:
        return from_kafka(self.spark.read.load(format="kafka", **self._subscription()))

    def stream(self, max_bytes: int, max_messages: int) -> DataFrame:
        """Stream from the earliest offset. Kafka limits by offsets, so ``max_messages`` applies."""
        options = {**self._subscription(), "maxOffsetsPerTrigger": max_messages}
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def create(self) -> None:
        """Do nothing, since Kafka topics are created by the cluster administrator."""

    def publish(self, messages: DataFrame, label: str) -> None:
        writer = to_kafka(_fill_message_metadata(messages, self.names)).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.brokers).save()

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(self.names),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


Topic = StoredTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str, *names: str) -> Topic:
    """Open a path, or ``kafka://host:port/topic``. A topic in the URI overrides ``names``."""
    if not location.startswith(KAFKA_SCHEME):
        return StoredTopic(spark, location, names)
    brokers, _, uri_topic = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not uri_topic and not names:
        raise ValueError(f"{location} names no topic")
    return KafkaTopic(spark, brokers, (uri_topic,) if uri_topic else names)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. The sink takes no timestamp, so ``sent_at`` is a header."""
    micros = F.unix_micros("sent_at").cast("string").cast("binary")
    header = F.struct(F.lit("sent_at").alias("key"), micros.alias("value"))
    return messages.select(
        "topic",
        F.col("payload").cast("binary").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Those from other producers use the Kafka timestamp."""
    header = F.get(F.filter("headers", lambda entry: entry["key"] == "sent_at"), 0)
    sent_at = F.timestamp_micros(header["value"].cast("string").try_cast("bigint"))
    return records.select(
        (F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        "topic",
        F.coalesce(sent_at, F.col("timestamp")).alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _fill_message_metadata(messages: DataFrame, names: Sequence[str]) -> DataFrame:
    if len(names) > 1:
        raise ValueError(
            f"cannot publish to several topics at once: {', '.join(names)}"
        )
    defaults: dict[str, Column] = {
        "message_id": F.monotonically_increasing_id(),
        "sent_at": F.current_timestamp(),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in messages.columns
    }
    topic = F.lit(names[0] if names else None).cast("string")
    return messages.withColumns({**missing, "topic": topic}).select(*MESSAGE_FIELDS)
