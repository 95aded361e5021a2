"""Ingestion jobs that publish to the flight topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.messages import encode_raw_lines
from airtally.schema import ONTIME_LAYOUT, RawLayout
from airtally.session import scratch_folder
from airtally.sources.lines import number_lines, stream_lines
from airtally.sources.topics import open_topic
from airtally.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    RunningJob,
    get_batch_label,
    start_stream,
)
from airtally.streaming.subscriptions import subscribe

LINE_BITS = 38
"""Low bits of a streamed line's id that hold its position in the batch. The rest hold the batch id."""


def stream_ingest(
    spark: SparkSession,
    raw: str,
    topic: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    layout: RawLayout = ONTIME_LAYOUT,
) -> RunningJob:
    """Watch a folder for raw CSV files and publish each flight as a nine-field message.

    Each message uses its line's id, which is unique across batches and stable across retries.
    """
    encode = partial(encode_raw_lines, layout=layout)
    target = open_topic(spark, topic)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark) as scratch:
            if "line_id" in batch_df.columns:
                encoded_df, id_offset = encode(batch_df), 0
            else:
                encoded_df, id_offset = (
                    number_lines(batch_df, encode, scratch),
                    batch_id << LINE_BITS,
                )
            message_id = (F.col("line_id") + id_offset).alias("message_id")
            messages = encoded_df.select(message_id, "payload").where(
                F.isnotnull("payload")
            )
            target.publish(messages, get_batch_label(batch_df, batch_id))

    lines = stream_lines(spark, raw, pace.max_bytes)
    target.create()
    return RunningJob(
        [start_stream(lines, "append", publish_batch, checkpoint, pace)], target.read
    )


def stream_drop_resent_messages(
    spark: SparkSession,
    source: str,
    topic: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Republish a topic, dropping duplicate messages caused by retries and replays.

    ``dropDuplicates`` would send every copy of a payload to one task. An aggregation deduplicates
    them before the shuffle, and a payload is new if it has been seen in this batch only. Batches
    are identified by their timestamp, which Spark preserves on retry.
    """
    new_messages = (
        subscribe(spark, source, pace)
        .where(F.col("payload") != "")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("payload")
        .agg(
            F.min("message_id").alias("message_id"),
            F.min("sent_at").alias("sent_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .where("is_new")
    )
    target = open_topic(spark, topic)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.publish(batch_df, get_batch_label(batch_df, batch_id))

    target.create()
    query = start_stream(new_messages, "update", publish_batch, checkpoint, pace)
    return RunningJob([query], target.read)
