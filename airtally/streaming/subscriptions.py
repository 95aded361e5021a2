"""Read topics as rate-limited streams, starting from the earliest message."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.messages import decode_valid_flights, filter_by_origin
from airtally.sources.topics import open_topic
from airtally.streaming.runner import Pace


def subscribe(
    spark: SparkSession, source: str, stream_config: Pace, *topic_names: str
) -> DataFrame:
    """Stream messages from ``source``, restricted to ``topic_names`` if any are given."""
    return open_topic(spark, source, *topic_names).stream(
        stream_config.max_bytes, stream_config.max_messages
    )


def read_flight_stream(
    spark: SparkSession, source: str, stream_config: Pace, origins: Collection[str] = ()
) -> DataFrame:
    """Stream valid, typed flight records from a topic, each with its message's ``sent_at``.

    If ``origins`` is non-empty, flights from other airports are filtered out before decoding.
    """
    messages_df = subscribe(spark, source, stream_config)
    return decode_valid_flights(
        filter_by_origin(messages_df, origins) if origins else messages_df
    )
