"""Stateless jobs that inspect a stream one micro-batch at a time."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.inspection import count_words, sample_topics
from airtally.sinks.append import AppendLog
from airtally.sources.lines import stream_lines
from airtally.sources.tables import is_table, stream_table
from airtally.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    RunningJob,
    get_batch_label,
    start_stream,
)
from airtally.streaming.subscriptions import subscribe


def stream_peek(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    topics: Sequence[str] = (),
    sample_size: int = 10,
    echo: bool = False,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Log a message count and a few sample messages for every batch and topic."""
    messages = subscribe(spark, source, pace, *topics)
    summarize = partial(sample_topics, sample_size=sample_size)
    return _log_batches(messages, summarize, output, checkpoint, echo, pace)


def stream_word_count(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    echo: bool = False,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Log per-batch word counts for text files or a table with a ``text`` column."""
    if is_table(source):
        text_df = stream_table(spark, source, {"text": "string"}, pace.max_bytes)
    else:
        text_df = (
            stream_lines(spark, source, pace.max_bytes).select("line_text").toDF("text")
        )
    return _log_batches(text_df, count_words, output, checkpoint, echo, pace)


def _log_batches(
    stream: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    echo: bool,
    pace: Pace,
) -> RunningJob:
    def build_summary(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return summarize(batch_df).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "*"
        )

    def write_summary(batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_df, batch_id)
        log.append(build_summary(batch_df, batch_id), label)
        if echo:
            log.read(label).show(truncate=False)

    log = AppendLog(stream.sparkSession, output, build_summary(stream, 0).schema)
    log.create()
    return RunningJob(
        [start_stream(stream, "append", write_summary, checkpoint, pace)], log.read
    )
