"""Micro-batch summaries of a stream, and totals over a log of those summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.ranking import nest_ranking, top_k


def sample_topics(messages: DataFrame, sample_size: int) -> DataFrame:
    """Count ``messages`` per topic, and collect the first ``sample_size`` as ``sample``."""
    normalized = messages.fillna({"topic": ""})
    first_messages = top_k(normalized, ["message_id"], sample_size, per=["topic"])
    samples = nest_ranking(first_messages, "topic", ["message_id", "payload"], "sample")
    return (
        normalized.groupBy("topic")
        .agg(F.count("*").alias("messages"))
        .join(samples, "topic")
    )


def topic_totals(log: DataFrame) -> DataFrame:
    """Return each topic's total message count and the IDs sampled from its latest batch."""
    return log.groupBy("topic").agg(
        F.sum("messages").alias("messages"),
        F.max_by("sample.message_id", "batch_id").alias("sample_ids"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Split ``text`` on spaces and line feeds and count each token, including empty strings."""
    # Splitting on a single literal character avoids the regex engine.
    words = F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")
    return (
        texts.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def word_totals(log: DataFrame) -> DataFrame:
    """Sum each word's occurrences across all batches."""
    return log.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
