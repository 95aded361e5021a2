"""Helpers for starting, rate-limiting and awaiting streaming queries."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally import files
from airtally.session import configured, get_shuffle_partitions

log = logging.getLogger(__name__)

LOGGED_ROWS = 10

# Keep state that grows with days or messages off-heap in RocksDB, and checkpoint only its changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, Spark's default manager spawns ``readlink`` processes for every rename.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Pace:
    """Rate limits and trigger settings for a streaming query.

    Attributes:
        max_bytes: Maximum total file size per batch. A batch always reads at least one file.
        max_messages: Maximum number of Kafka messages per batch.
        every: Trigger interval, such as ``"5 seconds"``. If unset, the query processes all
            available data and then stops.
    """

    max_bytes: int = 16 * 1024**3
    max_messages: int = 100_000_000
    every: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's streaming queries. ``result`` reads the output written so far."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the final result, raising if any fails."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_stream(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    stream_config: Pace,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent to allow retries."""
    if not checkpoint:
        raise ValueError("a stream needs a checkpoint folder in order to resume")
    spark = df.sparkSession
    trigger = (
        {"processingTime": stream_config.every}
        if stream_config.every
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session config when it starts.
    with configured(spark, _get_state_store_settings(spark, output_mode, checkpoint)):
        return writer.start(checkpointLocation=checkpoint)


def get_batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a unique batch label that is stable across retries. Call inside ``foreachBatch``."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id:010d}"


def log_batch(result_df: DataFrame, batch_id: int) -> None:
    """Log the row count and first rows of a batch's stored or cached result at INFO level."""
    if log.isEnabledFor(logging.INFO):
        preview = "".join(
            f"\n  {' '.join(map(str, row))}" for row in result_df.take(LOGGED_ROWS)
        )
        log.info("Batch %d has %d rows%s", batch_id, result_df.count(), preview)


def _get_state_store_settings(
    spark: SparkSession, output_mode: str, checkpoint: str
) -> dict[str, str]:
    """Choose state store settings by mode: ``update`` jobs have large state, ``complete`` small."""
    defaults = LARGE_STATE_SETTINGS if output_mode == "update" else {}
    if files.qualify_uri(spark, checkpoint).startswith("file:"):
        defaults = defaults | MOUNTED_CHECKPOINT_SETTINGS
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return {
        **missing_settings,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
