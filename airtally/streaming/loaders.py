"""Streaming jobs that sync the serving tables from their result topics.

Given a ``connector`` and its ``options``, a job also syncs the table to that external store
and reads its result from there.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.merge import latest_per_key, latest_snapshot
from airtally.operators.messages import decode_results
from airtally.schema import TableSpec, get_serving_spec
from airtally.session import cached
from airtally.sinks.external import NO_OPTIONS, ExternalTable
from airtally.sinks.tables import KeyedTable
from airtally.streaming.runner import AVAILABLE_NOW, Pace, RunningJob, start_stream
from airtally.streaming.subscriptions import subscribe


def stream_load_updates(
    spark: SparkSession,
    table: str,
    source: str,
    tables: str,
    checkpoint: str,
    optional: Sequence[str] = (),
    connector: str = "",
    options: Mapping[str, str] = NO_OPTIONS,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Upsert the most recently sent row per key from a table's topic, regardless of arrival order."""
    spec = get_serving_spec(table)
    target_table = KeyedTable(spark, tables, spec)
    external_table = (
        ExternalTable(spark, spec, connector, options) if connector else None
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = target_table.upsert(batch_df)
        if external_table and changed_df is not None:
            external_table.upsert(changed_df, target_table.read())

    messages_df = decode_results(subscribe(spark, source, pace, table), spec, optional)
    latest_df = latest_per_key(messages_df, list(spec.keys), ["sent_at", "message_id"])
    query = start_stream(latest_df, "update", process_batch, checkpoint, pace)
    return RunningJob([query], (external_table or target_table).read)


def stream_load_snapshots(
    spark: SparkSession,
    table: str,
    source: str,
    tables: str,
    checkpoint: str,
    connector: str = "",
    options: Mapping[str, str] = NO_OPTIONS,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Replace a ranking table with its topic's latest snapshot, removing rows no longer ranked.

    A snapshot is the set of messages sharing a ``sent_at``. Stored rows retain their message
    metadata, so a snapshot can span multiple batches and older snapshots are ignored.
    """
    spec = get_serving_spec(table)
    values_with_metadata = {
        **spec.values,
        "sent_at": "timestamp",
        "message_id": "bigint",
    }
    target_table = KeyedTable(
        spark, tables, TableSpec(table, spec.keys, values_with_metadata)
    )
    external_table = (
        ExternalTable(spark, spec, connector, options) if connector else None
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.isEmpty():
                return
            snapshot_df = latest_snapshot(
                target_table.read().unionByName(batch_df), list(spec.keys)
            )
            stored_df = target_table.replace(snapshot_df)
        if external_table and stored_df is not None:
            external_table.replace(stored_df)

    messages_df = decode_results(subscribe(spark, source, pace, table), spec)
    query = start_stream(messages_df, "append", process_batch, checkpoint, pace)
    return RunningJob([query], (external_table or KeyedTable(spark, tables, spec)).read)
