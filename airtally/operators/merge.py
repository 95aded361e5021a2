"""Last-write-wins merging of keyed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    This uses an aggregation rather than a window, so hot keys are partially aggregated before the
    shuffle and streaming DataFrames are supported.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` upserted. ``updates`` must be unique by key."""
    unchanged = target.join(updates, list(keys), "left_anti").select(*target.columns)
    return unchanged.unionByName(updates)


def changed_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updates that are new or differ from ``target``. Value comparison is null-safe."""
    values = F.struct(*(name for name in updates.columns if name not in keys)).alias(
        "values"
    )
    new = updates.select(*keys, values)
    old = target.select(*keys, values)
    return new.join(old, [*keys, "values"], "left_anti").select(*keys, "values.*")


def upsert_with_outcome(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``upsert``, with an ``outcome`` of ``inserted``, ``replaced`` or ``kept`` per row."""
    values = F.struct(*(name for name in target.columns if name not in keys))
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise("replaced")
    )
    return (
        target.select(*keys, values.alias("old"))
        .join(updates.select(*keys, values.alias("new")), list(keys), "full")
        .select(*keys, F.coalesce(new, old).alias("row"), outcome.alias("outcome"))
        .select(*keys, "row.*", "outcome")
    )


def ranking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two stacked delay tables, marking entries as ``entered``, ``stayed`` or ``dropped``."""
    old, new = F.col("old_delay"), F.col("new_delay")
    outcome = (
        F.when(old.isNull(), "entered")
        .when(new.isNull(), "dropped")
        .otherwise("stayed")
    )
    join_keys = ["dataset", "airport", "counterpart"]
    return (
        before.withColumnRenamed("delay", "old_delay")
        .join(after.withColumnRenamed("delay", "new_delay"), join_keys, "full")
        .withColumn("outcome", outcome)
    )


def latest_snapshot(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with the latest ``sent_at``, keeping the highest ``message_id`` per key."""
    max_sent_at = messages.agg(F.max("sent_at")).scalar()
    return latest_per_key(
        messages.where(F.col("sent_at") == max_sent_at), keys, ["message_id"]
    )
