"""Broadcast and salted joins for handling data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from airtally.session import get_int_setting, get_shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.airtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2

HOT_KEY_ROWS_SETTING = "spark.airtally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

MAX_HOT_KEYS_SETTING = "spark.airtally.maxHotKeys"
DEFAULT_MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame and return whether its estimated size is within the broadcast threshold."""
    return _fits_size_limit(df, tasks=1)


def fits_hash_tables(df: DataFrame) -> bool:
    """Return whether the average size per shuffle partition is within the broadcast threshold."""
    return _fits_size_limit(df, get_shuffle_partitions(df.sparkSession))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits; a larger one uses a regular shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``left``, which may be skewed, to ``right``, which has few rows per key.

    Each hot key is salted by ``salt_by`` across a number of tasks proportional to its row count,
    and only the hot keys' rows in ``right`` are replicated for each salt value. Keys beyond the
    hot key limit join unsalted, so the result always matches a plain join.
    """
    keys, spark = list(keys), left.sparkSession
    rows_per_task = get_int_setting(spark, HOT_KEY_ROWS_SETTING, DEFAULT_HOT_KEY_ROWS)
    hot_keys = F.broadcast(
        left.groupBy(keys)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("tasks"))
        .where(F.col("tasks") > 1)
        .orderBy(F.desc("tasks"), *keys)
        .limit(get_int_setting(spark, MAX_HOT_KEYS_SETTING, DEFAULT_MAX_HOT_KEYS))
    )
    tasks = F.coalesce("tasks", F.lit(1))
    salted = (
        left.withColumn("salt", F.xxhash64(salt_by))
        .join(hot_keys, keys, "left")
        .withColumn("salt", F.pmod("salt", tasks))
    )
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), tasks - 1))
    )
    return (
        salted.drop("tasks")
        .join(replicated.drop("tasks"), [*keys, "salt"], how)
        .drop("salt")
    )


def lookup_requests(
    requests: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate requests, which must have a ``request_id``, and join them to a lookup table.

    ``source`` is the lookup table, first reduced to one row per key if ``aggregate`` is given. A
    small request table is broadcast, and also used to filter out unrequested keys before the
    aggregation. A large one uses a salted join against the full lookup table.
    """
    keys = list(keys)
    can_broadcast = fits_broadcast(requests)
    if aggregate and can_broadcast:
        source = source.join(F.broadcast(requests.select(keys)), keys, "left_semi")
    lookup_table = aggregate(source) if aggregate else source
    if can_broadcast:
        return F.broadcast(requests.distinct()).join(lookup_table, keys)
    return salted_join(requests.distinct(), lookup_table, keys, F.col("request_id"))


def _fits_size_limit(df: DataFrame, tasks: int) -> bool:
    threshold = get_int_setting(
        df.sparkSession, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
    )
    row_bytes = _estimate_bytes(F.struct(*df.columns), df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= tasks * threshold


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes within a Spark row."""
    match dtype:
        case StringType() | BinaryType():
            return 16 + F.coalesce(F.octet_length(value), F.lit(0))
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
                F.lit(16),
            )
        case ArrayType():
            sizes = F.transform(
                value, lambda element: _estimate_bytes(element, dtype.elementType)
            )
            return F.coalesce(
                F.aggregate(sizes, F.lit(24), lambda acc, x: acc + x), F.lit(8)
            )
    return F.lit(8)
