"""Spark utilities shared by the corpus operators."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from airtally import files
from airtally.llm.arrays import iter_chunk_slices
from airtally.session import configured, checkpoint_dataframe, scratch_folder

CHUNK_BYTES = 1024**2
"""Bytes of text a task processes at a time. Its working arrays are a small multiple of this."""

CHECKPOINT_TASK_BYTES = 8 * 1024**2
"""Target size when coalescing small checkpoint partitions, unless that would leave cores idle."""

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split a batch into chunks of about ``chunk_bytes`` bytes, keeping each text whole."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[chunk_slice] for chunk_slice in iter_chunk_slices(sizes, chunk_bytes))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column in chunks, producing one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return apply_in_chunks(text)


def broadcast_model[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size along with its class. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def row_key(doc_id: Column, text: Column) -> Column:
    """Build a key that distinguishes rows with null or repeated ids and sorts by id, nulls last."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def join_results(
    frame: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` on its first column and append the rest, replacing same-named columns."""
    join_col, *result_cols = results.columns
    retained_cols = (
        frame[f"`{name.replace('`', '``')}`"]
        for name in frame.drop(*result_cols).columns
    )
    joined = frame.join(results, key == results[join_col], how)
    return joined.select(*retained_cols, *(results[name] for name in result_cols))


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files.

    Checkpointing an aggregate also helps a downstream join: adaptive query execution splits a
    skewed key across tasks only if both sides of the join come directly from a shuffle.
    """
    spark = frame.sparkSession
    with freeing_shuffles(spark):
        # toDF gives the columns new expression ids, so the result can be joined to its own input.
        checkpointed = checkpoint_dataframe(frame.toDF(*frame.columns))
    size_bytes = files.byte_count(
        spark, checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    n_partitions = max(
        math.ceil(size_bytes / CHECKPOINT_TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return checkpointed.coalesce(n_partitions)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action that runs within this context."""
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        yield


@contextmanager
def scratch_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame as Parquet in the shared directory until the context exits."""
    with scratch_folder(frame.sparkSession) as path:
        frame.write.parquet(path)
        yield frame.sparkSession.read.schema(frame.schema).parquet(path)
