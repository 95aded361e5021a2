"""Session defaults, the shared working folder, and caching and checkpointing helpers."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airtally import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. The master and its resources come from ``spark-submit`` or ``settings``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("airtally").config(map=options).getOrCreate()


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot coalesce, as in stateful streams.

    Uses the session setting. If it is unset in local mode, uses one partition per core, not 200.
    """
    setting = "spark.sql.shuffle.partitions"
    if _is_local_mode(spark) and spark.conf.get(setting, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(setting))


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors and make it the checkpoint directory if unset.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local mode falls back to a
    temporary folder, which is deleted when the process exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="airtally-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def allocate_run_folders(spark: SparkSession, *names: str) -> dict[str, str]:
    """Map each name to a path under a unique run folder on shared storage."""
    run_folder = _unique_folder_path(spark)
    return {name: files.join(run_folder, name) for name in names}


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path on shared storage and delete it on exit."""
    allocator = files.PathAllocator(spark)
    path = allocator.claim(_unique_folder_path(spark))
    try:
        yield path
    finally:
        allocator.discard(path)


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def run_in_parallel(
    spark: SparkSession, job: Callable[[str], DataFrame], names: Iterable[str]
) -> dict[str, DataFrame]:
    """Run ``job`` concurrently for each name, so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several outputs and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _unique_folder_path(spark: SparkSession) -> str:
    return files.join(shared_folder(spark), "airtally", uuid.uuid4().hex)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
