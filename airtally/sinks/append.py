"""An append-only Parquet sink that writes each labelled batch exactly once."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendLog:
    """A sink that writes each batch to a hidden staging folder and commits it by renaming.

    Unlike Spark's built-in file sink, it supports multiple batch and streaming writers. It requires
    a file system with atomic folder renames, such as HDFS or NFS.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def create(self) -> None:
        """Create the root folder so that readers can start before the first append."""
        files.make_dirs(self.spark, self.path)

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch atomically and idempotently: a repeated ``label`` appends nothing."""
        target_path = files.join(self.path, label)
        if files.exists(self.spark, target_path):
            log.warning(
                "%s already holds the batch %s, so nothing is appended",
                self.path,
                label,
            )
            # A retried batch of a stateful stream must still execute to commit its state.
            df.write.format("noop").mode("append").save()
            return
        staging_path = files.join(self.path, f"_pending-{uuid.uuid4().hex}")
        df.write.parquet(staging_path)
        files.rename(self.spark, staging_path, target_path)

    def read(self, label: str = "") -> DataFrame:
        """Read the batch with the given ``label``, or all batches by default."""
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(files.join(self.path, label), recursiveFileLookup=True)
