"""Parquet tables that are fully overwritten or upserted by key."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally import files
from airtally.operators.merge import changed_rows, latest_per_key, upsert
from airtally.schema import TableSpec, to_ddl
from airtally.versions import FULL, PATCH, ROLLUP, VersionedFolder

MAX_DELTA_VERSIONS = 16
"""Number of delta versions that a keyed table accumulates before compaction."""


def materialize(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as the new version of ``path``, even if it is empty, and read it back."""
    spark = df.sparkSession
    folder = VersionedFolder(spark, path)
    version = folder.begin()
    df.write.partitionBy(*partition_by).parquet(folder.path_of(version))
    folder.commit(version)
    return (
        spark.read.schema(df.schema)
        .parquet(folder.path_of(version))
        .select(*df.columns)
    )


def materialize_by_outcome(
    df: DataFrame,
    outcome: Column,
    path: str,
    names: Sequence[str],
    partition_by: Sequence[str],
) -> dict[str, DataFrame]:
    """Like ``materialize``, but split rows into ``path/<outcome>`` for all ``names`` in one pass."""
    spark, outputs = df.sparkSession, {}
    allocator = files.PathAllocator(spark)
    staging_path = allocator.claim(files.join(path, f"_pending-{uuid.uuid4().hex}"))
    labeled_df = df.withColumn("outcome", outcome)
    labeled_df.write.partitionBy("outcome", *partition_by).parquet(staging_path)
    for name in names:
        folder = VersionedFolder(spark, files.join(path, name))
        version = folder.begin()
        partition_path = files.join(staging_path, f"outcome={name}")
        files.make_dirs(spark, partition_path)
        files.make_dirs(spark, files.join(path, name))
        files.rename(spark, partition_path, folder.path_of(version))
        folder.commit(version)
        outputs[name] = spark.read.schema(df.schema).parquet(folder.path_of(version))
    allocator.discard(staging_path)
    return outputs


class SnapshotTable:
    """A table that is always overwritten in full. Empty writes are ignored."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return bool(self._folder.current())

    def read(self) -> DataFrame:
        """Read the current snapshot, isolated from later writes. An unwritten table is empty."""
        return self._scan(*self._folder.current())

    def replace(self, df: DataFrame) -> DataFrame | None:
        """Overwrite the table and return the written rows. Do nothing if ``df`` is empty."""
        return self._write(df, FULL)

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, version_type: str) -> DataFrame | None:
        # Check for emptiness on the written files, so that the rows are computed only once.
        version = self._folder.begin(version_type)
        path = self._folder.path_of(version)
        df.select(*self._schema.names).write.parquet(path)
        written_df = self._scan(path)
        if written_df.isEmpty():
            self._folder.discard(version)
            return None
        self._folder.commit(version)
        return written_df


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key, stored under its name in the folder ``tables``.

    An upsert writes only the changed rows, so its cost scales with batch size, not table size.
    Readers merge the few uncompacted deltas, and filters on key columns are still pushed down.
    Files are sorted by any date columns in the key, so a date filter skips most Parquet pages.
    """

    def __init__(self, spark: SparkSession, tables: str, spec: TableSpec) -> None:
        super().__init__(
            spark,
            files.join(tables, spec.name),
            StructType.fromDDL(to_ddl(spec.fields)),
        )
        self._keys = list(spec.keys)
        self._dates = [name for name, dtype in spec.keys.items() if dtype == "date"]

    def read(self) -> DataFrame:
        paths = self._folder.current()
        if len(paths) <= 1:
            return self._scan(*paths)
        return upsert(self._scan(paths[0]), self._merged(paths[1:]), self._keys)

    def seed(self, df: DataFrame) -> None:
        """Initialize a table that has never been written, even if ``df`` is empty."""
        if not self.exists():
            materialize(self._by_date(df.select(*self._schema.names)), self._path)

    def upsert(self, df: DataFrame) -> DataFrame | None:
        """Insert or replace rows, which must be unique by key, and return the written rows.

        Do nothing if ``df`` is empty. The table is not read, which suits frequent micro-batches.
        """
        version_count = len(self._folder.current())
        written_df = self._write(self._by_date(df), PATCH if version_count else FULL)
        if written_df is not None and version_count >= MAX_DELTA_VERSIONS:
            self._compact()
        return written_df

    def merge(self, df: DataFrame) -> None:
        """Upsert only new or changed rows, so that a rerun adds no data."""
        df = df.select(*self._schema.names)
        self.upsert(changed_rows(self.read(), df, self._keys) if self.exists() else df)

    def _compact(self) -> None:
        """Compact the deltas into one, or into the base version once they reach half its size."""
        base_path, *delta_paths = self._folder.current()
        delta_bytes = sum(files.byte_count(self._spark, path) for path in delta_paths)
        if 2 * delta_bytes < files.byte_count(self._spark, base_path):
            self._write(self._by_date(self._merged(delta_paths)), ROLLUP)
        else:
            self._write(self._by_date(self.read()), FULL)

    def _merged(self, delta_paths: Sequence[str]) -> DataFrame:
        if len(delta_paths) == 1:
            return self._scan(*delta_paths)
        deltas = (
            self._scan(path).withColumn("no", F.lit(n))
            for n, path in enumerate(delta_paths)
        )
        return latest_per_key(reduce(DataFrame.union, deltas), self._keys, ["no"]).drop(
            "no"
        )

    def _by_date(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._dates) if self._dates else df
