"""Serving tables in an external store, accessed through a Spark connector."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from airtally.schema import TableSpec, to_ddl
from airtally.sources.tables import create_literal_df
from airtally.versions import VersionedFolder

NO_OPTIONS: Mapping[str, str] = MappingProxyType({})


class ExternalTable:
    """A table defined by a connector and its options, where ``{table}`` expands to the table name.

    A store with a ``path`` option is file-based and, like every other output, is replaced by
    committing a new version. Any other store must already contain the table and handles the
    overwrite itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        connector: str,
        options: Mapping[str, str],
    ) -> None:
        self._spark = spark
        self._spec = spec
        self._connector = connector
        resolved = {
            key: value.replace("{table}", spec.name) for key, value in options.items()
        }
        self._path = next(
            (value for key, value in resolved.items() if key.lower() == "path"), None
        )
        self._options = {
            key: value for key, value in resolved.items() if key.lower() != "path"
        }
        self._folder = (
            None if self._path is None else VersionedFolder(spark, self._path)
        )

    def read(self) -> DataFrame:
        reader = self._spark.read.format(self._connector).options(**self._options)
        if self._folder is None:
            df = reader.load()
            return df.select(
                *(df[name].cast(dtype) for name, dtype in self._spec.fields.items())
            )
        if paths := self._folder.current():
            return reader.schema(to_ddl(self._spec.fields)).load(paths)
        return create_literal_df(self._spark, (), self._spec.fields)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with a materialized ``df``, removing stale rows.

        Does nothing if ``df`` is empty.
        """
        if df.isEmpty():
            return
        if self._folder is None:
            self._save(df, "overwrite")
            return
        version = self._folder.begin()
        self._save(df, "errorifexists", self._folder.path_of(version))
        self._folder.commit(version)

    def append(self, df: DataFrame) -> None:
        """Append rows. Key-value stores like Cassandra treat this as an upsert by primary key."""
        self._save(df, "append", self._path)

    def upsert(self, changes_df: DataFrame, snapshot_df: DataFrame) -> None:
        """Upsert changes into a key-value store, or write a full snapshot to a file-based store."""
        if self._folder is None:
            self.append(changes_df)
        else:
            self.replace(snapshot_df)

    def _save(self, df: DataFrame, mode: str, path: str | None = None) -> None:
        writer = df.select(*self._spec.fields).write.format(self._connector)
        writer.options(**self._options).mode(mode).save(path)
