"""Identify superseded output versions for retention cleanup."""

from pyspark.sql import DataFrame, SparkSession

from airtally import files
from airtally.sinks.tables import materialize
from airtally.sources.tables import create_literal_df
from airtally.versions import VersionedFolder


def list_superseded_versions(
    spark: SparkSession, folder: str, output: str, hours: float = 24.0
) -> DataFrame:
    """List the versions of an output or keyed table that were superseded at least ``hours`` ago.

    Nothing is deleted, since jobs never remove another run's output. A retention policy can safely
    delete each listed ``marker`` and then its ``path``.
    """
    versions = VersionedFolder(spark, folder)
    superseded = (
        (versions.path_of(v), versions.marker_of(v))
        for v in versions.superseded(3600 * hours)
    )
    rows = (
        (path, marker, files.byte_count(spark, path)) for path, marker in superseded
    )
    fields = {"path": "string", "marker": "string", "byte_count": "bigint"}
    return materialize(create_literal_df(spark, rows, fields), output)
