"""File access for Python tasks, which cannot use the JVM's Hadoop file systems."""

import sys
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import unquote, urlsplit

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Serialize this module's code with task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop S3A settings to their PyArrow option names.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


@dataclass(frozen=True)
class TaskFileSystem:
    """Provides PyArrow file systems configured with the session's S3 endpoint and credentials."""

    s3_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        options = {
            arrow_key: hadoop_conf.get(f"fs.s3a.{hadoop_key}")
            for hadoop_key, arrow_key in _S3_OPTIONS.items()
        }
        return cls({arrow_key: value for arrow_key, value in options.items() if value})

    def locate(self, uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Resolve a fully qualified, percent-encoded URI to a file system and path."""
        parsed_uri = urlsplit(uri)
        if parsed_uri.scheme in ("s3", "s3a"):
            return pyarrow.fs.S3FileSystem(
                **self.s3_options
            ), parsed_uri.netloc + unquote(parsed_uri.path)
        return pyarrow.fs.FileSystem.from_uri(uri)
