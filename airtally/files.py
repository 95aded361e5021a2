"""Metadata operations on any Hadoop-compatible file system."""

import posixpath

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join(directory: str, *parts: str) -> str:
    """Join parts onto a directory path or URI. An empty directory argument raises an error."""
    if not directory:
        raise ValueError("a folder is required, but none was given")
    return posixpath.join(directory, *parts)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, using the cluster's default scheme and host if omitted."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return sorted names matching a glob, or an empty list if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, join(directory, pattern))
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return a file's modification time in seconds since the Unix epoch."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def byte_count(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_input_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each of a DataFrame's input files, including empty files.

    Spark's file listing is parallelized in the JVM, so the URIs are neither transferred to Python
    nor embedded in the query plan.
    """
    spark = df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    num_slices = spark._jsc.defaultParallelism()
    uri_rdd = spark._jsc.sc().parallelize(uris, num_slices, encoder.clsTag())
    return DataFrame(
        spark._jsparkSession.createDataset(uri_rdd, encoder).toDF(), spark
    ).toDF("uri")


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, raising ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


class PathAllocator:
    """Allocate unused paths and restrict deletion to those paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        if exists(self._spark, path):
            raise FileExistsError(path)
        self._paths.add(path)
        return path

    def discard(self, path: str) -> None:
        """Recursively delete ``path`` if this instance allocated it; otherwise do nothing."""
        if path in self._paths:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    if not path:
        raise ValueError("a path is required, but none was given")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
