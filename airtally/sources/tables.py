"""Parquet inputs, always read with an explicit schema."""

import posixpath
from collections.abc import Collection, Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from airtally import files
from airtally.schema import FLIGHT_FIELDS, Fields, to_ddl
from airtally.session import get_int_setting
from airtally.versions import require_unversioned_path, resolve_current_version

LATE_FILE_DAYS_SETTING = "spark.airtally.lateFileDays"
DEFAULT_LATE_FILE_DAYS = 36_500


def is_table(path: str) -> bool:
    """Check by its suffix whether a path is a Parquet table rather than a folder of files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read a Parquet file, a folder of them, or the current version of a job's output."""
    return spark.read.schema(to_ddl(fields)).parquet(
        resolve_current_version(spark, path)
    )


def read_flights(
    spark: SparkSession, path: str, years: Collection[int] = ()
) -> DataFrame:
    """Read typed flights, optionally filtered to the given years.

    A table partitioned by year uses partition pruning. Any other table gets a date range filter
    that Parquet can check against its row group statistics.
    """
    flights = read_table(spark, path, FLIGHT_FIELDS)
    if years and "year" in flights.columns:
        flights = flights.where(F.col("year").isin(*years))
    elif years:
        in_range = F.col("flight_date").between(
            date(min(years), 1, 1), date(max(years), 12, 31)
        )
        flights = flights.where(in_range & F.year("flight_date").isin(*years))
    return flights.select(*FLIGHT_FIELDS)


def compute_table_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash a Parquet table's file metadata. The hash changes if a file is added or rewritten."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    file_hash = F.xxhash64(*(f"_metadata.{field}" for field in metadata_fields))
    scan = read_table(spark, path, {"unread": "int"})
    digest = (
        scan.select(file_hash.alias("file"))
        .distinct()
        .agg(F.bit_xor("file"))
        .first()[0]
    )
    return f"{(digest or 0) % 2**64:016x}"


def file_stream(spark: SparkSession, max_bytes: int) -> DataStreamReader:
    """Create a recursive file stream reader that takes about ``max_bytes`` per batch, oldest first.

    By default, Spark silently skips a late-arriving file whose timestamp is more than a week old.
    This reader skips none, at the cost of tracking every file name. If a feed's timestamps have a
    known maximum lag in days, set ``LATE_FILE_DAYS_SETTING`` to bound that memory usage.
    """
    max_age_days = get_int_setting(
        spark, LATE_FILE_DAYS_SETTING, DEFAULT_LATE_FILE_DAYS
    )
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_bytes,
        maxFileAge=f"{max_age_days}d",
    )


def stream_table(
    spark: SparkSession, path: str, fields: Fields, max_bytes: int
) -> DataFrame:
    """Stream existing and new Parquet files at or below ``path``."""
    require_unversioned_path(spark, path)
    if files.is_file(spark, path):
        # A file stream accepts a folder or a glob, but not the path of a single file.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return file_stream(spark, max_bytes).schema(to_ddl(fields)).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], fields: Fields
) -> DataFrame:
    """Create a DataFrame of job arguments, such as a watch list, embedded in the query plan."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(fields)}
    return spark.createDataFrame(pa.table(columns), to_ddl(fields))
