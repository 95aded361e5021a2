"""Queries over the source zip archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.archives import extract_records
from airtally.plans import archives
from airtally.queries.data_folder import seed_serving_table, table_path
from airtally.schema import ROUTE_ARRIVALS
from airtally.session import allocate_run_folders
from airtally.sources.archives import read_archives


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zip archives with their size, year and month."""
    run_dirs = allocate_run_folders(spark, "output")
    return archives.archive_manifest(
        spark, table_path(data_dir, "flight_archives"), **run_dirs
    )


ARCHIVE_MANIFEST_SQL = r"""
    SELECT archive_path, octet_length(file_bytes) AS byte_count,
           try_cast(regexp_extract(archive_path, '_(\d{4})_\d\d?\.zip$', 1) AS INT) AS year,
           try_cast(regexp_extract(archive_path, '_\d{4}_(\d\d?)\.zip$', 1) AS INT) AS month
    FROM flight_archives WHERE ends_with(archive_path, '.zip')"""


def unpack_csv_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each CSV member to a landing directory and return its size and digest."""
    run_dirs = allocate_run_folders(spark, "landing", "report")
    return archives.unpack_csv_archives(
        spark, table_path(data_dir, "flight_archives"), **run_dirs
    )


def clean_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite archive members as cleaned CSV and return a status report for each archive."""
    run_dirs = allocate_run_folders(spark, "output", "report")
    return archives.clean_archives(
        spark, table_path(data_dir, "flight_archives"), **run_dirs
    )


def extract_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV record in the archives, with its archive, member and record number."""
    extracted_df = extract_records(
        read_archives(spark, table_path(data_dir, "flight_archives"))
    )
    return extracted_df.where(F.isnotnull("record_no")).drop("error")


def archives_to_route_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert mean arrival delays from the archives into the route serving table and return it."""
    run_dirs = allocate_run_folders(spark, "output", "tables")
    seed_serving_table(spark, data_dir, ROUTE_ARRIVALS, run_dirs["tables"])
    archives_path = table_path(data_dir, "flight_archives")
    return archives.archives_to_route_table(spark, archives_path, **run_dirs)
