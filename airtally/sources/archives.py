"""Readers for zip archives in a folder tree or in a Parquet table of delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import files
from airtally.sources.lines import relative_name
from airtally.sources.tables import is_table, read_table

ARCHIVE_SUFFIX = ".zip"
ARCHIVE_PERIOD_PATTERN = r"_([0-9]{4})_([0-9]{1,2})\.zip\z"

MIN_SHARE_BYTES = 1024**2
TASKS_PER_CORE = 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each zip archive's ``archive_path`` and ``content``, distributed across the cluster.

    For a folder, the content is the file's URI, which the task opens itself, so archive size is
    unlimited and no file content is shuffled. An archive above the target bytes per task gets one
    row per split, indexed by ``share`` out of ``shares``, so that tasks can divide its members.

    For a table, the content is the file's bytes. The table is repartitioned only if it has fewer
    partitions than there are cores.
    """
    archives = _scan(spark, path)
    cores = spark.sparkContext.defaultParallelism
    if is_table(path):
        archives = archives.withColumns({"share": F.lit(0), "shares": F.lit(1)})
        return (
            archives.repartition(cores)
            if archives.rdd.getNumPartitions() < cores
            else archives
        )

    total_bytes, archive_count = (
        archives.agg(F.sum("byte_count"), F.count("*")).fillna(0).first()
    )
    split_bytes = max(total_bytes / (TASKS_PER_CORE * cores), MIN_SHARE_BYTES)
    num_tasks = min(
        TASKS_PER_CORE * cores, archive_count + int(total_bytes / split_bytes) + 1
    )
    return (
        archives.withColumn(
            "shares", (F.floor(F.col("byte_count") / split_bytes) + 1).cast("int")
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .repartitionById(
            num_tasks, F.pmod(F.hash("archive_path"), F.lit(num_tasks)) + F.col("share")
        )
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List each zip archive's size and the year and month in its name, without opening it."""
    return _scan(spark, path).select(
        "archive_path",
        "byte_count",
        F.regexp_extract("archive_path", ARCHIVE_PERIOD_PATTERN, 1)
        .try_cast("int")
        .alias("year"),
        F.regexp_extract("archive_path", ARCHIVE_PERIOD_PATTERN, 2)
        .try_cast("int")
        .alias("month"),
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no archive folder at {path}")
    files_df = _scan_table(spark, path) if is_table(path) else _scan_folder(spark, path)
    return files_df.where(F.col("archive_path").endswith(ARCHIVE_SUFFIX))


def _scan_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(
        spark, path, {"archive_path": "string", "file_bytes": "binary"}
    ).select(
        "archive_path",
        F.col("file_bytes").alias("content"),
        F.octet_length("file_bytes").cast("bigint").alias("byte_count"),
    )


def _scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    scan = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
    )
    file_sizes = scan.select(F.col("_metadata.file_path").alias("uri"), "length")
    # Spark lists zero-byte files but reads no rows from them. Keep them: they are failed deliveries.
    listed_files = files.list_input_uris(scan).withColumn("length", F.lit(0))
    return (
        file_sizes.union(listed_files)
        .groupBy(relative_name(spark, F.col("uri"), folder).alias("archive_path"))
        .agg(F.min("uri").alias("content"), F.max("length").alias("byte_count"))
    )
