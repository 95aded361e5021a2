"""Incremental updates of yearly carrier delays as raw files arrive."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.delays import DelayMeasure
from airtally.operators.raw import parse_flights
from airtally.schema import ONTIME_LAYOUT, RawLayout, TableSpec
from airtally.session import checkpoint_dataframe
from airtally.sinks.tables import KeyedTable
from airtally.sources.lines import list_files, read_listed_lines

MAX_FILES_PER_RUN = 10_000

# A single row marks a file as loaded and stores its totals, so both are committed atomically.
LOADED_FILES = TableSpec(
    "loaded_files",
    keys={"file_name": "string"},
    values={
        "totals": "array<struct<carrier: string, year: int, flights: bigint, ticks: double>>"
    },
)
CARRIER_YEARS = TableSpec(
    "carrier_year_arrival",
    keys={"carrier": "string", "year": "int"},
    values={"flights": "bigint", "files": "bigint", "arr_delay": "double"},
)

_FILE_ARRIVAL = DelayMeasure(
    "arr_delay", {key: key for key in ("file_name", "carrier", "year")}
)


def update_carrier_delays(
    spark: SparkSession,
    raw: str,
    tables: str,
    runs: int = 1,
    layout: RawLayout = ONTIME_LAYOUT,
) -> DataFrame:
    """Update each carrier's yearly mean arrival delay from unprocessed raw files.

    The backlog is split into ``runs`` separately committed batches, or more if it is very large,
    so an interruption loses at most one batch. The input is listed once, and no file is read or
    counted twice.
    """
    loaded_files_table = KeyedTable(spark, tables, LOADED_FILES)
    new_files = checkpoint_dataframe(
        list_files(spark, raw).join(loaded_files_table.read(), "file_name", "left_anti")
    )
    file_count = new_files.count()
    pending_files = new_files
    batch_size = min(math.ceil(max(file_count, 1) / max(runs, 1)), MAX_FILES_PER_RUN)
    for _ in range(0, file_count, batch_size):
        batch = checkpoint_dataframe(
            pending_files.orderBy("file_name").limit(batch_size)
        )
        totals = _aggregate_file_totals(read_listed_lines(spark, raw, batch), layout)
        # Also record files with no valid flights, or they would be reprocessed on every run.
        loaded_files_table.upsert(batch.join(totals, "file_name", "left"))
        pending_files = new_files.where(
            F.col("file_name") > batch.agg(F.max("file_name")).scalar()
        )

    yearly_table = KeyedTable(spark, tables, CARRIER_YEARS)
    yearly_table.replace(_compute_yearly_means(loaded_files_table.read()))
    return yearly_table.read()


def _aggregate_file_totals(lines: DataFrame, layout: RawLayout) -> DataFrame:
    flights = parse_flights(lines, layout).withColumn("year", F.year("flight_date"))
    return (
        _FILE_ARRIVAL.totals(flights)
        .groupBy("file_name")
        .agg(
            F.collect_list(F.struct("carrier", "year", "flights", "ticks")).alias(
                "totals"
            )
        )
    )


def _compute_yearly_means(file_totals: DataFrame) -> DataFrame:
    totals = (
        file_totals.select(F.inline("totals"))
        .groupBy("carrier", "year")
        .agg(
            F.sum("flights").alias("flights"),
            F.count("*").alias("files"),
            F.sum("ticks").alias("ticks"),
        )
    )
    return _FILE_ARRIVAL.means_of_totals(totals)
