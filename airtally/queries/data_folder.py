"""Helpers for reading the standard data directory.

Each input table is a Parquet file or directory named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally import files
from airtally.schema import (
    BEST_FLIGHTS,
    LEG_REQUEST_FIELDS,
    ROUTE_ARRIVALS,
    TRIP_REQUEST_FIELDS,
    TableSpec,
)
from airtally.sinks.tables import KeyedTable
from airtally.sources.tables import read_flights, read_table

# Maps each serving table to the input table that holds its current snapshot.
SERVING_SEED_TABLES = {
    ROUTE_ARRIVALS.name: "served_routes",
    BEST_FLIGHTS.name: "served_flights",
}


def table_path(data_dir: str, table_name: str) -> str:
    return files.join(data_dir, f"{table_name}.parquet")


def read_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flights(spark, table_path(data_dir, "flights"))


def leg_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "leg_requests"), LEG_REQUEST_FIELDS)


def trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "trip_requests"), TRIP_REQUEST_FIELDS)


def read_serving_rows(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, SERVING_SEED_TABLES[spec.name]), spec.fields
    )


def seed_serving_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, tables: str
) -> None:
    """Initialize a serving table in the ``tables`` directory from its current snapshot."""
    KeyedTable(spark, tables, spec).seed(read_serving_rows(spark, data_dir, spec))
