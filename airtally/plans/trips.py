"""Jobs that build and query the best-flight catalogue."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.schedule import isin_dates
from airtally.operators import best_flights, trips
from airtally.schema import BEST_FLIGHTS, LEG_REQUEST_FIELDS, TRIP_REQUEST_FIELDS
from airtally.session import checkpoint_dataframe
from airtally.sinks.tables import materialize
from airtally.sources.tables import read_flights, read_table


def write_partitioned_by_month(df: DataFrame, date_col: str, path: str) -> DataFrame:
    """Write ``df`` partitioned by the ``month`` of ``date_col``, with each file sorted by date."""
    monthly_df = df.withColumn("month", F.trunc(date_col, "month"))
    return materialize(
        monthly_df.sortWithinPartitions("month", date_col), path, ["month"]
    )


def filter_by_dates(df: DataFrame, date_col: str, dates: Collection[date]) -> DataFrame:
    """Filter a ``write_partitioned_by_month`` table to ``dates``, using partition pruning."""
    months = (d.replace(day=1) for d in dates)
    return df.where(isin_dates("month", months) & isin_dates(date_col, dates)).drop(
        "month"
    )


def collect_distinct_dates(df: DataFrame, date_col: str) -> set[date]:
    """Collect the distinct non-null values of a date column to the driver.

    The result size is bounded by the date range, regardless of the row count.
    """
    return {value for (value,) in df.select(date_col).dropna().distinct().collect()}


def save_catalogue(
    spark: SparkSession, flights: str, catalogue: str, years: Sequence[int] = ()
) -> DataFrame:
    """Save the best flight per route, date and AM/PM slot, partitioned by month.

    Includes all years if ``years`` is empty.
    """
    catalogue_df = best_flights.best_flights(read_flights(spark, flights, years))
    monthly_df = catalogue_df.withColumn("month", F.trunc("given_date", "month")).hint(
        "rebalance", "month"
    )
    return write_partitioned_by_month(monthly_df, "given_date", catalogue)


def answer_leg_requests(
    spark: SparkSession, catalogue: str, requests: str, output: str
) -> DataFrame:
    """Look up the best flight per requested route, date and AM/PM slot in a saved catalogue."""
    requests_df = read_table(spark, requests, LEG_REQUEST_FIELDS)
    catalogue_df = _read_catalogue(
        spark, catalogue, collect_distinct_dates(requests_df, "flight_date")
    )
    return materialize(
        best_flights.best_flight_in_slot(catalogue_df, requests_df), output
    )


def answer_trip_requests(
    spark: SparkSession, catalogue: str, requests: str, output: str
) -> DataFrame:
    """Plan each requested two-leg trip under both rules, using a saved catalogue."""
    requests_df = read_table(spark, requests, TRIP_REQUEST_FIELDS)
    dates = collect_distinct_dates(
        trips.explode_request_legs(requests_df), "given_date"
    )
    catalogue_df = _read_catalogue(spark, catalogue, dates)
    return materialize(trips.requested_trips(catalogue_df, requests_df), output)


def all_two_leg_trips(
    spark: SparkSession, flights: str, year: int, output: str, rule: str = "am_pm"
) -> DataFrame:
    """Save all best two-leg trips for a year, partitioned by the month of the first leg."""
    catalogue_df = checkpoint_dataframe(
        best_flights.best_flights(read_flights(spark, flights, [year]))
    )
    trips_df = write_partitioned_by_month(
        trips.build_two_leg_trips(catalogue_df, rule), "start_date", output
    )
    return trips_df.drop("month")


def _read_catalogue(
    spark: SparkSession, catalogue: str, dates: Collection[date]
) -> DataFrame:
    catalogue_df = read_table(spark, catalogue, BEST_FLIGHTS.fields)
    return (
        filter_by_dates(catalogue_df, "given_date", dates)
        if "month" in catalogue_df.columns
        else catalogue_df
    )
