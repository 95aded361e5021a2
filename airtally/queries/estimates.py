"""Queries for sketch-based approximate aggregations and delay models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import models, sketches
from airtally.operators.traffic import busiest_routes
from airtally.queries import sql
from airtally.queries.data_folder import read_flight_table


def approx_route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile arrival delay per route."""
    return sketches.route_delay_percentiles(read_flight_table(spark, data_dir))


def approx_airport_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct scheduled services per origin, by year and overall."""
    return sketches.count_airport_services(read_flight_table(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all flights."""
    return busiest_routes(read_flight_table(spark, data_dir))


BUSIEST_ROUTES_SQL = f"""
    SELECT origin AS airport, dest AS airport_to, count(*) AS flights,
           sum(count(*)) OVER ()::BIGINT AS total_flights
    FROM {sql.FLIGHTS} GROUP BY 1, 2 QUALIFY 1000 * count(*) >= total_flights"""


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of arrival delay on departure delay for each carrier."""
    return models.arrival_delay_regression(read_flight_table(spark, data_dir))


ARRIVAL_DELAY_REGRESSION_SQL = f"""
    SELECT carrier, count(*) AS flights, regr_intercept(arr_delay, dep_delay) AS intercept,
           regr_slope(arr_delay, dep_delay) AS slope,
           CASE WHEN count(DISTINCT arr_delay) > 1 THEN regr_r2(arr_delay, dep_delay) END
           AS r_squared
    FROM {sql.FLIGHTS}
    WHERE carrier IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY 1 HAVING count(DISTINCT dep_delay) > 1"""


def adjusted_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's departure delay, controlling for the airports it serves."""
    return models.adjusted_carrier_delay(read_flight_table(spark, data_dir))


def predict_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-arrival probability for flights from 2008 onward, training on earlier years."""
    return models.predict_late_arrivals(
        read_flight_table(spark, data_dir), date(2008, 1, 1)
    )
