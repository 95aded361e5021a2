"""Queries that match travel requests to flights and plan two-leg trips."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import best_flights, delays, trips
from airtally.plans import trips as trip_jobs
from airtally.queries import sql
from airtally.queries.data_folder import (
    read_flight_table,
    leg_requests,
    table_path,
    trip_requests,
)
from airtally.session import allocate_run_folders

_ROUTE_DATE_JOIN_CONDITION = (
    "airport_from = origin AND airport_to = dest AND given_date = flight_date"
)


def lookup_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay of each requested route."""
    mean_delays = delays.ROUTE_ARRIVAL.means(read_flight_table(spark, data_dir))
    return delays.lookup_route_delays(mean_delays, leg_requests(spark, data_dir))


REQUESTED_ROUTE_DELAYS_SQL = f"""
    SELECT DISTINCT request_id, airport, airport_to, arr_delay
    FROM leg_requests JOIN ({sql.means_per_origin(sql.FLIGHTS, "airport_to", "arr_delay")})
      ON airport = trim(origin, ' ') AND airport_to = trim(dest, ' ')"""


def best_flight_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best flight for each requested route and date, at any time of day."""
    candidates = best_flights.candidate_flights(read_flight_table(spark, data_dir))
    matches = best_flights.best_flight_of_day(candidates, leg_requests(spark, data_dir))
    return matches.drop(*best_flights.DAY_KEY)


BEST_FLIGHT_OF_DAY_SQL = f"""
    SELECT DISTINCT request_id, best.am_or_pm, carrier, flight_num, departure_time, arr_delay
    FROM leg_requests JOIN {sql.best_flight_catalogue(sql.FLIGHTS, per_half_day=False)} best ON {_ROUTE_DATE_JOIN_CONDITION}"""


def best_flight_in_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the best flight per requested route, date and AM/PM slot in a saved catalogue."""
    folders = allocate_run_folders(spark, "catalogue")
    catalogue = trip_jobs.save_catalogue(
        spark, table_path(data_dir, "flights"), **folders
    )
    return best_flights.best_flight_in_slot(catalogue, leg_requests(spark, data_dir))


BEST_FLIGHT_IN_SLOT_SQL = f"""
    SELECT DISTINCT request_id, carrier, flight_num, departure_time, arr_delay
    FROM leg_requests asked JOIN {sql.best_flight_catalogue(sql.FLIGHTS)} best
      ON {_ROUTE_DATE_JOIN_CONDITION} AND best.am_or_pm = asked.am_or_pm"""


def select_requested_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights that match a requested route, date and AM/PM slot."""
    return best_flights.select_legs(
        read_flight_table(spark, data_dir), leg_requests(spark, data_dir)
    )


FLIGHTS_ON_REQUESTED_LEGS_SQL = f"""
    SELECT origin, dest, flight_date, am_or_pm, carrier, flight_num, departure_time, arr_delay
    FROM {sql.with_time_slots(sql.FLIGHTS)}
    SEMI JOIN leg_requests USING (origin, dest, flight_date, am_or_pm)"""


def all_two_leg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all best two-leg trips of 2008: an AM flight, then a PM flight two days later."""
    folders = allocate_run_folders(spark, "output")
    return trip_jobs.all_two_leg_trips(
        spark, table_path(data_dir, "flights"), 2008, **folders
    )


ALL_TWO_LEG_TRIPS_SQL = f"""
    WITH best AS (SELECT * FROM {sql.best_flight_catalogue(sql.FLIGHTS)} WHERE year(given_date) = 2008)
    SELECT a.airport_from AS origin, a.airport_to AS stopover, b.airport_to AS dest,
           a.given_date AS start_date, {sql.TRIP_COLUMNS}
    FROM best a JOIN best b ON b.airport_from = a.airport_to AND b.given_date = a.given_date + 2
    WHERE {sql.AM_THEN_PM}"""


def requested_two_leg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trip for each request under both rules: AM then PM, and any time of day."""
    candidates = best_flights.candidate_flights(read_flight_table(spark, data_dir))
    return trips.requested_trips(candidates, trip_requests(spark, data_dir))


REQUESTED_TWO_LEG_TRIPS_SQL = f"""
    SELECT *, 'am_pm' AS trip_rule
    FROM {sql.requested_trips(sql.best_flight_catalogue(sql.FLIGHTS), sql.AM_THEN_PM)}
    UNION ALL SELECT *, 'any'
    FROM {sql.requested_trips(sql.best_flight_catalogue(sql.FLIGHTS, per_half_day=False))}"""


def unanswered_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched trip requests with the reason for each."""
    candidates = best_flights.candidate_flights(read_flight_table(spark, data_dir))
    return trips.find_unanswered_requests(candidates, trip_requests(spark, data_dir))


UNANSWERED_TRIP_REQUESTS_SQL = f"""
    WITH flown AS {sql.best_flight_catalogue(sql.FLIGHTS, per_half_day=False)}
    SELECT DISTINCT request_id,
           CASE WHEN ({sql.VALID_AIRPORTS_FILTER} AND length(stopover) = 3) IS NOT TRUE
                     OR start_date IS NULL THEN 'incomplete'
                WHEN a.given_date IS NULL AND b.given_date IS NULL THEN 'no_legs'
                WHEN a.given_date IS NULL THEN 'no_first_leg' ELSE 'no_second_leg' END AS reason
    FROM trip_requests
    LEFT JOIN flown a ON a.airport_from = origin AND a.airport_to = stopover
                     AND a.given_date = start_date
    LEFT JOIN flown b ON b.airport_from = stopover AND b.airport_to = dest
                     AND b.given_date = start_date + 2
    WHERE a.given_date IS NULL OR b.given_date IS NULL"""


def best_stopover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stopover with the lowest total delay for each requested origin and destination."""
    candidates = best_flights.candidate_flights(read_flight_table(spark, data_dir))
    return trips.find_best_stopover(candidates, trip_requests(spark, data_dir))


BEST_STOPOVER_SQL = f"""
    WITH best AS {sql.best_flight_catalogue(sql.FLIGHTS)}, outbound AS MATERIALIZED (
        SELECT request_id, dest, airport_to AS stopover, start_date + 2 AS onward_date, arr_delay
        FROM (SELECT DISTINCT request_id, origin, dest, start_date FROM trip_requests)
        JOIN best ON airport_from = origin AND given_date = start_date AND am_or_pm = 'AM'
        WHERE airport_to NOT IN (origin, dest)
    )
    SELECT request_id, stopover, outbound.arr_delay + best.arr_delay AS total_delay,
           count(*) OVER (PARTITION BY request_id) AS options
    FROM outbound JOIN best ON airport_from = stopover AND airport_to = dest
                           AND given_date = onward_date AND am_or_pm = 'PM'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total_delay, stopover) = 1"""
