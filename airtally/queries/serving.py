"""Queries that populate the serving tables from the flight table and return the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import serving
from airtally.queries import sql
from airtally.queries.data_folder import seed_serving_table, table_path
from airtally.schema import BEST_FLIGHTS, ROUTE_ARRIVALS
from airtally.session import allocate_run_folders

_SERVED_ORIGIN_FLIGHTS = f"""(
    SELECT * FROM {sql.FLIGHTS} WHERE origin IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO'))"""


def _rankings_sql(flights: str) -> str:
    return f"""
        SELECT 'airport_carrier_departure' AS dataset, airport, carrier AS counterpart,
               dep_delay AS delay
        FROM ({sql.top_per_origin(flights, "carrier")})
        UNION ALL SELECT 'airport_airport_departure', airport, airport_to, dep_delay
        FROM ({sql.top_per_origin(flights, "airport_to")})"""


def serve_top_carriers_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean departure delay per served origin."""
    folders = allocate_run_folders(spark, "means", "tables")
    return serving.serve_top_carriers_from(
        spark, table_path(data_dir, "flights"), **folders
    )


TOP_CARRIERS_FROM_SQL = sql.top_per_origin(_SERVED_ORIGIN_FLIGHTS, "carrier")


def serve_top_destinations_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten destinations with the lowest mean departure delay per served origin."""
    folders = allocate_run_folders(spark, "means", "tables")
    return serving.serve_top_destinations_from(
        spark, table_path(data_dir, "flights"), **folders
    )


TOP_DESTINATIONS_FROM_SQL = sql.top_per_origin(_SERVED_ORIGIN_FLIGHTS, "airport_to")


def serve_route_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the mean arrival delay of each served route and return the serving table."""
    folders = allocate_run_folders(spark, "means", "tables")
    seed_serving_table(spark, data_dir, ROUTE_ARRIVALS, folders["tables"])
    return serving.serve_route_arrival_delay(
        spark, table_path(data_dir, "flights"), **folders
    )


SERVED_ROUTE_DELAYS_SQL = sql.upsert(
    "served_routes",
    f"""SELECT * FROM ({sql.means_per_origin(sql.FLIGHTS, "airport_to", "arr_delay")})
        WHERE airport || '-' || airport_to
              IN ('CMI-ORD', 'IND-CMH', 'DFW-IAH', 'LAX-SFO', 'JFK-LAX', 'ATL-PHX')""",
    "airport, airport_to",
)


def serve_best_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best flight of the day for each leg of the served trips."""
    folders = allocate_run_folders(spark, "catalogue", "tables")
    return serving.serve_best_trips(spark, table_path(data_dir, "flights"), **folders)


BEST_TRIP_LEGS_SQL = f"""
    WITH trips(trip_no, stops, start_date) AS (VALUES
        (1, ['CMI', 'ORD', 'LAX'], DATE '2008-03-04'),
        (2, ['JAX', 'DFW', 'CRP'], DATE '2008-09-09'),
        (3, ['SLC', 'BFL', 'LAX'], DATE '2008-04-01'),
        (4, ['LAX', 'SFO', 'PHX'], DATE '2008-07-12'),
        (5, ['DFW', 'ORD', 'DFW'], DATE '2008-06-10'),
        (6, ['LAX', 'ORD', 'JFK'], DATE '2008-01-01'))
    SELECT trip_no, leg_no, best.*
    FROM (SELECT *, unnest([1, 2]) AS leg_no FROM trips)
    JOIN {sql.best_flight_catalogue(sql.FLIGHTS, per_half_day=False)} best
      ON airport_from = stops[leg_no] AND airport_to = stops[leg_no + 1]
     AND given_date = start_date + 2 * (leg_no - 1)"""


def refresh_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three delay serving tables for all airports and return their rows."""
    folders = allocate_run_folders(spark, "tables", "exports")
    return serving.refresh_serving_tables(
        spark, table_path(data_dir, "flights"), **folders
    )


DELAY_TABLES_SQL = f"""
    {_rankings_sql(sql.FLIGHTS)}
    UNION ALL SELECT 'airport_airport_arrival', *
    FROM ({sql.means_per_origin(sql.FLIGHTS, "airport_to", "arr_delay")})"""


def replace_external_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace pre-2008 rankings in a Parquet store with all-time rankings and return the diff."""
    flights, (path,) = (
        table_path(data_dir, "flights"),
        allocate_run_folders(spark, "{table}").values(),
    )
    serving.replace_external_rankings(
        spark, flights, "parquet", {"path": path}, date(2008, 1, 1)
    )
    return serving.replace_external_rankings(spark, flights, "parquet", {"path": path})


RANKING_CHANGES_SQL = f"""
    SELECT dataset, airport, counterpart, old.delay AS old_delay, new.delay AS new_delay,
           CASE WHEN old.delay IS NULL THEN 'entered' WHEN new.delay IS NULL THEN 'dropped'
                ELSE 'stayed' END AS outcome
    FROM ({_rankings_sql(f"(SELECT * FROM {sql.FLIGHTS} WHERE year(flight_date) < 2008)")}) old
    FULL JOIN ({_rankings_sql(sql.FLIGHTS)}) new USING (dataset, airport, counterpart)"""


def upsert_best_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert best flights for all dates and return the serving table with each row's outcome."""
    folders = allocate_run_folders(spark, "tables")
    seed_serving_table(spark, data_dir, BEST_FLIGHTS, folders["tables"])
    return serving.upsert_best_flights(
        spark, table_path(data_dir, "flights"), **folders
    )


MERGED_BEST_FLIGHTS_SQL = f"""
    WITH best AS {sql.best_flight_catalogue(sql.FLIGHTS)}
    SELECT *, 'inserted' AS outcome FROM best ANTI JOIN served_flights USING ({sql.BEST_FLIGHT_KEY})
    UNION ALL BY NAME
    SELECT *, 'replaced' AS outcome FROM best SEMI JOIN served_flights USING ({sql.BEST_FLIGHT_KEY})
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM served_flights ANTI JOIN best USING ({sql.BEST_FLIGHT_KEY})"""
