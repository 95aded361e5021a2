"""Data quality checks for the flight table and serving tables."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import audits
from airtally.queries import sql
from airtally.queries.data_folder import read_flight_table, read_serving_rows
from airtally.schema import ROUTE_ARRIVALS


def duplicate_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with duplicate records and report whether the duplicates conflict."""
    return audits.duplicate_flights(read_flight_table(spark, data_dir))


DUPLICATE_FLIGHTS_SQL = f"""
    SELECT origin, dest, flight_date, carrier, flight_num, sched_dep_time, count(*) AS reports,
           count(DISTINCT struct_pack(dep_time, dep_delay, arr_delay)) AS versions
    FROM {sql.FLIGHTS}
    WHERE flight_date IS NOT NULL AND carrier IS NOT NULL AND flight_num IS NOT NULL
      AND sched_dep_time IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1"""


def audit_served_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the route serving table against delays recomputed from the flight table."""
    serving_df = read_serving_rows(spark, data_dir, ROUTE_ARRIVALS)
    return audits.audit_served_routes(serving_df, read_flight_table(spark, data_dir))


SERVED_ROUTE_AUDIT_SQL = f"""
    SELECT airport, airport_to, s.arr_delay AS served_delay, f.arr_delay AS fresh_delay,
           CASE WHEN s.airport IS NULL THEN 'missing' WHEN f.airport IS NULL THEN 'orphan'
                WHEN try_cast(s.arr_delay::VARCHAR AS DECIMAL(18, 2)) = f.arr_delay::DECIMAL(18, 2)
                THEN 'current' ELSE 'stale' END AS status
    FROM served_routes s
    FULL JOIN ({sql.means_per_origin(sql.FLIGHTS, "airport_to", "arr_delay")}) f
    USING (airport, airport_to)"""
