"""Graph queries over the route network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import network, pagerank
from airtally.queries import sql
from airtally.queries.data_folder import read_flight_table


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs from each airport to every other reachable airport."""
    return network.fewest_legs(read_flight_table(spark, data_dir))


FEWEST_LEGS_SQL = f"""
    WITH RECURSIVE routes AS (SELECT DISTINCT origin, dest FROM {sql.FLIGHTS}),
    reached(origin, dest, legs) USING KEY (origin, dest) AS (
        SELECT origin, dest, 1 FROM routes
        UNION ALL
        SELECT DISTINCT j.origin, r.dest, j.legs + 1
        FROM reached j JOIN routes r ON r.origin = j.dest
        ANTI JOIN recurring.reached known ON known.origin = j.origin AND known.dest = r.dest
    )
    SELECT * FROM reached WHERE origin <> dest"""


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival for each origin-destination pair, starting from 2008-01-01."""
    return network.earliest_arrival(
        read_flight_table(spark, data_dir), date(2008, 1, 1)
    )


def best_multi_leg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-delay trips of one to five legs, two days apart, per origin and date."""
    return network.best_multi_leg_trips(read_flight_table(spark, data_dir))


BEST_MULTI_LEG_TRIPS_SQL = f"""
    WITH RECURSIVE hops AS (
        SELECT origin, dest, flight_date, min(arr_delay)::DECIMAL(18, 6) AS delay
        FROM {sql.FLIGHTS} WHERE flight_date IS NOT NULL AND arr_delay IS NOT NULL GROUP BY ALL
    ), tours(origin, start_date, legs, best) AS (
        SELECT origin, flight_date, 1, min(struct_pack(delay, last_stop := dest))
        FROM hops GROUP BY 1, 2
        UNION ALL
        SELECT h.origin, h.flight_date, t.legs + 1,
               min(struct_pack(delay := h.delay + t.best.delay, last_stop := t.best.last_stop))
        FROM hops h JOIN tours t ON t.origin = h.dest AND t.start_date = h.flight_date + 2
        WHERE t.legs < 5 GROUP BY 1, 2, 3
    )
    SELECT origin, start_date, legs, best.delay::DOUBLE AS total_delay,
           best.last_stop AS final_airport
    FROM tours"""


def airport_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of each airport in the route network."""
    return pagerank.airport_network_rank(read_flight_table(spark, data_dir))
