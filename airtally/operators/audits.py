"""Data quality checks on the flight table and the serving tables derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.delays import finite_or_null
from airtally.operators.delays import REPORT_SCALE, ROUTE, ROUTE_ARRIVAL
from airtally.operators.flights import valid_airports

FLIGHT_IDENTITY = (
    "origin",
    "dest",
    "flight_date",
    "carrier",
    "flight_num",
    "sched_dep_time",
)


def duplicate_flights(flights: DataFrame) -> DataFrame:
    """Find duplicated flights, counting their rows (``reports``) and distinct ``versions``."""
    delays = [
        finite_or_null(F.col(name)).alias(name) for name in ("dep_delay", "arr_delay")
    ]
    return (
        valid_airports(flights)
        .dropna(subset=FLIGHT_IDENTITY)
        .groupBy(*FLIGHT_IDENTITY, "dep_time", *delays)
        .agg(F.count("*").alias("copies"))
        .groupBy(*FLIGHT_IDENTITY)
        .agg(F.sum("copies").alias("reports"), F.count("*").alias("versions"))
        .where(F.col("reports") > 1)
    )


def audit_served_routes(served: DataFrame, flights: DataFrame) -> DataFrame:
    """Reconcile each route's stored mean arrival delay against a recomputed value.

    ``status`` is ``missing`` if the route is not stored, ``orphan`` if it has no flights, and
    otherwise ``current`` or ``stale``.
    """
    stored = served.select(
        *ROUTE, F.col("arr_delay").alias("served_delay"), F.lit(1).alias("row")
    )
    expected = ROUTE_ARRIVAL.means(flights).select(
        *ROUTE, F.col("arr_delay").alias("fresh_delay")
    )
    status = (
        F.when(F.isnull("row"), "missing")
        .when(F.isnull("fresh_delay"), "orphan")
        .when(F.round("served_delay", REPORT_SCALE) == F.col("fresh_delay"), "current")
        .otherwise("stale")
    )
    return (
        stored.join(expected, list(ROUTE), "full")
        .withColumn("status", status)
        .drop("row")
    )
