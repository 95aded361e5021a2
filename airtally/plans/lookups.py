"""Jobs that query the text output of a summary job without reading the flight table.

Invalid lines are skipped, and the rest are deduplicated by key, keeping the last line. Results
are written in the same format, so ``load_saved_results`` can load them.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.schedule import HALF_DAYS
from airtally.operators import delays
from airtally.operators.best_flights import best_flight_by_day_and_slot, flight_sort_key
from airtally.operators.flights import filter_origins, filter_routes
from airtally.operators.joins import lookup_requests
from airtally.operators.merge import latest_per_key
from airtally.operators.ranking import TOP_K
from airtally.operators.saved_results import parse_catalogue_text, parse_result_text
from airtally.schema import (
    BEST_FLIGHTS,
    CARRIER_DEPARTURES,
    LEG_REQUEST_FIELDS,
    ROUTE_ARRIVALS,
    ROUTE_DEPARTURES,
    TableSpec,
)
from airtally.session import checkpoint_dataframe, scratch_folder
from airtally.sinks.text import write_result_text
from airtally.sources.lines import read_numbered_lines
from airtally.sources.tables import read_table
from airtally.watchlists import Route


def top_carriers_from(
    spark: SparkSession, saved: str, origins: Sequence[str], output: str, k: int = TOP_K
) -> DataFrame:
    """List the most punctual carriers at the given origins, using saved carrier means."""
    return _lookup_top_per_origin(spark, saved, CARRIER_DEPARTURES, origins, output, k)


def top_destinations_from(
    spark: SparkSession, saved: str, origins: Sequence[str], output: str, k: int = TOP_K
) -> DataFrame:
    """List the most punctual destinations from ``origins``, using saved route departure means."""
    return _lookup_top_per_origin(spark, saved, ROUTE_DEPARTURES, origins, output, k)


def lookup_route_delay(
    spark: SparkSession, saved: str, routes: Sequence[Route], output: str
) -> DataFrame:
    """Look up the given directed routes in saved route arrival means."""
    route_delays = _read_saved_results(
        spark, saved, ROUTE_ARRIVALS, partial(delays.lookup_routes, routes=routes)
    )
    return _write_lookup_result(route_delays, ROUTE_ARRIVALS, output)


def lookup_requested_route_delays(
    spark: SparkSession, saved: str, requests: str, output: str
) -> DataFrame:
    """Look up a table of requested routes in saved route arrival means, and write the matches.

    Requested airport codes are trimmed before the join.
    """
    requests_df = read_table(spark, requests, LEG_REQUEST_FIELDS).select(
        "request_id",
        F.trim("origin").alias("airport"),
        F.trim("dest").alias("airport_to"),
    )
    means_df = _read_saved_results(spark, saved, ROUTE_ARRIVALS)
    result_df = checkpoint_dataframe(
        lookup_requests(requests_df, means_df, delays.ROUTE)
    )
    _write_lookup_result(
        result_df.select(*ROUTE_ARRIVALS.fields).distinct(), ROUTE_ARRIVALS, output
    )
    return result_df.select("request_id", *ROUTE_ARRIVALS.fields)


def lookup_best_flight(
    spark: SparkSession,
    saved: str,
    route: Route,
    day: date,
    output: str,
    halves: Sequence[str] = HALF_DAYS,
) -> DataFrame:
    """Look up the best flight for a route and day, or half-day, in a saved catalogue."""

    def filter_requested_slots(catalogue: DataFrame) -> DataFrame:
        route_flights = filter_routes(
            catalogue, [route], ["airport_from", "airport_to"]
        )
        return route_flights.where(
            (F.col("given_date") == day) & F.col("am_or_pm").isin(list(halves))
        )

    best_flight = (
        _read_saved_results(spark, saved, BEST_FLIGHTS, filter_requested_slots)
        .orderBy(flight_sort_key())
        .limit(1)
    )
    return _write_lookup_result(best_flight, BEST_FLIGHTS, output)


def lookup_requested_best_flights(
    spark: SparkSession, saved: str, requests: str, output: str
) -> DataFrame:
    """Look up the best half-day and full-day flights for each request in a saved catalogue."""
    requests_df = read_table(spark, requests, LEG_REQUEST_FIELDS)
    catalogue = _read_saved_results(spark, saved, BEST_FLIGHTS)
    result_df = checkpoint_dataframe(
        best_flight_by_day_and_slot(catalogue, requests_df)
    )
    write_result_text(result_df, result_df.columns[:2], result_df.columns[2:], output)
    return result_df


def _lookup_top_per_origin(
    spark: SparkSession,
    saved: str,
    spec: TableSpec,
    origins: Sequence[str],
    output: str,
    k: int,
) -> DataFrame:
    _, ranked_col = spec.keys
    origin_filter = partial(filter_origins, origins=origins, column="airport")
    top_df = delays.top_per_origin(
        _read_saved_results(spark, saved, spec, origin_filter), ranked_col, k
    )
    return _write_lookup_result(top_df.orderBy("airport", "rank"), spec, output)


def _read_saved_results(
    spark: SparkSession,
    saved: str,
    spec: TableSpec,
    key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    with scratch_folder(spark) as scratch:
        lines = read_numbered_lines(spark, saved, spec.name, scratch=scratch)
        if spec is BEST_FLIGHTS:
            parsed_df = parse_catalogue_text(lines)
        else:
            parsed_df = parse_result_text(lines, spec.fields)
        filtered_df = key_filter(parsed_df.select("line_id", *spec.fields))
        return checkpoint_dataframe(
            latest_per_key(filtered_df, list(spec.keys), ["line_id"]).drop("line_id")
        )


def _write_lookup_result(
    result_df: DataFrame, spec: TableSpec, output: str
) -> DataFrame:
    write_result_text(result_df, spec.keys, spec.values, output)
    return result_df
