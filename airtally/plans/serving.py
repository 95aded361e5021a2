"""Jobs that compute results from the flight table and write them to the serving tables.

In every job, ``tables`` is the root folder of the serving tables, with one subfolder per table.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import files
from airtally.operators import delays
from airtally.operators.best_flights import best_flights
from airtally.operators.merge import ranking_changes, upsert_with_outcome
from airtally.operators.ranking import TOP_K
from airtally.operators.saved_results import export_fields, union_delay_tables
from airtally.operators.trips import find_best_trip_legs
from airtally.plans.trips import filter_by_dates, save_catalogue
from airtally.schema import (
    BEST_FLIGHTS,
    CARRIER_DEPARTURES,
    ROUTE_ARRIVALS,
    ROUTE_DEPARTURES,
    TableSpec,
    get_serving_spec,
)
from airtally.session import checkpoint_dataframe, run_in_parallel
from airtally.sinks.external import ExternalTable
from airtally.sinks.tables import KeyedTable, materialize
from airtally.sinks.text import write_result_csv
from airtally.sources.tables import read_flights
from airtally.watchlists import SERVED_ORIGINS, SERVED_ROUTES, SERVED_TRIPS, Route, Trip


def serve_top_carriers_from(
    spark: SparkSession,
    flights: str,
    means: str,
    tables: str,
    origins: Sequence[str] = SERVED_ORIGINS,
    k: int = TOP_K,
) -> DataFrame:
    """Save mean delays for all origins, then upsert the most punctual carriers at ``origins``."""
    means_df = materialize(
        delays.ORIGIN_CARRIER_DEPARTURE.means(read_flights(spark, flights)), means
    )
    return _upsert_ranking(means_df, tables, CARRIER_DEPARTURES, origins, k)


def serve_top_destinations_from(
    spark: SparkSession,
    flights: str,
    means: str,
    tables: str,
    origins: Sequence[str] = SERVED_ORIGINS,
    k: int = TOP_K,
) -> DataFrame:
    """Save mean delays for all routes, then upsert the most punctual routes from ``origins``."""
    means_df = materialize(
        delays.ROUTE_DEPARTURE.means(read_flights(spark, flights)), means
    )
    return _upsert_ranking(means_df, tables, ROUTE_DEPARTURES, origins, k)


def serve_route_arrival_delay(
    spark: SparkSession,
    flights: str,
    means: str,
    tables: str,
    routes: Sequence[Route] = SERVED_ROUTES,
) -> DataFrame:
    """Save the mean arrival delay of all routes, then upsert ``routes`` into the serving table."""
    means_df = materialize(
        delays.ROUTE_ARRIVAL.means(read_flights(spark, flights)), means
    )
    table = KeyedTable(spark, tables, ROUTE_ARRIVALS)
    table.merge(delays.lookup_routes(means_df, routes))
    return table.read()


def serve_best_trips(
    spark: SparkSession,
    flights: str,
    catalogue: str,
    tables: str,
    trips: Sequence[Trip] = SERVED_TRIPS,
) -> DataFrame:
    """Save the catalogue for the trips' years, then upsert the day's best flight for every leg."""
    days = {leg.flight_date for trip in trips for leg in trip.legs()}
    catalogue_df = save_catalogue(
        spark, flights, catalogue, sorted({day.year for day in days})
    )
    best_legs = checkpoint_dataframe(
        find_best_trip_legs(filter_by_dates(catalogue_df, "given_date", days), trips)
    )
    KeyedTable(spark, tables, BEST_FLIGHTS).merge(
        best_legs.select(*BEST_FLIGHTS.fields).distinct()
    )
    return best_legs


def upsert_best_flights(spark: SparkSession, flights: str, tables: str) -> DataFrame:
    """Upsert the best flights for all dates, and return each row with its upsert outcome."""
    table = KeyedTable(spark, tables, BEST_FLIGHTS)
    existing_df = table.read()
    updates_df = checkpoint_dataframe(best_flights(read_flights(spark, flights)))
    table.merge(updates_df)
    return upsert_with_outcome(existing_df, updates_df, list(BEST_FLIGHTS.keys))


def refresh_serving_tables(
    spark: SparkSession, flights: str, tables: str, exports: str, k: int = TOP_K
) -> DataFrame:
    """Rebuild the three delay tables for all airports from one scan, and export them as CSV.

    A table is left unchanged if its new content would be empty.
    """
    summary = checkpoint_dataframe(
        delays.summarize_delays(read_flights(spark, flights))
    )
    dfs_by_table = {
        **_build_rankings(summary, k),
        ROUTE_ARRIVALS.name: delays.ROUTE_ARRIVAL.means_of_summary(summary),
    }

    def refresh_table(name: str) -> DataFrame:
        KeyedTable(spark, tables, get_serving_spec(name)).replace(dfs_by_table[name])
        return export_table(spark, name, tables, files.join(exports, name))

    return union_delay_tables(run_in_parallel(spark, refresh_table, dfs_by_table))


def export_table(
    spark: SparkSession, table: str, tables: str, output: str
) -> DataFrame:
    """Export a serving table as CSV files with headers, which ``bulk_load_exports`` can load."""
    spec = get_serving_spec(table)
    df = KeyedTable(spark, tables, spec).read()
    write_result_csv(df.select(*export_fields(spec)), output)
    return df


def push_table(
    spark: SparkSession,
    table: str,
    tables: str,
    connector: str,
    options: Mapping[str, str],
    replace: bool = False,
) -> DataFrame:
    """Write a serving table to an external store via its Spark connector, appending or replacing.

    Key-value stores such as Cassandra and DynamoDB treat an append as an upsert by primary key.
    Ranking tables must be replaced, or entries that are no longer ranked remain as stale rows.
    """
    spec = get_serving_spec(table)
    df = KeyedTable(spark, tables, spec).read()
    store = ExternalTable(spark, spec, connector, options)
    if replace:
        store.replace(df)
    else:
        store.append(df)
    return df


def replace_external_rankings(
    spark: SparkSession,
    flights: str,
    connector: str,
    options: Mapping[str, str],
    before: date | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Replace both external ranking tables, and return the added, retained and removed entries.

    The rankings cover all flights, or only those earlier than ``before`` if given. An empty ranking
    leaves its table unchanged. Both the previous and the new state are read from the store.
    """
    if not any("{table}" in value for value in options.values()):
        raise ValueError(
            "an option must hold {table}, or both rankings would go to one place"
        )
    flights_df = read_flights(spark, flights)
    if before:
        flights_df = flights_df.where(F.col("flight_date") < before)
    rankings = _build_rankings(
        checkpoint_dataframe(delays.summarize_delays(flights_df)), k
    )
    stores = {
        n: ExternalTable(spark, get_serving_spec(n), connector, options)
        for n in rankings
    }

    def replace_table(name: str) -> DataFrame:
        stores[name].replace(checkpoint_dataframe(rankings[name]))
        return stores[name].read()

    previous_df = checkpoint_dataframe(
        union_delay_tables({name: store.read() for name, store in stores.items()})
    )
    return ranking_changes(
        previous_df, union_delay_tables(run_in_parallel(spark, replace_table, stores))
    )


def _build_rankings(summary: DataFrame, k: int) -> dict[str, DataFrame]:
    carrier_means = delays.ORIGIN_CARRIER_DEPARTURE.means_of_summary(summary)
    route_means = delays.ROUTE_DEPARTURE.means_of_summary(summary)
    return {
        CARRIER_DEPARTURES.name: delays.top_per_origin(carrier_means, "carrier", k),
        ROUTE_DEPARTURES.name: delays.top_per_origin(route_means, "airport_to", k),
    }


def _upsert_ranking(
    means: DataFrame, tables: str, spec: TableSpec, origins: Sequence[str], k: int
) -> DataFrame:
    """Upsert and return this run's ranking. The table may also contain rows from earlier runs."""
    _, ranked_col = spec.keys
    ranking_df = checkpoint_dataframe(
        delays.top_for_origins(means.select(*spec.fields), origins, ranked_col, k)
    )
    KeyedTable(means.sparkSession, tables, spec).merge(ranking_df)
    return ranking_df
