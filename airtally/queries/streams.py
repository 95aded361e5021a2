"""Queries that run a streaming job over all available input and return the final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.inspection import topic_totals, word_totals
from airtally.queries import sql
from airtally.queries.data_folder import seed_serving_table, table_path
from airtally.schema import (
    BEST_FLIGHTS,
    CARRIER_DEPARTURES,
    ROUTE_ARRIVALS,
    ROUTE_DEPARTURES,
    TableSpec,
)
from airtally.session import allocate_run_folders
from airtally.streaming import boards, ingest, inspection, live_tables, loaders

_WATCHED_ORIGIN_FLIGHTS = f"""(
    SELECT * FROM {sql.MESSAGE_FLIGHTS} WHERE origin IN ('SRQ', 'CMH', 'JFK', 'SEA', 'BOS'))"""
_RESULT_MESSAGES = "(SELECT *, string_split(payload, ' ') AS f FROM result_messages)"
_NEWEST_FIRST = "ORDER BY sent_at DESC, message_id DESC"


def _published_delays_sql(
    topic: str, key_col: str, delay: str, is_snapshot: bool
) -> str:
    return f"""
        SELECT f[1] AS airport, f[2] AS {key_col}, {sql.number("f[3]")} AS {delay}
        FROM {_RESULT_MESSAGES}
        WHERE topic = '{topic}' AND f[1] <> '' AND f[2] <> '' AND {delay} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY airport, {key_col} {_NEWEST_FIRST}) = 1
                {"AND sent_at = max(sent_at) OVER ()" if is_snapshot else ""}"""


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message published for each flight in the raw files."""
    folders = allocate_run_folders(spark, "topic", "checkpoint")
    messages = ingest.stream_ingest(
        spark, table_path(data_dir, "ontime_lines"), **folders
    ).wait()
    return messages.select(F.col("message_id").alias("line_id"), "payload")


INGESTED_MESSAGES_SQL = (
    f"SELECT line_id, {sql.RAW_PAYLOAD} AS payload FROM {sql.RAW_FLIGHTS}"
)


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the flight topic by payload and return the republished messages."""
    job = ingest.stream_drop_resent_messages(spark, **_paths(spark, data_dir, "topic"))
    return job.wait().select("payload", "message_id")


def stream_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports on the flight topic."""
    return boards.stream_top_airports(spark, **_paths(spark, data_dir, "report")).wait()


TOP_AIRPORTS_SQL = sql.top_k(
    sql.airport_movements(sql.MESSAGE_FLIGHTS), "movements DESC, airport DESC"
)


def stream_top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean arrival delay on the flight topic."""
    return boards.stream_top_carriers(spark, **_paths(spark, data_dir, "report")).wait()


TOP_CARRIERS_SQL = sql.top_k(
    f"""SELECT carrier, count(*) AS flights, {sql.exact_mean("arr_delay")} AS arr_delay
        FROM {sql.MESSAGE_FLIGHTS} WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
        GROUP BY 1""",
    "arr_delay, carrier",
)


def stream_top_carriers_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean departure delay per watched origin."""
    paths = _paths(spark, data_dir, "report", "results")
    return boards.stream_top_carriers_per_origin(spark, **paths).wait()


TOP_CARRIERS_PER_ORIGIN_SQL = sql.top_per_origin(
    _WATCHED_ORIGIN_FLIGHTS, "carrier", rounded=False
)


def stream_top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten destinations with the lowest mean departure delay per watched origin."""
    paths = _paths(spark, data_dir, "report", "results")
    return boards.stream_top_destinations_per_origin(spark, **paths).wait()


TOP_DESTINATIONS_PER_ORIGIN_SQL = sql.top_per_origin(
    _WATCHED_ORIGIN_FLIGHTS, "airport_to", rounded=False
)


def stream_route_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay of each watched route."""
    paths = _paths(spark, data_dir, "report", "results")
    return boards.stream_route_arrival_delay(spark, **paths).wait()


WATCHED_ROUTE_DELAYS_SQL = f"""
    SELECT *
    FROM ({sql.means_per_origin(sql.MESSAGE_FLIGHTS, "airport_to", "arr_delay", rounded=False)})
    WHERE airport || '-' || airport_to IN ('LGA-BOS', 'BOS-LGA', 'OKC-DFW', 'MSP-ATL')"""


def stream_best_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best flight for each leg of the watched trips."""
    return boards.stream_best_flights(
        spark, **_paths(spark, data_dir, "report", "results")
    ).wait()


WATCHED_BEST_FLIGHTS_SQL = f"""
    WITH trips(origin, stopover, dest, start_date) AS (VALUES
        ('BOS', 'ATL', 'LAX', DATE '2008-04-03'), ('PHX', 'JFK', 'MSP', DATE '2008-09-07'),
        ('DFW', 'STL', 'ORD', DATE '2008-01-24'), ('LAX', 'MIA', 'LAX', DATE '2008-05-16')
    ), legs({sql.BEST_FLIGHT_KEY}) AS (
        SELECT origin, stopover, start_date, 'AM' FROM trips
        UNION ALL SELECT stopover, dest, start_date + 2, 'PM' FROM trips
    )
    SELECT * FROM {sql.best_flight_catalogue(sql.MESSAGE_FLIGHTS)} JOIN legs USING ({sql.BEST_FLIGHT_KEY})"""


def stream_load_carrier_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the carrier ranking table from the latest snapshot on its topic."""
    return _load_snapshots(spark, data_dir, CARRIER_DEPARTURES)


LATEST_CARRIER_RANKING_SQL = _published_delays_sql(
    "airport_carrier_departure", "carrier", "dep_delay", is_snapshot=True
)


def stream_load_destination_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the destination ranking table from the latest snapshot on its topic."""
    return _load_snapshots(spark, data_dir, ROUTE_DEPARTURES)


LATEST_DESTINATION_RANKING_SQL = _published_delays_sql(
    "airport_airport_departure", "airport_to", "dep_delay", is_snapshot=True
)


def stream_load_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route serving table after upserting the updates from its topic."""
    return _load_updates(spark, data_dir, ROUTE_ARRIVALS)


UPDATED_ROUTE_DELAYS_SQL = sql.upsert(
    "served_routes",
    _published_delays_sql(
        "airport_airport_arrival", "airport_to", "arr_delay", is_snapshot=False
    ),
    "airport, airport_to",
)


def stream_load_best_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-flight serving table after upserting the updates from its topic."""
    return _load_updates(spark, data_dir, BEST_FLIGHTS)


UPDATED_BEST_FLIGHTS_SQL = sql.upsert(
    "served_flights",
    f"""SELECT f[1] AS airport_from, f[2] AS airport_to, {sql.day("f[3]")} AS given_date,
               f[4] AS am_or_pm, f[5] AS carrier, f[6] AS flight_num, f[7] AS departure_time,
               {sql.number("f[8]")} AS arr_delay
        FROM {_RESULT_MESSAGES}
        WHERE topic = 'best_flights' AND NOT list_contains(f[1:8], '') AND given_date IS NOT NULL
          AND am_or_pm IN ('AM', 'PM') AND arr_delay IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {sql.BEST_FLIGHT_KEY} {_NEWEST_FIRST}) = 1""",
    sql.BEST_FLIGHT_KEY,
)


def stream_backfilled_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per route across the flight table and the flight topic."""
    history_path = table_path(data_dir, "flights")
    paths = _paths(spark, data_dir, "tables")
    return live_tables.stream_backfilled_route_delays(
        spark, history_path, **paths
    ).wait()


BACKFILLED_ROUTE_DELAYS_SQL = f"""
    SELECT origin AS airport, dest AS airport_to, count(*) AS flights,
           {sql.exact_mean("arr_delay")} AS arr_delay
    FROM (SELECT origin, dest, arr_delay FROM {sql.FLIGHTS}
          UNION ALL SELECT origin, dest, arr_delay FROM {sql.MESSAGE_FLIGHTS})
    WHERE arr_delay IS NOT NULL GROUP BY 1, 2"""


def stream_requested_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best two-leg trip on the flight topic for each trip request."""
    requests_path = table_path(data_dir, "trip_requests")
    paths = _paths(spark, data_dir, "tables")
    return live_tables.stream_requested_trips(
        spark, requests=requests_path, **paths
    ).wait()


REQUESTED_TRIPS_SQL = f"""
    SELECT * FROM {sql.requested_trips(sql.best_flight_catalogue(sql.MESSAGE_FLIGHTS), sql.AM_THEN_PM)}"""


def stream_daily_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure counts and delay statistics per airport and day."""
    paths = _paths(spark, data_dir, "tables")
    return live_tables.stream_daily_airport_delays(spark, **paths).wait()


DAILY_AIRPORT_DELAYS_SQL = f"""
    SELECT origin AS airport, flight_date, count(*) AS departures, count(dep_delay) AS measured,
           {sql.exact_mean("dep_delay")} AS mean_delay, max(dep_delay) AS max_delay
    FROM {sql.MESSAGE_FLIGHTS} WHERE flight_date IS NOT NULL GROUP BY 1, 2"""


def stream_sliding_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports in each seven-day sliding window of the flight topic."""
    paths = _paths(spark, data_dir, "tables")
    return live_tables.stream_sliding_airport_traffic(spark, **paths).wait()


SLIDING_AIRPORT_TRAFFIC_SQL = sql.top_k(
    f"""SELECT sent_on - days_back::INT AS window_start, airport, count(*) AS movements
        FROM (SELECT *, unnest(range(7)) AS days_back
              FROM (SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_on,
                           unnest([origin, dest]) AS airport
                    FROM {sql.MESSAGE_FLIGHTS}))
        GROUP BY 1, 2""",
    "movements DESC, airport DESC",
    per="window_start",
)


def stream_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result topic's message count and the IDs sampled from its last batch."""
    folders = allocate_run_folders(spark, "output", "checkpoint")
    job = inspection.stream_peek(
        spark, table_path(data_dir, "result_messages"), **folders
    )
    return topic_totals(job.wait())


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each micro-batch of documents and return the totals."""
    folders = allocate_run_folders(spark, "output", "checkpoint")
    job = inspection.stream_word_count(
        spark, table_path(data_dir, "documents"), **folders
    )
    return word_totals(job.wait())


WORD_COUNT_SQL = """
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM documents)
    GROUP BY 1"""


def _paths(spark: SparkSession, data_dir: str, *outputs: str) -> dict[str, str]:
    folders = allocate_run_folders(spark, "checkpoint", *outputs)
    return {"source": table_path(data_dir, "flight_messages"), **folders}


def _load_snapshots(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    source = table_path(data_dir, "result_messages")
    folders = allocate_run_folders(spark, "tables", "checkpoint")
    return loaders.stream_load_snapshots(spark, spec.name, source, **folders).wait()


def _load_updates(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    source = table_path(data_dir, "result_messages")
    folders = allocate_run_folders(spark, "tables", "checkpoint")
    seed_serving_table(spark, data_dir, spec, folders["tables"])
    return loaders.stream_load_updates(spark, spec.name, source, **folders).wait()
