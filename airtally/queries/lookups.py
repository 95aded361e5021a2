"""Lookup queries that use saved text results without reading the flight table."""

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import lookups
from airtally.queries import sql
from airtally.queries.data_folder import table_path
from airtally.session import allocate_run_folders
from airtally.watchlists import SERVED_ORIGINS


def _latest_means_sql(dataset: str, key_col: str, delay: str) -> str:
    return rf"""
        SELECT f[1] AS airport, f[2] AS {key_col}, {sql.number("f[3]")} AS {delay}
        FROM (SELECT *, regexp_extract_all(line_text, '[^ \t]+') AS f FROM saved_lines)
        WHERE dataset = '{dataset}' AND len(f) = 3 AND {delay} IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY airport, {key_col})"""


def _top_per_origin_sql(dataset: str, key_col: str) -> str:
    origin_means_sql = f"""
        SELECT * FROM ({_latest_means_sql(dataset, key_col, "dep_delay")})
        WHERE airport IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO')"""
    return sql.top_k(origin_means_sql, f"dep_delay, {key_col}", "airport")


def top_carriers_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest saved mean departure delay per served origin."""
    return lookups.top_carriers_from(
        spark, origins=SERVED_ORIGINS, **_paths(spark, data_dir)
    )


SAVED_TOP_CARRIERS_SQL = _top_per_origin_sql("airport_carrier_departure", "carrier")


def top_destinations_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten destinations with the lowest saved mean departure delay per served origin."""
    return lookups.top_destinations_from(
        spark, origins=SERVED_ORIGINS, **_paths(spark, data_dir)
    )


SAVED_TOP_DESTINATIONS_SQL = _top_per_origin_sql(
    "airport_airport_departure", "airport_to"
)


def lookup_saved_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the saved mean arrival delay for each requested route."""
    requests_path = table_path(data_dir, "leg_requests")
    return lookups.lookup_requested_route_delays(
        spark, requests=requests_path, **_paths(spark, data_dir)
    )


SAVED_ROUTE_DELAYS_SQL = f"""
    SELECT DISTINCT request_id, airport, airport_to, arr_delay
    FROM leg_requests JOIN ({_latest_means_sql("airport_airport_arrival", "airport_to", "arr_delay")})
      ON airport = trim(origin, ' ') AND airport_to = trim(dest, ' ')"""


def lookup_best_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the saved best flight for each request's AM/PM slot and for its full day."""
    requests_path = table_path(data_dir, "leg_requests")
    paths = _paths(spark, data_dir, "catalogue_lines")
    return lookups.lookup_requested_best_flights(spark, requests=requests_path, **paths)


SAVED_BEST_FLIGHT_ANSWERS_SQL = rf"""
    WITH saved AS (
        SELECT f[1] AS origin, f[2] AS dest, {sql.day("f[3]")} AS flight_date, f[4] AS am_or_pm,
               nullif(f[5], '') AS carrier, nullif(f[6], '') AS flight_num, f[7] AS departure_time,
               {sql.number("f[8]")} AS arr_delay
        FROM (SELECT *, string_split(replace(line_text, chr(9), ' '), ' ') AS f
              FROM catalogue_lines)
        WHERE regexp_full_match(line_text, '([^ \t]+ ){{3}}[AP]M\t([^ \t]* ){{2}}[^ \t]+ [^ \t]+')
          AND flight_date IS NOT NULL AND arr_delay IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY origin, dest, flight_date, am_or_pm)
    ), daily AS (
        SELECT * FROM saved QUALIFY 1 = row_number() OVER (
            PARTITION BY origin, dest, flight_date ORDER BY arr_delay, am_or_pm)
    )
    SELECT request_id, 'half_day' AS lookup_kind, saved.* EXCLUDE (origin, dest, flight_date)
    FROM saved JOIN leg_requests USING (origin, dest, flight_date, am_or_pm)
    UNION SELECT request_id, 'day', daily.* EXCLUDE (origin, dest, flight_date)
    FROM daily JOIN leg_requests USING (origin, dest, flight_date)"""


def _paths(
    spark: SparkSession, data_dir: str, table: str = "saved_lines"
) -> dict[str, str]:
    return {
        "saved": table_path(data_dir, table),
        **allocate_run_folders(spark, "output"),
    }
