"""Queries over the lines of the raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.raw import project_flights, get_rejected_lines
from airtally.plans import incremental, ingest, summaries
from airtally.queries import sql
from airtally.queries.data_folder import table_path
from airtally.session import allocate_run_folders
from airtally.sources.lines import read_numbered_lines


def load_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validated, typed flights into a table partitioned by year and read it back."""
    return ingest.load_flight_table(spark, **_paths(spark, data_dir))


TYPED_FLIGHTS_SQL = f"""
    SELECT line_id, origin, dest, flight_date, carrier, flight_num, sched_dep_time, dep_time,
           dep_delay, arr_delay, year(flight_date)::INT AS year
    FROM {sql.RAW_FLIGHTS}"""


def rejected_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines with their file name, line number and rejection reason."""
    lines = read_numbered_lines(spark, table_path(data_dir, "ontime_lines"))
    return get_rejected_lines(project_flights(lines))


REJECTED_LINES_SQL = f"""
    SELECT line_id, file_name, line_no, line_text,
           CASE WHEN len(f) < 37 THEN 'short_line' WHEN origin = 'Origin' THEN 'header'
                ELSE 'bad_airport' END AS reject_reason
    FROM {sql.RAW_RECORDS} WHERE (len(f) >= 37 AND {sql.VALID_AIRPORTS_FILTER}) IS NOT TRUE"""


def normalize_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every CSV line with minimal quoting."""
    return ingest.normalize_csv(spark, **_paths(spark, data_dir))


NORMALIZED_CSV_SQL = f"""
    SELECT line_id, len(f)::INT AS field_count,
           CASE WHEN len(f) = 0 THEN '' WHEN f = [''] THEN '""' ELSE array_to_string(
               list_transform(f, lambda x: CASE WHEN regexp_matches(x, '[",\\r\\n]')
                   THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') END AS record
    FROM {sql.RAW_RECORDS}"""


def raw_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rejected lines by reason and its flights missing a date, time or delay."""
    return ingest.raw_file_quality(spark, **_paths(spark, data_dir))


RAW_FILE_QUALITY_SQL = f"""
    SELECT file_name, count(*) AS total_lines,
           count(*) FILTER (fate = 'short') AS short_lines,
           count(*) FILTER (fate = 'header') AS headers,
           count(*) FILTER (fate = 'bad') AS bad_airports,
           count(*) FILTER (fate = 'flight') AS flights,
           count(*) FILTER (fate = 'flight' AND flight_date IS NULL) AS bad_dates,
           count(*) FILTER (fate = 'flight' AND f[24] NOT SIMILAR TO '[0-9]{{4}}') AS bad_times,
           count(*) FILTER (fate = 'flight' AND dep_delay IS NULL) AS no_dep_delay,
           count(*) FILTER (fate = 'flight' AND arr_delay IS NULL) AS no_arr_delay
    FROM (SELECT *, CASE WHEN len(f) < 37 THEN 'short' WHEN origin = 'Origin' THEN 'header'
                         WHEN {sql.VALID_AIRPORTS_FILTER} THEN 'flight' ELSE 'bad' END AS fate
          FROM {sql.RAW_RECORDS})
    GROUP BY 1"""


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airports by total arrivals and departures."""
    return summaries.top_airports(spark, **_paths(spark, data_dir))


TOP_AIRPORTS_SQL = sql.top_k(
    sql.airport_movements(sql.RAW_FLIGHTS), "movements DESC, airport DESC"
)


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean arrival delay."""
    return summaries.top_carriers(spark, **_paths(spark, data_dir))


TOP_CARRIERS_SQL = sql.top_k(
    f"""SELECT carrier, {sql.rounded_mean("arr_delay")} AS arr_delay FROM {sql.RAW_FLIGHTS}
        WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1""",
    "arr_delay, carrier",
)


def origin_carrier_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per origin and carrier."""
    return summaries.origin_carrier_departure_delay(spark, **_paths(spark, data_dir))


ORIGIN_CARRIER_DEPARTURE_DELAY_SQL = sql.means_per_origin(
    sql.RAW_FLIGHTS, "carrier", "dep_delay"
)


def route_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per directed route."""
    return summaries.route_departure_delay(spark, **_paths(spark, data_dir))


ROUTE_DEPARTURE_DELAY_SQL = sql.means_per_origin(
    sql.RAW_FLIGHTS, "airport_to", "dep_delay"
)


def route_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per directed route."""
    return summaries.route_arrival_delay(spark, **_paths(spark, data_dir))


ROUTE_ARRIVAL_DELAY_SQL = sql.means_per_origin(
    sql.RAW_FLIGHTS, "airport_to", "arr_delay"
)


def best_flights_2008(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best flight per route, date and AM/PM slot in the 2008 files."""
    return summaries.best_flights_of_year(spark, year=2008, **_paths(spark, data_dir))


BEST_FLIGHTS_2008_SQL = "SELECT * FROM " + sql.best_flight_catalogue(
    f"(SELECT * FROM {sql.RAW_FLIGHTS} WHERE file_name LIKE '%2008%.csv')"
)


def incremental_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay per carrier and year in two incremental runs."""
    raw_path = table_path(data_dir, "ontime_lines")
    folders = allocate_run_folders(spark, "tables")
    return incremental.update_carrier_delays(spark, raw_path, runs=2, **folders)


YEARLY_CARRIER_DELAYS_SQL = f"""
    SELECT carrier, year(flight_date)::INT AS year, count(*) AS flights,
           count(DISTINCT file_name) AS files, {sql.rounded_mean("arr_delay")} AS arr_delay
    FROM {sql.RAW_FLIGHTS}
    WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY 1, 2"""


def _paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        "raw": table_path(data_dir, "ontime_lines"),
        **allocate_run_folders(spark, "output"),
    }
