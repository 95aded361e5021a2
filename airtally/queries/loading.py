"""Queries that load saved text and CSV exports into the serving tables and return the result."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.saved_results import union_delay_tables
from airtally.plans import loading
from airtally.queries import sql
from airtally.queries.data_folder import seed_serving_table, table_path
from airtally.schema import BEST_FLIGHTS, DELAY_TABLES
from airtally.session import run_in_parallel, allocate_run_folders

_DELAY_TABLE_NAMES = tuple(spec.name for spec in DELAY_TABLES)
_SAVED_RECORDS = (
    r"(SELECT *, regexp_extract_all(line_text, '[^ \t]+') AS f FROM saved_lines)"
)
_EXPORTED_RECORDS = f"(SELECT *, {sql.csv_fields('line_text')} AS f FROM export_lines WHERE line_no <> 1)"


def load_saved_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three delay serving tables from saved text and return their union."""
    source_path = table_path(data_dir, "saved_lines")
    run_dirs = allocate_run_folders(spark, "tables")

    def load_table(table_name: str) -> DataFrame:
        return loading.load_saved_results(spark, table_name, source_path, **run_dirs)

    return union_delay_tables(run_in_parallel(spark, load_table, _DELAY_TABLE_NAMES))


SAVED_DELAYS_SQL = f"""
    SELECT dataset, f[1] AS airport, f[2] AS counterpart, {sql.number("f[3]")} AS delay
    FROM {_SAVED_RECORDS} WHERE dataset IN {_DELAY_TABLE_NAMES} AND len(f) = 3 AND delay IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY dataset, airport, counterpart)"""


def load_saved_best_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a saved catalogue into the best-flight serving table and return the table."""
    source_path = table_path(data_dir, "saved_lines")
    run_dirs = allocate_run_folders(spark, "tables")
    seed_serving_table(spark, data_dir, BEST_FLIGHTS, run_dirs["tables"])
    return loading.load_saved_results(spark, BEST_FLIGHTS.name, source_path, **run_dirs)


SAVED_BEST_FLIGHTS_SQL = sql.upsert(
    "served_flights",
    f"""SELECT f[1] AS airport_from, f[2] AS airport_to, {sql.day("f[3]")} AS given_date,
               f[4] AS am_or_pm, f[5] AS carrier, f[6] AS flight_num, f[7] AS departure_time,
               {sql.number("f[8]")} AS arr_delay
        FROM {_SAVED_RECORDS}
        WHERE dataset = 'best_flights' AND len(f) = 8 AND given_date IS NOT NULL
          AND am_or_pm IN ('AM', 'PM') AND arr_delay IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {sql.BEST_FLIGHT_KEY})""",
    sql.BEST_FLIGHT_KEY,
)


def bulk_load_delay_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three delay serving tables from CSV exports and return their union."""
    source_path = table_path(data_dir, "export_lines")
    run_dirs = allocate_run_folders(
        spark, "tables", *(f"rejected/{name}" for name in _DELAY_TABLE_NAMES)
    )

    def load_table(table_name: str) -> DataFrame:
        rejected_path = run_dirs[f"rejected/{table_name}"]
        return loading.bulk_load_exports(
            spark, table_name, source_path, run_dirs["tables"], rejected_path
        )

    return union_delay_tables(run_in_parallel(spark, load_table, _DELAY_TABLE_NAMES))


EXPORTED_DELAYS_SQL = f"""
    SELECT dataset, f[1] AS airport, f[2] AS counterpart, {sql.number("f[3]")} AS delay
    FROM {_EXPORTED_RECORDS}
    WHERE dataset IN {_DELAY_TABLE_NAMES} AND len(f) = 3 AND f[1] <> '' AND f[2] <> ''
      AND (f[3] = '' OR delay IS NOT NULL)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY dataset, airport, counterpart)"""


def bulk_load_best_flight_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert CSV exports into the best-flight serving table and return the table."""
    source_path = table_path(data_dir, "export_lines")
    run_dirs = allocate_run_folders(spark, "tables", "rejected")
    seed_serving_table(spark, data_dir, BEST_FLIGHTS, run_dirs["tables"])
    return loading.bulk_load_exports(spark, BEST_FLIGHTS.name, source_path, **run_dirs)


EXPORTED_BEST_FLIGHTS_SQL = sql.upsert(
    "served_flights",
    f"""SELECT f[1] AS airport_from, f[2] AS airport_to, {sql.day("f[3]")} AS given_date,
               CASE WHEN f[6] < '12:00' THEN 'AM' ELSE 'PM' END AS am_or_pm,
               nullif(f[4], '') AS carrier, nullif(f[5], '') AS flight_num, f[6] AS departure_time,
               {sql.number("f[7]")} AS arr_delay
        FROM {_EXPORTED_RECORDS}
        WHERE dataset = 'best_flights' AND len(f) = 7 AND f[1] <> '' AND f[2] <> ''
          AND given_date IS NOT NULL AND regexp_full_match(f[6], '[0-9][0-9]:[0-9][0-9]')
          AND (f[7] = '' OR arr_delay IS NOT NULL)
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {sql.BEST_FLIGHT_KEY})""",
    sql.BEST_FLIGHT_KEY,
)
