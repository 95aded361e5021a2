"""Queries that convert between the flight table and the flight topic."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.messages import decode_flights
from airtally.plans import ingest
from airtally.queries import sql
from airtally.queries.data_folder import table_path
from airtally.session import allocate_run_folders
from airtally.sources.topics import open_topic


def publish_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flight table into a topic and return the published payloads."""
    run_dirs = allocate_run_folders(spark, "topic")
    return ingest.publish_flight_messages(
        spark, table_path(data_dir, "flights"), **run_dirs
    )


FLIGHT_PAYLOADS_SQL = f"""
    SELECT concat(origin, ' ', dest, ' ', flight_date, ' ', carrier, ' ', flight_num, ' ',
                  sched_dep_time, ' ', dep_time, ' ', dep_delay::VARCHAR::DECIMAL(38, 2), ' ',
                  arr_delay::VARCHAR::DECIMAL(38, 2)) AS payload
    FROM {sql.FLIGHTS}"""


def decode_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages in the flight topic into typed columns, keeping invalid messages."""
    messages = open_topic(spark, table_path(data_dir, "flight_messages")).read()
    return decode_flights(messages.select("message_id", "payload"))


DECODED_MESSAGES_SQL = f"""
    SELECT message_id, coalesce(len(f), 0)::INT AS field_count, origin, dest, flight_date, carrier,
           flight_num, sched_dep_time, dep_time, dep_delay, arr_delay
    FROM {sql.MESSAGES}"""
