"""Jobs that ingest raw CSV files into the flight table and publish that table as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.messages import encode_flights
from airtally.operators.raw import (
    summarize_file_quality,
    clear_valid_line_text,
    project_flights,
    cast_flight_fields,
    with_minimal_quoting,
)
from airtally.schema import FLIGHT_FIELDS, ONTIME_LAYOUT, RawLayout
from airtally.session import scratch_folder
from airtally.sinks.tables import materialize, materialize_by_outcome
from airtally.sinks.text import write_lines_by_file
from airtally.sources.lines import read_lines, read_numbered_lines
from airtally.sources.tables import read_flights, compute_table_fingerprint
from airtally.sources.topics import open_topic
from airtally.versions import VersionedFolder


def load_flight_table(
    spark: SparkSession, raw: str, output: str, layout: RawLayout = ONTIME_LAYOUT
) -> DataFrame:
    """Load raw CSV files into the validated, typed flight table, partitioned by year.

    Each line is written either to ``output/flights`` or, with a reason, to ``output/rejected``.
    The raw files are read and parsed once.
    """

    def parse(lines: DataFrame) -> DataFrame:
        return clear_valid_line_text(cast_flight_fields(project_flights(lines, layout)))

    is_valid = F.isnull("reject_reason")
    outcome = F.when(is_valid, "flights").otherwise("rejected")
    with scratch_folder(spark) as scratch:
        lines = read_numbered_lines(spark, raw, parse=parse, scratch=scratch)
        lines_with_year = lines.withColumn(
            "year", F.when(is_valid, F.year("flight_date"))
        )
        output_dfs = materialize_by_outcome(
            lines_with_year, outcome, output, ["rejected", "flights"], ["year"]
        )
    return output_dfs["flights"].select("line_id", *FLIGHT_FIELDS, "year")


def write_partitioned_by_year(flights: DataFrame, path: str) -> DataFrame:
    """Write typed flights partitioned by ``year`` to allow partition pruning."""
    return materialize(
        flights.withColumn("year", F.year("flight_date")), path, ["year"]
    )


def normalize_csv(spark: SparkSession, raw: str, output: str) -> DataFrame:
    """Rewrite raw CSV files with minimal quoting, preserving all rows and columns.

    File names and line order are preserved for downstream jobs.
    """
    records = read_numbered_lines(
        spark, raw, parse=lambda lines: with_minimal_quoting(lines).drop("line_text")
    )
    write_lines_by_file(records, F.col("record"), VersionedFolder(spark, output))
    return records.select("line_id", "field_count", "record")


def raw_file_quality(
    spark: SparkSession, raw: str, output: str, layout: RawLayout = ONTIME_LAYOUT
) -> DataFrame:
    """Write per-file counts of rejected lines and flights with missing values."""
    return materialize(summarize_file_quality(read_lines(spark, raw), layout), output)


def publish_flight_messages(
    spark: SparkSession, flights: str, topic: str, label: str = ""
) -> DataFrame:
    """Replay the flight table into the flight topic, and return the topic's payloads.

    For a stored topic, ``label`` is an idempotency key: a retry is a no-op and a new label appends.
    The default label is a fingerprint of the table's files, so a new or changed table is appended.
    """
    target = open_topic(spark, topic)
    label = label or f"replay-{compute_table_fingerprint(spark, flights)}"
    target.publish(encode_flights(read_flights(spark, flights)), label)
    return target.read().select("payload")
