"""Jobs that process the source zip archives."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import files
from airtally.operators.archives import (
    archive_report,
    clean_members,
    copy_csv_members,
    extract_records,
)
from airtally.operators.delays import ROUTE_ARRIVAL
from airtally.operators.raw import (
    drop_malformed,
    project_flights_from_fields,
    cast_flight_fields,
)
from airtally.plans.ingest import write_partitioned_by_year
from airtally.schema import FLIGHT_FIELDS, ONTIME_LAYOUT, ROUTE_ARRIVALS, RawLayout
from airtally.session import cached, get_shuffle_partitions
from airtally.sinks.tables import KeyedTable, materialize
from airtally.sources.archives import list_archives, read_archives

log = logging.getLogger(__name__)

LOGGED_FAILURES = 20


def archive_manifest(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Write a manifest of all zip archives under a folder, with their size and period."""
    return materialize(list_archives(spark, archives), output)


def unpack_csv_archives(
    spark: SparkSession, archives: str, landing: str, report: str
) -> DataFrame:
    """Copy the CSV members of all archives, byte for byte, into the landing folder.

    Returns the size and digest of each copy. The ``report`` table also lists every archive and
    member that could not be read.
    """
    outcomes = materialize(
        copy_csv_members(read_archives(spark, archives), landing), report
    )
    _log_failures(
        outcomes, F.concat_ws(": ", "member", "error"), F.isnotnull("error"), report
    )
    return outcomes.where(F.isnotnull("sha256")).drop("error")


def clean_archives(
    spark: SparkSession,
    archives: str,
    output: str,
    report: str,
    encoding: str = "utf-8",
) -> DataFrame:
    """Rewrite every member of every archive as clean UTF-8 CSV, and report on each archive."""
    outcomes = clean_members(read_archives(spark, archives), output, encoding)
    return _write_outcome_report(outcomes, report)


def archives_to_route_table(
    spark: SparkSession,
    archives: str,
    output: str,
    tables: str,
    layout: RawLayout = ONTIME_LAYOUT,
) -> DataFrame:
    """Update the route serving table directly from zip archives, tolerating unreadable ones.

    Archives are extracted once. The status of each is written to ``output/report``, and the typed
    flight records to ``output/flights``.
    """
    outcomes = project_flights_from_fields(
        extract_records(read_archives(spark, archives)), layout
    )
    is_record = F.isnotnull("record_no")
    # Each member is parsed by a single task, so repartition the projected rows before caching.
    with cached(
        cast_flight_fields(outcomes).repartition(get_shuffle_partitions(spark))
    ) as typed_df:
        record_counts = typed_df.withColumn("records", is_record.cast("bigint"))
        _write_outcome_report(record_counts, files.join(output, "report"))
        valid_df = drop_malformed(typed_df.where(is_record)).select(*FLIGHT_FIELDS)
        flights = write_partitioned_by_year(valid_df, files.join(output, "flights"))
    table = KeyedTable(spark, tables, ROUTE_ARRIVALS)
    table.merge(ROUTE_ARRIVAL.means(flights))
    return table.read()


def _write_outcome_report(outcomes: DataFrame, path: str) -> DataFrame:
    report = materialize(archive_report(outcomes), path)
    _log_failures(report, F.col("message"), F.col("status") == "ERROR", path)
    return report


def _log_failures(
    df: DataFrame, reason: Column, is_failure: Column, report: str
) -> None:
    for path, message in (
        df.where(is_failure).select("archive_path", reason).take(LOGGED_FAILURES)
    ):
        log.warning(
            "Could not read %s (%s). All failures are in %s", path, message, report
        )
