"""Jobs that load saved results into the serving tables, keeping the last valid line per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.merge import latest_per_key
from airtally.operators.raw import (
    drop_malformed,
    clear_valid_line_text,
    get_rejected_lines,
)
from airtally.operators.saved_results import parse_result_csv, parse_result_text
from airtally.schema import TableSpec, get_serving_spec
from airtally.session import scratch_folder
from airtally.sinks.tables import KeyedTable, materialize
from airtally.sources.lines import read_numbered_lines


def load_saved_results(
    spark: SparkSession, table: str, source: str, tables: str
) -> DataFrame:
    """Upsert saved ``keys<TAB>values`` text files into a serving table, skipping invalid lines."""
    spec = get_serving_spec(table)
    with scratch_folder(spark) as scratch:
        lines = read_numbered_lines(spark, source, table, scratch=scratch)
        return _upsert_latest_records(
            parse_result_text(lines, spec.fields), tables, spec
        )


def bulk_load_exports(
    spark: SparkSession, table: str, source: str, tables: str, rejected: str
) -> DataFrame:
    """Upsert CSV files with headers into a serving table; quarantine invalid lines with a reason."""
    spec = get_serving_spec(table)

    def parse(lines: DataFrame) -> DataFrame:
        return clear_valid_line_text(parse_result_csv(lines, spec))

    with scratch_folder(spark) as scratch:
        lines = read_numbered_lines(spark, source, table, parse, scratch)
        data_lines = lines.where(F.col("line_no") != 1)
        materialize(get_rejected_lines(data_lines), rejected)
        return _upsert_latest_records(drop_malformed(data_lines), tables, spec)


def _upsert_latest_records(df: DataFrame, tables: str, spec: TableSpec) -> DataFrame:
    table = KeyedTable(df.sparkSession, tables, spec)
    table.merge(
        latest_per_key(df.select("line_id", *spec.fields), list(spec.keys), ["line_id"])
    )
    return table.read()
