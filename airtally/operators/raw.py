"""Parse wide raw CSV into validated, typed flight records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.csv import field_count, minimal_quoting, parse_record
from airtally.functions.schedule import is_airport_code, is_hhmm
from airtally.functions.text import evaluate_once, parse_value
from airtally.schema import FLIGHT_FIELDS, LINE_FIELDS, ONTIME_LAYOUT, RawLayout

SHORT_LINE = "short_line"
HEADER = "header"
BAD_AIRPORT = "bad_airport"


def project_flights(lines: DataFrame, layout: RawLayout = ONTIME_LAYOUT) -> DataFrame:
    """Extract the nine flight fields from ``line_text`` as unquoted strings.

    All rows are kept, with a ``reject_reason`` that is null for valid flights.
    """
    line, record = F.col("line_text"), F.col("record")
    # A non-null field at or beyond min_fields proves the length, so most lines skip the count.
    trailing_field = F.coalesce(
        *(record[name] for name in layout.columns[layout.min_fields - 1 :])
    )
    has_min_fields = trailing_field.isNotNull() | (
        field_count(line) >= layout.min_fields
    )
    return (
        lines.withColumn("record", evaluate_once(parse_record(line, layout.columns)))
        .withColumns({name: record[name] for name in FLIGHT_FIELDS})
        .withColumn("reject_reason", _reject_reason(has_min_fields, layout))
        .drop("record")
    )


def project_flights_from_fields(
    records: DataFrame, layout: RawLayout = ONTIME_LAYOUT
) -> DataFrame:
    """Like ``project_flights``, but for records already split into a ``fields`` array."""
    has_min_fields = F.array_size("fields") >= layout.min_fields
    return (
        records.withColumns(
            {name: F.get("fields", idx) for name, idx in layout.positions.items()}
        )
        .withColumn("reject_reason", _reject_reason(has_min_fields, layout))
        .drop("fields")
    )


def drop_malformed(df: DataFrame) -> DataFrame:
    """Keep the rows that have no ``reject_reason``."""
    return df.where(F.col("reject_reason").isNull()).drop("reject_reason")


def get_rejected_lines(df: DataFrame) -> DataFrame:
    """Return the numbered lines that ``drop_malformed`` removes, with their ``reject_reason``."""
    return df.where(F.isnotnull("reject_reason")).select(*LINE_FIELDS, "reject_reason")


def clear_valid_line_text(df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on valid rows, since it accounts for most of the row size."""
    return df.withColumn(
        "line_text", F.when(F.isnotnull("reject_reason"), F.col("line_text"))
    )


def cast_flight_fields(df: DataFrame) -> DataFrame:
    """Cast the nine flight fields. Invalid dates and delays become null; no rows are dropped."""
    return df.withColumns(
        {name: parse_value(F.col(name), dtype) for name, dtype in FLIGHT_FIELDS.items()}
    )


def parse_flights(lines: DataFrame, layout: RawLayout = ONTIME_LAYOUT) -> DataFrame:
    """Parse valid raw lines into typed flights, keeping input columns other than ``line_text``."""
    return cast_flight_fields(drop_malformed(project_flights(lines, layout))).drop(
        "line_text"
    )


def with_minimal_quoting(lines: DataFrame) -> DataFrame:
    """Add each line's ``record`` with minimal quoting, and its ``field_count``."""
    return lines.withColumn("record", minimal_quoting(F.col("line_text"))).withColumn(
        "field_count", field_count(F.col("record"))
    )


def summarize_file_quality(
    lines: DataFrame, layout: RawLayout = ONTIME_LAYOUT
) -> DataFrame:
    """Count each file's lines by validation result, and flights with missing or invalid values."""
    reason = F.col("reject_reason")
    is_flight = reason.isNull()
    has_valid_time = is_hhmm(F.col("sched_dep_time")).eqNullSafe(True)
    return (
        cast_flight_fields(project_flights(lines, layout))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(reason == SHORT_LINE).alias("short_lines"),
            F.count_if(reason == HEADER).alias("headers"),
            F.count_if(reason == BAD_AIRPORT).alias("bad_airports"),
            F.count_if(is_flight).alias("flights"),
            F.count_if(is_flight & F.isnull("flight_date")).alias("bad_dates"),
            F.count_if(is_flight & ~has_valid_time).alias("bad_times"),
            F.count_if(is_flight & F.isnull("dep_delay")).alias("no_dep_delay"),
            F.count_if(is_flight & F.isnull("arr_delay")).alias("no_arr_delay"),
        )
    )


def _reject_reason(has_min_fields: Column, layout: RawLayout) -> Column:
    origin, dest = F.col("origin"), F.col("dest")
    return (
        F.when(~has_min_fields, SHORT_LINE)
        .when(origin == layout.origin_header, HEADER)
        .when(is_airport_code(origin) & is_airport_code(dest), None)
        .otherwise(BAD_AIRPORT)
    )
