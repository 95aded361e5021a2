"""Parsers for results that earlier runs saved as text or exported as CSV."""

import operator
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.csv import field_count, parse_record
from airtally.functions.schedule import HALF_DAYS, half_day
from airtally.functions.text import (
    evaluate_once,
    matches,
    parse_fields,
    parse_value,
    split_on_blanks,
    split_on_spaces,
)
from airtally.schema import (
    BEST_FLIGHTS,
    OPTIONAL_FLIGHT_DETAILS,
    SERVING_TABLES,
    Fields,
    TableSpec,
)


def filter_complete_rows(
    df: DataFrame, fields: Fields, optional: Collection[str] = ()
) -> DataFrame:
    """Keep rows whose required fields are non-null, with ``am_or_pm`` being ``AM`` or ``PM``."""
    checks = (
        F.col(name).isin(*HALF_DAYS) if name == "am_or_pm" else F.col(name).isNotNull()
        for name in fields
        if name not in optional
    )
    return df.where(reduce(operator.and_, checks))


def parse_result_text(lines: DataFrame, fields: Fields) -> DataFrame:
    """Parse the whitespace-separated tokens of ``line_text`` into ``fields`` by position.

    Log lines and any other lines without exactly one valid token per field are skipped.
    """
    parsed_df = (
        lines.withColumn("tokens", evaluate_once(split_on_blanks(F.col("line_text"))))
        .where(F.array_size("tokens") == len(fields))
        .select(*lines.columns, *parse_fields(F.col("tokens"), fields))
    )
    return filter_complete_rows(parsed_df.drop("line_text"), fields)


def parse_catalogue_text(lines: DataFrame) -> DataFrame:
    """Parse saved best flights by splitting on the tab and on single spaces.

    This preserves empty fields, so flights without a carrier or flight number are retained.
    """
    four_fields_pattern = r"[^ \t]*+(?: [^ \t]*+){3}"
    line = F.col("line_text")
    tokens = split_on_spaces(F.replace(line, F.lit("\t"), F.lit(" ")))
    parsed_df = (
        lines.where(matches(line, rf"{four_fields_pattern}\t{four_fields_pattern}"))
        .withColumn("pieces", evaluate_once(tokens))
        .select(*lines.columns, *parse_fields(F.col("pieces"), BEST_FLIGHTS.fields))
    )
    return filter_complete_rows(
        parsed_df.drop("line_text"), BEST_FLIGHTS.fields, OPTIONAL_FLIGHT_DETAILS
    )


def export_fields(spec: TableSpec) -> Fields:
    """Return a table's CSV schema, omitting ``am_or_pm`` as it derives from the departure time."""
    return {name: dtype for name, dtype in spec.fields.items() if name != "am_or_pm"}


def parse_result_csv(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse CSV lines into a table's typed columns and a ``reject_reason``, keeping every line.

    Key columns are required. Value columns may be empty (read as null) but must otherwise parse.
    """
    fields = export_fields(spec)
    line, record = F.col("line_text"), F.col("record")
    columns = {name: parse_value(record[name], dtype) for name, dtype in fields.items()}

    reason = F.when(field_count(line) != len(fields), "wrong_field_count")
    for name in fields:
        must_parse = F.lit(True) if name in spec.keys else record[name] != ""
        reason = reason.when(must_parse & F.isnull(name), f"bad_{name}")
    if "am_or_pm" in spec.fields:
        columns["am_or_pm"] = _half_day_of_clock_time(record["departure_time"])
        reason = reason.when(F.isnull("am_or_pm"), "bad_departure_time")

    return (
        lines.withColumn("record", evaluate_once(parse_record(line, list(fields))))
        .withColumns(columns)
        .select(*lines.columns, *spec.fields, reason.alias("reject_reason"))
    )


def union_delay_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named delay tables into the schema ``dataset, airport, counterpart, delay``."""
    labeled_dfs = (
        df.select(F.lit(name), *SERVING_TABLES[name].fields).toDF(
            "dataset", "airport", "counterpart", "delay"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def _half_day_of_clock_time(time: Column) -> Column:
    return F.when(matches(time, "[0-9]{2}:[0-9]{2}"), half_day(time))
