"""Encode and decode flights and results as space-delimited messages."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.delays import finite_or_null
from airtally.functions.text import (
    evaluate_once,
    join_fields,
    parse_fields,
    split_on_spaces,
    two_decimals,
)
from airtally.operators.flights import filter_origins, valid_airports
from airtally.operators.raw import project_flights
from airtally.operators.saved_results import filter_complete_rows
from airtally.schema import FLIGHT_FIELDS, ONTIME_LAYOUT, RawLayout, TableSpec


def encode_flights(flights: DataFrame) -> DataFrame:
    """Encode each valid flight as a ``payload``, with two-decimal delays and nulls left empty."""
    formatted_delays = {
        name: two_decimals(finite_or_null(F.col(name)))
        for name, dtype in FLIGHT_FIELDS.items()
        if dtype == "double"
    }
    return (
        valid_airports(flights).withColumns(formatted_delays).select(_flight_payload())
    )


def encode_raw_lines(lines: DataFrame, layout: RawLayout = ONTIME_LAYOUT) -> DataFrame:
    """Replace each raw CSV line with its flight ``payload``, or null if the line is rejected.

    Field values are copied without casting or reformatting.
    """
    payload = F.when(F.isnull("reject_reason"), _flight_payload()).alias("payload")
    return project_flights(lines, layout).select(
        *lines.drop("line_text").columns, payload
    )


def decode_flights(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into a ``field_count`` and nine typed fields, keeping all rows."""
    tokens = F.col("pieces")
    return messages.withColumn(
        "pieces", evaluate_once(split_on_spaces(F.col("payload")))
    ).select(
        *(name for name in messages.columns if name != "payload"),
        F.coalesce(F.array_size(tokens), F.lit(0)).alias("field_count"),
        *parse_fields(tokens, FLIGHT_FIELDS),
    )


def decode_valid_flights(messages: DataFrame) -> DataFrame:
    """Decode messages and keep only valid flights.

    Exactly nine fields are required, because an extra space shifts the fields after it.
    """
    decoded = decode_flights(messages).where(F.col("field_count") == len(FLIGHT_FIELDS))
    return valid_airports(decoded.drop("field_count"))


def filter_by_origin(messages: DataFrame, origins: Iterable[str]) -> DataFrame:
    """Filter flight messages by origin airport, parsing only the first field."""
    with_origin = messages.withColumn("origin", F.substring_index("payload", " ", 1))
    return filter_origins(with_origin, origins).drop("origin")


def encode_results(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Encode each serving table row as a ``payload`` of its keys followed by its values."""
    return df.select(join_fields(spec.fields, spec.fields).alias("payload"))


def decode_results(
    messages: DataFrame, spec: TableSpec, optional: Collection[str] = ()
) -> DataFrame:
    """Decode messages into complete table rows with ``sent_at`` and ``message_id``.

    Only the ``optional`` values may be empty. Extra trailing fields are ignored.
    """
    if unknown := set(optional) - set(spec.values):
        raise ValueError(
            f"{spec.name} has no values named {', '.join(sorted(unknown))}"
        )
    tokenized = messages.withColumn(
        "pieces", evaluate_once(split_on_spaces(F.col("payload")))
    )
    parsed = tokenized.select(
        *parse_fields(F.col("pieces"), spec.fields), "sent_at", "message_id"
    )
    return filter_complete_rows(parsed, spec.fields, optional)


def _flight_payload() -> Column:
    return join_fields(FLIGHT_FIELDS, dict.fromkeys(FLIGHT_FIELDS, "string")).alias(
        "payload"
    )
