"""Strict conversions between text fields and typed values. Malformed input becomes null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.schema import Fields

PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
COUNT = r"[0-9]{1,12}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A{pattern}\z")


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, even if multiple filters reference it.

    Predicate pushdown inlines an aliased expression into each filter, but Spark never pushes a
    filter through the generator that produces the filtered column.
    """
    return F.explode(F.array(value))


def split_on_spaces(text: Column) -> Column:
    """Split on single spaces, preserving empty tokens."""
    return F.split(text, " ")


def split_on_blanks(text: Column) -> Column:
    """Split on runs of spaces and tabs, dropping empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t]+"), 0)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``: a plain decimal, valid ISO date, count or non-empty text."""
    if data_type == "string":
        return F.when(text != "", text)
    pattern = {"double": PLAIN_DECIMAL, "date": ISO_DATE, "bigint": COUNT}[data_type]
    return F.when(matches(text, pattern), text.try_cast(data_type))


def parse_fields(tokens: Column, schema: Fields) -> list[Column]:
    """Parse a string array into named, typed columns by position. Missing elements are null."""
    return [
        parse_value(F.get(tokens, position), data_type).alias(name)
        for position, (name, data_type) in enumerate(schema.items())
    ]


def format_plain_decimal(value: Column) -> Column:
    """Format a double without scientific notation so it round-trips through ``parse_value``."""
    default_text = value.cast("string")
    expanded_text = F.regexp_replace(
        F.format_string("%.340f", value), r"(?<!\.)0++\z", ""
    )
    return F.when(default_text.contains("E"), expanded_text).otherwise(default_text)


def two_decimals(value: Column) -> Column:
    """Format a finite double with exactly two decimal places, rounding ties away from zero.

    Delays are nearly always whole minutes, so a fast path skips the slow formatter for integers.
    """
    is_integer = (F.rint(value) == value) & (F.abs(value) < 1e15)
    return F.when(
        is_integer, F.concat(value.cast("bigint").cast("string"), F.lit(".00"))
    ).when(value.isNotNull(), F.format_string("%.2f", F.round(value, 2)))


def format_value(value: Column, data_type: str) -> Column:
    """Serialize a value as the inverse of ``parse_value``. Null becomes an empty string."""
    text = (
        format_plain_decimal(value) if data_type == "double" else value.cast("string")
    )
    return F.coalesce(text, F.lit(""))


def join_fields(columns: Iterable[str], schema: Fields) -> Column:
    """Concatenate columns with single spaces, preserving nulls as empty fields."""
    return F.concat_ws(
        " ", *(format_value(F.col(name), schema[name]) for name in columns)
    )
