"""Column expressions for parsing and normalizing single-line CSV records.

Fields are comma-delimited. A field that starts with a double quote may contain commas and doubled
quotes, and an unterminated quote closes at the end of the line. Backslashes and spaces are literal.
All patterns use possessive quantifiers, so matching time is linear in the line length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
"""Spark CSV reader and writer options for the dialect described above."""

_PARSER_MAX_COLUMNS = 20480
_PARSER_SENTINEL_CHARS = "\x00\uffff"
_OPENING_QUOTE = r'"(?<![^,]")'
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_PART = rf'{_OPENING_QUOTE}{_QUOTED_TEXT}"?'
_FIELD = rf"(?:{_QUOTED_PART})?+[^,]*+"


def parse_record(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the leading fields into a struct of unquoted strings. Empty or missing fields are null.

    Rare lines that Spark's parser cannot handle use a slower fallback with the same semantics. It
    drops unnamed trailing fields to stay within the column limit, closes a trailing opening quote
    and escapes the parser's two sentinel characters.
    """
    schema = ", ".join(f"{name} string" for name in field_names)
    needs_fallback = (
        (F.octet_length(line) >= _PARSER_MAX_COLUMNS)
        | line.endswith(',"')
        | (line == '"')
    )
    for sentinel in _PARSER_SENTINEL_CHARS:
        needs_fallback |= line.contains(sentinel)

    leading_fields_pattern = rf"\A{_FIELD}(?:,{_FIELD}){{0,{len(field_names) - 1}}}+"
    escaped = F.regexp_extract(_close_open_quote(line), leading_fields_pattern, 0)
    for character in "%" + _PARSER_SENTINEL_CHARS:
        escaped = F.replace(escaped, F.lit(character), F.lit(f"%{ord(character):04x}"))
    # Round-trip through JSON to unescape all fields at once using JSON's Unicode escapes.
    as_json = F.to_json(F.from_csv(escaped, schema, DIALECT))
    unescaped = F.from_json(F.replace(as_json, F.lit("%"), F.lit("\\u")), schema)
    return F.when(needs_fallback, unescaped).otherwise(
        F.from_csv(line, schema, DIALECT)
    )


def field_count(line: Column) -> Column:
    """Return the number of fields in the line, or 0 if the line is empty."""
    unquoted = F.regexp_replace(line, _QUOTED_PART, "")
    return _count_occurrences(unquoted, ",") + (line != "").cast("int")


def minimal_quoting(line: Column) -> Column:
    """Remove quotes around fields that contain no comma, quote or line break."""
    quoted_field_pattern = rf'{_OPENING_QUOTE}([^",\r\n]*+)"(?![^,])|({_QUOTED_PART})'
    # A single empty field must stay quoted, or it would be read as a line with no fields.
    return F.when(line.isin('"', '""'), '""').otherwise(
        F.regexp_replace(_close_open_quote(line), quoted_field_pattern, "$1$2")
    )


def _close_open_quote(line: Column) -> Column:
    has_odd_quotes = _count_occurrences(line, '"') % 2 == 1
    is_unterminated = has_odd_quotes & line.rlike(
        rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
    )
    return F.when(is_unterminated, F.concat(line, F.lit('"'))).otherwise(line)


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
