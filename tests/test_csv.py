"""Compare the CSV expressions with Python's csv module on randomly generated lines."""

import csv
import io
import random

import pytest

from airtally.functions.csv import field_count, minimal_quoting, parse_record
from tests.support import evaluate_expression


def generate_random_line(rng: random.Random) -> str:
    """Generate a well-formed CSV record, sometimes truncated at a random position."""
    fields = [
        "".join(rng.choices("a ,\"\\#\t\r\n'é😀$", k=rng.choice((0, 0, 1, 2, 5))))
        for _ in range(rng.randint(1, 6))
    ]
    line = ",".join(
        format_csv_line([field], rng.random() < 0.4) if field else ""
        for field in fields
    )
    return line[: rng.randint(0, len(line))] if rng.random() < 0.4 else line


def format_csv_line(fields: list[str], quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def fields_of(line: str) -> list[str]:
    return next(csv.reader([line]), [])


def first_four(line):
    return parse_record(line, ["a", "b", "c", "d"])


@pytest.fixture(scope="module")
def lines() -> list[str]:
    rng = random.Random(1)
    return ["", '"', '""', '"",""', *(generate_random_line(rng) for _ in range(3000))]


def test_parse_record_matches_csv_reader(spark, lines):
    expected = [
        [field or None for field in (fields_of(line) + [""] * 4)[:4]] for line in lines
    ]
    assert [
        list(record) for record in evaluate_expression(spark, first_four, lines)
    ] == expected


def test_field_count(spark, lines):
    assert evaluate_expression(spark, field_count, lines) == [
        len(fields_of(line)) for line in lines
    ]


def test_minimal_quoting_matches_csv_writer(spark, lines):
    assert evaluate_expression(spark, minimal_quoting, lines) == [
        format_csv_line(fields_of(line)) for line in lines
    ]


def test_minimal_quoting_preserves_fields_and_is_idempotent_with_stray_quotes(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choices('a ,"', k=rng.randint(1, 9))) for _ in range(2000)]
    normalized = evaluate_expression(spark, minimal_quoting, lines)
    assert list(map(fields_of, normalized)) == list(map(fields_of, lines))
    assert evaluate_expression(spark, minimal_quoting, normalized) == normalized


def test_handles_very_long_lines(spark):
    lines = ["a," * 30_000, '"' + 'x""' * 20_000 + '",b']
    assert evaluate_expression(spark, field_count, lines) == [30_001, 2]
    assert evaluate_expression(spark, first_four, lines) == [
        ("a",) * 4,
        ('x"' * 20_000, "b", None, None),
    ]
    assert evaluate_expression(spark, minimal_quoting, lines) == lines


def test_non_text_characters_are_preserved_without_corrupting_other_lines(spark, lines):
    rng = random.Random(3)
    replacements = ["\x00", "\uffff", "%0000\x00", "\\u0025\uffff"]
    non_text_lines = [
        '"\uffff',
        "c",
        *(line.replace("a", rng.choice(replacements)) for line in lines),
    ]
    expected = [
        [field or None for field in (fields_of(line) + [""] * 4)[:4]]
        for line in non_text_lines
    ]
    assert [
        list(record)
        for record in evaluate_expression(spark, first_four, non_text_lines)
    ] == expected
