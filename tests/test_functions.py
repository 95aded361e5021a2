"""Test parsing, formatting and delay arithmetic."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from airtally.functions.delays import finite_or_null, mean_delay
from airtally.functions.schedule import utc_date
from airtally.functions.text import parse_value, format_plain_decimal, two_decimals
from airtally.session import configured
from airtally.sources.tables import create_literal_df
from tests.support import evaluate_expression, collect_sorted_rows


def test_parse_value_accepts_only_plain_decimals(spark):
    invalid_values = ["", "NaN", "1e3", "+5", ".5", "5.", " 5", "5\n", "5d", "٥", None]
    parsed = evaluate_expression(
        spark,
        lambda text: parse_value(text, "double"),
        ["-5.00", "007", *invalid_values],
    )
    assert parsed == [-5.0, 7.0] + [None] * len(invalid_values)


def test_parse_value_accepts_only_valid_iso_dates(spark):
    invalid_values = [
        "2007-02-29",
        "2008-3-4",
        "2008-03-04 ",
        "03/04/2008",
        "0000-01-01",
        "2008",
    ]
    parsed = evaluate_expression(
        spark, lambda text: parse_value(text, "date"), ["2008-02-29", *invalid_values]
    )
    assert parsed == [date(2008, 2, 29)] + [None] * len(invalid_values)


def test_plain_decimal_format_round_trips(spark):
    values = [0.0, -14.0, 1 / 3, 1 / 30_000, -2e-19, 1e7, 123456789.125, 1e300, 5e-324]
    parsed = evaluate_expression(
        spark,
        lambda x: parse_value(format_plain_decimal(x), "double"),
        values,
        "double",
    )
    assert parsed == values


def test_two_decimals(spark):
    cases = {
        -5.0: "-5.00",
        -0.0: "0.00",
        -0.004: "0.00",
        1.005: "1.01",
        -2.675: "-2.68",
    }
    cases |= {1e20: "100000000000000000000.00", None: None}
    assert evaluate_expression(spark, two_decimals, cases, "double") == list(
        cases.values()
    )


def test_nan_and_infinities_become_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(spark, finite_or_null, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_mean_delay_rounds_half_away_from_zero(spark):
    rng = random.Random(3)
    groups = [
        rng.choices(range(-900, 900), k=rng.choice((2, 4, 10))) for _ in range(2000)
    ]
    delays = [
        (key, hundredths / 100)
        for key, group in enumerate(groups)
        for hundredths in group
    ]
    delays_df = create_literal_df(
        spark, delays, {"key": "int", "delay": "double"}
    ).repartition(3)
    expected_hundredths = (
        (Decimal(sum(group)) / len(group)).quantize(1, ROUND_HALF_UP)
        for group in groups
    )
    means_df = delays_df.groupBy("key").agg(mean_delay(F.col("delay"), scale=2))
    assert collect_sorted_rows(means_df) == [
        (key, float(hundredths / 100))
        for key, hundredths in enumerate(expected_hundredths)
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2008, 3, 5, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        dates = evaluate_expression(spark, utc_date, timestamps, "timestamp")
    assert dates == [date(2008, 3, 5), date(1969, 12, 31)]
