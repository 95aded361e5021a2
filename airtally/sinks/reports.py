"""Human-readable reports that the streaming jobs rewrite as their results change."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import format_value
from airtally.sinks.text import write_lines
from airtally.versions import VersionedFolder

ReportFormatter = Callable[[DataFrame], DataFrame]
"""Formats a result as a sorted DataFrame with the single column ``line``."""


def write_report(
    df: DataFrame, layout: ReportFormatter, folder: VersionedFolder
) -> None:
    write_lines(layout(df), F.col("line"), folder)


def airport_lines(ranking: DataFrame) -> DataFrame:
    return ranking.orderBy("rank").select(
        _format_line(ranking, "%s  %s", "airport", "movements")
    )


def carrier_lines(ranking: DataFrame) -> DataFrame:
    line = _format_line(ranking, "(%s, %s)  %s", "carrier", "flights", "arr_delay")
    return ranking.orderBy("rank").select(line)


def per_origin_lines(ranking: DataFrame, ranked: str) -> DataFrame:
    """Format a heading for each origin, followed by a line per value of the ``ranked`` column."""
    heading = _format_line(ranking, "--- %s ---", "airport")
    entry = _format_line(ranking, "(%s: %s)", ranked, "dep_delay")
    lines = F.when(F.col("rank") == 1, F.array(heading, entry)).otherwise(
        F.array(entry)
    )
    return (
        ranking.select("airport", "rank", F.posexplode(lines).alias("position", "line"))
        .orderBy("airport", "rank", "position")
        .select("line")
    )


def route_lines(routes: DataFrame) -> DataFrame:
    line = _format_line(routes, "%s -> %s: %s", "airport", "airport_to", "arr_delay")
    return routes.orderBy("airport", "airport_to").select(line)


def best_flight_lines(best: DataFrame) -> DataFrame:
    leg_columns = ("airport_from", "airport_to", "given_date")
    flight_columns = ("carrier", "flight_num", "departure_time", "arr_delay")
    line = _format_line(
        best,
        "%s -> %s on %s: Flight: %s %s at %s. Arrival Delay: %s",
        *leg_columns,
        *flight_columns
    )
    return best.orderBy("given_date", "am_or_pm", "airport_from", "airport_to").select(
        line
    )


def _format_line(df: DataFrame, template: str, *columns: str) -> Column:
    dtypes = dict(df.dtypes)
    values = (format_value(F.col(name), dtypes[name]) for name in columns)
    return F.format_string(template, *values).alias("line")
