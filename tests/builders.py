"""Builders for small synthetic test inputs."""

import io
import warnings
import zipfile
from collections.abc import Iterable
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from airtally.schema import FLIGHT_FIELDS
from airtally.sources.tables import create_literal_df


class Flight(NamedTuple):
    origin: str | None = "AAA"
    dest: str | None = "BBB"
    flight_date: date | str | None = date(2008, 3, 4)
    carrier: str | None = "C1"
    flight_num: str | None = "1"
    sched_dep_time: str | None = "0900"
    dep_time: str | None = "0900"
    dep_delay: float | str | None = 0.0
    arr_delay: float | str | None = 0.0

    def texts(self) -> list[str]:
        return ["" if value is None else str(value) for value in self]

    def payload(self) -> str:
        return " ".join(self.texts())

    def raw_line(self, num_columns: int = 41) -> str:
        """Format the flight as a raw CSV line, with an embedded comma in each city name."""
        fields = [""] * max(num_columns, 41)
        fields[12], fields[18] = '"Port ""Old"" Town, ZZ"', '"Newtown, QQ"'
        for position, text in zip((11, 17, 5, 8, 10, 23, 24, 25, 36), self.texts()):
            fields[position] = '"' + text.replace('"', '""') + '"'
        return ",".join(fields[:num_columns])


HEADER_LINE = Flight(
    "Origin",
    "Dest",
    "FlightDate",
    "Carrier",
    "Num",
    "Sched",
    "Dep",
    "DepDelay",
    "ArrDelay",
).raw_line()

# Ten manually verified flights covering ties, null delays, the noon boundary and both directions.
SAMPLE_FLIGHTS = (
    Flight("CMI", "ORD", date(2008, 3, 4), "MQ", "401", "0710", "0705", -5.0, -14.0),
    Flight("CMI", "ORD", date(2008, 3, 4), "AA", "88", "1159", "1202", 3.0, -14.0),
    Flight("CMI", "ORD", date(2008, 3, 4), "MQ", "405", "1200", "1158", -2.0, -20.0),
    Flight("ORD", "LAX", date(2008, 3, 6), "UA", "10", "0600", "0600", 0.0, -30.0),
    Flight("ORD", "LAX", date(2008, 3, 6), "AA", "607", "1950", "2000", 10.0, -24.0),
    Flight("ORD", "LAX", date(2008, 3, 6), "UA", "12", "2400", "0006", 6.0, 5.0),
    Flight("ORD", "LAX", date(2008, 3, 6), "AA", "609", "2100", None, None, None),
    Flight("ORD", "LAX", date(2008, 3, 5), "UA", "14", "1500", "1530", 30.0, None),
    Flight("LAX", "ORD", date(2008, 3, 6), "UA", "11", "0800", "0801", 1.0, -40.0),
    Flight("BOS", "ATL", date(2007, 12, 31), "FL", "31", "0630", "0634", 4.0, 9.0),
)


def make_flights_df(spark: SparkSession, flights: Iterable[Flight]) -> DataFrame:
    return create_literal_df(spark, flights, FLIGHT_FIELDS)


def write_text(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_raw_file(path: Path, flights: Iterable[Flight]) -> None:
    write_text(path, [HEADER_LINE, *(flight.raw_line() for flight in flights)])


def zip_bytes(*members: tuple[str, str | bytes]) -> bytes:
    """Build an uncompressed ZIP archive so tests can corrupt a member by replacing its bytes."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()
