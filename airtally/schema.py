"""Flight record schemas, the raw CSV layout and serving table definitions."""

from collections.abc import Mapping
from dataclasses import dataclass

Fields = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

FLIGHT_FIELDS: Fields = {
    "origin": "string",
    "dest": "string",
    "flight_date": "date",
    "carrier": "string",
    "flight_num": "string",
    "sched_dep_time": "string",
    "dep_time": "string",
    "dep_delay": "double",
    "arr_delay": "double",
}

LINE_FIELDS: Fields = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

LEG_REQUEST_FIELDS: Fields = {
    "request_id": "bigint",
    "origin": "string",
    "dest": "string",
    "flight_date": "date",
    "am_or_pm": "string",
}

TRIP_REQUEST_FIELDS: Fields = {
    "request_id": "bigint",
    "origin": "string",
    "stopover": "string",
    "dest": "string",
    "start_date": "date",
}


def to_ddl(fields: Fields) -> str:
    """Format fields as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


@dataclass(frozen=True)
class RawLayout:
    """The declared schema of a wide raw CSV file.

    Attributes:
        positions: Zero-based CSV position of every flight field.
        width: Expected number of fields per record. Other widths still parse, but more slowly.
        origin_header: Value of the ``origin`` field in a header line.
    """

    positions: Mapping[str, int]
    width: int
    origin_header: str = "Origin"

    def __post_init__(self) -> None:
        if set(self.positions) != set(FLIGHT_FIELDS):
            raise ValueError(f"positions must name exactly {', '.join(FLIGHT_FIELDS)}")
        if self.width < self.min_fields:
            raise ValueError(
                f"width {self.width} does not reach position {self.min_fields - 1}"
            )

    @property
    def min_fields(self) -> int:
        """Minimum record width that includes every flight field."""
        return max(self.positions.values()) + 1

    @property
    def columns(self) -> list[str]:
        """Column names in CSV order; unused fields are named ``field_<position>``."""
        names = {position: name for name, position in self.positions.items()}
        return [
            names.get(position, f"field_{position}") for position in range(self.width)
        ]


# Positions of the nine flight fields in the monthly on-time files.
ONTIME_LAYOUT = RawLayout(
    positions={
        "flight_date": 5,
        "carrier": 8,
        "flight_num": 10,
        "origin": 11,
        "dest": 17,
        "sched_dep_time": 23,
        "dep_time": 24,
        "dep_delay": 25,
        "arr_delay": 36,
    },
    width=41,
)


@dataclass(frozen=True)
class TableSpec:
    """A table with at most one row per key. Key columns are never null."""

    name: str
    keys: Fields
    values: Fields

    @property
    def fields(self) -> Fields:
        return {**self.keys, **self.values}


CARRIER_DEPARTURES = TableSpec(
    "airport_carrier_departure",
    keys={"airport": "string", "carrier": "string"},
    values={"dep_delay": "double"},
)
ROUTE_DEPARTURES = TableSpec(
    "airport_airport_departure",
    keys={"airport": "string", "airport_to": "string"},
    values={"dep_delay": "double"},
)
ROUTE_ARRIVALS = TableSpec(
    "airport_airport_arrival",
    keys={"airport": "string", "airport_to": "string"},
    values={"arr_delay": "double"},
)
BEST_FLIGHTS = TableSpec(
    "best_flights",
    keys={
        "airport_from": "string",
        "airport_to": "string",
        "given_date": "date",
        "am_or_pm": "string",
    },
    values={
        "carrier": "string",
        "flight_num": "string",
        "departure_time": "string",
        "arr_delay": "double",
    },
)

OPTIONAL_FLIGHT_DETAILS = ("carrier", "flight_num")
"""Columns that may be null in the best flight for an AM/PM slot."""

DELAY_TABLES = (CARRIER_DEPARTURES, ROUTE_DEPARTURES, ROUTE_ARRIVALS)
SERVING_TABLES = {spec.name: spec for spec in (*DELAY_TABLES, BEST_FLIGHTS)}


def get_serving_spec(name: str) -> TableSpec:
    """Return the serving table spec for ``name``, or raise ``ValueError`` if it is unknown."""
    if name not in SERVING_TABLES:
        raise ValueError(
            f"unknown table {name!r}; choose from {', '.join(SERVING_TABLES)}"
        )
    return SERVING_TABLES[name]
