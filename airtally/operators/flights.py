"""Row filters and derived columns on typed flights."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.delays import is_finite
from airtally.functions.schedule import (
    format_clock_time,
    half_day,
    is_airport_code,
    is_hhmm,
)
from airtally.watchlists import Leg, Route


def valid_airports(flights: DataFrame) -> DataFrame:
    """Keep rows with valid origin and destination codes. This is every analysis's base filter."""
    return flights.where(
        is_airport_code(F.col("origin")) & is_airport_code(F.col("dest"))
    )


def with_known_delay(flights: DataFrame, delay_col: str) -> DataFrame:
    """Keep valid flights where ``delay_col`` is finite; the other delay may be missing."""
    return valid_airports(flights).where(is_finite(F.col(delay_col)))


def with_departure_slot(flights: DataFrame) -> DataFrame:
    """Keep flights with a four-digit scheduled time, adding ``am_or_pm`` and ``departure_time``."""
    scheduled = F.col("sched_dep_time")
    return flights.where(is_hhmm(scheduled)).withColumns(
        {
            "am_or_pm": half_day(scheduled),
            "departure_time": format_clock_time(scheduled),
        }
    )


def completed_flights(flights: DataFrame) -> DataFrame:
    """Keep flights usable in a trip: those with a date, a known half-day and an arrival delay."""
    dated = with_known_delay(flights, "arr_delay").where(
        F.col("flight_date").isNotNull()
    )
    return with_departure_slot(dated)


def airport_movements(flights: DataFrame) -> DataFrame:
    """Explode each valid flight into two rows, with ``airport`` as its origin or destination."""
    return valid_airports(flights).withColumn(
        "airport", F.explode(F.array("origin", "dest"))
    )


def filter_origins(
    frame: DataFrame, origins: Iterable[str], column: str = "origin"
) -> DataFrame:
    """Keep rows for the given airports, trimming the supplied codes before matching."""
    return frame.where(F.col(column).isin([code.strip() for code in origins]))


def filter_routes(
    frame: DataFrame, routes: Iterable[Route], columns: Sequence[str] = Route._fields
) -> DataFrame:
    """Keep rows on the given directed routes, trimming the supplied codes before matching."""
    trimmed = [(origin.strip(), dest.strip()) for origin, dest in routes]
    return _filter_by_keys(frame, columns, trimmed)


def filter_legs(flights: DataFrame, legs: Iterable[Leg]) -> DataFrame:
    """Keep the flights on a short list of legs, in one pass and without a join."""
    return _filter_by_keys(with_departure_slot(flights), Leg._fields, list(legs))


def _filter_by_keys(
    frame: DataFrame, columns: Sequence[str], keys: Collection[Sequence]
) -> DataFrame:
    # The per-column filters are implied by the struct filter, but only they allow predicate pushdown.
    for position, name in enumerate(columns):
        frame = frame.where(F.col(name).isin([key[position] for key in keys]))
    literals = [
        F.struct(*(F.lit(v).alias(name) for name, v in zip(columns, key)))
        for key in keys
    ]
    return frame.where(F.struct(*columns).isin(literals))
