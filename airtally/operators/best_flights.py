"""Build and query the catalogue of the best flight per route, date and half-day.

The best flight has the lowest arrival delay. Ties are broken by half-day (morning first), then by
ascending carrier, flight number and scheduled time, so the result is independent of row order.

*Candidates* are flights with the catalogue's schema and any number of rows per half-day. Lookups
that take candidates accept either a saved catalogue or the output of ``candidate_flights``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.delays import finite_or_null
from airtally.functions.schedule import HALF_DAYS
from airtally.operators.flights import (
    completed_flights,
    valid_airports,
    with_departure_slot,
)
from airtally.operators.joins import lookup_requests, fits_broadcast, salted_join
from airtally.schema import BEST_FLIGHTS
from airtally.watchlists import Leg

DAY_KEY = ("airport_from", "airport_to", "given_date")
SLOT_KEY = tuple(BEST_FLIGHTS.keys)
FLIGHT_DETAILS = tuple(BEST_FLIGHTS.values)

_CATALOGUE_NAMES = dict(zip(Leg._fields, SLOT_KEY))


def flight_sort_key() -> Column:
    """Return a struct sort key whose minimum is the best flight."""
    return F.struct("arr_delay", "am_or_pm", "carrier", "flight_num", "departure_time")


def candidate_flights(flights: DataFrame) -> DataFrame:
    """Return the flights eligible for the catalogue, projected to its schema."""
    renamed = completed_flights(flights).withColumnsRenamed(_CATALOGUE_NAMES)
    return renamed.select(*BEST_FLIGHTS.fields)


def best_flights(flights: DataFrame) -> DataFrame:
    """Build the catalogue. Its size is bounded by routes and days, regardless of flight count."""
    return _best_flight_per_key(candidate_flights(flights), SLOT_KEY)


def best_of_each_day(candidates: DataFrame) -> DataFrame:
    """Return the best flight per route and date, across both half-days."""
    return _best_flight_per_key(candidates, DAY_KEY)


def half_day_winners(candidates: DataFrame) -> DataFrame:
    """Pivot the best ``AM`` and ``PM`` flights per route and date as ``flight_sort_key`` structs."""
    aggs = (
        F.min(F.when(F.col("am_or_pm") == slot, flight_sort_key()))
        for slot in HALF_DAYS
    )
    return candidates.groupBy(*DAY_KEY).agg(*aggs).toDF(*DAY_KEY, *HALF_DAYS)


def best_flight_in_slot(catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Find each request's best flight by ``origin``, ``dest``, ``flight_date`` and ``am_or_pm``."""
    request_keys = _as_catalogue_keys(requests).select("request_id", *SLOT_KEY)
    return lookup_requests(request_keys, catalogue, SLOT_KEY).select(
        "request_id", *FLIGHT_DETAILS
    )


def best_flight_of_day(candidates: DataFrame, requests: DataFrame) -> DataFrame:
    """Find each request's best flight of the day by ``origin``, ``dest`` and ``flight_date``."""
    request_keys = _as_catalogue_keys(requests).select("request_id", *DAY_KEY)
    matched = lookup_requests(request_keys, candidates, DAY_KEY, best_of_each_day)
    return matched.select("request_id", *BEST_FLIGHTS.fields)


def best_flight_by_day_and_slot(catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Run each request's ``half_day`` and ``day`` lookups in one join, tagged by ``lookup_kind``.

    Airport codes of any length can match, since a saved catalogue may contain them.
    """
    request_keys = requests.withColumnsRenamed(_CATALOGUE_NAMES).select(
        "request_id", *SLOT_KEY
    )
    slot_best = F.coalesce(
        *(F.when(F.col("am_or_pm") == slot, F.col(slot)) for slot in HALF_DAYS)
    )
    best_by_kind = F.create_map(
        F.lit("half_day"), slot_best, F.lit("day"), F.least(*HALF_DAYS)
    )
    return (
        lookup_requests(request_keys, catalogue, DAY_KEY, half_day_winners)
        .select("request_id", F.explode(best_by_kind).alias("lookup_kind", "best"))
        .where(F.isnotnull("best"))
        .select(
            "request_id",
            "lookup_kind",
            *(f"best.{n}" for n in ("am_or_pm", *FLIGHT_DETAILS)),
        )
    )


def select_legs(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Semi-join flights to the requested legs, preserving duplicate flight rows."""
    keys = list(Leg._fields)
    legs = (
        valid_airports(requests).where(F.col("am_or_pm").isin(*HALF_DAYS)).select(keys)
    )
    flights_with_slot = with_departure_slot(valid_airports(flights)).select(
        *keys,
        "carrier",
        "flight_num",
        "departure_time",
        finite_or_null(F.col("arr_delay")).alias("arr_delay"),
    )
    if fits_broadcast(legs):
        return flights_with_slot.join(F.broadcast(legs), keys, "left_semi")
    # Salt by partition ID: flights have no unique key, and nothing else distinguishes duplicates.
    return salted_join(
        flights_with_slot, legs.distinct(), keys, F.spark_partition_id(), "left_semi"
    )


def _best_flight_per_key(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Spark sorts by the grouping columns here, and dates are more selective than hub airport codes.
    group_keys = sorted(keys, key=lambda name: name != "given_date")
    best = candidates.groupBy(group_keys).agg(F.min(flight_sort_key()).alias("best"))
    return best.select(
        *(name if name in keys else f"best.{name}" for name in BEST_FLIGHTS.fields)
    )


def _as_catalogue_keys(requests: DataFrame) -> DataFrame:
    return valid_airports(requests).withColumnsRenamed(_CATALOGUE_NAMES)
